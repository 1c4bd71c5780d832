"""Validation and typing of sales export lines ``date,time,transaction,item``.

A line is split at every comma with no quoting and no trimming. It is well-formed when
it has exactly four fields, the first is a real calendar date written YYYY-MM-DD, and
the third is 1 to 18 ASCII digits. The empty line is skipped; everything else is
quarantined with the first failing check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crumbline.functions.lines import field_count, last_field, nth_field

OK = "ok"
EMPTY = "empty"
FIELD_COUNT = "field_count"
BAD_DATE = "bad_date"
BAD_TXN = "bad_txn"

DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TXN_TEXT = r"^[0-9]{1,18}\z"


# A clock time: hour of one or two digits, minutes and optional seconds.
CLOCK_TEXT = r"^[0-9]{1,2}:[0-5][0-9](:[0-5][0-9])?\z"


def sale_hour(sale_time: Column) -> Column:
    """Hour of the day 0-23 of a sale_time written H:MM, HH:MM, H:MM:SS or HH:MM:SS; NULL
    for any other text, including 24:00:00 and hours above 23."""
    hour = F.regexp_extract(sale_time, r"^([0-9]{1,2}):", 1).cast("int")
    return F.when(sale_time.rlike(CLOCK_TEXT) & (hour <= 23), hour)


def sale_moment(sale_date: Column, sale_time: Column) -> Column:
    """Date and time of a sale as one UTC timestamp; NULL for the times that :func:`sale_hour`
    can't read. Missing seconds are 0."""
    part = lambda n: F.coalesce(F.try_element_at(F.split(sale_time, ":"), F.lit(n)).try_cast("int"), F.lit(0))
    seconds = sale_hour(sale_time) * 3600 + part(2) * 60 + part(3)
    return F.timestamp_seconds(F.unix_seconds(sale_date.cast("timestamp")) + seconds)


def parse_date(text: Column) -> Column:
    """DATE for text written exactly YYYY-MM-DD that names a real day, else NULL.

    Once the pattern has fixed the form, a cast to DATE accepts exactly the real days and
    runs on Spark's own date parser, without a formatter per value."""
    return F.when(text.rlike(DATE_TEXT), text.try_cast("date"))


def line_status(value: Column) -> Column:
    """'ok', 'empty', or the first failing check of a sales line."""
    date_text = nth_field(value, 1)
    return (
        F.when(value == "", F.lit(EMPTY))
        .when(field_count(value) != 4, F.lit(FIELD_COUNT))
        .when(parse_date(date_text).isNull(), F.lit(BAD_DATE))
        .when(~nth_field(value, 3).rlike(TXN_TEXT), F.lit(BAD_TXN))
        .otherwise(F.lit(OK))
    )


def typed_fields(value: Column) -> list[Column]:
    """sale_date, sale_time, txn_id and item of a well-formed line."""
    return [
        nth_field(value, 1).try_cast("date").alias("sale_date"),
        nth_field(value, 2).alias("sale_time"),
        nth_field(value, 3).try_cast("bigint").alias("txn_id"),
        last_field(value).alias("item"),
    ]


def sales_rows(lines: DataFrame, keep: tuple[str, ...] = ("source_file", "line_no")) -> DataFrame:
    """Well-formed lines as typed sales rows, repeated lines kept, origin columns kept."""
    value = F.col("value")
    return lines.where(line_status(value) == OK).select(*keep, *typed_fields(value))


def quarantine_rows(lines: DataFrame) -> DataFrame:
    """Non-empty lines that are not well-formed, with the first failing check as reason."""
    status = line_status(F.col("value"))
    return lines.select("source_file", "line_no", "value", status.alias("reason")).where(
        ~F.col("reason").isin(OK, EMPTY)
    )


def classified_rows(lines: DataFrame) -> DataFrame:
    """Every non-empty line once, with its ``outcome``: typed fields for well-formed lines, the raw
    ``value`` for the others."""
    value, ok = F.col("value"), F.col("outcome") == OK
    checked = lines.withColumn("outcome", line_status(value)).where(F.col("outcome") != EMPTY)
    names = ("sale_date", "sale_time", "txn_id", "item")
    typed = [F.when(ok, field).alias(name) for name, field in zip(names, typed_fields(value))]
    return checked.select("source_file", "line_no", "outcome", *typed, F.when(~ok, value).alias("value"))
