"""Data-quality reports over export lines: repeats, late lines, spelling variants, outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crumbline.functions.keys import spelling_key
from crumbline.functions.sales import line_status


def validation_summary(lines: DataFrame) -> DataFrame:
    """Number of lines per outcome: 'ok', 'empty' or the first failing check."""
    return lines.groupBy(line_status(F.col("value")).alias("outcome")).agg(F.count(F.lit(1)).alias("n_lines"))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Non-empty line texts found on two or more rows: rows, files, and how many of those
    rows repeat the line right before them in the same file.

    The "line right before" test is an equi-join on (file, line_no - 1, value) rather
    than a window over each file, so one very large file does not become one task.
    """
    base = lines.where(F.col("value") != "").select("source_file", "line_no", "value")
    counts = base.groupBy("value").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("source_file").alias("n_files")
    ).where(F.col("n_rows") >= 2)
    prev = base.select("source_file", (F.col("line_no") + 1).alias("line_no"), "value")
    adjacent = base.join(prev, ["source_file", "line_no", "value"]).groupBy("value").agg(
        F.count(F.lit(1)).alias("adjacent")
    )
    return counts.join(adjacent, "value", "left").select(
        "value", "n_rows", "n_files", F.coalesce("adjacent", F.lit(0)).cast("bigint").alias("adjacent")
    )


EXPORT_DAY = r"^exports/([0-9]{4}/[0-9]{2}/[0-9]{2})/"


def export_day(source_file) -> F.Column:
    """The export day in an ``exports/YYYY/MM/DD/...`` path, NULL for other paths.

    One pattern match per line; a path that does not match gives '', which no date cast
    accepts."""
    text = F.replace(F.regexp_extract(source_file, EXPORT_DAY, 1), F.lit("/"), F.lit("-"))
    return text.try_cast("date")


def late_lines(sales: DataFrame) -> DataFrame:
    """Lines whose sale date differs from the export day of their file."""
    withday = sales.select("source_file", "line_no", export_day(F.col("source_file")).alias("export_day"), "sale_date")
    return withday.where(F.col("export_day").isNotNull() & (F.col("export_day") != F.col("sale_date"))).select(
        "source_file", "line_no", "export_day", "sale_date",
        F.datediff("export_day", "sale_date").cast("int").alias("days_late"),
    )


def spelling_variants(sales: DataFrame) -> DataFrame:
    """Spelling keys shared by several exact item texts, with the texts and their lines.

    Lines are reduced to distinct items with their line counts before the key is
    computed, so the key function only sees the catalogue, not every line."""
    per_item = sales.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    keyed = per_item.withColumn("spelling_key", spelling_key(F.col("item")))
    return keyed.groupBy("spelling_key").agg(
        F.count(F.lit(1)).alias("n_variants"),
        F.sum("n").alias("n_lines"),
        F.sort_array(F.collect_list("item")).alias("variants"),
    ).where(F.col("n_variants") >= 2)
