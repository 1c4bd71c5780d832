"""Sales export jobs: from raw export lines to typed rows, quarantine and reports.

Every job reads ``basket_lines`` (source_file, line_no, value) from a data folder. Jobs
that write put their output in a fresh folder below the session's shared folder and
return what they wrote, read back.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbline import schemas
from crumbline.functions import render
from crumbline.functions.lines import first_field
from crumbline.functions.sales import classified_rows, quarantine_rows, sales_rows
from crumbline.operators import approx, baskets, forecast, quality, revenue
from crumbline.operators import sales as S
from crumbline.session import run_dir
from crumbline.sources import file_loads
from crumbline.sources.tables import read_table, scan_files
from crumbline.sources.text import read_lines, read_lines_by_key, read_numbered_lines, write_lines, write_lines_by_key

DEFAULT_DAY = "2024-03-09"
NEXT_DAY = "2024-03-10"
DEFAULT_MONTH_PATTERN = "exports/2024/03/*/*.csv"


def basket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "basket_lines")


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_rows(basket_lines(spark, data_dir))


# ---------------------------------------------------------------- ingest and quarantine

def ingest_sales(lines: DataFrame, path: str) -> str:
    """Parse and validate every line once into a table partitioned by outcome and sale_date.

    Well-formed lines become typed rows, malformed ones keep their text. Rows of one date are
    brought together before the write, so that a date has few files."""
    rows = classified_rows(lines).hint("rebalance", F.col("outcome"), F.col("sale_date"))
    rows.write.mode("errorifexists").partitionBy("outcome", "sale_date").parquet(path)
    return path


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """The typed rows of an ingest; none if no line was well-formed."""
    rows = spark.read.schema(schemas.INGESTED_SALES).parquet(path).where(F.col("outcome") == "ok")
    return rows.select("source_file", "line_no", "sale_date", "sale_time", "txn_id", "item")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The malformed lines of an ingest, with the reason."""
    rows = spark.read.schema(schemas.INGESTED_SALES).parquet(path).where(F.col("outcome") != "ok")
    return rows.select("source_file", "line_no", "value", F.col("outcome").alias("reason"))


def sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sales rows with their origin, read back from the table that the ingest writes."""
    return read_ingested(spark, ingest_sales(basket_lines(spark, data_dir), f"{run_dir(spark, 'sales_ingest')}/lines"))


def malformed_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine: every non-empty line that is not well-formed, with its reason."""
    return quarantine_rows(basket_lines(spark, data_dir))


class SalesValidationError(RuntimeError):
    """Raised after the validation report is written when some line is malformed."""


@dataclass
class ValidationResult:
    report: DataFrame
    report_path: str
    failed: bool


def validate_sales_export(lines: DataFrame, report_path: str, strict: bool = True) -> ValidationResult:
    """Count lines per outcome, write the report, then fail when any line is malformed.

    With ``strict`` a malformed line raises :class:`SalesValidationError` after the
    report is on disk; otherwise the failure is returned in the result."""
    quality.validation_summary(lines).write.mode("errorifexists").parquet(report_path)
    report = lines.sparkSession.read.parquet(report_path)
    bad = report.where(~F.col("outcome").isin("ok", "empty")).agg(F.sum("n_lines")).first()[0] or 0
    if bad and strict:
        raise SalesValidationError(f"{bad} malformed lines; report at {report_path}")
    return ValidationResult(report, report_path, bool(bad))


def sales_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per outcome ('ok', 'empty', 'field_count', 'bad_date', 'bad_txn')."""
    result = validate_sales_export(basket_lines(spark, data_dir), run_dir(spark, "sales_validation"), strict=False)
    if result.failed:
        logging.getLogger(__name__).warning("the export has malformed lines; report at %s", result.report_path)
    return result.report


# ---------------------------------------------------------------- line-level views

def first_field_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = basket_lines(spark, data_dir)
    return lines.select("source_file", "line_no", first_field(F.col("value")).alias("first_field"))


def daily_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines per first field, every line counted; also written as ('KEY', N) lines."""
    lines = basket_lines(spark, data_dir)
    counts = lines.groupBy(first_field(F.col("value")).alias("day_key")).agg(F.count(F.lit(1)).alias("n_lines"))
    out = run_dir(spark, "daily_line_counts")
    counts.write.parquet(f"{out}/table")
    counts = spark.read.parquet(f"{out}/table")
    write_lines(counts.select(render.key_count_line(F.col("day_key"), F.col("n_lines")).alias("line")), f"{out}/report")
    return counts


def item_txn_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.item_txn_pairs(sales(spark, data_dir))


def day_item_txn_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.day_item_txn_pairs(sales(spark, data_dir))


def sales_of_days(spark: SparkSession, data_dir: str, *days: str) -> DataFrame:
    """Typed rows of some sale dates. Parquet can skip row groups by the start of a line."""
    wanted = reduce(or_, [F.col("value").startswith(f"{day},") for day in days])
    return sales_rows(basket_lines(spark, data_dir).where(wanted))


def sales_on_day(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return S.sales_on_day(sales_of_days(spark, data_dir, day), day)


def monthly_file_scan(spark: SparkSession, data_dir: str, pattern: str = DEFAULT_MONTH_PATTERN) -> DataFrame:
    """All lines of the export files whose path matches ``pattern``, unparsed."""
    return scan_files(basket_lines(spark, data_dir), pattern).select("source_file", "line_no", "value")


# ---------------------------------------------------------------- item reports

def _summary_table(spark: SparkSession, typed: DataFrame, out: str) -> DataFrame:
    S.item_summary(typed).write.parquet(f"{out}/table")
    return spark.read.parquet(f"{out}/table")


def item_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: lines, max and min receipt. Quarantines malformed lines and writes the
    text report ('ITEM', {'count': [N], 'max': [MAX], 'min': [MIN]}) as part files."""
    out = run_dir(spark, "item_summary")
    ingested = ingest_sales(basket_lines(spark, data_dir), f"{out}/lines")
    summary = _summary_table(spark, read_ingested(spark, ingested), out)
    write_item_summary_report(summary, f"{out}/report")
    return summary


def item_summary_line(summary: DataFrame) -> DataFrame:
    return summary.select(render.item_summary_line(
        F.col("item"), F.col("n_lines"), F.col("max_txn"), F.col("min_txn")).alias("line"))


def write_item_summary_report(summary: DataFrame, path: str, overwrite: bool = False) -> str:
    return write_lines(item_summary_line(summary), path, overwrite=overwrite)


def item_summary_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item summary as report lines, written as part files and read back."""
    out = run_dir(spark, "item_summary_lines")
    summary = _summary_table(spark, sales(spark, data_dir), out)
    path = write_item_summary_report(summary, f"{out}/report")
    return read_lines(spark, path).select(F.col("value").alias("line"))


def _keyed_report(name: str, spark: SparkSession, data_dir: str, frame_fn, value_col: str) -> DataFrame:
    out = run_dir(spark, name)
    frame_fn(sales(spark, data_dir)).write.parquet(f"{out}/table")
    table = spark.read.parquet(f"{out}/table")
    write_lines(table.select(render.key_count_line(F.col("item"), F.col(value_col)).alias("line")), f"{out}/report")
    return table


def item_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per item, also written as ('ITEM', N) lines."""
    return _keyed_report("item_line_counts", spark, data_dir, S.item_line_counts, "n_lines")


def item_max_txn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest receipt per item, also written as ('ITEM', MAX) lines."""
    return _keyed_report("item_max_txn", spark, data_dir, S.item_max_txn, "max_txn")


def item_min_txn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest receipt per item, written as ('ITEM', MIN) lines to its own folder."""
    return _keyed_report("item_min_txn", spark, data_dir, S.item_min_txn, "min_txn")


def item_txn_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.item_txn_lists(sales(spark, data_dir))


def item_metrics_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.metrics_union(S.item_summary(sales(spark, data_dir)))


def item_metrics_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.metrics_grouped(S.item_summary(sales(spark, data_dir)))


def item_cogroup_two_days(spark: SparkSession, data_dir: str, day1: str = DEFAULT_DAY, day2: str = NEXT_DAY) -> DataFrame:
    return S.item_cogroup_two_days(sales_of_days(spark, data_dir, day1, day2), day1, day2)


def item_first_last_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.item_first_last_day(sales(spark, data_dir))


def item_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.spelling_variants(sales(spark, data_dir))


# ---------------------------------------------------------------- day reports

def daily_item_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sale date, every line's item; quarantines malformed lines and writes
    ('YYYY-MM-DD', ['ITEM', ...]) lines."""
    out = run_dir(spark, "daily_item_lists")
    ingested = ingest_sales(basket_lines(spark, data_dir), f"{out}/lines")
    S.daily_item_lists(read_ingested(spark, ingested)).write.parquet(f"{out}/table")
    table = spark.read.parquet(f"{out}/table")
    write_day_lists_report(table, f"{out}/report")
    return table


def write_day_lists_report(day_lists: DataFrame, path: str, overwrite: bool = False) -> str:
    lines = day_lists.select(render.day_list_line(F.col("sale_date"), F.col("items")).alias("line"))
    return write_lines(lines, path, overwrite=overwrite)


def day_extract(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return S.day_extract(sales_of_days(spark, data_dir, day), day)


def daily_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.daily_pairs(sales(spark, data_dir))


def day_item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.day_item_stats(sales(spark, data_dir))


def daily_distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.daily_distinct_items(sales(spark, data_dir))


def daily_transaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.daily_transaction_counts(sales(spark, data_dir))


def item_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item and selling day, lines sold and the change from its previous selling day."""
    return S.item_daily_trend(sales(spark, data_dir))


def hourly_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines, receipts and items per hour of the day, over every well-formed line."""
    return S.hourly_profile(sales(spark, data_dir))


def item_share_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.item_share_of_day(sales(spark, data_dir))


def sales_by_day_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each well-formed line's raw text into one folder per sale date
    (``sale_date=YYYY-MM-DD``) and read all folders back."""
    path = f"{run_dir(spark, 'sales_by_day')}/days"
    rows = sales_rows(basket_lines(spark, data_dir), keep=("value",))
    write_lines_by_key(S.sales_by_day(rows), path, key="sale_date")
    return read_day_folders(spark, path)


def read_day_folders(spark: SparkSession, path: str, day: str | None = None) -> DataFrame:
    """Lines of the per-date folders; with ``day`` only that folder is listed and read."""
    df = read_lines_by_key(spark, path, key_schema="sale_date date")
    if day is not None:
        df = df.where(F.col("sale_date") == F.to_date(F.lit(day)))
    return df.select("sale_date", F.col("value").alias("line"))


# ---------------------------------------------------------------- quality

def late_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_lines(sales(spark, data_dir))


def repeated_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_lines(basket_lines(spark, data_dir))


# ---------------------------------------------------------------- receipts

def transaction_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.transaction_baskets(sales(spark, data_dir))


def basket_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.basket_size_histogram(sales(spark, data_dir))


def frequent_item_pairs(spark: SparkSession, data_dir: str, min_support: float = 0.005) -> DataFrame:
    return baskets.frequent_item_pairs(sales(spark, data_dir), min_support)


def frequent_itemsets(spark: SparkSession, data_dir: str, min_support: float = 0.01) -> DataFrame:
    return baskets.frequent_itemsets(sales(spark, data_dir), min_support)


def item_pair_rules(spark: SparkSession, data_dir: str, min_support: float = 0.005, min_confidence: float = 0.1) -> DataFrame:
    return baskets.item_pair_rules(sales(spark, data_dir), min_support, min_confidence)


# ---------------------------------------------------------------- approximate

def approx_distinct_items_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_by(sales(spark, data_dir), "sale_date", "item", "n_items_est")


def approx_daily_distinct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_by(sales(spark, data_dir), "sale_date", "txn_id", "n_receipts_est")


def approx_heavy_items(spark: SparkSession, data_dir: str, phi: float = 0.01, epsilon: float = 0.001) -> DataFrame:
    return approx.heavy_hitters(sales(spark, data_dir), "item", phi, epsilon)


# ---------------------------------------------------------------- loads by file

def ingest_sales_files(spark: SparkSession, path: str, out: str, root: str | None = None) -> str:
    """Parse the export files at ``path`` (a file, folder or glob) into the table ``out``, to be read with
    :func:`read_ingested` and :func:`read_quarantine`. Names of files count from ``root`` on."""
    return ingest_sales(read_numbered_lines(spark, path, root), out)


def nightly_sales_load(spark: SparkSession, data_dir: str, cutoff: str = "2024-12-01") -> DataFrame:
    """Load the files exported before ``cutoff``, then the others, and these once more as after a
    failure. Per sale date of the table: lines, and those from files of the later load."""
    day = quality.export_day(F.col("source_file"))
    new = day >= F.lit(cutoff).cast("date")
    lines = basket_lines(spark, data_dir).where(day.isNotNull())
    path = run_dir(spark, "nightly_sales_load")
    for files in (~new, new, new):
        file_loads.load_files(lines.where(files), path)
    return file_loads.read_sales(spark, path).groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(new).alias("n_added"))


# ---------------------------------------------------------------- money and demand

def item_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sale date and item, pieces sold and money taken in EUR."""
    return revenue.item_revenue(revenue.priced_lines(sales(spark, data_dir), read_table(spark, data_dir, "line_amounts")))


def daily_revenue_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sale date, money taken in EUR and in USD, at the price last loaded by the end of the day."""
    return revenue.daily_revenue_usd(item_revenue_daily(spark, data_dir), read_table(spark, data_dir, "rate_history"))


def item_demand_forecast(spark: SparkSession, data_dir: str, start: str = "2024-12-16") -> DataFrame:
    """Lines of each item expected on each of the seven days from ``start`` on, to plan the baking."""
    return forecast.demand_forecast(sales(spark, data_dir), start)


def receipt_time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each receipt of a till or an open tab began and ended."""
    tabs = read_table(spark, data_dir, "tab_lines")
    return S.receipt_time_span(sales_rows(basket_lines(spark, data_dir).unionByName(tabs)))


def item_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's price list over time."""
    priced = revenue.priced_lines(sales(spark, data_dir), read_table(spark, data_dir, "line_amounts"))
    return revenue.price_history(priced)


def peak_open_tabs(spark: SparkSession, data_dir: str, max_hours: int = 24) -> DataFrame:
    """Per date, the most tabs open at the same time and when that was first reached."""
    return S.peak_open(S.receipt_time_span(sales_rows(read_table(spark, data_dir, "tab_lines"))), max_hours)


# ---------------------------------------------------------------- the sales entry point

@dataclass
class SalesReports:
    ingest_path: str
    item_summary_path: str
    daily_item_lists_path: str
    extract: DataFrame
    counts: DataFrame


def run_sales_reports(
    spark: SparkSession, input_path: str, output_path: str, day: str = DEFAULT_DAY, text_files: bool = False
) -> SalesReports:
    """Parse the export lines at ``input_path`` (a Parquet line table, or the export files
    themselves with ``text_files``) once, then build the item summary and the
    daily item lists (written under ``output_path``) and the one-day extract (returned).

    The parse writes a typed table partitioned by sale_date; every report reads that
    table, so validation runs once and the extract reads only its day's folder.
    """
    lines = read_numbered_lines(spark, input_path) if text_files else spark.read.parquet(input_path)
    ingest_path = ingest_sales(lines, f"{output_path}/lines")
    typed = read_ingested(spark, ingest_path)
    summary_path = f"{output_path}/item_summary"
    lists_path = f"{output_path}/daily_item_lists"
    S.item_summary(typed).write.parquet(f"{summary_path}/table")
    summary = spark.read.parquet(f"{summary_path}/table")
    write_item_summary_report(summary, f"{summary_path}/report")
    S.daily_item_lists(typed).write.parquet(f"{lists_path}/table")
    day_lists = spark.read.parquet(f"{lists_path}/table")
    write_day_lists_report(day_lists, f"{lists_path}/report")
    extract = S.day_extract(typed, day)
    counts = (summary.select(F.lit("item_summary").alias("report"))
              .unionByName(day_lists.select(F.lit("daily_item_lists").alias("report")))
              .unionByName(extract.select(F.lit("day_extract").alias("report")))
              .groupBy("report").agg(F.count(F.lit(1)).alias("n_rows")))
    return SalesReports(ingest_path, summary_path, lists_path, extract, counts)


def sales_reports_run(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Row counts of the three reports of one :func:`run_sales_reports` run."""
    from crumbline.sources.tables import table_path

    reports = run_sales_reports(spark, table_path(data_dir, "basket_lines"), run_dir(spark, "sales_reports"), day)
    names = spark.createDataFrame([("item_summary",), ("daily_item_lists",), ("day_extract",)], "report string")
    return names.join(reports.counts, "report", "left").select(
        "report", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))
