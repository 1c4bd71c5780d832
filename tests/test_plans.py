"""Shape of the physical plans: shuffles, pushed filters, pruned columns, no Python in hot paths."""

import contextlib
import io
import os
import re

from pyspark.sql import functions as F

from crumbline.functions.sales import sales_rows
from crumbline.operators import sales as S
from crumbline.operators.messages import client_counts
from crumbline.plans import sales_jobs
from crumbline.sources.tables import read_table, scan_files
from tests.helpers import scan_metrics


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def shuffles(text: str) -> int:
    """Hash-partitioned shuffle exchanges in a formatted plan."""
    return len(re.findall(r"^Arguments: hashpartitioning\(", text, flags=re.M))


def basket_lines(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "basket_lines.parquet"))


def test_item_summary_one_shuffle_no_python(spark, sf001):
    text = plan(S.item_summary(sales_rows(basket_lines(spark, sf001))))
    assert shuffles(text) == 1
    assert "partial_count" in text and "partial_max" in text   # map-side combine
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "ReadSchema: struct<value:string>" in text            # only the line text is read


def test_daily_line_counts_reads_one_column(spark, sf001):
    lines = basket_lines(spark, sf001)
    text = plan(lines.groupBy(F.substring_index("value", ",", 1)).count())
    assert "ReadSchema: struct<value:string>" in text
    assert shuffles(text) == 1


def test_day_filter_prunes_partitions(spark, sf001, scratch):
    sales_path = sales_jobs.ingest_sales(basket_lines(spark, sf001), scratch)
    typed = sales_jobs.read_ingested(spark, sales_path)
    text = plan(S.day_extract(typed, "2024-03-09"))
    filters = text.split("PartitionFilters:")[1].split("\n")[0]
    assert "isnotnull(sale_date" in filters and "outcome" in filters
    assert "2024-03-09" in filters or "19791" in text
    assert [m["numPartitions"] for m in scan_metrics(S.sales_on_day(typed, "2024-03-09"))] == [1]


def test_file_pattern_pushed_to_scan(spark, sf001):
    text = plan(scan_files(basket_lines(spark, sf001), "exports/2024/03/*/*.csv"))
    assert "StringStartsWith(source_file,exports/2024/03/)" in text


def test_day_folders_read_one_folder(spark, sf001, scratch):
    from crumbline.sources.text import write_lines_by_key

    rows = sales_rows(basket_lines(spark, sf001), keep=("value",))
    path = f"{scratch}/days"
    write_lines_by_key(S.sales_by_day(rows), path, key="sale_date")
    df = sales_jobs.read_day_folders(spark, path, "2024-03-09")
    assert [m["numPartitions"] for m in scan_metrics(df)] == [1]
    want = S.sales_on_day(sales_rows(basket_lines(spark, sf001), keep=("source_file", "line_no", "value")),
                          "2024-03-09").count()
    assert df.count() == want


def test_client_counts_do_not_shuffle_message_bodies(spark, sf001):
    text = plan(client_counts(read_table(spark, sf001, "message_log")))
    exchanges = [line for line in text.splitlines() if "Exchange" in line]
    assert exchanges and "first(data" not in text


def test_day_reaches_the_scan(spark, sf001):
    assert "StringStartsWith(value,2024-03-09,)" in plan(sales_jobs.sales_on_day(spark, sf001))
