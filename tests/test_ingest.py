import pytest
from pyspark.sql import functions as F

from crumbline import schemas
from crumbline.functions import words
from crumbline.plans import sales_jobs
from crumbline.sources import text


def lines(spark, *values):
    return spark.createDataFrame([("exports/a.csv", i + 1, v) for i, v in enumerate(values)], schemas.BASKET_LINES)


def test_ingest_splits_lines_by_outcome(spark, scratch):
    # Made-up export lines, one of them malformed.
    path = sales_jobs.ingest_sales(lines(spark, "2024-01-02,09:00:00,7,Tea", "", "a,b,c"), f"{scratch}/lines")
    assert [tuple(r)[3:] for r in sales_jobs.read_ingested(spark, path).collect()] == [("09:00:00", 7, "Tea")]
    assert [(r.value, r.reason) for r in sales_jobs.read_quarantine(spark, path).collect()] == [("a,b,c", "field_count")]


@pytest.mark.parametrize("value", ["a,b,c", ""])
def test_ingest_without_a_good_line_is_empty(spark, scratch, value):
    path = sales_jobs.ingest_sales(lines(spark, value), f"{scratch}/lines")
    assert sales_jobs.read_ingested(spark, path).count() == 0


def test_reports_run_writes_what_it_counts(spark, scratch):
    lines(spark, "2024-03-09,09:00:00,7,Tea", "2024-03-09,09:00:00,7,Bun", "bad").write.parquet(f"{scratch}/in")
    run = sales_jobs.run_sales_reports(spark, f"{scratch}/in", f"{scratch}/out", "2024-03-09")
    report = spark.read.text(f"{run.item_summary_path}/report")
    assert {r.value for r in report.collect()} == {f"('{i}', {{'count': [1], 'max': [7], 'min': [7]}})" for i in ("Tea", "Bun")}
    assert {r.report: r.n_rows for r in run.counts.collect()} == {"item_summary": 2, "daily_item_lists": 1, "day_extract": 1}


def test_strict_validation_fails_after_the_report(spark, scratch):
    with pytest.raises(sales_jobs.SalesValidationError):
        sales_jobs.validate_sales_export(lines(spark, "bad"), f"{scratch}/report")
    assert spark.read.parquet(f"{scratch}/report").where("n_lines > 0").count() >= 1


def test_count_beyond_bigint_is_null(spark):
    df = spark.createDataFrame([("id:12345678901234567890",), ("id:12",)], "line string")
    assert [r[0] for r in df.select(words.count_line_n(F.col("line"))).collect()] == [None, 12]


def test_text_files_number_lines_across_splits(spark, scratch):
    # Made-up exports; the small split size cuts each file into several.
    texts = {k: [f"2024-03-0{1 + i % 9},09:00:00,{i},Item {k}\r" if i % 7 else "" for i in range(60)] for k in range(3)}
    for k, values in texts.items():
        spark.createDataFrame([("\n".join(values),)], "value string").coalesce(1).write.text(f"{scratch}/exports/{k}")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        read = text.read_numbered_lines(spark, f"{scratch}/exports/*")
        assert read.rdd.getNumPartitions() > 3
        got = {(int(r.source_file.split("/")[-2]), r.line_no): r.value for r in read.collect()}
        run = sales_jobs.run_sales_reports(spark, f"{scratch}/exports/*", f"{scratch}/out", "2024-03-09", text_files=True)
        assert {r.report: r.n_rows for r in run.counts.collect()}["item_summary"] == 3
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert got == {(k, i + 1): value for k, values in texts.items() for i, value in enumerate(values)}
