"""A sales table that grows by loads of whole export files and survives a load that fails half-way.

Every load adds its rows in folders of their own, by sale date, and touches no other. When they are
complete, one small file says which files the load holds. A reader takes each file's lines from its
last finished load: loading a file again replaces its lines on all dates, and what an unfinished
load has left is never read. Loads run one after another.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbline import schemas
from crumbline.functions.sales import OK, classified_rows

FINISHED = "source_file string, load string, number bigint"


def _finished(spark: SparkSession, path: str) -> DataFrame:
    """A row for each file of each finished load."""
    try:
        return spark.read.schema(FINISHED).parquet(f"{path}/finished")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], FINISHED)


def add_lines(lines: DataFrame, path: str) -> str:
    """Write the parsed lines of a load, well-formed and malformed ones, and return the load's id.
    Readers don't see them before :func:`finish`."""
    load = uuid.uuid4().hex
    rows = classified_rows(lines).hint("rebalance", F.col("outcome"), F.col("sale_date"))
    rows.write.mode("errorifexists").partitionBy("outcome", "sale_date").parquet(f"{path}/lines/load={load}")
    return load


def finish(files: DataFrame, load: str, path: str) -> None:
    """Make ``load`` the one that counts for ``files (source_file)``, among them those without a
    well-formed line. A single file is written, so that all of it appears at once."""
    last = _finished(files.sparkSession, path).agg(F.max("number")).first()[0] or 0
    rows = files.select("source_file").distinct().select("source_file", F.lit(load).alias("load"), F.lit(last + 1).alias("number"))
    rows.coalesce(1).write.mode("append").parquet(f"{path}/finished")


def load_files(lines: DataFrame, path: str) -> None:
    """Load the export files whose lines are ``lines (source_file, line_no, value)``."""
    finish(lines, add_lines(lines, path), path)


def _current(spark: SparkSession, path: str) -> DataFrame:
    last = _finished(spark, path).groupBy("source_file").agg(F.max_by("load", "number").alias("load"))
    rows = spark.read.schema(f"{schemas.INGESTED_SALES}, load string").option("basePath", f"{path}/lines").parquet(f"{path}/lines")
    return rows.join(last, ["source_file", "load"], "left_semi")


def read_sales(spark: SparkSession, path: str) -> DataFrame:
    """The typed lines of all files. A filter on ``sale_date`` reads only that date's folders."""
    rows = _current(spark, path).where(F.col("outcome") == OK)
    return rows.select("source_file", "line_no", "sale_date", "sale_time", "txn_id", "item")


def read_malformed(spark: SparkSession, path: str) -> DataFrame:
    """The malformed lines of all files, with the reason."""
    rows = _current(spark, path).where(F.col("outcome") != OK)
    return rows.select("source_file", "line_no", "value", F.col("outcome").alias("reason"))
