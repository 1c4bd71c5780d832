"""Plain text files: numbered lines in, one line per row out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _file_name(root: str | None) -> Column:
    """Path of the file a row was read from, without ``root`` if one is given."""
    path = F.col("_metadata.file_path")
    if root is None:
        return path
    # Spark gives paths as URLs, in which "+" stands for itself.
    path = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.substr(path, F.instr(path, F.lit(f"{root.rstrip('/')}/")) + len(root.rstrip("/")) + 1)


def read_numbered_lines(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Every line of every file matching ``path`` (a file, folder or glob) as
    ``source_file, line_no, value``, with 1-based line numbers. ``source_file`` is the file's path within
    the folder ``root``, or all of it.

    A large file is read as several splits. Lines are counted within their split, and a table with
    a row per split adds the lines before it. Lines keep a trailing carriage return; only '\\n'
    separates lines, and a final newline does not start an extra empty line.
    """
    lines = read_lines(spark, path).select(
        _file_name(root).alias("source_file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        "value",
    )
    splits = lines.groupBy("source_file", "split").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("source_file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1
    shifts = splits.select("source_file", "split", shift.alias("shift"))
    return lines.join(shifts, ["source_file", "split"]).select("source_file", (F.col("place") + F.col("shift")).alias("line_no"), "value")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the files matching ``path`` as one ``value`` column, split across tasks.

    Only '\\n' ends a line, so a carriage return before it stays part of the line, as
    :func:`write_lines` wrote it."""
    return spark.read.option("lineSep", "\n").text(path)


def write_lines(df: DataFrame, path: str, overwrite: bool = False, col: str = "line") -> str:
    """Write one UTF-8 text line per row into a folder of part files, no header.

    An existing folder is an error unless ``overwrite`` is set. Every task writes its
    own part file; nothing is funnelled through one task.
    """
    df.select(F.col(col).alias("value")).write.mode("overwrite" if overwrite else "errorifexists").text(path)
    return path


def write_lines_by_key(df: DataFrame, path: str, key: str, col: str = "line", overwrite: bool = False) -> str:
    """Write text lines into one sub-folder per value of ``key`` (``<key>=<value>``).

    Rows are clustered by key inside each task before writing, so a task keeps one file
    open at a time; no task has to hold a whole key.
    """
    (df.select(F.col(key), F.col(col).alias("value"))
       .sortWithinPartitions(key)
       .write.mode("overwrite" if overwrite else "errorifexists")
       .partitionBy(key).text(path))
    return path


def read_lines_by_key(spark: SparkSession, path: str, key_schema: str | None = None) -> DataFrame:
    """Read folders written by :func:`write_lines_by_key`; the key column comes from the
    folder names, so a filter on it reads only the matching folders."""
    reader = spark.read.option("basePath", path).option("lineSep", "\n")
    if key_schema:
        reader = reader.schema(f"value string, {key_schema}")
    return reader.text(path)
