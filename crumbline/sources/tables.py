"""Read the raw line tables and typed tables that the jobs start from."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def glob_to_regex(pattern: str) -> str:
    """Translate a path glob into an anchored regex: ``*`` is any run of non-'/' characters,
    ``?`` one non-'/' character; everything else is literal."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"


def glob_prefix(pattern: str) -> str:
    """The literal part of a glob before its first wildcard."""
    cut = min([i for i in (pattern.find("*"), pattern.find("?")) if i >= 0], default=len(pattern))
    return pattern[:cut]


def path_matches(path: Column, pattern: str) -> Column:
    """True where ``path`` matches the whole glob.

    The literal prefix is checked first with ``startswith``, which Parquet can push into
    the scan to skip row groups; the regex then checks the whole path.
    """
    cond = path.rlike(glob_to_regex(pattern))
    prefix = glob_prefix(pattern)
    if prefix:
        cond = path.startswith(prefix) & cond
    return cond


def scan_files(lines: DataFrame, pattern: str, path_col: str = "source_file") -> DataFrame:
    """Rows of a line table whose file path matches ``pattern``: one input from many files."""
    return lines.where(path_matches(F.col(path_col), pattern))
