"""Word jobs over ``corpus_lines`` (path, line_no, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbline.functions import render
from crumbline.operators import words as WO
from crumbline.session import run_dir
from crumbline.sources.tables import read_table, scan_files
from crumbline.sources.text import read_lines, write_lines


def corpus_lines(spark: SparkSession, data_dir: str, pattern: str | None = None) -> DataFrame:
    """Lines of the text files, optionally only those whose path matches a glob."""
    lines = read_table(spark, data_dir, "corpus_lines")
    return lines if pattern is None else scan_files(lines, pattern, path_col="path")


def write_word_counts(counts: DataFrame, path: str, overwrite: bool = False) -> str:
    return write_lines(counts.select(render.word_count_line(F.col("word"), F.col("n")).alias("line")), path, overwrite)


def word_count(spark: SparkSession, data_dir: str, pattern: str | None = None) -> DataFrame:
    """Occurrences of every word in the files whose path matches the glob ``pattern`` (all
    files when None), read as one input; also written as WORD:N lines."""
    return _counted(spark, corpus_lines(spark, data_dir, pattern))


def word_count_files(spark: SparkSession, path: str) -> DataFrame:
    """:func:`word_count` for the text files at ``path`` (a file, folder or glob)."""
    return _counted(spark, read_lines(spark, path).withColumnRenamed("value", "line"))


def _counted(spark: SparkSession, lines: DataFrame) -> DataFrame:
    out = run_dir(spark, "word_count")
    WO.word_count(lines).write.parquet(f"{out}/table")
    counts = spark.read.parquet(f"{out}/table")
    write_word_counts(counts, f"{out}/report")
    return counts


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return WO.line_tokens(corpus_lines(spark, data_dir))


def word_count_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return WO.parse_count_lines(corpus_lines(spark, data_dir))


def word_count_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return WO.word_count_by_file(corpus_lines(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return WO.top_words(corpus_lines(spark, data_dir), k)


def file_key_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that most set each text file apart from the others."""
    path = f"{run_dir(spark, 'file_key_words')}/counts"
    WO.word_count_by_file(corpus_lines(spark, data_dir)).write.parquet(path)
    by_file = spark.read.parquet(path)
    return WO.key_words(by_file, by_file.select("path").distinct().count(), k)


def word_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return WO.word_document_frequency(corpus_lines(spark, data_dir))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return WO.approx_distinct_words(corpus_lines(spark, data_dir))


def build_word_index(lines: DataFrame, path: str) -> str:
    """Write the search index of text lines as a table at ``path``, in order of words: each file of the
    table holds a range of them, and a search skips all others."""
    order = ["word", "path"]
    WO.word_index(lines).repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path)
    return path


def find_word(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The files and lines that hold ``word``, whatever its case, from the index at ``path``."""
    return spark.read.parquet(path).where(F.col("word") == F.lower(F.lit(word)))


def word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search index of all text files, as written."""
    return spark.read.parquet(build_word_index(corpus_lines(spark, data_dir), f"{run_dir(spark, 'word_index')}/table"))
