"""Word counts over text lines (case kept, no normalisation).

Lines are exploded into words inside the scan stage and counted with map-side partial
aggregation, so a very common word costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crumbline.functions import words as W
from crumbline.operators.approx import distinct_estimate


def line_tokens(lines: DataFrame, text: str = "line") -> DataFrame:
    return lines.select("path", "line_no", W.tokens(F.col(text)).alias("tokens"))


def words(lines: DataFrame, text: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    return lines.select(*keep, F.explode(W.tokens(F.col(text))).alias("word"))


def word_count(lines: DataFrame, text: str = "line") -> DataFrame:
    return words(lines, text).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_by_file(lines: DataFrame, text: str = "line") -> DataFrame:
    return words(lines, text, keep=("path",)).groupBy("path", "word").agg(F.count(F.lit(1)).alias("n"))


def word_document_frequency(lines: DataFrame, text: str = "line") -> DataFrame:
    """Per word: files containing it and total occurrences, from per-file counts."""
    per_file = word_count_by_file(lines, text)
    return per_file.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"), F.sum("n").cast("bigint").alias("n"))


def top_words(lines: DataFrame, k: int = 20, text: str = "line") -> DataFrame:
    """The k most frequent words, ties by code point; the ordered limit keeps only k rows
    per task before the final merge."""
    top = word_count(lines, text).orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("word").asc())).cast("int").alias("rank"),
        "word", "n")


def parse_count_lines(lines: DataFrame, text: str = "line", keep: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """``word:count`` pairs read back from text lines; lines without one give no row."""
    line = F.col(text)
    return lines.where(W.count_line_matches(line)).select(
        *keep, W.count_line_word(line).alias("word"), W.count_line_n(line).alias("n"))


def approx_distinct_words(lines: DataFrame, text: str = "line") -> DataFrame:
    return words(lines, text).agg(distinct_estimate("word", lg_k=16).alias("n_words_est"))


def key_words(by_file: DataFrame, n_all: int, k: int = 10) -> DataFrame:
    """The ``k`` words of each file with the highest ``score``: their share of the file's words times
    the log of how few of the ``n_all`` files have them.

    ``by_file`` has ``path, word, n`` for every word of every file. Only the best ``k`` words that a
    task sees of a file are shuffled to be ranked."""
    files = by_file.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))
    totals = by_file.groupBy("path").agg(F.sum("n").alias("total"))
    score = F.round(F.col("n") / F.col("total") * F.log(F.lit(n_all) / F.col("n_files")), 9)
    scored = by_file.join(files, "word").join(totals, "path").withColumn("score", score)
    order = Window.partitionBy("path").orderBy(F.col("score").desc(), "word")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("path", "rank", "word", "n", "n_files", "score")


def word_index(lines: DataFrame, text: str = "line") -> DataFrame:
    """For every word in lower case and every file that holds it: its occurrences and the lines it is on."""
    found = words(lines, text, keep=("path", "line_no")).withColumn("word", F.lower("word"))
    # Copies of a word within a line are summed first, so that a file's list has each line once.
    per_line = found.groupBy("word", "path", "line_no").agg(F.count(F.lit(1)).alias("n"))
    return per_line.groupBy("word", "path").agg(
        F.sum("n").alias("n"), F.sort_array(F.collect_list("line_no")).alias("line_nos"))
