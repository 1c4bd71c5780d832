"""Remove passages that repeat across or within documents, sentence by sentence.

Every run of a few consecutive sentences is hashed and compared with all other runs. The first
run of a kind stays; the sentences of every later one go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crumbline.llm.tables import WHITE, saved

# A sentence up to its end mark or line end, with the white space after it: nothing is lost
# between sentences.
_SENTENCE = rf"[^.!?\n]+(?:[.!?\n]+[{WHITE}]*|\z)|[.!?\n]+[{WHITE}]*"


def sentences(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_SENTENCE), F.lit(0))


def drop_repeated_sentences(docs: DataFrame, span: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with its ``text`` as left over, and ``n_sentences, n_removed``.

    The first run of a kind is that of the lowest id, then of the lowest place in the text. Rows
    that agree in id and text are one document and get the same result. A text with fewer than
    ``span`` sentences stays as it is; a null text stays null. Columns named like a result
    column are replaced. White space at a sentence's end doesn't count when runs are compared.
    """
    text = F.col(f"`{text_col}`")
    ends = F.lit(" \t\n\x0b\f\r")
    hashed = saved(
        docs.select(
            F.col(f"`{id_col}`").alias("id"),
            F.xxhash64(text).alias("version"),
            F.transform(sentences(text), lambda s: F.xxhash64(F.rtrim(s, ends))).alias("hashes"),
        ).where(F.size("hashes") >= span),
        "sentence-hashes",
    )
    run = F.transform(
        F.slice("hashes", 1, F.size("hashes") - (span - 1)),
        lambda _, i: F.xxhash64(*[F.get("hashes", i + k) for k in range(span)]),
    )
    runs = hashed.select("id", "version", F.posexplode(run).alias("at", "hash"))
    place = F.struct("id", "version", "at")
    repeated = runs.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    # Few runs repeat. Once they are written, Spark knows how many, and may leave all runs where they are
    # or split a frequent one.
    repeated = saved(repeated.select("hash", "first"), "repeated-sentences")
    later = runs.join(repeated, "hash").where(place > F.col("first"))
    marks = later.groupBy(F.col("id").alias("__id"), F.col("version").alias("__version")).agg(F.collect_set("at").alias("__starts"))

    covered = F.flatten(F.transform("__starts", lambda s: F.sequence(s, s + (span - 1))))
    every = F.sequence(F.lit(0), F.size("__sentences") - 1)
    left = F.transform("__left", lambda i: F.get("__sentences", i))
    return (
        docs.join(marks, F.col(f"`{id_col}`").eqNullSafe(F.col("__id")) & (F.xxhash64(text) == F.col("__version")), "left")
        .withColumn("__sentences", sentences(text))
        .withColumn("__left", F.when(F.col("__starts").isNotNull(), F.array_except(every, covered)))
        .withColumn("n_sentences", F.size("__sentences").cast("long"))
        .withColumn("n_removed", F.coalesce(F.col("n_sentences") - F.size("__left"), F.lit(0)).cast("long"))
        .withColumn(text_col, F.when(F.col("__left").isNull(), text).otherwise(F.array_join(left, "")))
        .drop("__id", "__version", "__starts", "__sentences", "__left")
    )
