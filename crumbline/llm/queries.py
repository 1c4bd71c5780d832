"""Jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbline.llm import collocations, decontamination, importance, language_id, line_dedup, mixing, near_duplicates, passage_dedup, quality_rules, repeated_bytes, sentence_dedup, token_files
from crumbline.llm.tables import read_documents, saved

# Source weights by order of name, repeating, and the mix's size as a share of all words.
MIX_WEIGHTS, MIX_SHARE, MIX_REPEATS = (5.0, 2.0, 1.0), 1.5, 2


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text of every web page without the lines its site repeats."""
    return line_dedup.drop_site_lines(read_documents(spark, data_dir, "pages"))


def documents_without_repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of sentences and the long passages that an earlier document has."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    left = saved(sentence_dedup.drop_repeated_sentences(docs), "without-sentences", compression="zstd")
    return passage_dedup.drop_repeated_passages(left)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return quality_rules.judge(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    plan = mixing.plan_mix(read_documents(spark, data_dir), MIX_WEIGHTS, share=MIX_SHARE, repeats=MIX_REPEATS)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_summary(docs: DataFrame, order: tuple[Column, ...] = ()) -> DataFrame:
    """Writes ``docs`` as token files in ``order``, by default that of ids; place, length and checksum of every document's ids, as read
    back from them."""
    read = token_files.read_token_files(token_files.write_token_files(docs, tokenizer_path(), order=order))
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def documents_as_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token files of all documents."""
    return token_summary(read_documents(spark, data_dir))


def target_model(spark: SparkSession, data_dir: str, docs: DataFrame) -> importance.ImportanceModel:
    """A model of the documents labelled as good and not toxic, against all of ``docs`` and the toxic ones."""
    labels = read_documents(spark, data_dir, "labels")
    good, toxic = (importance.target_ids(labels, F.expr(which)) for which in ("quality = 1 AND toxic = 0", "toxic = 1"))
    return importance.fit(docs, good, toxic)


def target_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The importance weight of every document and whether the resampled set keeps it."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return importance.resample(docs, target_model(spark, data_dir, docs)).select("doc_id", "log_weight", "kept")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, a row for each item."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    marked = decontamination.mark_contaminated(docs, read_documents(spark, data_dir, "benchmark"))
    return marked.select("doc_id", F.inline("benchmark_items"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates that every document belongs to."""
    return near_duplicates.duplicate_classes(read_documents(spark, data_dir))


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    left = repeated_bytes.remove_repeated_bytes(read_documents(spark, data_dir))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def binding_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together most often for their frequency."""
    return collocations.collocations(read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, as told by a model that has seen none of the held-out ones."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang").withColumn("held_out", F.coalesce(language_id.held_out(F.col("doc_id")), F.lit(True)))
    model = language_id.fit(docs.where("NOT held_out"))
    return language_id.predict(docs, model).select("doc_id", "held_out", "lang_pred", "score")
