"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes all documents that the one before has left and is written before the next one
starts, so that a failed run can go on from the last table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbline.llm import decontamination, importance, mixing, near_duplicates, queries
from crumbline.llm.tables import read_documents, saved


def keep_target_like(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that importance resampling towards the good, non-toxic ones keeps."""
    model = queries.target_model(spark, data_dir, docs)
    return importance.resample(docs, model).where("kept").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the lowest id of every class of near duplicates. Rows without an id stay."""
    firsts = near_duplicates.duplicate_classes(docs).where("doc_id = class_id").select("doc_id").distinct()
    return docs.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id IS NULL")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    marked = decontamination.mark_contaminated(docs, read_documents(spark, data_dir, "benchmark"))
    return marked.where(F.size("benchmark_items") == 0).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix(docs, queries.MIX_WEIGHTS, share=queries.MIX_SHARE, repeats=queries.MIX_REPEATS)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of all documents in the order in which the table's files hold them, that of the mix;
    returns what a reader finds in them."""
    return queries.token_summary(docs, (F.col("_metadata.file_name"), F.col("_metadata.row_index")))


STAGES = [
    ("quality classifier", keep_target_like),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("token output", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
