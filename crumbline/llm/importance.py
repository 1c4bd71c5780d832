"""Select documents that read like a target set, by importance resampling.

Two generative models of hashed words and word pairs are compared: one of the target documents, one
of all documents. A document's log importance weight is the mean over its words and pairs of
``log p_target(gram) - log p_raw(gram)``, counted as TYPICAL_GRAMS of them, so that documents of any
length compare. The word that speaks most for an unwanted document lowers it further: one insult in a
long text is lost in the mean. Documents are then drawn without replacement in proportion to their
weights, by adding Gumbel noise to the logs and taking the top k.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crumbline.llm.hashing import TextSlice, mix, text_slices
from crumbline.llm.tables import budget_cut, saved

# Words have half of the buckets, pairs the other half.
BUCKET_BITS = 18
BUCKETS = 2 << BUCKET_BITS
# Added to every bucket's count: words and pairs too rare to tell the models apart hardly count.
PRIOR = 10.0
# The mean weight of a text's words and pairs counts as often, its worst word as often.
TYPICAL_GRAMS, WORST_WORD = 60, 10
_MARKS = np.isin(np.arange(256), [ord(c) for c in ".,:;!?"])


def _buckets(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every word, a mark at its end left out, and of it with the next word, and the number of
    buckets before each row. A text's last word has its end for a next word."""
    starts, ends, bounds = part.words()
    ends = ends - (_MARKS[part.data[ends - 1]] & (ends - starts > 1)) if len(ends) else ends
    words = part.span_hashes(starts, ends)
    following = np.append(words[1:], np.uint64(0))
    following[bounds[1:][np.diff(bounds) > 0] - 1] = 0
    grams = np.stack([words, mix(words * np.uint64(3) + following)], axis=1).ravel()
    buckets = (grams >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    buckets[1::2] += BUCKETS // 2
    return buckets, 2 * bounds


@dataclass(frozen=True)
class ImportanceModel:
    """``log_ratio`` and ``harm`` have a value per bucket: how much more often target documents use its
    words and pairs than all documents do, and how much more often target documents hold them than
    unwanted ones do, 0 at most. ``cut`` is the weight from which documents count as wanted."""

    log_ratio: np.ndarray
    harm: np.ndarray
    cut: float


def log_weights(model, text: Column) -> Column:
    """The log importance weight of each text, given the broadcast ``log_ratio, harm`` of a model."""

    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts))
        for part in text_slices(texts):
            buckets, bounds = _buckets(part)
            ratio, harm = model.value
            sizes = np.diff(bounds)
            filled = np.flatnonzero(sizes)
            if len(filled):
                mean = np.add.reduceat(ratio[buckets].astype(np.float64), bounds[filled]) / sizes[filled]
                # Words alone: too few unwanted documents are labelled to blame pairs.
                worst = np.minimum.reduceat(harm[buckets[::2]], bounds[filled] // 2)
                out[part.first + filled] = TYPICAL_GRAMS * mean + WORST_WORD * worst
        return pa.array(out)

    return weigh(text)


def target_ids(labels: DataFrame, good: Column, most: int = 50_000, id_col: str = "doc_id") -> list[int]:
    """Up to ``most`` ids of labelled documents for which ``good`` holds, spread evenly by hash."""
    rows = labels.where(good).select(id_col).distinct().orderBy(F.xxhash64(id_col), id_col).limit(most)
    return [row[0] for row in rows.collect() if row[0] is not None]


def _cut(wanted: np.ndarray, unwanted: np.ndarray, recall: float) -> float:
    """The weight that keeps the most of ``wanted`` and the least of ``unwanted``, by their shares. Without
    unwanted ones, the weight that the share ``recall`` of the others reaches."""
    if not len(wanted):
        return float("-inf")
    if not len(unwanted):
        return float(np.quantile(wanted, 1 - recall))
    cuts = np.unique(wanted)
    lost = np.searchsorted(np.sort(wanted), cuts) / len(wanted)
    kept = 1 - np.searchsorted(np.sort(unwanted), cuts) / len(unwanted)
    return float(cuts[np.argmin(lost + kept)])


def fit(
    docs: DataFrame,
    targets: list[int],
    unwanted: list[int] | None = None,
    recall: float = 0.985,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ImportanceModel:
    """Fit the models in one pass over all documents. A fifth of ``targets`` and of ``unwanted`` is held
    out and sets ``cut``. Counts are summed per bucket by Spark; the driver gets one row per bucket."""
    spark = docs.sparkSession
    unwanted = unwanted or []
    held = {i: True for i in targets[::5]} | {i: False for i in unwanted[::5]}
    ids = lambda labelled: np.sort(np.array([i for i in labelled if i not in held], np.int64))
    known = spark.sparkContext.broadcast((ids(targets), ids(unwanted)))
    names = ["raw", "target", "target_docs", "unwanted_docs"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(names), BUCKETS), np.int64)
        for batch in batches:
            labels = [np.isin(batch.column(0).fill_null(-1).to_numpy(zero_copy_only=False), some) for some in known.value]
            for part in text_slices(batch.column(1)):
                buckets, bounds = _buckets(part)
                counts[0] += np.bincount(buckets, minlength=counts.shape[1])
                row = np.repeat(np.arange(part.first, part.first + len(part)), np.diff(bounds))
                counts[1] += np.bincount(buckets[labels[0][row]], minlength=counts.shape[1])
                for total, label in zip(counts[2:], labels):
                    mine = label[row]
                    once = np.unique(row[mine] * BUCKETS + buckets[mine])
                    total += np.bincount(once % BUCKETS, minlength=len(total))
        used = np.flatnonzero(counts[0])
        yield pa.record_batch([pa.array(used), *(pa.array(c[used]) for c in counts)], names=["bucket", *names])

    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    counted = rows.mapInArrow(count, ", ".join(f"{name} long" for name in ["bucket", *names]))
    bucket, *found = (column.to_numpy() for column in counted.groupBy("bucket").agg(*map(F.sum, names)).toArrow().columns)
    counts = np.zeros((len(names), BUCKETS))
    for total, column in zip(counts, found):
        total[bucket] = column
    raw, target, target_docs, unwanted_docs = counts
    scaled = target * (raw.sum() / max(target.sum(), 1.0))
    ratio = np.log((scaled + PRIOR) / (raw + PRIOR)).astype(np.float32)
    in_unwanted = unwanted_docs * (len(known.value[0]) / max(len(known.value[1]), 1))
    harm = np.minimum(np.log((target_docs + PRIOR) / (in_unwanted + PRIOR)), 0).astype(np.float32) if unwanted else np.zeros_like(ratio)

    weight = log_weights(spark.sparkContext.broadcast((ratio, harm)), F.col("text"))
    wanted = spark.createDataFrame(sorted(held.items()), "id long, good boolean")
    # At most a fifth of the labelled documents.
    seen = rows.where("text IS NOT NULL").join(F.broadcast(wanted), "id").select("good", weight.alias("weight")).toPandas()
    good = seen["good"].to_numpy(bool)
    weights = seen["weight"].to_numpy(float)
    return ImportanceModel(ratio, harm, _cut(weights[good], weights[~good], recall))


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    k: int | None = None,
    temperature: float = 0.1,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every row of ``docs`` with its ``log_weight`` and whether it is ``kept``, drawn among the top k.

    By default, k is the number of documents whose weight reaches the model's ``cut``. Weights
    are raised to ``1 / temperature``: towards 0, the draw takes the heaviest documents. The
    noise is a hash of seed, id and text, so that reruns agree; rows that agree in both are kept
    or left together. Null and empty texts have no words: they weigh 0 in the logs and are never
    kept. Columns named like a result column are replaced.
    """
    parts = docs.sparkSession.sparkContext.broadcast((model.log_ratio, model.harm))
    text = F.col(f"`{text_col}`")
    uniform = (F.xxhash64(F.lit(seed), F.col(f"`{id_col}`"), text) / F.lit(2.0**64) + 0.5) * (1 - 2e-15) + 1e-15
    filled = text.rlike(r"[^\x20\x09-\x0D]")
    key = lambda noise: -(F.col("log_weight") / temperature - F.log(-F.log(noise)))
    weighed = docs.where(filled).select(log_weights(parts, text).alias("log_weight"), uniform.alias("noise"))
    keys = saved(weighed, "importance-weights").withColumn("key", key(F.col("noise")))
    if k is None:
        k = keys.where(F.col("log_weight") >= model.cut).count()
    last = budget_cut(keys, F.col("key"), F.lit(1), k)
    kept = F.lit(False) if last is None else F.when(filled, key(uniform) <= F.lit(last)).otherwise(F.lit(False))
    return docs.withColumn("log_weight", log_weights(parts, text)).withColumn("kept", kept)
