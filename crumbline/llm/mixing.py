"""Mix sources of documents to target weights by weighted fair queueing.

The documents of each source stand in a queue in shuffled order, once per allowed repeat. A
document's virtual finish time is the number of words its queue has served when it is done,
divided by the source's target. Served in order of finish time, every source reaches its target
at time 1, and the mix ends where the total budget is spent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crumbline.llm.tables import WORD, budget_cut, saved

# Pieces of each source's queue. Sums run over pieces first and within a piece after, so that a
# source with a third of all documents isn't sorted in one task.
QUEUE_PIECES = 4096


def document_words(text="text"):
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...], source_col: str = "source") -> DataFrame:
    """Weights for the distinct sources in order of code points, null last, repeating ``weights``.
    The window sees one row per source."""
    order = F.row_number().over(Window.orderBy(F.col(source_col).asc_nulls_last())) - 1
    picked = F.get(F.array(*[F.lit(float(w)) for w in weights]), order % len(weights))
    return sources.select(source_col).distinct().withColumn("weight", picked)


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, repeats: int) -> DataFrame:
    """``source, source_size, target``: ``share`` of all words dealt out by weight. No target is
    above ``repeats`` times its source's size; what is over goes to the others by weight.

    In order of limit per weight, a source is full if its limit is below what the words and
    weights left at its turn would give it; the level of the first that is not full holds for
    all after it. ``sizes`` has a row per source, so the windows are small.
    """
    ahead = Window.orderBy("ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rows = (
        sizes.alias("s")
        .join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")), "left")
        .select("s.source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight"))
        .withColumn("limit", F.col("source_size") * float(repeats))
        .withColumn("ratio", F.when(F.col("weight") > 0, F.col("limit") / F.col("weight")).otherwise(F.lit(float("inf"))))
    )
    total = F.sum("source_size").over(everything) * float(share)
    left = total - F.coalesce(F.sum("limit").over(ahead), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(ahead), F.lit(0.0))
    leveled = rows.withColumn("level", F.when(F.col("weight") > 0, left / weight_left))
    open_level = F.min_by(F.when(F.col("ratio") > F.col("level"), F.col("level")), F.when(F.col("ratio") > F.col("level"), F.col("ratio")))
    full = F.coalesce(open_level.over(everything), F.lit(float("inf")))
    target = F.when(F.col("weight") > 0, F.least("limit", full * F.col("weight"))).otherwise(0.0)
    return leveled.select("source", "source_size", target.alias("target"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | tuple[float, ...] = (1.0,),
    share: float = 1.0,
    repeats: int = 1,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document: ``doc_id, source, size, source_size, target, place,
    copies``.

    ``weights`` is a table ``source, weight`` or a tuple dealt out by :func:`cyclic_weights`;
    ``share`` is the mix's size as a share of all words, ``repeats`` how often it may take a
    document. ``place`` is the document's place in its shuffled queue, a hash of the seed, the
    id and the size, so that reruns agree.

    A null source is a source. Documents without words are never taken. Rows that agree in id,
    source and size share a place and may be taken in another order, never in another number of
    words. Other columns are ignored; an empty table gives no rows.
    """
    sized = saved(
        docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), document_words(text_col).alias("size"))
        .withColumn("place", F.xxhash64(F.lit(seed), "doc_id", "size")),
        "mix-sizes",
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    if isinstance(weights, tuple):
        weights = cyclic_weights(sizes, weights)
    targets = saved(source_targets(sizes, weights, share, repeats), "mix-targets")

    # Words ahead of each piece of a queue, then of each document in its piece.
    piece = F.expr(f"floor((place / 18446744073709551616D + 0.5D) * {QUEUE_PIECES})").cast("int")
    pieced = sized.withColumn("piece", piece)
    sums = pieced.groupBy("source", "piece").agg(F.sum("size").alias("piece_size"))
    before = Window.partitionBy("source").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("ahead", F.coalesce(F.sum("piece_size").over(before), F.lit(0))).drop("piece_size")
    inside = Window.partitionBy("source", "piece").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    queued = pieced.withColumn("served", F.sum("size").over(inside)).alias("q")
    queued = (
        queued.join(sums.alias("p"), F.col("q.source").eqNullSafe(F.col("p.source")) & (F.col("q.piece") == F.col("p.piece")))
        .join(targets.alias("t"), F.col("q.source").eqNullSafe(F.col("t.source")))
        .select("q.doc_id", "q.source", "size", "source_size", "target", "place", (F.col("served") + F.col("ahead")).alias("served"))
    )
    rounds = [
        F.when((F.col("size") > 0) & (F.col("target") > 0), (F.col("served") + F.col("source_size") * k) / F.col("target"))
        for k in range(repeats)
    ]
    timed = saved(queued.select("*", F.array(*rounds).alias("finish")).drop("served"), "mix-finish-times")

    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    served = timed.select("size", F.explode("finish").alias("finish"))
    # The allowance keeps rounding in the targets' sum from leaving out the last document.
    last = budget_cut(served, F.col("finish"), F.col("size"), budget * (1 + 1e-12) + 1e-6)
    taken = F.size(F.filter("finish", lambda t: t <= F.lit(last))) if last is not None else F.lit(0)
    return timed.select("doc_id", "source", "size", "source_size", "target", "place", taken.alias("copies"))


def mix(docs: DataFrame, weights: DataFrame | tuple[float, ...] = (1.0,), seed: int = 0, **options) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it takes it, with their columns, in order of
    finish time: sources take turns, and a document returns a whole round of its queue later.

    Takes the options of :func:`plan_mix`. A queue is served from its start, so what the mix
    takes of a source ends at one place per round. Documents are held against these few places
    and need not be joined with the plan. Places are spread evenly, so they also tell how much of the
    queue was served before.
    """
    id_col, text_col = options.get("id_col", "doc_id"), options.get("text_col", "text")
    source_col, repeats = options.get("source_col", "source"), options.get("repeats", 1)
    plan = plan_mix(docs, weights, seed=seed, **options)
    ends = plan.groupBy("source").agg(
        (F.max("source_size") / F.max("target")).alias("__round"),
        *[F.max(F.when(F.col("copies") > k, F.struct("place", "doc_id"))).alias(f"end{k}") for k in range(repeats)],
    )
    ends = saved(ends.select(F.col("source").alias("__source"), "__round", F.array(*[f"end{k}" for k in range(repeats)]).alias("__ends")), "mix-ends")
    at = F.struct(F.xxhash64(F.lit(seed), F.col(id_col), F.col("__size")).alias("place"), F.col(id_col).alias("doc_id"))
    copies = F.when(F.col("__size") > 0, F.size(F.filter("__ends", lambda end: at <= end))).otherwise(0)
    served = F.col("__copy") + at["place"] / F.lit(2.0**64) + 0.5
    return (
        docs.withColumn("__size", document_words(text_col))
        .join(ends, F.col(source_col).eqNullSafe(F.col("__source")))
        .withColumn("__copies", copies)
        .withColumn("__copy", F.explode(F.slice(F.array(*map(F.lit, range(repeats))), F.lit(1), F.col("__copies"))))
        .withColumn("__finish", served * F.col("__round"))
        .repartitionByRange("__finish")
        .sortWithinPartitions("__finish")
        .select(*[F.col(f"`{c}`") for c in docs.columns])
    )
