"""Group documents whose texts are nearly the same.

Texts are compared by their runs of five words, weighted by frequency in the text and by rarity
of their words in the corpus. Improved consistent weighted sampling draws samples of which two
texts share each with a probability equal to their weighted Jaccard similarity. Texts that agree
in a band of samples are candidates; candidates with enough samples in common are compared run
by run, and those at or above the threshold are linked. A class is what links hold together.

Texts of a band are first compared with its lowest one. Those that still have candidates in other
classes get more samples, which tell similar texts from those that merely share a form or a source.
After that, only texts of different classes are compared, the most alike first, until every candidate
pair is either compared or within one class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crumbline.llm.components import component_roots
from crumbline.llm.hashing import TextSlice, mix, shingle_hashes, text_slices
from crumbline.llm.tables import saved

WIDTH = 5
# 10 bands of 3 samples: at a similarity of 0.8, fewer than one pair in 1,000 shares no band. The
# other samples only sharpen the estimate of what two texts have in common.
BANDS, ROWS, SAMPLES, MORE_SAMPLES = 10, 3, 90, 360
# Candidates this far below the threshold in common samples aren't compared. The share of common
# samples strays from the similarity by 0.04 on average, by 0.02 with more samples.
SLACK, LESS_SLACK = 0.12, 0.07
# Large bands are compared block by block, each pair of blocks in a task's memory.
BLOCK_TEXTS = 2048
# How many others a text is compared with in the first round; each further round takes GROWTH times as many.
CLOSEST, GROWTH = 4, 8
# What a node does in a block: look for others, be found by all that seek, or only by higher nodes.
SEEKS, WAITS, HELD = 0, 1, 2

# Words in more than this share of the documents weigh less; all others weigh the same.
COMMON_SHARE = 0.01
WORD_BITS = 16

_SCALE_BITS = 14
_LOG_SCALES = np.log(np.random.default_rng(20).gamma(2, 1, 1 << _SCALE_BITS)).astype(np.float32)
_FACTORS = mix(np.arange(1, MORE_SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)


def _exponential(bits: np.ndarray) -> np.ndarray:
    """Exponentially distributed numbers from 32 random bits each."""
    out = bits.astype(np.float32)
    out += np.float32(1)
    out *= np.float32(2.0**-32)
    np.log(out, out=out)
    return np.negative(out, out=out)


def _word_buckets(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - WORD_BITS)).astype(np.int64)


def _profile(part: TextSlice, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of words per row, their weights, and the number of runs before each row."""
    starts, ends, bounds = part.words()
    words = part.span_hashes(starts, ends)
    runs, before = shingle_hashes(words, bounds, WIDTH)
    if not len(runs):
        return runs, np.zeros(0, np.float32), before
    total = np.concatenate([[0.0], np.cumsum(rarity[_word_buckets(words)], dtype=np.float64)])
    sizes = np.diff(before)
    first = np.arange(len(runs)) + np.repeat(bounds[:-1] - before[:-1], sizes)
    stop = np.minimum(first + WIDTH, np.repeat(bounds[1:], sizes))
    weights = (total[stop] - total[first]) / (stop - first)
    row = np.repeat(np.arange(len(part)), sizes)
    order = np.lexsort((runs, row))
    runs, row, weights = runs[order], row[order], weights[order]
    fresh = np.ones(len(runs), bool)
    fresh[1:] = (runs[1:] != runs[:-1]) | (row[1:] != row[:-1])
    at = np.flatnonzero(fresh)
    return runs[at], np.add.reduceat(weights, at).astype(np.float32), np.searchsorted(row[at], np.arange(len(part) + 1))


def _samples(runs: np.ndarray, weights: np.ndarray, before: np.ndarray, count: int = SAMPLES) -> np.ndarray:
    """``count`` hashes per row that has runs. A sample is the run with the lowest value; the value
    says which run and weight level it is."""
    filled = np.flatnonzero(np.diff(before))
    starts, logs = before[filled], np.log(weights)
    out = np.empty((len(filled), count), np.uint64)
    for k in range(count):
        # Consistent weighted sampling takes r and c from a gamma distribution and a uniform beta.
        # r * beta and r * (1 - beta) are independent and exponential. They decide which run of a long
        # text is lowest, so all bits of a run's hash count.
        bits = runs * _FACTORS[k]
        high = (bits >> np.uint64(32)).astype(np.uint32)
        below, above = _exponential(high), _exponential(bits.astype(np.uint32))
        r = below + above
        r += np.float32(1e-6)
        below += logs
        below /= r
        np.floor(below, out=below)
        below *= r
        below += above
        lowest = np.minimum.reduceat(_LOG_SCALES.take(high & np.uint32((1 << _SCALE_BITS) - 1)) - below, starts)
        out[:, k] = mix(lowest.view(np.uint32).astype(np.uint64) + np.uint64(k << 32))
    return out


def word_rarity(texts: DataFrame) -> np.ndarray:
    """The weight of each word bucket: minus the log of the share of documents that have the word,
    which counts as COMMON_SHARE at least. Counts cover all documents; the driver gets a row
    per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(1 << WORD_BITS, np.int64), 0
        for batch in batches:
            rows += len(batch)
            for part in text_slices(batch.column(0)):
                starts, ends, bounds = part.words()
                row = np.repeat(np.arange(len(part), dtype=np.int64), np.diff(bounds))
                pairs = np.unique((row << WORD_BITS) | _word_buckets(part.span_hashes(starts, ends)))
                total += np.bincount(pairs & ((1 << WORD_BITS) - 1), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array([-1, *used]), pa.array([rows, *total[used]])], names=["bucket", "n"])

    counts = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    documents = max(int(counts.loc[counts.bucket < 0, "n"].sum()), 1)
    share = np.zeros(1 << WORD_BITS)
    found = counts[counts.bucket >= 0]
    share[found.bucket] = found.n / documents
    # A word in every document still weighs a little, so that every run has a weight.
    return np.maximum(-np.log(np.clip(share, COMMON_SHARE, 1)), 0.1).astype(np.float32)


def sketches(rarity, text: Column) -> Column:
    """Per text, the hashes of its ``bands`` and one byte of each sample; null without words."""

    @F.arrow_udf("struct<bands: array<bigint>, samples: binary>")
    def sketch(texts: pa.Array) -> pa.Array:
        out: list = [None] * len(texts)
        for part in text_slices(texts):
            runs, weights, before = _profile(part, rarity.value)
            if not len(runs):
                continue
            samples = _samples(runs, weights, before)
            bands = np.zeros((len(samples), BANDS), np.uint64)
            for k in range(ROWS):
                bands = mix(bands + samples[:, k : BANDS * ROWS : ROWS])
            small = (samples >> np.uint64(56)).astype(np.uint8)
            for i, row in enumerate(np.flatnonzero(np.diff(before)).tolist()):
                out[part.first + row] = {"bands": bands[i].view(np.int64), "samples": small[i].tobytes()}
        return pa.array(out, pa.struct([("bands", pa.list_(pa.int64())), ("samples", pa.binary())]))

    return sketch(text)


def more_samples(rarity, text: Column) -> Column:
    """One byte of each of MORE_SAMPLES samples per text; null without words."""

    @F.arrow_udf("binary")
    def sample(texts: pa.Array) -> pa.Array:
        out: list = [None] * len(texts)
        for part in text_slices(texts):
            runs, weights, before = _profile(part, rarity.value)
            small = (_samples(runs, weights, before, MORE_SAMPLES) >> np.uint64(56)).astype(np.uint8)
            for row, found in zip(np.flatnonzero(np.diff(before)).tolist(), small):
                out[part.first + row] = found.tobytes()
        return pa.array(out, pa.binary())

    return sample(text)


def similarity(rarity, left: Column, right: Column) -> Column:
    """The weighted Jaccard similarity of two texts."""

    def profiles(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for part in text_slices(texts):
            runs, weights, before = _profile(part, rarity.value)
            for i in range(len(part)):
                yield runs[before[i] : before[i + 1]], weights[before[i] : before[i + 1]]

    @F.arrow_udf("double")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for (p, v), (q, w) in zip(profiles(a), profiles(b)):
            at = np.minimum(np.searchsorted(q, p), len(q) - 1)
            both = q[at] == p
            common = float(np.minimum(v[both], w[at[both]]).sum())
            out.append(common / max(float(v.sum() + w.sum()) - common, 1e-9))
        return pa.array(out, pa.float64())

    return compare(left, right)


def _agreement(left: Column, right: Column) -> Column:
    """The share of samples that two texts have in common."""

    @F.arrow_udf("double")
    def share(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array((_sample_rows(a) == _sample_rows(b)).mean(axis=1))

    return share(left, right)


def _sample_rows(samples: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(samples.to_pylist()), np.uint8).reshape(len(samples), -1)


def _closest_pairs(low: float, skip: int, most: int):
    """Reads rows ``block, role, node, root, samples, bands, turn`` in order of block. Yields pairs of a node
    that seeks and one that its block holds, if their roots differ and they share ``low`` of the samples
    or more: the best ``most`` of each seeking node, without its first ``skip``. ``cut`` says that a node
    has more.

    Near copies share many bands, and two nodes may seek each other. A pair counts only in the first band that
    both are in (``turn`` is the block's), and there for the higher node if both seek."""

    def search(rows: pa.Table) -> pa.RecordBatch:
        block, role, node, root = (rows.column(k).to_numpy() for k in range(4))
        samples, turn = _sample_rows(rows.column(4)), rows.column(6).to_numpy()
        bands = rows.column(5).combine_chunks().flatten().to_numpy().reshape(len(rows), BANDS)
        edges = [0, *(np.flatnonzero(block[1:] != block[:-1]) + 1).tolist(), len(block)]
        left, right, cut = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, bool)]
        for begin, end in zip(edges, edges[1:]):
            mine = role[begin:end] == SEEKS
            there = begin + np.flatnonzero(~mine)
            others, roots, earlier = samples[there], root[there], bands[there, : turn[begin]]
            waits = role[there] == WAITS
            for at in (begin + np.flatnonzero(mine)).tolist():
                common = np.count_nonzero(others == samples[at], axis=1)
                likely = np.flatnonzero((common >= low * samples.shape[1]) & (roots != root[at]) & (waits | (node[there] < node[at])))
                likely = likely[~(earlier[likely] == bands[at, : turn[begin]]).any(axis=1)]
                if len(likely) > skip:
                    best = likely[np.argsort(-common[likely], kind="stable")[skip:most]]
                    left.append(np.full(len(best), node[at]))
                    right.append(node[there[best]])
                    cut.append(np.full(len(best), len(likely) > most))
        a, b = np.concatenate(left), np.concatenate(right)
        return pa.record_batch([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(np.concatenate(cut))], names=["a", "b", "cut"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            # The last block may go on in the next batch.
            last = int(np.searchsorted(batch.column(0).to_numpy(), batch.column(0)[-1].as_py()))
            if last or waiting and waiting[-1].column(0)[-1] != batch.column(0)[0]:
                yield search(pa.Table.from_batches([*waiting, batch.slice(0, last)]).combine_chunks())
                waiting = []
            waiting.append(batch.slice(last))
        if waiting:
            yield search(pa.Table.from_batches(waiting).combine_chunks())

    return find


def _blocks(bands: DataFrame, nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Rows ``block, role, node, root, samples, bands, turn`` in which all nodes of a band meet that have
    different roots. ``bands`` has ``band, turn, node``, ``nodes`` their samples and bands, ``roots`` the nodes
    that aren't roots themselves.

    Nodes of a band's most frequent root only wait: the others find them. The others are held too, to be found
    by each other. Both sides are cut into blocks of about BLOCK_TEXTS, and each pair of blocks is a block of
    its own.
    """
    placed = bands.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    sizes = placed.groupBy("band", "root").agg(F.count("*").alias("n")).groupBy("band")
    sizes = sizes.agg(F.sum("n").alias("n"), F.max(F.struct("n", "root")).alias("main")).where("main.n < n")
    blocks = lambda n: F.ceil(n / F.lit(BLOCK_TEXTS)).cast("int")
    sizes = sizes.select("band", F.col("main.root").alias("main"), blocks(F.col("n")).alias("held"), blocks(F.col("n") - F.col("main.n")).alias("seeking"))
    place = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
    spread = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    entry = lambda role, i, j: F.struct(F.lit(role).alias("role"), F.xxhash64("band", i, j).alias("block"))
    held = lambda role: F.transform(spread("seeking"), lambda j: entry(role, place("held"), j))
    seeking = F.transform(spread("held"), lambda i: entry(SEEKS, i, place("seeking")))
    sides = F.when(F.col("root") == F.col("main"), held(WAITS)).otherwise(F.concat(held(HELD), seeking))
    return (
        placed.join(sizes, "band")
        .select("node", "root", "turn", F.explode(sides).alias("at"))
        .join(nodes, "node")
        .select("at.block", "at.role", "node", "root", "samples", "bands", "turn")
        .repartition("block")
        .sortWithinPartitions("block", "node")
    )


def _alike(pairs: DataFrame, texts: DataFrame, rarity, threshold: float) -> DataFrame:
    """Those of ``pairs (a, b)`` whose texts are at least ``threshold`` alike."""
    compared = (
        pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("left")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("right")), "b")
        .select("a", "b", similarity(rarity, F.col("left"), F.col("right")).alias("similarity"))
    )
    return saved(compared.where(F.col("similarity") >= threshold).select("a", "b"), "text-links")


def _linked_roots(rows: DataFrame, nodes: DataFrame, rarity, threshold: float) -> DataFrame:
    """``node, root`` for every node that links tie to a lower one. ``nodes`` has ``node, sketch``,
    ``rows`` the texts."""
    hashes = F.expr(f"transform(sequence(0, {BANDS - 1}), i -> xxhash64(i, sketch.bands[i]))")
    banded = nodes.select("node", F.posexplode(hashes).alias("turn", "band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1")
    bands = saved(banded.join(shared.drop("n"), "band"), "text-bands")

    # Their number grows with the corpus: no broadcast, however few they are here.
    some = bands.select(F.col("node").alias("doc_id")).distinct().hint("merge")
    texts = saved(rows.join(some, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "candidate-texts")

    samples = lambda end: nodes.select(F.col("node").alias(end), F.col("sketch.samples").alias(f"{end}_samples"))
    firsts = bands.where("first < node").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    likely = firsts.join(samples("a"), "a").join(samples("b"), "b").where(_agreement(F.col("a_samples"), F.col("b_samples")) >= threshold - SLACK)
    tested = saved(likely.select("a", "b"), "text-pairs")
    roots = component_roots(_alike(tested, texts, rarity, threshold))

    placed = bands.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    unsettled = placed.join(mixed, "band", "left_semi").select(F.col("node").alias("doc_id")).distinct().hint("merge")
    sampled = texts.join(unsettled, "doc_id", "left_semi").select(F.col("doc_id").alias("node"), more_samples(rarity, F.col("text")).alias("samples"))
    sampled = saved(sampled.join(nodes.select("node", "sketch.bands"), "node"), "more-text-samples")

    skip, most, cut = 0, CLOSEST, True
    while cut:
        found = _blocks(bands.select("band", "turn", "node"), sampled, roots).mapInArrow(_closest_pairs(threshold - LESS_SLACK, skip, most), "a long, b long, cut boolean")
        pairs = saved(found.groupBy("a", "b").agg(F.max("cut").alias("cut")), "text-pairs")
        cut = bool(pairs.agg(F.max("cut")).first()[0])
        fresh = saved(pairs.select("a", "b").join(tested, ["a", "b"], "left_anti"), "text-pairs")
        links = _alike(fresh, texts, rarity, threshold)
        tested = tested.union(fresh)
        # While roots stay the same, so does each node's order, and its first ones are done.
        skip, most = most, most * GROWTH
        if not links.isEmpty():
            roots, skip = component_roots(roots.toDF("a", "b").union(links)), 0
    return roots


def duplicate_classes(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, class_id`` for every row: the lowest id among the documents that links of similarity
    ``threshold`` or more hold together.

    Equal texts are one node, whatever their number. Texts with fewer than five words count as
    one run. Null texts and texts without words are alike to none: they are classes of their own,
    as are unique texts. Rows with the same id are one document; a null id gets the class of its
    text, null if no other row is in it. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    rarity = spark.sparkContext.broadcast(word_rarity(rows.select("text")))
    sketched = saved(
        rows.select("doc_id", F.unhex(F.md5("text")).alias("text_key"), sketches(rarity, F.col("text")).alias("sketch")), "text-sketches"
    )
    some = sketched.where("sketch IS NOT NULL")
    nodes = saved(some.groupBy("text_key").agg(F.min("doc_id").alias("node"), F.any_value("sketch").alias("sketch")), "text-nodes")

    named = nodes.where("node IS NOT NULL")
    roots = _linked_roots(rows, named, rarity, threshold)
    classes = nodes.join(roots, "node", "left").select("text_key", F.coalesce("root", "node").alias("class_id"))
    return (
        sketched.alias("s")
        .join(classes.alias("c"), "text_key", "left")
        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
    )
