"""Find phrases whose words stand together more often than chance would have it.

Every word of a text starts a suffix: itself and the words after it, up to the longest phrase. The
suffixes of all texts are sorted by a multikey three-way quicksort: suffixes are split into those
whose next word is below, equal to and above a pivot. The size of an equal part is the count of the
words it shares, and a part that is smaller than the least count is given up at once.

A phrase is at most as frequent as the pairs of words in it. Pairs are therefore counted first, in
buckets by their hash, and a suffix ends before the first pair whose bucket is too small.

Suffixes are then routed by language and their two leading words, so that a task sorts all those
that begin alike. Leading words that would fill a task alone are found in a sample. Their suffixes
are counted before they are routed, phrase by phrase, so that copies of one phrase don't meet in
large numbers anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crumbline.llm.hashing import TextSlice, mix, text_slices
from crumbline.llm.tables import saved

LONGEST = 5
# Suffixes that a task sorts at a time, and words of text that are routed together.
ROUTE_SUFFIXES = 1 << 19
BATCH_WORDS = 1 << 18
# One in SAMPLED suffixes tells which leading words are too frequent for one task.
SAMPLED = 64
# Pairs of words share 2 ** PAIR_BITS counters, sent in parts of PART. A shared counter is never too low.
PAIR_BITS, PART = 23, 1 << 16

_GAP = np.isin(np.arange(256), [ord(c) for c in " \t.,;:!?\n\v\f\r"])
_MARK = np.isin(np.arange(256), [ord(c) for c in ".,;:!?\n\v\f\r"])


class _Words:
    """Words of some texts: ``ids`` refer to ``names``, the language is a name too. ``left`` is the
    number of words from each one to the end of its piece, itself included."""

    def __init__(self, ids: np.ndarray, left: np.ndarray, langs: np.ndarray, names: pa.Array):
        self.ids, self.left, self.langs, self.names = ids, left, langs, names

    def suffixes(self) -> np.ndarray:
        """A row per position: language, then LONGEST words; -1 after the end of a piece."""
        out = np.full((LONGEST + 1, len(self.ids)), -1, np.int32)
        out[0] = self.langs
        for k in range(LONGEST):
            inside = np.flatnonzero(self.left > k)
            out[k + 1, inside] = self.ids[inside + k]
        return out

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions of all words with a next one in their piece, and a hash of language and both words."""
        at = np.flatnonzero(self.left > 1)
        return at, _hash_words(_name_hashes(self.names), np.stack([self.langs[at], self.ids[at], self.ids[at + 1]]))

    def end_at(self, last: np.ndarray) -> None:
        """Let pieces end at the words that ``last`` marks."""
        ends = np.flatnonzero(last)
        self.left = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(last)) + 1


def _slice_words(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """Hash, words left in the piece and row of every word; distinct hashes and their words."""
    gap = np.ones(len(part.data) + 2, bool)
    gap[1:-1] = _GAP[part.data]
    # A text's first byte begins a word even if the text before it ends in one.
    edges = part.offsets[1:-1]
    starts = np.flatnonzero(gap[:-1] & ~gap[1:])
    ends = np.flatnonzero(~gap[:-1] & gap[1:])
    cut = np.unique(edges[(edges > 0) & (edges < len(part.data)) & ~gap[edges] & ~gap[np.minimum(edges + 1, len(gap) - 1)]])
    starts, ends = np.sort(np.concatenate([starts, cut])), np.sort(np.concatenate([ends, cut]))
    hashes = part.span_hashes(starts, ends)
    row = np.searchsorted(part.offsets, starts, "right") - 1
    marks = np.concatenate([[0], np.cumsum(_MARK[part.data])])[starts]
    last = np.ones(len(starts), bool)
    last[:-1] = (marks[1:] != marks[:-1]) | (row[1:] != row[:-1])
    at_end = np.flatnonzero(last)
    left = at_end[np.searchsorted(at_end, np.arange(len(starts)))] - np.arange(len(starts)) + 1 if len(starts) else starts
    known, where = np.unique(hashes, return_index=True)
    body = part.data.tobytes()
    return hashes, left, row + part.first, known, [body[a:b].decode() for a, b in zip(starts[where].tolist(), ends[where].tolist())]


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[_Words]:
    """The words of ``lang, text`` rows, about BATCH_WORDS at a time."""
    waiting, n = [], 0

    def joined() -> _Words:
        hashes, left, langs = (np.concatenate([w[k] for w in waiting]) for k in range(3))
        known, where = np.unique(np.concatenate([w[3] for w in waiting]), return_index=True)
        names = pa.concat_arrays([pa.array(w[4], pa.string()) for w in waiting]).take(pa.array(where))
        tongues, tongue = np.unique(langs, return_inverse=True)
        names = pa.concat_arrays([names, pa.array(tongues.tolist(), pa.string())])
        return _Words(np.searchsorted(known, hashes).astype(np.int32), left, (tongue + len(known)).astype(np.int32), names)

    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        for part in text_slices(batch.column(1), lower=True):
            hashes, left, row, known, names = _slice_words(part)
            if len(hashes):
                waiting.append((hashes, left, langs[row], known, names))
                n += len(hashes)
            if n >= BATCH_WORDS:
                yield joined()
                waiting, n = [], 0
    if waiting:
        yield joined()


def _name_hashes(names: pa.Array) -> np.ndarray:
    """A hash per name that is the same in every task."""
    out = np.zeros(len(names), np.uint64)
    for part in text_slices(names):
        out[part.first : part.first + len(part)] = part.span_hashes(part.offsets[:-1], part.offsets[1:])
    return out


def _hash_words(hashes: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """A hash per suffix of ``columns``, which refer to names with these ``hashes``."""
    out = np.zeros(columns.shape[1], np.uint64)
    for column in columns:
        out = mix(out * np.uint64(31) + np.where(column < 0, np.uint64(7), hashes[column]))
    return out


def _counter(pairs: np.ndarray) -> np.ndarray:
    return (pairs >> np.uint64(64 - PAIR_BITS)).astype(np.int64)


def _count_leading(enough: int):
    """How often each word occurs, the leading words of sampled suffixes by their hash, and the counters
    of pairs, up to ``enough`` each."""
    names = ["lang", "word", "pair", "n", "counters"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(1 << PAIR_BITS, np.uint32)
        for words in _batches(batches):
            ids, n = np.unique(words.langs.astype(np.int64) << 32 | words.ids, return_counts=True)
            named = lambda ids: words.names.take(pa.array(ids))
            yield pa.record_batch([named(ids >> 32), named(ids & 0xFFFFFFFF), pa.array(np.zeros(len(n), np.int64)), pa.array(n), pa.nulls(len(n), pa.binary())], names=names)
            at, pairs = words.pairs()
            np.add.at(counters, _counter(pairs), 1)
            some, n = np.unique(pairs[at % SAMPLED == 0].view(np.int64), return_counts=True)
            none = pa.nulls(len(n), pa.string())
            yield pa.record_batch([none, none, pa.array(some), pa.array(n), pa.nulls(len(n), pa.binary())], names=names)
        small = np.minimum(counters, enough).astype(np.min_scalar_type(enough)).reshape(-1, PART)
        for k in np.flatnonzero(small.any(axis=1)).tolist():
            none = pa.nulls(1, pa.string())
            yield pa.record_batch([none, none, pa.array([k]), pa.array([0]), pa.array([small[k].tobytes()], pa.binary())], names=names)

    return count


def _large_counters(counted: DataFrame, enough: int) -> np.ndarray:
    """A bit per counter: whether its sum over all tasks is ``enough``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counters in zip(*(column.to_pylist() for column in batch.columns)):
                mine = total.setdefault(k, np.zeros(PART, np.int64))
                mine += np.frombuffer(counters, np.min_scalar_type(enough))
        for k, mine in total.items():
            yield pa.record_batch([pa.array([k]), pa.array([np.packbits(mine >= enough).tobytes()], pa.binary())], names=["k", "bits"])

    parts = counted.where("counters IS NOT NULL").select("pair", "counters").repartition("pair").mapInArrow(add, "k long, bits binary")
    out = np.zeros((1 << PAIR_BITS) // 8, np.uint8).reshape(-1, PART // 8)
    for k, bits in parts.collect():
        out[k] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def _collapse(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct suffixes and how often each occurs."""
    order = np.lexsort(columns[::-1])
    columns = columns[:, order]
    fresh = np.ones(columns.shape[1], bool)
    fresh[1:] = (columns[:, 1:] != columns[:, :-1]).any(axis=0)
    at = np.flatnonzero(fresh)
    return columns[:, at], np.diff(np.append(at, columns.shape[1]))


def _route(routes: int, frequent: np.ndarray, large):
    """Rows ``route, names, suffixes``: what a batch holds for a route, packed. A suffix has its words,
    its count and the length from which on its beginnings count. ``large`` is the broadcast result of
    :func:`_large_counters`."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _batches(batches):
            at, pairs = words.pairs()
            last, counter = np.ones(len(words.ids), bool), _counter(pairs)
            last[at] = large.value[counter >> 3] >> (7 - (counter & 7)).astype(np.uint8) & 1 == 0
            words.end_at(last)
            hashes = _name_hashes(words.names)
            columns = words.suffixes()
            columns = columns[:, columns[2] >= 0]
            leading = _hash_words(hashes, columns[:3])
            hot = np.isin(leading, frequent)
            parts = [(columns[:, ~hot], leading[~hot], np.ones((~hot).sum(), np.int64), 2)]
            for length in range(2, LONGEST + 1):
                some = columns[:, hot & (columns[length] >= 0)].copy()
                some[length + 1 :] = -1
                some, n = _collapse(some)
                parts.append((some, _hash_words(hashes, some), n, length))
            columns, keys, n = (np.concatenate([p[k] for p in parts], axis=-1) for k in range(3))
            least = np.repeat([p[3] for p in parts], [len(p[1]) for p in parts])
            route = (keys >> np.uint64(32)) % np.uint64(routes)
            order = np.lexsort((columns[2], columns[1], route))
            packed = np.vstack([columns, n.astype(np.int32), least.astype(np.int32)])[:, order]
            edges = np.searchsorted(route[order], np.arange(routes + 1, dtype=np.uint64))
            for k in np.flatnonzero(np.diff(edges)).tolist():
                mine = packed[:, edges[k] : edges[k + 1]]
                used, short = np.unique(mine[:-2], return_inverse=True)
                # The end mark is the lowest of all numbers, if it is there.
                short = short.reshape(mine[:-2].shape).astype(np.int32) - int(used[0] < 0)
                names = "\n".join(words.names.take(pa.array(used[used >= 0])).to_pylist())
                yield pa.record_batch([pa.array([k]), pa.array([names]), pa.array([np.vstack([short, mine[-2:]]).tobytes()], pa.binary())], names=["route", "names", "suffixes"])

    return pack


def quicksort_counts(keys: np.ndarray, weights: np.ndarray, least: np.ndarray, min_count: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields ``length, suffixes, counts``: one of the suffixes that begin with a frequent phrase of that
    many words, and the phrase's count.

    ``keys`` has a row for the language and each word. All parts are split at the same time, each
    around its own pivot and at its own depth. A suffix counts for its beginnings of ``least`` words or
    more, ``weights`` times.
    """
    order = np.arange(keys.shape[1])
    starts, depth = np.array([0]), np.array([0])
    while len(order):
        sizes = np.diff(np.append(starts, len(order)))
        part = np.repeat(np.arange(len(starts)), sizes)
        key = keys[depth[part], order]
        pivot = key[starts + sizes // 2]
        side = np.sign(key - pivot[part]) + 1
        moved = np.argsort(part * 3 + side, kind="stable")
        order, group = order[moved], (part * 3 + side)[moved]
        starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        part, side = group[starts] // 3, group[starts] % 3
        depth = depth[part] + (side == 1)
        total = np.add.reduceat(weights[order], starts)
        length = depth - 1
        sizes = np.diff(np.append(starts, len(order)))
        counted = np.add.reduceat(np.where(least[order] <= np.repeat(length, sizes), weights[order], 0), starts)
        for n in range(2, LONGEST + 1):
            found = (side == 1) & (length == n) & (counted >= min_count)
            if found.any():
                yield n, order[starts[found]], counted[found]
        goes_on = np.repeat((total >= min_count) & (depth <= LONGEST), sizes)
        # A suffix that ends here has no next word to sort by.
        goes_on &= keys[np.minimum(np.repeat(depth, sizes), LONGEST), order] >= 0
        part = np.repeat(np.arange(len(starts)), sizes)[goes_on]
        order = order[goes_on]
        starts = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else part
        depth = depth[part[starts]]


def _sort(min_count: int):
    def sort(rows: pa.Table) -> pa.Table:
        names = pc.split_pattern(rows.column("names").combine_chunks(), "\n")
        coded = names.flatten().dictionary_encode()
        known = coded.indices.to_numpy()
        first = np.concatenate([[0], np.cumsum(pc.list_value_length(names).to_numpy())])
        parts = [np.frombuffer(b, np.int32).reshape(LONGEST + 3, -1) for b in rows.column("suffixes").to_pylist()]
        keys = np.concatenate([np.where(p[:-2] < 0, -1, known[np.maximum(p[:-2], 0) + first[k]]) for k, p in enumerate(parts)], axis=1)
        weights, least = (np.concatenate([p[k] for p in parts]) for k in (-2, -1))
        out = [pa.table({"lang": pa.array([], pa.string()), "phrase": pa.array([], pa.string()), "a": pa.array([], pa.int64())})]
        for length, where, counts in quicksort_counts(keys, weights.astype(np.int64), least, min_count):
            words = [coded.dictionary.take(pa.array(keys[k, where])) for k in range(length + 1)]
            out.append(pa.table({"lang": words[0], "phrase": pc.binary_join_element_wise(*words[1:], " "), "a": pa.array(counts)}))
        return pa.concat_tables(out)

    return sort


def frequent_phrases(docs: DataFrame, min_count: int, lang_col: str = "lang", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, a``: phrases of one to LONGEST words that occur ``min_count`` times or more in their
    language, and ``lang, n``: all words of each language."""
    lang, text = F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit("und")), F.col(f"`{text_col}`")
    # The names of a route are joined by newlines, which no word holds.
    rows = docs.select(F.translate(lang, "\n", " ").alias("lang"), text.alias("text"))
    counted = saved(rows.mapInArrow(_count_leading(min_count), "lang string, word string, pair long, n long, counters binary"), "word-counts")
    large = docs.sparkSession.sparkContext.broadcast(_large_counters(counted, min_count))
    leading = saved(counted.where("counters IS NULL").groupBy("lang", "word", "pair").agg(F.sum("n").alias("n")), "leading-words")
    totals = leading.where("word IS NOT NULL").groupBy("lang").agg(F.sum("n").alias("n"))
    routes = (leading.where("word IS NOT NULL").agg(F.sum("n")).first()[0] or 0) // ROUTE_SUFFIXES + 1
    # At most eight pairs per route can be that frequent.
    frequent = leading.where(F.col("word").isNull() & (F.col("n") * SAMPLED > ROUTE_SUFFIXES // 8)).select("pair").collect()
    hot = np.array([r["pair"] for r in frequent], np.int64).view(np.uint64)
    packed = rows.mapInArrow(_route(routes, hot, large), "route long, names string, suffixes binary")
    phrases = packed.groupBy("route").applyInArrow(_sort(min_count), "lang string, phrase string, a long")
    words = leading.where(F.col("word").isNotNull() & (F.col("n") >= min_count)).select("lang", F.col("word").alias("phrase"), F.col("n").alias("a"))
    return saved(phrases.union(words), "frequent-phrases"), totals


def collocations(docs: DataFrame, min_count: int = 100, most: int = 2000, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``most`` phrases of each language that bind most strongly: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are split at marks and line ends into pieces, these at spaces and tabs into words; ASCII
    capitals count as small letters. A phrase has two to five words of a piece and occurs ``a`` times,
    ``min_count`` at least. Cut in two parts that occur ``l`` and ``r`` times, it is ``a * n / (l * r)``
    times as frequent as chance would have it among ``n`` words; ``score`` is 1,000 times that, rounded
    down, at the cut where it is lowest, the first one of several.

    A phrase that only occurs within a longer one is left out. Null texts count as empty, a null
    language is ``und``. Repeated rows count as often as they occur; other columns are ignored.
    """
    frequent, totals = frequent_phrases(docs, min_count, lang_col, text_col)
    words = F.split("phrase", " ")
    phrases = frequent.where(F.contains("phrase", F.lit(" ")))
    inner = F.array(F.array_join(F.slice(words, F.lit(2), F.size(words) - 1), " "), F.array_join(F.slice(words, F.lit(1), F.size(words) - 1), " "))
    within = phrases.select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    alone = phrases.join(within.groupBy("lang", "phrase").agg(F.max("longer").alias("longer")), ["lang", "phrase"], "left").where("longer IS NULL OR longer < a")

    parts = F.transform(F.sequence(F.lit(1), F.size(words) - 1), lambda k: F.struct(
        k.alias("k"), F.array_join(F.slice(words, F.lit(1), k), " ").alias("first"), F.array_join(F.slice(words, k + 1, F.size(words)), " ").alias("rest")))
    count = lambda part, name: frequent.select("lang", F.col("phrase").alias(part), F.col("a").alias(name))
    cuts = alone.select("lang", "phrase", "a", F.inline(parts)).join(count("first", "l"), ["lang", "first"]).join(count("rest", "r"), ["lang", "rest"]).join(totals, "lang")
    # Both products fit 38 digits.
    score = F.expr("(CAST(a AS DECIMAL(17,0)) * CAST(n AS DECIMAL(17,0)) * 1000BD) div (CAST(l AS DECIMAL(18,0)) * CAST(r AS DECIMAL(18,0)))")
    lowest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= most)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
