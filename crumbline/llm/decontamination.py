"""Find benchmark items inside training documents.

The items are the index and the documents' passages are the queries. A passage retrieves every
item whose BM25 score reaches a share of the score that the item gives itself; then question and
answer are compared word by word.

Retrieval skips by upper bounds, as block-max WAND does. An item's most frequent terms that
together stay below the threshold can't retrieve it, so postings list only its other, pivotal
terms. A passage that hits some of a block's pivotal terms is held against the block's highest
scores per term, and the block's items are scored only if that bound reaches the threshold. No
item above the threshold is missed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crumbline.llm.hashing import TextSlice, shingle_hashes, text_slices

K1, B = 1.2, 0.75
WIDTH = 5
BLOCK_ITEMS = 8
# Items in one index; more are searched index by index.
INDEX_ITEMS = 20_000
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+")


def split_item(text: str) -> tuple[str, str]:
    """Question and answer: the last sentence answers, if at least WIDTH words come before it."""
    parts = _SENTENCE_END.split(text.strip())
    question = text.strip()[: -len(parts[-1])] if len(parts) > 1 else ""
    return (question, parts[-1]) if len(question.split()) >= WIDTH else (text, "")


def _words(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words without the marks around them."""
    starts, ends, bounds = part.core_words()
    return part.span_hashes(starts, ends), bounds


def _hashes(text: str) -> np.ndarray:
    parts = list(text_slices(pa.array([text]), lower=True))
    return _words(parts[0])[0] if parts else np.zeros(0, np.uint64)


def _shingles(words: np.ndarray) -> np.ndarray:
    return np.unique(shingle_hashes(words, np.array([0, len(words)]), WIDTH)[0]) if len(words) else words


def _held(known: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Which of ``known`` are among ``terms``; both sorted, ``terms`` not empty."""
    return terms[np.minimum(np.searchsorted(terms, known), len(terms) - 1)] == known


def _share(part: np.ndarray, whole: np.ndarray) -> float:
    return float(_held(part, whole).mean()) if len(part) else 1.0


@dataclass
class Item:
    id: int
    terms: np.ndarray
    scores: np.ndarray
    question: np.ndarray
    answer: np.ndarray


@dataclass
class ItemIndex:
    """Items in blocks, their scores per term scaled so that an item gives itself 1."""

    items: list[Item]
    threshold: float
    stride: int
    blocks: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    pivots: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    postings: list[np.ndarray] = field(default_factory=list)


@dataclass(frozen=True)
class TermStatistics:
    """Over all items: their number and mean length, and how many have each of the sorted ``terms``."""

    items: int
    mean: float
    terms: np.ndarray
    counts: np.ndarray


def term_statistics(texts: DataFrame) -> TermStatistics:
    """Statistics of a column of item texts. Spark counts; the driver gets a row per term of the items."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0), lower=True):
                words, bounds = _words(part)
                sizes = np.diff(bounds)
                row = np.repeat(np.arange(len(part)), sizes)
                terms, n = np.unique(np.unique(np.stack([row.astype(np.uint64), words]), axis=1)[1], return_counts=True)
                # Two more rows count all items with words, and all their words.
                terms, kind = pa.array([0, 0, *terms.view(np.int64).tolist()], pa.int64()), ["items", "words"] + ["term"] * len(n)
                yield pa.record_batch([terms, pa.array(kind, pa.string()), pa.array([np.count_nonzero(sizes), len(words), *n])], names=["term", "kind", "n"])

    found = texts.mapInArrow(count, "term long, kind string, n long").groupBy("kind", "term").agg(F.sum("n").alias("n")).toPandas()
    total = lambda kind: int(found.loc[found.kind == kind, "n"].sum())
    rows = found[found.kind == "term"]
    terms = rows.term.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(terms)
    return TermStatistics(total("items"), total("words") / max(total("items"), 1), terms[order], rows.n.to_numpy(np.int64)[order])


def build_index(texts: list[tuple[int, str]], known: TermStatistics, frequent: dict[int, int], threshold: float) -> ItemIndex:
    """Index ``(item id, text)`` pairs. ``frequent`` counts terms in some documents: it says which
    terms to leave out of the postings and has no effect on what is found."""
    words = [(i, text, _hashes(text)) for i, text in texts]
    words = [w for w in words if len(w[2])]
    if not words:
        return ItemIndex([], threshold, 1)
    idf = np.log(1 + (known.items - known.counts + 0.5) / (known.counts + 0.5))
    items = []
    for i, text, w in words:
        terms, tf = np.unique(w, return_counts=True)
        scores = idf[np.searchsorted(known.terms, terms)] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * len(w) / known.mean))
        question, answer = split_item(text)
        items.append(Item(i, terms, scores / scores.sum(), _shingles(_hashes(question)), np.unique(_hashes(answer))))
    index = ItemIndex(items, threshold, max(len(w) for _, _, w in words))
    pivotal: dict[int, set[int]] = {}
    for at in range(0, len(items), BLOCK_ITEMS):
        block = items[at : at + BLOCK_ITEMS]
        terms = np.unique(np.concatenate([item.terms for item in block]))
        best = np.zeros(len(terms))
        for item in block:
            where = np.searchsorted(terms, item.terms)
            best[where] = np.maximum(best[where], item.scores)
            seen = np.array([frequent.get(int(t), 0) for t in item.terms])
            order = np.argsort(-seen, kind="stable")
            kept = order[np.cumsum(item.scores[order]) >= threshold - 1e-9]
            for term in item.terms[kept]:
                pivotal.setdefault(int(term), set()).add(at // BLOCK_ITEMS)
        index.blocks.append((terms, best))
    index.pivots = np.array(sorted(pivotal), np.uint64)
    index.postings = [np.array(sorted(pivotal[int(t)])) for t in index.pivots]
    return index


def _search(index: ItemIndex, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, Item, float, float, float]]:
    """``row, item, score, question share, answer share`` for every passage and item that agree.

    Passages are twice as long as the longest item and start every ``stride`` words, so that each
    item lies whole in a passage.
    """
    if not len(index.pivots) or not len(words):
        return
    at = np.minimum(np.searchsorted(index.pivots, words), len(index.pivots) - 1)
    hits = np.flatnonzero(index.pivots[at] == words)
    rows = np.searchsorted(bounds, hits, "right") - 1
    steps = (hits - bounds[rows]) // index.stride
    wanted: dict[tuple[int, int], set[int]] = {}
    for row, step, pivot in zip(rows.tolist(), steps.tolist(), at[hits].tolist()):
        for passage in {step, max(step - 1, 0)}:
            wanted.setdefault((row, passage), set()).update(index.postings[pivot].tolist())
    for (row, passage), blocks in wanted.items():
        begin = int(bounds[row]) + passage * index.stride
        text = words[begin : min(begin + 2 * index.stride, int(bounds[row + 1]))]
        terms = np.unique(text)
        shingles = None
        for block in blocks:
            known, best = index.blocks[block]
            if best[_held(known, terms)].sum() < index.threshold:
                continue
            for item in index.items[block * BLOCK_ITEMS : (block + 1) * BLOCK_ITEMS]:
                score = float(item.scores[_held(item.terms, terms)].sum())
                if score >= index.threshold:
                    shingles = _shingles(text) if shingles is None else shingles
                    yield row, item, score, _share(item.question, shingles), _share(item.answer, terms)


_FOUND = "array<struct<item_id: bigint, score: double, question: double, answer: double>>"


def find_items(index, overlap: float, text: Column) -> Column:
    """The items of a broadcast :class:`ItemIndex` that each text holds, best score first."""

    @F.arrow_udf(_FOUND)
    def find(texts: pa.Array) -> pa.Array:
        found: list[dict[int, dict]] = [{} for _ in range(len(texts))]
        for part in text_slices(texts, lower=True):
            words, bounds = _words(part)
            for row, item, score, question, answer in _search(index.value, words, bounds):
                best = found[part.first + row].get(item.id)
                if question >= overlap and answer >= overlap and (best is None or score > best["score"]):
                    found[part.first + row][item.id] = {"item_id": item.id, "score": score, "question": question, "answer": answer}
        kind = pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("question", pa.float64()), ("answer", pa.float64())])
        return pa.array([sorted(f.values(), key=lambda x: (-x["score"], x["item_id"])) for f in found], pa.list_(kind))

    return find(text)


def word_frequencies(texts: DataFrame, rows: int = 2000) -> dict[int, int]:
    """How often the first ``rows`` texts use each word, by hash."""
    counts: dict[int, int] = {}
    for part in text_slices(texts.limit(rows).toArrow().column(0), lower=True):
        terms, n = np.unique(_words(part)[0], return_counts=True)
        for term, k in zip(terms.tolist(), n.tolist()):
            counts[term] = counts.get(term, 0) + k
    return counts


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.6,
    overlap: float = 0.8,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Every row of ``docs`` with ``benchmark_items``: the items found in it, with their scores.

    An item is found if a passage scores at least ``threshold`` of the item's own score, holds
    ``overlap`` of the five-word runs of its question and ``overlap`` of the words of its answer.
    Null and empty texts hold nothing, items of fewer than WIDTH words are too short to be found in
    longer texts, and repeated items are found each. The benchmark is read in parts of INDEX_ITEMS
    items, each searched in all documents, with term statistics of all items; the documents' rows are never joined or shuffled.
    """
    spark = docs.sparkSession
    items = benchmark.where(F.col(item_text_col).isNotNull()).select(F.col(item_id_col).cast("long"), item_text_col)
    frequent = word_frequencies(docs.select(F.col(f"`{text_col}`")))
    known = term_statistics(items.select(item_text_col))
    parts = max(1, -(-items.count() // INDEX_ITEMS))
    found = []
    for k in range(parts):
        rows = items.where(F.pmod(F.xxhash64(item_text_col), F.lit(parts)) == k).orderBy(item_id_col, item_text_col).collect()
        index = spark.sparkContext.broadcast(build_index([tuple(r) for r in rows], known, frequent, threshold))
        found.append(find_items(index, overlap, F.col(f"`{text_col}`")))
    return docs.withColumn("benchmark_items", F.concat(*found))
