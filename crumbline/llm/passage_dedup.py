"""Remove long passages that repeat across or within documents, wherever they begin and end.

Of every PASSAGE - RUN + 1 neighbouring runs of RUN words, the one with the lowest hash is compared
with those of all other texts. Any two texts that share PASSAGE words in a row choose the same
runs there, whatever stands around them. The first run of a kind stays; the words of later ones go.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crumbline.llm.hashing import shingle_hashes, text_slices
from crumbline.llm.tables import saved

# Shared words before the first and after the last chosen run stay: up to PASSAGE - RUN each.
PASSAGE, RUN = 50, 35


def chosen_runs(text: Column) -> Column:
    """``start, stop, hash`` of the runs to compare in each text; places are in bytes, and a run reaches
    to the next word."""
    kind = pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("hash", pa.int64())])

    @F.arrow_udf("array<struct<start: bigint, stop: bigint, hash: bigint>>")
    def choose(texts: pa.Array) -> pa.Array:
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for part in text_slices(texts):
            starts, ends, bounds = part.words()
            if len(starts) < PASSAGE:
                continue
            runs, before = shingle_hashes(part.span_hashes(starts, ends), bounds, RUN)
            for row in np.flatnonzero(np.diff(bounds) >= PASSAGE).tolist():
                mine = runs[before[row] : before[row + 1]]
                windows = np.lib.stride_tricks.sliding_window_view(mine, PASSAGE - RUN + 1)
                at = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
                places = np.append(starts[bounds[row] : bounds[row + 1]], part.offsets[row + 1]) - part.offsets[row]
                found = zip(places[at].tolist(), places[at + RUN].tolist(), mine[at].view(np.int64).tolist())
                out[part.first + row] = [{"start": a, "stop": b, "hash": h} for a, b, h in found]
        return pa.array(out, pa.list_(kind))

    return choose(text)


def without_spans(text: Column, spans: Column) -> Column:
    """Each text without the bytes from ``start`` to ``stop`` of its ``spans``, which may overlap."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, gone: pa.Array) -> pa.Array:
        out = []
        for body, places in zip(texts.to_pylist(), gone.to_pylist()):
            if places:
                data, left, at = body.encode(), [], 0
                for place in sorted(places, key=lambda p: p["start"]):
                    left.append(data[at : max(at, place["start"])])
                    at = max(at, place["stop"])
                body = b"".join([*left, data[at:]]).decode()
            out.append(body)
        return pa.array(out, pa.string())

    return cut(text, spans)


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with its ``text`` as left over.

    The first run of a kind is that of the lowest id, then of the lowest place in the text. Rows that
    agree in id and text are one document and get the same result. White space between words
    doesn't count when runs are compared.
    """
    text = F.col(f"`{text_col}`")
    runs = saved(
        docs.select(F.col(f"`{id_col}`").alias("id"), F.xxhash64(text).alias("version"), F.inline(chosen_runs(text))), "passage-runs"
    )
    place = F.struct("id", "version", "start")
    repeated = runs.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    repeated = saved(repeated.select("hash", "first"), "repeated-passages")
    later = runs.join(repeated, "hash").where(place > F.col("first"))
    spans = later.groupBy(F.col("id").alias("__id"), F.col("version").alias("__version")).agg(F.collect_set(F.struct("start", "stop")).alias("__spans"))
    marked = docs.join(spans, F.col(f"`{id_col}`").eqNullSafe(F.col("__id")) & (F.xxhash64(text) == F.col("__version")), "left")
    return marked.withColumn(text_col, without_spans(text, F.col("__spans"))).drop("__id", "__version", "__spans")
