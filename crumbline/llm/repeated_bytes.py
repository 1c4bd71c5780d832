"""Remove every byte that lies in a string of 200 bytes occurring more than once in the corpus.

All suffixes are sorted by their first 200 bytes only, by most significant digits first; equal
groups are exactly the repeated strings. What is left after each pass is what still has company:

1. The first digit of a suffix is the lowest-hashed 40-byte string within its 200 bytes. It
   depends on these bytes alone, so equal strings agree in it. Neighbouring suffixes mostly share
   it and move as one *run*, about sixty at a time.
2. The second digit is the whole run, from its first suffix's start to its last one's end. Runs
   that agree are repeated in full. A run without company in its first digit drops out.
3. Only runs that share the first digit and not the second, at the edges of repeated passages,
   are sorted suffix by suffix.

Digits are compared as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crumbline.llm.hashing import TextSlice, mix, text_slices
from crumbline.llm.tables import saved

LENGTH, DIGIT = 200, 40
# Runs of one first digit that are sorted together, about 4 MB of text. The suffixes of larger
# groups are dealt out by hash, each for itself.
GROUP_RUNS = 1 << 14
_SORTED_BYTES = 4 << 20


def runs(part: TextSlice) -> tuple[np.ndarray, ...]:
    """``row, start, more, first digit, second digit`` of every run of suffixes with at least LENGTH
    bytes; ``more`` suffixes follow the one at ``start``."""
    empty = np.zeros(0, np.int64)
    if len(part.data) < LENGTH:
        return empty, empty, empty, empty.view(np.uint64), empty.view(np.uint64)
    at = np.arange(len(part.data) - DIGIT + 1)
    digits = part.span_hashes(at, at + DIGIT)
    # The lowest hash with its place, over windows that double in width.
    low, have = (digits & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64), 1
    while have < LENGTH - DIGIT + 1:
        step = min(have, LENGTH - DIGIT + 1 - have)
        low, have = np.minimum(low[: len(low) - step], low[step:]), have + step
    lowest = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    row = np.repeat(np.arange(len(part)), np.diff(part.offsets))[: len(lowest)]
    inside = np.arange(len(lowest)) + LENGTH <= part.offsets[row + 1]
    edge = np.ones(len(lowest) + 1, bool)
    edge[1:-1] = (lowest[1:] != lowest[:-1]) | (row[1:] != row[:-1]) | (inside[1:] != inside[:-1])
    edges = np.flatnonzero(edge)
    first, last = edges[:-1], edges[1:] - 1
    first, last = first[inside[first]], last[inside[first]]
    place = ((lowest[first] - first) << 32) | (last - first)
    whole = mix(part.span_hashes(first, last + LENGTH) ^ mix(place.astype(np.uint64)))
    return row[first], first - part.offsets[row[first]], last - first, digits[lowest[first]], whole


_RUN = "id long, version long, start long, more long, digit long, whole long"


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, versions = batch.column(0), batch.column(1)
        for part in text_slices(batch.column(2)):
            row, start, more, digit, whole = runs(part)
            at = pa.array(row + part.first)
            yield pa.record_batch(
                [ids.take(at), versions.take(at), pa.array(start), pa.array(more), pa.array(digit.view(np.int64)), pa.array(whole.view(np.int64))],
                names=["id", "version", "start", "more", "digit", "whole"],
            )


def _pack(texts: pa.Array) -> pa.Array:
    """Texts take half the room in a shuffle when packed well."""
    packer = zstandard.ZstdCompressor(level=1)
    return pa.array([packer.compress(t) if t is not None else None for t in texts.cast(pa.large_binary()).to_pylist()], pa.binary())


def _unpack(packed: pa.Array) -> list[bytes]:
    unpacker = zstandard.ZstdDecompressor()
    return [b"" if p is None else unpacker.decompress(p) for p in packed.to_pylist()]


_EDGE = "id long, version long, start long, more long, digit long, part long, parts long, body binary"


def _hashes(body: bytes, count: int) -> np.ndarray:
    at = np.arange(count)
    return TextSlice(np.frombuffer(body, np.uint8), np.array([0, len(body)]), 0).span_hashes(at, at + LENGTH)


def _cut_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs that need a closer look, from their documents: the run's bytes, or for a large group
    (``parts`` over 1) a row per suffix with its hash."""
    for batch in batches:
        out: dict[str, list] = {name.split()[0]: [] for name in _EDGE.split(", ")}

        def put(*values) -> None:
            for column, value in zip(out.values(), values):
                column.append(value)

        ids, versions, edges = (batch.column(i).to_pylist() for i in (0, 1, 3))
        for doc_id, version, body, found in zip(ids, versions, _unpack(batch.column(2)), edges):
            for edge in found:
                start, more, digit, parts = edge["start"], edge["more"], edge["digit"], edge["parts"]
                piece = body[start : start + more + LENGTH]
                if parts == 1:
                    put(doc_id, version, start, more, digit, 0, parts, piece)
                else:
                    for k, h in enumerate(_hashes(piece, more + 1)):
                        put(doc_id, version, start + k, 0, digit, int(h) % parts, parts, h.tobytes())
        yield pa.record_batch([pa.array(v, pa.binary() if n == "body" else pa.int64()) for n, v in out.items()], names=list(out))


def _repeated_suffixes(rows: pa.Table) -> pa.RecordBatch:
    """Stretches of suffixes whose first LENGTH bytes occur in another of the runs."""
    sizes = rows.column("more").to_numpy() + 1
    body = rows.column("body").combine_chunks().cast(pa.large_binary())
    offsets = np.frombuffer(body.buffers()[1], np.int64)[body.offset : body.offset + len(body) + 1]
    text = TextSlice(np.frombuffer(body.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0], 0)
    run = np.repeat(np.arange(len(sizes)), sizes)
    nth = np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = text.offsets[run] + nth
    hashed = rows.column("parts").to_numpy()[run] > 1
    hashes = np.empty(len(run), np.uint64)
    hashes[~hashed] = text.span_hashes(at[~hashed], at[~hashed] + LENGTH)
    hashes[hashed] = text.data[at[hashed][:, None] + np.arange(8)].copy().view(np.uint64).ravel()
    _, which, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    again = counts[which] > 1
    run, nth = run[again], nth[again]
    new = np.ones(len(run) + 1, bool)
    new[1:-1] = (run[1:] != run[:-1]) | (nth[1:] != nth[:-1] + 1)
    edges = np.flatnonzero(new)
    first, last = edges[:-1], edges[1:] - 1
    ids, versions, starts = (rows.column(c).take(pa.array(run[first])).combine_chunks() for c in ("id", "version", "start"))
    return pa.record_batch([ids, versions, pa.array(starts.to_numpy() + nth[first]), pa.array(nth[last] - nth[first])], names=["id", "version", "start", "more"])


def _sort_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads runs in order of their first digit; sorts the suffixes of whole groups, some at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) < _SORTED_BYTES:
            continue
        rows = pa.Table.from_batches(held)
        digit = rows.column("digit").to_numpy()
        cut = int(np.searchsorted(digit, digit[-1]))  # the last group may go on
        if cut:
            yield _repeated_suffixes(rows.slice(0, cut).combine_chunks())
        held = rows.slice(cut).combine_chunks().to_batches()
    if held and (rows := pa.Table.from_batches(held)).num_rows:
        yield _repeated_suffixes(rows)


_KEPT = "struct<kept: binary, n_bytes: bigint, n_removed: bigint, n_spans: bigint>"


def _remove(packed: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for body, found in zip(_unpack(packed), spans.to_pylist()):
        kept, done, removed, count = [], 0, 0, 0
        end = -1
        for start, more in sorted((s["start"], s["more"]) for s in found or ()):
            if start > end:
                kept.append(body[max(end, 0) : start])
                count += 1
                end = done = start
            if start + more + LENGTH > end:
                end = start + more + LENGTH
                removed += end - done
                done = end
        kept.append(body[max(end, 0) :])
        out.append({"kept": b"".join(kept), "n_bytes": len(body), "n_removed": removed, "n_spans": count})
    kind = pa.struct([("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])
    return pa.array(out, kind)


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, kept, n_bytes, n_removed, n_spans`` for every row: the UTF-8 bytes left over, the text's
    size, and the bytes and stretches removed.

    Every occurrence goes, the first included; strings are judged on the whole input, and none
    reaches over a document's end. A null text is empty, a text under LENGTH bytes stays. Each row
    is a document, so repeated rows remove each other. Other columns are ignored.
    """
    text = F.col(f"`{text_col}`")
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))
    found = rows.mapInArrow(_find_runs, _RUN)

    # Second digits with how often they occur, for first digits with company.
    wholes = saved(found.groupBy("digit", "whole").agg(F.count("*").alias("n")), "second-digits")
    digits = wholes.groupBy("digit").agg(F.sum("n").alias("company"), F.count("*").alias("kinds")).where("company > 1")
    known = wholes.join(digits, "digit").select("digit", "whole", "n", "kinds")
    placed = saved(
        found.join(known, ["digit", "whole"]).select(
            "id", "version", "start", "more", (F.col("n") > 1).alias("full"), F.when(F.col("kinds") > 1, F.col("digit")).alias("digit"),
            F.when((F.col("kinds") > 1) & (F.col("n") > 1), F.col("whole")).alias("whole"), "kinds",
        ),
        "runs-with-company",
    )

    # One run of each kind goes on where a first digit has several kinds.
    run = F.struct("id", "version", "start", "more", "digit", "kinds")
    one_each = placed.where("digit IS NOT NULL AND full").groupBy("digit", "whole").agg(F.min(run).alias("run")).select("run.*")
    edges = placed.where("digit IS NOT NULL AND NOT full").select("id", "version", "start", "more", "digit", "kinds").union(one_each)
    parts = (F.floor(F.col("kinds") / GROUP_RUNS) + 1).alias("parts")
    by_doc = edges.groupBy("id", "version").agg(F.collect_list(F.struct("start", "more", "digit", parts)).alias("edges"))
    packed = rows.select("id", "version", F.arrow_udf(_pack, "binary")("text").alias("packed"))
    same = lambda a, b: F.col(f"{a}.id").eqNullSafe(F.col(f"{b}.id")) & (F.col(f"{a}.version") == F.col(f"{b}.version"))
    bodies = packed.alias("d").join(by_doc.alias("e"), same("d", "e")).select("d.id", "d.version", "packed", "edges").mapInArrow(_cut_edges, _EDGE)
    sorted_edges = bodies.repartition("digit", "part").sortWithinPartitions("digit").mapInArrow(_sort_edges, "id long, version long, start long, more long")

    spans = placed.where("full").select("id", "version", "start", "more").union(sorted_edges)
    by_doc = spans.groupBy("id", "version").agg(F.collect_list(F.struct("start", "more")).alias("spans"))
    left = packed.alias("d").join(by_doc.alias("s"), same("d", "s"), "left").select("d.id", F.arrow_udf(_remove, _KEPT)("packed", "spans").alias("out"))
    return left.select(F.col("id").alias("doc_id"), "out.*")
