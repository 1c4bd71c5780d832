"""Write documents as token ids into seekable zstandard files, and read them back.

A file holds a range of documents, by default in ascending order of id, each in a zstandard frame of
its own:

    frame 0 | frame 1 | ... | ids of the documents | seek table

The ids are an Arrow column in a skippable frame. The seek table is that of the zstandard
seekable format: per frame its compressed size, its size and the low half of the XXH64 of its
content. So a reader finds and checks single documents without reading the others, and any
zstandard tool decompresses the whole file.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crumbline.llm.tables import saved
from crumbline.llm.tokenizing import TextEncoder
from crumbline.session import run_dir

# Marks of the format: a skippable frame, the one with the seek table, its end, "has checksums".
_IDS_FRAME, _TABLE_FRAME, _SEEKABLE, _CHECKSUMS = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1, 0x80
_ENTRY = np.dtype([("compressed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_FOOTER = np.dtype([("frames", "<u4"), ("descriptor", "u1"), ("magic", "<u4")])
_HEAD = np.dtype([("magic", "<u4"), ("size", "<u4")])
_ROWS_PER_BATCH = 2000


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> TextEncoder:
    """One encoder per worker process: later tasks use the words it has seen."""
    return TextEncoder(tokenizer_json)


def _open_store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a local path or URI, such as ``file:``, ``hdfs:`` or ``s3:``."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def _skippable(magic: int, content: bytes) -> bytes:
    return np.array([(magic, len(content))], _HEAD).tobytes() + content


def write_file(path: str, ids: Callable[[], pa.Array], encoded: Iterator[bytes]) -> list[int]:
    """One file with a frame per item of ``encoded``; their sizes in bytes. ``ids`` gives the
    documents' ids once all are written."""
    store, name = _open_store(path)
    compressor = zstandard.ZstdCompressor(level=1)
    table = []
    with store.open_output_stream(name, compression=None) as out:
        for content in encoded:
            frame = compressor.compress(content)
            table.append((len(frame), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
            out.write(frame)
        sink = pa.BufferOutputStream()
        column = pa.record_batch([ids()], names=["id"])
        with pa.ipc.new_stream(sink, column.schema) as stream:
            stream.write_batch(column)
        out.write(_skippable(_IDS_FRAME, sink.getvalue().to_pybytes()))
        footer = np.array([(len(table), _CHECKSUMS, _SEEKABLE)], _FOOTER).tobytes()
        out.write(_skippable(_TABLE_FRAME, np.array(table, _ENTRY).tobytes() + footer))
    return [size for _, size, _ in table]


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, path: str):
        store, name = _open_store(path)
        self._file = store.open_input_file(name)
        end = self._file.size()
        footer = np.frombuffer(self._file.read_at(_FOOTER.itemsize, end - _FOOTER.itemsize), _FOOTER)[0]
        if footer["magic"] != _SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        start = end - _FOOTER.itemsize - int(footer["frames"]) * _ENTRY.itemsize
        self.table = np.frombuffer(self._file.read_at(end - _FOOTER.itemsize - start, start), _ENTRY)
        self.offsets = np.concatenate([[0], np.cumsum(self.table["compressed"], dtype=np.int64)])
        at = int(self.offsets[-1])
        ids = self._file.read_at(start - _HEAD.itemsize - at - _HEAD.itemsize, at + _HEAD.itemsize)
        self.ids = pa.ipc.open_stream(ids).read_all().column(0)
        self._decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self.table)

    def read(self, first: int, stop: int | None = None) -> Iterator[bytes]:
        """Contents of frames ``first`` to ``stop``, one by default, read at once."""
        stop = first + 1 if stop is None else stop
        block = memoryview(self._file.read_at(int(self.offsets[stop] - self.offsets[first]), int(self.offsets[first])))
        for k in range(first, stop):
            begin = int(self.offsets[k] - self.offsets[first])
            size = int(self.table["size"][k])
            content = self._decompressor.decompress(block[begin : begin + int(self.table["compressed"][k])], max_output_size=size)
            if len(content) != size or xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != self.table["checksum"][k]:
                raise ValueError(f"frame {k} is damaged")
            yield content

    def close(self) -> None:
        self._file.close()


def write_token_files(
    docs: DataFrame, tokenizer_file: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text", path: str | None = None,
    order: tuple[Column, ...] = (),
) -> DataFrame:
    """Encode every document and write the files; returns their list: ``file, shard, n_docs,
    n_tokens, width, start``.

    Files hold consecutive ranges of documents in order of ``id_col``, nulls first, or of ``order`` if it is
    given (``shard`` counts them, ``start`` is the number of ids in all files before). Each document ends with ``end_id``. A null text is
    empty; rows with the same id stand in order of their texts' hash. Without ``path``, the files
    go below the shared folder. A task that runs again writes a new file, and only files on the
    list count. An empty table gives no files.
    """
    spark = docs.sparkSession
    target = (path or run_dir(spark, "token-files")).rstrip("/")
    store, folder = _open_store(target)
    store.create_dir(folder)
    tokenizer = spark.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value)
        end = np.array([end_id], encoder.dtype).tobytes()
        ids: list[pa.Array] = []

        def encoded() -> Iterator[bytes]:
            for batch in batches:
                ids.append(batch.column(0))
                for text in batch.column(1):
                    yield encoder.encode(text.as_py() or "") + end

        first = next(iter_rows := encoded(), None)
        if first is None:
            return
        context = TaskContext.get()
        name = f"{target}/tokens-{context.partitionId():06d}-{context.taskAttemptId()}.zst"
        chain = (x for part in ([first], iter_rows) for x in part)
        sizes = write_file(name, lambda: pa.chunked_array(ids).combine_chunks(), chain)
        width = encoder.dtype.itemsize
        yield pa.RecordBatch.from_pylist(
            [{"file": name, "shard": context.partitionId(), "n_docs": len(sizes), "n_tokens": sum(sizes) // width, "width": width}]
        )

    places = [place.alias(f"place{k}") for k, place in enumerate(order)]
    by = [f"place{k}" for k in range(len(order))] + ["id", "version"]
    ordered = (
        docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"), *places)
        .withColumn("version", F.xxhash64("text"))
        .repartitionByRange(*by)
        .sortWithinPartitions(*by)
        .select("id", "text")
    )
    files = saved(ordered.mapInArrow(write, "file string, shard long, n_docs long, n_tokens long, width long"), "token-file-list")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame, id_type: str = "long") -> DataFrame:
    """All documents of the listed files: ``doc_id, start, n_tokens, ids``. ``start`` is the number of
    ids before the document in the whole corpus, ``ids`` its ids as little-endian 32-bit
    integers, one after the other."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found, start, wide = TokenFile(row["file"]), row["start"], np.dtype(f"<u{row['width']}")
                for first in range(0, len(found), _ROWS_PER_BATCH):
                    stop = min(first + _ROWS_PER_BATCH, len(found))
                    ids = [np.frombuffer(content, wide).astype("<u4") for content in found.read(first, stop)]
                    sizes = np.array([len(x) for x in ids], np.int64)
                    starts = start + np.cumsum(sizes) - sizes
                    start += int(sizes.sum())
                    names = found.ids.slice(first, stop - first).combine_chunks()
                    yield pa.record_batch(
                        [names, pa.array(starts), pa.array(sizes), pa.array([x.tobytes() for x in ids], pa.binary())],
                        names=["doc_id", "start", "n_tokens", "ids"],
                    )
                found.close()

    count = max(1, files.count())
    return files.select("file", "width", "start").repartition(count).mapInArrow(
        read, f"doc_id {id_type}, start long, n_tokens long, ids binary"
    )


def read_tokens(files: DataFrame, ids: list) -> dict:
    """Token ids of a few documents by id, from the frames of these documents alone."""
    wanted, found = set(ids), {}
    for row in files.select("file", "width").toLocalIterator():
        file = TokenFile(row["file"])
        for k, doc_id in enumerate(file.ids.to_pylist()):
            if doc_id in wanted:
                found[doc_id] = np.frombuffer(next(file.read(k)), f"<u{row['width']}").tolist()
        file.close()
    return found
