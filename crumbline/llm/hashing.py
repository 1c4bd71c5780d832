"""Hashes of many byte spans at once: the words, shingles and windows of a batch of texts.

A batch is one byte array with document offsets. A prefix sum of ``value[byte] * BASE**i``
gives the hash of any span by one subtraction, so a window of 200 bytes costs as much as a
word. All arithmetic wraps at 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text hashed together; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# Bytes of letters and digits; all of a non-ASCII sign's bytes count.
_CORE = np.zeros(256, bool)
_CORE[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_powers: list[np.ndarray] = []


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all of their bits."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _power_tables(n: int) -> list[np.ndarray]:
    """BASE**i and BASE**-i for i below ``n``, kept for the next batch."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        inverse = pow(_BASE, -1, 1 << 64)
        _powers[:] = [
            np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]))
            for base in (_BASE, inverse)
        ]
    return _powers


class TextSlice:
    """Some rows of a batch: ``data`` holds their UTF-8 bytes, row ``i`` is
    ``data[offsets[i]:offsets[i + 1]]``. ``first`` is the batch position of the first row."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int):
        self.data, self.offsets, self.first = data, offsets, first
        self._prefix: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def prefix(self) -> np.ndarray:
        if self._prefix is None:
            power, _ = _power_tables(len(self.data) + 1)
            terms = _BYTE_VALUES[self.data]
            terms *= power[: len(self.data)]
            self._prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        return self._prefix

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash per span ``data[starts[i]:ends[i]]``; equal bytes give equal hashes."""
        _, inverse = _power_tables(len(self.data) + 1)
        return mix((self.prefix[ends] - self.prefix[starts]) * inverse[starts])

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every run of non-white bytes, and the number of words before each row
        (one entry more than rows)."""
        word = np.zeros(len(self.data) + 1, bool)
        np.logical_not(_WHITE[self.data], out=word[:-1])
        begins = word[:-1].copy()
        begins[1:] &= ~word[:-2]
        edges = self.offsets[:-1][self.offsets[:-1] < len(self.data)]
        begins[edges] = word[edges]
        finishes = word[:-1] & ~word[1:]
        last = self.offsets[1:][self.offsets[1:] > 0] - 1
        finishes[last] = word[last]
        starts = np.flatnonzero(begins)
        return starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, self.offsets)

    def core_words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like :meth:`words`, without the marks around words and without words of marks alone."""
        starts, ends, _ = self.words()
        core = np.flatnonzero(_CORE[self.data])
        first, last = np.searchsorted(core, starts), np.searchsorted(core, ends)
        some = first < last
        starts, ends = core[first[some]], core[last[some] - 1] + 1
        return starts, ends, np.searchsorted(starts, self.offsets)


def text_slices(texts: pa.Array, lower: bool = False) -> Iterator[TextSlice]:
    """Cut an Arrow string column into slices of about SLICE_BYTES, whole texts each.
    A null text counts as empty. ``lower`` makes ASCII letters lower-case."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if n == 0:
        return
    _, ends, body = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        piece = data[offsets[row] : offsets[stop]]
        yield TextSlice(_LOWER[piece] if lower else piece, offsets[row : stop + 1] - offsets[row], row)
        row = stop


def shingle_hashes(word_hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words and the number of runs before each row. A row with
    fewer words, but at least one, has one run: all of its words."""
    counts = np.diff(bounds)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    before = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(before[-1]) + np.repeat(bounds[:-1] - before[:-1], runs)
    stop = np.repeat(bounds[1:], runs)
    out = np.zeros(len(at), np.uint64)
    for k in range(width):
        take = at + k
        inside = take < stop
        out = mix(out * np.uint64(_BASE) + np.where(inside, word_hashes[np.minimum(take, len(word_hashes) - 1)], np.uint64(k)))
    return out, before
