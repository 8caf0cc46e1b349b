"""Vectorised word hashing over Arrow string columns.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return.  Words are hashed in whole chunks of documents, so
no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 4 << 20
_BLOCK = 1 << 18
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & (2**64 - 1), dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP = _powers(_BASE, _BLOCK)
_DOWN = _powers(pow(_BASE, -1, 2**64), _BLOCK)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """Words of consecutive documents: document d holds words first[d] to first[d + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray

    def documents(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_chunks(batch: pa.RecordBatch, column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batch with about ``limit`` bytes of text; a longer document is a slice of its own."""
    offsets, _ = _buffers(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def _buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if len(column) == 0:
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    kind = np.int64 if wide else np.int32
    offsets = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return offsets, np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)


def words_of(column: pa.Array) -> Words:
    """Hash the words of every text; a null has none."""
    if column.null_count:
        column = column.fill_null("")
    offsets, data = _buffers(column)
    data = data[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~_SEPARATOR[data]
    # Two bounds per word; a document's end also ends its last word.
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[cuts]
    stops[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(_hashed(data, starts, ends), starts, ends, np.searchsorted(starts, offsets), data)


def _hashed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A polynomial hash of each word, from running sums over blocks of bytes."""
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + _BLOCK, side="right")))
        low, high = starts[at], ends[to - 1]
        up, down = (_UP, _DOWN) if high - low <= _BLOCK else (_powers(_BASE, high - low), _DOWN)
        terms = _BYTE_VALUES[data[low:high]] * up[:high - low]
        sums = np.cumsum(terms, dtype=np.uint64)
        s, e = starts[at:to] - low, ends[at:to] - low - 1
        out[at:to] = (sums[e] - sums[s] + terms[s]) * down[s]
        at = to
    return mixed(out ^ (ends - starts).astype(np.uint64))


def windows(hashes: np.ndarray, length: int, base: int = 0xD1342543DE82EF95) -> np.ndarray:
    """A hash of each run of ``length`` consecutive words; runs may cross documents."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for j, p in enumerate(_powers(base, length)):
        out += hashes[j:j + n] * p
    return mixed(out)


def whole_windows(words: Words, length: int) -> np.ndarray:
    """The first words of the runs that lie within one document."""
    last = np.repeat(words.first[1:], np.diff(words.first)) - length
    return np.flatnonzero(np.arange(len(words.hashes)) <= last)
