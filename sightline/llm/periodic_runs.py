"""Find and collapse stretches of a text that repeat themselves word by word.

A run is a stretch of words with smallest period q (words q apart are equal)
that is at least ``LEAST_WORDS`` and three periods long and can't be extended.

The search goes through scales that double: at scale B the text is cut into
blocks of B words, and each block is laid over the words that follow it.  The
sum of squared differences of word codes, for all distances at once, is an
integer convolution; a number-theoretic transform gives it exactly.  Where it
is zero the block occurs again, and a run of period B to 2B holds at least one
such block.  Each occurrence is extended word by word to the whole run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.words import Words, mixed, text_chunks, words_of

LEAST_WORDS = 24
LEAST_PERIODS = 3
_FIRST_SCALE = 8
_PRIME = np.uint64(15 * 2**27 + 1)
_ROOT = 31
#: Numbers transformed at once.
_BATCH = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _roots(size: int, inverse: bool = False) -> np.ndarray:
    """The powers 0 to size / 2 - 1 of a root of unity of the given order."""
    p = int(_PRIME)
    root = pow(_ROOT, (p - 1) // size, p)
    root = pow(root, -1, p) if inverse else root
    out = np.ones(1, np.uint64)
    while len(out) < size // 2:
        out = np.concatenate([out, out * np.uint64(pow(root, len(out), p)) % _PRIME])
    return out


def transformed(rows: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of each row, its values in bit-reversed order."""
    size = rows.shape[1]
    step = size
    while step > 1:
        parts = rows.reshape(len(rows), size // step, 2, step // 2)
        a, b = parts[:, :, 0], parts[:, :, 1]
        rows = np.stack([(a + b) % _PRIME, (a + _PRIME - b) * _roots(step) % _PRIME], axis=2).reshape(len(rows), size)
        step //= 2
    return rows


def restored(rows: np.ndarray) -> np.ndarray:
    """The inverse of :func:`transformed`."""
    size = rows.shape[1]
    step = 2
    while step <= size:
        parts = rows.reshape(len(rows), size // step, 2, step // 2)
        a, b = parts[:, :, 0], parts[:, :, 1] * _roots(step, inverse=True) % _PRIME
        rows = np.stack([(a + b) % _PRIME, (a + _PRIME - b) % _PRIME], axis=2).reshape(len(rows), size)
        step *= 2
    return rows * np.uint64(pow(size, -1, int(_PRIME))) % _PRIME


def occurrences(blocks: np.ndarray, following: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and offset of each place where a row of ``blocks`` stands in the same row of ``following``.

    A block has B codes and is compared at the offsets 0 to B of 2 B codes.
    B times the square of the largest code must be below the prime.
    """
    size = blocks.shape[1]
    turned = np.zeros_like(following)
    turned[:, :size] = blocks[:, ::-1]
    products = restored(transformed(turned) * transformed(following) % _PRIME)[:, size - 1:].astype(np.int64)
    squares = np.zeros((len(following), 2 * size + 1), np.int64)
    np.cumsum(following.astype(np.int64) ** 2, axis=1, out=squares[:, 1:])
    own = (blocks.astype(np.int64) ** 2).sum(axis=1, keepdims=True)
    return np.nonzero(own + squares[:, size:] - squares[:, :size + 1] - 2 * products == 0)


def _next_distance(words: Words) -> np.ndarray:
    """How many words later each word comes again in its document."""
    key = mixed(words.hashes + words.documents().astype(np.uint64) * _ODD)
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    out = np.full(len(key), np.iinfo(np.int64).max)
    out[order[:-1][same]] = np.diff(order)[same]
    return out


def _matching(hashes: np.ndarray, at: np.ndarray, distance: np.ndarray, limit: np.ndarray, way: int) -> np.ndarray:
    """Walk from ``at`` up or down to ``limit`` while the word ``distance`` further is equal; where each walk ends."""
    at = at.copy()
    left = np.arange(len(at))
    ahead = way * np.arange(32)
    while len(left):
        place = at[left, None] + ahead
        inside = place < limit[left, None] if way > 0 else place >= limit[left, None]
        place = np.where(inside, place, 0)
        equal = inside & (hashes[place] == hashes[np.minimum(place + distance[left, None], len(hashes) - 1)])
        whole = equal.all(axis=1)
        at[left] += way * np.where(whole, len(ahead), equal.argmin(axis=1))
        left = left[whole]
    return at


class _Search:
    """The runs of consecutive documents, found scale by scale."""

    def __init__(self, words: Words):
        self.words = words
        self.counts = np.diff(words.first)
        self.end = np.repeat(words.first[1:], self.counts)
        self.next = _next_distance(words)
        # The furthest end of the known runs that hold each word.
        self.known = np.zeros(len(words.hashes), np.int64)
        self.runs = np.zeros((0, 3), np.int64)

    def scale(self, size: int, nearest: int) -> None:
        """Find the runs with a period of ``nearest`` to ``nearest + size`` from blocks of ``size`` words."""
        first, reach = self.words.first, nearest + 2 * size
        blocks = np.where(self.counts >= max(LEAST_WORDS, LEAST_PERIODS * nearest), self.counts // size, 0)
        begin = np.repeat(first[:-1] - size * (np.cumsum(blocks) - blocks), blocks) + size * np.arange(blocks.sum())
        # Every word of a run's block comes again within a period.
        unrepeated = np.concatenate([[0], np.cumsum(self.next > nearest + size)])
        begin = begin[unrepeated[begin + size] == unrepeated[begin]]
        # A stretch within a known run has no further smallest period.
        begin = begin[self.known[begin] < np.minimum(begin + reach, self.end[begin])]
        if not len(begin):
            return
        limit = (1 << (30 - (size.bit_length() - 1)) // 2) - 1
        codes = self.words.hashes % np.uint64(limit) + np.uint64(1)
        found = []
        for at in range(0, len(begin), step := max(1, _BATCH // (2 * size))):
            some = begin[at:at + step, None]
            after = some + nearest + np.arange(2 * size)
            inside = after < self.end[some]
            row, offset = occurrences(codes[some + np.arange(size)], np.where(inside, codes[np.where(inside, after, 0)], np.uint64(0)))
            found.append(np.stack([offset + nearest, some[row, 0]], axis=1))
        seeds = np.concatenate(found)
        if len(seeds):
            self._extend(seeds, size)

    def _extend(self, seeds: np.ndarray, size: int) -> None:
        """Turn repeated blocks (distance, begin) into whole runs."""
        distance, begin = seeds[np.lexsort(seeds.T[::-1])].T
        # Neighbouring blocks with one distance belong to one stretch.
        new = np.ones(len(begin), bool)
        new[1:] = (np.diff(begin) != size) | (np.diff(distance) != 0) | (self.end[begin[1:]] != self.end[begin[:-1]])
        begin, distance, stop = begin[new], distance[new], begin[np.append(np.flatnonzero(new)[1:], len(begin)) - 1] + size
        while len(begin):
            ends = self.end[begin]
            starts = self.words.first[np.searchsorted(self.words.first, begin, side="right") - 1]
            high = _matching(self.words.hashes, begin, distance, ends - distance, 1)
            low = _matching(self.words.hashes, begin - 1, distance, starts, -1) + 1
            long = high - low + distance >= np.maximum(LEAST_WORDS, LEAST_PERIODS * distance)
            self._add(np.stack([low, high + distance, distance], axis=1)[long])
            # Codes may agree where words don't: go on behind the first difference.
            begin = begin + ((high - begin) // size + 1) * size
            left = begin < stop
            begin, distance, stop = begin[left], distance[left], stop[left]

    def _add(self, runs: np.ndarray) -> None:
        """Keep the smallest period of each stretch."""
        for start, end, _ in runs:
            np.maximum(self.known[start:end], end, out=self.known[start:end])
        runs = np.concatenate([self.runs, runs])
        runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
        new = np.ones(len(runs), bool)
        new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
        self.runs = runs[new]


def runs_of(words: Words) -> np.ndarray:
    """Start, end and period of every run, by start and period; words are numbered through all documents."""
    search = _Search(words)
    longest = search.counts.max(initial=0)
    if longest >= LEAST_WORDS:
        search.scale(_FIRST_SCALE, 1)
    size = _FIRST_SCALE
    while LEAST_PERIODS * size <= longest:
        search.scale(size, size)
        size *= 2
    return search.runs[np.lexsort((search.runs[:, 2], search.runs[:, 0]))]


def _collapsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunks(batch):
            words = words_of(chunk.column("text"))
            runs = runs_of(words)
            kept = np.ones(len(words.hashes), bool)
            for start, end, period in runs:
                kept[start + period:end] = False
            cuts = np.searchsorted(runs[:, 0], words.first)
            texts = []
            for d, text in enumerate(chunk.column("text")):
                said = (text.as_py() or "").encode().split()
                texts.append(b" ".join(compress(said, kept[words.first[d]:words.first[d + 1]]) if cuts[d] < cuts[d + 1] else said))
            own = np.repeat(words.first[:-1], np.diff(cuts))
            parts = pa.StructArray.from_arrays([runs[:, 0] - own, runs[:, 1] - runs[:, 0], runs[:, 2]], fields=list(_RUN))
            yield pa.record_batch({"doc_id": chunk.column("doc_id"), "n_words": np.diff(words.first),
                                   "runs": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), parts),
                                   "text": pa.array(texts, pa.binary()).cast(pa.string())})


def collapse_periodic_runs(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, runs (start, length, period) and text.

    Words are separated by ASCII white space and numbered from 0; runs come by
    start, then period.  The text is left with one period of each run: a word
    goes if any run holds it behind that run's first period.  Its words are
    joined by one space.  A null text is empty.  Rows with equal ids are
    documents of their own; other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _collapsed, docs.select("doc_id").schema[0].simpleString().replace(":", " ", 1)
        + ", n_words long, runs array<struct<start: long, length: long, period: long>>, text string")


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """The run with most periods of each document, and digests of all its runs and of the text that is left."""
    order = F.expr("""array_sort(runs, (a, b) -> CASE
        WHEN a.length * b.period <> b.length * a.period THEN CAST(sign(b.length * a.period - a.length * b.period) AS INT)
        WHEN a.start <> b.start THEN CAST(sign(a.start - b.start) AS INT)
        ELSE CAST(sign(a.period - b.period) AS INT) END)""")
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    top = F.get(order, F.lit(0))
    found = collapse_periodic_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), top.alias("top"),
        F.sha2(F.array_join(F.transform(lines, lambda r: F.concat(r, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"), "n_words")
    return found.select("doc_id", "n_runs", "top.*", F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
                        "runs_sha256", "collapsed_sha256", "n_words")
