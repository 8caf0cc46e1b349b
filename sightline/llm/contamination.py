"""Find benchmark passages in training texts, tolerating replaced words.

Spaced seeds hash a few fixed word positions of a window and ignore the rest,
so a window still matches when words at ignored positions were replaced.  Each
seed hit lays a benchmark item over the document; the item's words are then
compared one by one along that overlay.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.words import Words, mixed, text_chunks, whole_windows, windows, words_of

#: Word positions that each seed looks at.
SEEDS = ((0, 1, 2, 3, 5), (0, 1, 3, 5, 6), (0, 2, 3, 6, 7), (0, 1, 4, 6, 9))
#: Items with fewer words than any seed spans are matched word for word.
SEED_WORDS = 1 + min(seed[-1] for seed in SEEDS)
_TABLE_BITS = 24
_MULTIPLIERS = (0xA24BAED4963EE407, 0x9FB21C651E98DF25, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


def _seeded(hashes: np.ndarray, first: np.ndarray, seed: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """The seed's hash at every position whose window lies in one text, and those positions."""
    n = len(hashes) - seed[-1]
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = np.full(n, len(seed) * 31 + seed[-1], np.uint64)
    for offset, factor in zip(seed, _MULTIPLIERS):
        out += hashes[offset:offset + n] * np.uint64(factor)
    last = np.repeat(first[1:], np.diff(first))[:n]
    at = np.flatnonzero(np.arange(n) + seed[-1] < last)
    return mixed(out[at]), at


def _pairs(found: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every index of ``found`` with every index of the equal ones among the sorted ``keys``."""
    low, high = np.searchsorted(keys, found), np.searchsorted(keys, found, side="right")
    n = high - low
    return np.repeat(np.arange(len(found)), n), np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())


class ItemIndex:
    """The seeds of a block of benchmark items."""

    def __init__(self, ids: np.ndarray, texts: pa.Array):
        words = words_of(texts)
        self.ids, self.words, self.first = ids, words.hashes, words.first
        found = [_seeded(words.hashes, words.first, seed) for seed in SEEDS]
        hashes, at = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.at = hashes[order], at[order]
        self.table = np.zeros(1 << _TABLE_BITS, bool)
        self.table[self.hashes >> np.uint64(64 - _TABLE_BITS)] = True
        self.short = {}
        for length in range(1, SEED_WORDS):
            item = np.flatnonzero(np.diff(words.first) == length)
            if len(item):
                whole = windows(words.hashes, length)[words.first[item]]
                order = np.argsort(whole, kind="stable")
                self.short[length] = whole[order], item[order]

    def hits(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a text position and an item position with equal seeds."""
        ours, theirs = [], []
        for seed in SEEDS:
            found, at = _seeded(hashes, first, seed)
            likely = self.table[found >> np.uint64(64 - _TABLE_BITS)]
            found, at = found[likely], at[likely]
            one, other = _pairs(found, self.hashes)
            ours.append(at[one])
            theirs.append(self.at[other])
        return np.concatenate(ours), np.concatenate(theirs)

    def short_hits(self, words: Words) -> Iterator[tuple[int, ...]]:
        """The first place of each short item in each text: text, item, and the rest of a result row."""
        for length, (keys, items) in self.short.items():
            at = whole_windows(words, length)
            one, other = _pairs(windows(words.hashes, length)[at], keys)
            doc = np.searchsorted(words.first, at[one], side="right") - 1
            found, first = np.unique(np.stack([doc, items[other]], axis=1), axis=0, return_index=True)
            start = at[one[first]] - words.first[found[:, 0]]
            yield from ((d, i, length, -a, length, length) for (d, i), a in zip(found.tolist(), start.tolist()))


def longest_overlap(equal: np.ndarray, agreement: float) -> tuple[int, int]:
    """The longest stretch in which at least ``agreement`` of the words are equal: start, end."""
    sums = np.concatenate([[0.0], np.cumsum(np.where(equal, 1 - agreement, -agreement))])
    lowest = np.minimum.accumulate(sums)
    start = np.searchsorted(-lowest, -sums - 1e-9)
    end = int(np.argmax(np.arange(len(sums)) - start))
    return int(start[end]), end


def _overlaps(index, agreement: float, enough: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = index.value
        for batch in batches:
            for chunk in text_chunks(batch):
                words = words_of(chunk.column("text"))
                ours, theirs = items.hits(words.hashes, words.first)
                doc = np.searchsorted(words.first, ours, side="right") - 1
                item = np.searchsorted(items.first, theirs, side="right") - 1
                shift = (ours - words.first[doc]) - (theirs - items.first[item])
                best: dict[tuple[int, int], tuple[int, ...]] = {}
                for d, i, s in np.unique(np.stack([doc, item, shift], axis=1), axis=0).tolist():
                    a, b = int(words.first[d]), int(words.first[d + 1])
                    own = items.words[items.first[i]:items.first[i + 1]]
                    low, high = max(0, -s), min(len(own), b - a - s)
                    equal = words.hashes[a + s + low:a + s + high] == own[low:high]
                    start, end = longest_overlap(equal, agreement)
                    same = int(equal[start:end].sum())
                    if same >= min(enough, agreement * len(own)):
                        best[d, i] = max(best.get((d, i), (0,)), (same, -(s + low + start), end - start, len(own)))
                rows = [(d, i, *v) for (d, i), v in best.items()] + [*items.short_hits(words)]
                d, i, same, start, span, size = np.array(rows, np.int64).reshape(-1, 6).T
                yield pa.record_batch({"doc_id": chunk.column("doc_id").take(pa.array(d)), "item_id": pa.array(items.ids[i], pa.int64()),
                                       "start_word": pa.array(-start), "span_words": pa.array(span),
                                       "equal_words": pa.array(same), "item_words": pa.array(size)})

    return run


_RESULT = "doc_id long, item_id long, start_word long, span_words long, equal_words long, item_words long"


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, agreement: float = 0.8, enough: int = 13,
                       block_chars: int = 4_000_000) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the best overlap of each pair.

    An overlap is the longest stretch in which ``agreement`` of the aligned
    words are equal, whatever their case.  It counts when ``enough`` words are
    equal, or ``agreement`` of the item's words if that is fewer.  Items are
    matched against all documents in blocks of about ``block_chars``
    characters, so the index that a task holds stays under 100 MB.  Items with fewer
    than six words must occur word for word, and are reported at their first place.
    Null texts and items without a word match nothing.  Each input row of ``docs`` is judged by itself; other
    columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text"))
    items = (benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.lower("text").alias("text"))
             .where("item_id is not null and text is not null").distinct())
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    found = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toPandas()
        index = ItemIndex(own["item_id"].to_numpy("int64"), pa.array(own["text"], pa.string()))
        found.append(texts.mapInArrow(_overlaps(spark.sparkContext.broadcast(index), agreement, enough), _RESULT))
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def without_contaminated(docs: DataFrame, benchmark: DataFrame, least_words: int = SEED_WORDS, **options) -> DataFrame:
    """The rows that hold no benchmark passage, with all their columns; rows with a null id stay.

    Items with fewer than ``least_words`` words, such as "yes", occur in clean
    texts by chance and remove nothing.
    """
    hit = benchmark_overlaps(docs, benchmark, **options).where(F.col("item_words") >= least_words).select("doc_id").distinct()
    return docs.join(hit, "doc_id", "left_anti").select(*docs.columns)


def benchmark_overlaps_report(spark, data_dir: str) -> DataFrame:
    """Every pair of a row of ``documents`` and a ``benchmark`` item whose passage it holds."""
    return benchmark_overlaps(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
