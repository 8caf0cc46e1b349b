"""Remove passages that already stand earlier in the corpus.

A window is ``length`` consecutive words.  Two passes find the repeated ones:

1. Every window belongs to its anchor, the least-hashed short word run inside
   it, so equal windows have equal anchors.  Each partition sketches its
   anchors, the sketches are merged, and the merged sketch can only
   overestimate how often a window occurs.
2. Windows whose estimate is two or more, and only those, are grouped exactly
   by a digest of their words.  All but the earliest of each group are
   removed.

The sketch has a fixed size.  On a corpus too large for it more windows go
through the exact grouping; the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from sightline.llm.words import mixed, text_chunks, whole_windows, windows, words_of

SKETCH_BITS = 28
BLOCK_BITS = 16
ANCHOR_WORDS = 8
WORDS_PER_SHARD = 4_000_000
PENDING_WINDOWS = 1 << 21

_ROW_KEY = ["_id", "_text_hash"]
_WINDOW = np.dtype([("digest", "<u8"), ("check", "<u4"), ("doc", "<u4"), ("start", "<u4")])
_RUN = np.dtype([("doc", "<u4"), ("start", "<u4"), ("count", "<u4")])


def keyed(docs: DataFrame, *more: Column) -> DataFrame:
    """The rows' texts under a key: the id (null counts as the smallest), then a hash of the text."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("_id"),
                       F.xxhash64("text").alias("_text_hash"), "text", *more)


def _anchors(hashes: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of windows (given by first word) that share an anchor: first index into ``at``, anchor hash."""
    runs = windows(hashes, min(ANCHOR_WORDS, length))
    width = length - min(ANCHOR_WORDS, length) + 1
    # The position in the low bits makes the leftmost of equal hashes the anchor.
    low = np.uint64(2**24 - 1)
    if len(runs) > int(low):
        low = np.uint64(2**36 - 1)
    best = (runs & ~low) | np.arange(len(runs), dtype=np.uint64)
    done = 1
    while done < width:
        step = min(done, width - done)
        best = np.minimum(best[:-step], best[step:])
        done += step
    where = (best[at] & low).astype(np.int64)
    new = np.ones(len(at), bool)
    new[1:] = (where[1:] != where[:-1]) | (at[1:] != at[:-1] + 1)
    first = np.flatnonzero(new)
    return first, runs[where[first]]


def _cells(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    shift = np.uint64(64 - SKETCH_BITS)
    return anchors >> shift, mixed(anchors) >> shift


def _sketch(length: int):
    """Per partition and block of cells: the cells seen, each once or twice."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, words = [], 0

        def blocks(last: int) -> pa.RecordBatch:
            cells, counts = np.unique(np.concatenate(held) if held else np.zeros(0, np.uint32), return_counts=True)
            cells = np.repeat(cells, np.minimum(counts, 2))
            block = cells >> BLOCK_BITS
            cut = np.flatnonzero(np.diff(block, prepend=-1 if len(block) else 0))
            parts = np.split(cells.astype(np.uint16), cut[1:]) if len(cut) else []
            return pa.record_batch({"block": pa.array([*block[cut].tolist(), -1], pa.int32()),
                                    "cells": pa.array([*(p.tobytes() for p in parts), b""], pa.binary()),
                                    "words": pa.array([0] * len(cut) + [last], pa.int64())})

        for batch in batches:
            for chunk in text_chunks(batch):
                found = words_of(chunk.column("text"))
                words += len(found.hashes)
                at = whole_windows(found, length)
                if len(at):
                    held += [c.astype(np.uint32) for c in _cells(_anchors(found.hashes, at, length)[1])]
            if sum(map(len, held)) > 1 << 23:
                yield blocks(words)
                held, words = [], 0
        yield blocks(words)

    return run


def _merged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the cells of whole blocks over all partitions; a bit stays for each count of two or more."""
    counts: dict[int, np.ndarray] = {}
    words = 0
    for batch in batches:
        words += sum(batch.column("words").to_pylist())
        for block, cells in zip(batch.column("block").to_pylist(), batch.column("cells")):
            if block >= 0:
                own = counts.setdefault(block, np.zeros(1 << BLOCK_BITS, np.uint8))
                cells = np.frombuffer(cells.as_buffer(), np.uint16)
                twice = cells[1:][cells[1:] == cells[:-1]]
                own[cells] = np.minimum(own[cells] + 1, 2)
                own[twice] = 2
    yield pa.record_batch({"block": pa.array([*counts, -1], pa.int32()), "words": pa.array([0] * len(counts) + [words], pa.int64()),
                           "bits": pa.array([*(np.packbits(c > 1).tobytes() for c in counts.values()), b""], pa.binary())})


def _earliest(found: np.ndarray, ids: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split windows into the earliest of each digest and those that start later."""
    keys = np.empty(len(ids), [("id", "i8"), ("text", "i8")])
    keys["id"], keys["text"] = ids, texts
    rank = np.unique(keys, return_inverse=True)[1].astype(np.uint64)
    order = np.argsort(found["digest"])
    digest, check = found["digest"][order], found["check"][order]
    new = np.ones(len(found), bool)
    new[1:] = digest[1:] != digest[:-1]
    if (~new[1:] & (check[1:] != check[:-1])).any():
        order = np.lexsort((found["check"], found["digest"]))
        digest, check = found["digest"][order], found["check"][order]
        new[1:] = (digest[1:] != digest[:-1]) | (check[1:] != check[:-1])
    # Repeated input rows have one rank: a window is no later than its twin.
    place = (rank[found["doc"][order]] << np.uint64(32)) | found["start"][order]
    at = np.flatnonzero(new)
    least = np.minimum.reduceat(place, at) if len(at) else place
    sizes = np.diff(np.append(at, len(found)))
    later = place != np.repeat(least, sizes)
    first = order[~later]
    once = np.ones(len(first), bool)
    group = np.repeat(np.arange(len(at)), sizes)[~later]
    once[1:] = group[1:] != group[:-1]
    return found[first[once]], found[order[later]]


def _as_runs(found: np.ndarray) -> np.ndarray:
    """Join windows with consecutive starts."""
    found = np.unique((found["doc"].astype(np.uint64) << np.uint64(32)) | found["start"])
    # Starts lie far below 2**32 - 1, so the next start is never the next document's first.
    new = np.ones(len(found), bool)
    new[1:] = found[1:] != found[:-1] + np.uint64(1)
    at = np.flatnonzero(new)
    out = np.empty(len(at), _RUN)
    out["doc"], out["start"] = found[at] >> np.uint64(32), found[at] & np.uint64(2**32 - 1)
    out["count"] = np.diff(np.append(at, len(found)))
    return out


_PARTS = "shard int, ids binary, texts binary, windows binary, repeats binary"


def _candidates(length: int, repeated, shards: int):
    """Windows estimated repeated, by shard; of those equal within a task's reach only the earliest."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, ids, texts, held, docs = repeated.value, [], [], [], 0

        def flushed() -> pa.RecordBatch:
            all_ids, all_texts = np.concatenate(ids), np.concatenate(texts)
            kept, others = _earliest(np.concatenate(held), all_ids, all_texts)
            shard = kept["digest"] % np.uint64(shards)
            order = np.argsort(shard, kind="stable")
            kept, cut = kept[order], np.searchsorted(shard[order], np.arange(shards + 1))
            rows = []
            for s in range(shards):
                part = kept[cut[s]:cut[s + 1]]
                if len(part):
                    rows.append((s, *_compact(part, all_ids, all_texts), b""))
            runs = _as_runs(others)
            for s, part in enumerate(np.array_split(runs, min(shards, 1 + len(runs) // 4096))):
                if len(part):
                    i, t, w = _compact(part, all_ids, all_texts)
                    rows.append(((s + int(all_ids[0])) % shards, i, t, b"", w))
            kinds = (pa.int32(), *[pa.binary()] * 4)
            names = ("shard", "ids", "texts", "windows", "repeats")
            return pa.record_batch({n: pa.array(v, k) for n, k, v in zip(names, kinds, zip(*rows))})

        for batch in batches:
            for chunk in text_chunks(batch):
                found = words_of(chunk.column("text"))
                at = whole_windows(found, length)
                if not len(at):
                    continue
                first, anchors = _anchors(found.hashes, at, length)
                one, two = _cells(anchors)
                hit = _bit(bits, one) & _bit(bits, two)
                at = at[np.repeat(hit, np.diff(np.append(first, len(at))))]
                if not len(at):
                    continue
                part = np.empty(len(at), _WINDOW)
                part["digest"] = windows(found.hashes, length)[at]
                part["check"] = windows(found.hashes, length, base=0xA0761D6478BD642F)[at] >> np.uint64(32)
                doc = np.searchsorted(found.first, at, side="right") - 1
                part["doc"], part["start"] = doc + docs, at - found.first[doc]
                docs += chunk.num_rows
                ids.append(chunk.column("_id").to_numpy())
                texts.append(chunk.column("_text_hash").to_numpy())
                held.append(part)
                if sum(map(len, held)) >= PENDING_WINDOWS:
                    yield flushed()
                    ids, texts, held, docs = [], [], [], 0
        if held:
            yield flushed()

    return run


def _bit(bits: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return (bits[cells >> np.uint64(3)] >> (np.uint8(7) - (cells & np.uint64(7)).astype(np.uint8))) & np.uint8(1) == 1


def _compact(part: np.ndarray, ids: np.ndarray, texts: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """The rows with their documents renumbered, and those documents' keys."""
    docs, doc = np.unique(part["doc"], return_inverse=True)
    part = part.copy()
    part["doc"] = doc
    return ids[docs].tobytes(), texts[docs].tobytes(), part.tobytes()


def _grouped(parts: pd.DataFrame) -> pd.DataFrame:
    """One shard's exact grouping: runs of windows that are not the earliest of their kind."""
    held, ids, texts, out, docs = [], [], [], [], 0
    for i, t, w, r in zip(parts["ids"], parts["texts"], parts["windows"], parts["repeats"]):
        i, t = np.frombuffer(i, np.int64), np.frombuffer(t, np.int64)
        if r:
            out.append((i, t, np.frombuffer(r, _RUN)))
        if w:
            found = np.frombuffer(w, _WINDOW).copy()
            found["doc"] += docs
            docs += len(i)
            held.append(found)
            ids.append(i)
            texts.append(t)
    if held:
        i, t = np.concatenate(ids), np.concatenate(texts)
        out.append((i, t, _as_runs(_earliest(np.concatenate(held), i, t)[1])))
    return pd.concat([pd.DataFrame({"_id": i[r["doc"]], "_text_hash": t[r["doc"]], "start": r["start"].astype("int64"),
                                    "count": r["count"].astype("int64")}) for i, t, r in out])


def repeated_runs(docs: DataFrame, length: int = 20) -> DataFrame:
    """Runs of windows whose words also start earlier in the corpus.

    Returns _id and _text_hash (the key of ``keyed``), start (word at which
    the first window of the run starts) and count (windows in the run).
    Earlier means a smaller key, or an earlier start in the same document.
    """
    spark, texts = docs.sparkSession, keyed(docs)
    sketches = texts.select("text").mapInArrow(_sketch(length), "block int, cells binary, words long")
    bits, words = np.zeros(1 << (SKETCH_BITS - 3), np.uint8), 0
    size = 1 << (BLOCK_BITS - 3)
    for row in sketches.repartition("block").mapInArrow(_merged, "block int, words long, bits binary").collect():
        words += row.words
        if row.block >= 0:
            bits[row.block * size:(row.block + 1) * size] = np.frombuffer(row.bits, np.uint8)
    shards = max(64, -(-words // WORDS_PER_SHARD))
    found = texts.mapInArrow(_candidates(length, spark.sparkContext.broadcast(bits), shards), _PARTS)
    return found.groupBy("shard").applyInPandas(_grouped, "_id long, _text_hash long, start long, count long")


def _rebuilt(length: int, keep_spacing: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch):
                yield _kept(chunk, length, keep_spacing)

    return run


def _kept(chunk: pa.RecordBatch, length: int, keep_spacing: bool) -> pa.RecordBatch:
    found = words_of(chunk.column("text"))
    change = np.zeros(len(found.hashes) + 1, np.int64)
    runs = chunk.column("runs").to_pylist()
    for doc, own in enumerate(runs):
        for r in own or ():
            start = found.first[doc] + r["start"]
            change[start] += 1
            change[start + r["count"] + length - 1] -= 1
    gone = np.cumsum(change)[:-1] > 0
    texts, removed = [], []
    for doc, text in enumerate(chunk.column("text")):
        low, high = found.first[doc], found.first[doc + 1]
        own = gone[low:high]
        removed.append(int(own.sum()))
        if keep_spacing and not removed[-1]:
            texts.append(text.as_py())
            continue
        data, s, e = found.data, found.starts[low:high], found.ends[low:high]
        if keep_spacing:
            edge = np.flatnonzero(np.diff(own.astype(np.int8), prepend=1, append=1))
            texts.append("\n".join(data[s[a]:e[b - 1]].tobytes().decode() for a, b in zip(edge[::2], edge[1::2])))
        else:
            texts.append(" ".join(data[a:b].tobytes().decode() for a, b in zip(s[~own], e[~own])))
    return pa.record_batch({"row": chunk.column("row"), "text": pa.array(texts, pa.string()), "n_words": pa.array(np.diff(found.first), pa.int64()),
                                      "n_removed": pa.array(removed, pa.int64())})


def without_repeats(docs: DataFrame, length: int = 20, keep_spacing: bool = True) -> DataFrame:
    """Drop every word covered by a window whose words also start earlier.

    Returns, per input row, ``row`` (the input's other columns), ``text`` (what is
    left), n_words and n_removed.  With ``keep_spacing`` untouched texts stay
    as they are and kept passages keep their own spacing, joined by a newline;
    without it the kept words are joined by single spaces.  Windows are judged
    on the input.  A null text has no words (it stays null with
    ``keep_spacing``, else it becomes empty).  Rows that repeat an id and text
    count as one document; a null id sorts first.
    """
    runs = (repeated_runs(docs, length).groupBy(*_ROW_KEY)
            .agg(F.collect_list(F.struct("start", "count")).alias("runs")))
    rows = keyed(docs, F.struct(*(docs[c] for c in docs.columns if c != "text")).alias("row")).join(runs, _ROW_KEY, "left").select("row", "text", "runs")
    kind = (StructType().add("row", rows.schema["row"].dataType).add("text", StringType())
            .add("n_words", LongType()).add("n_removed", LongType()))
    return rows.mapInArrow(_rebuilt(length, keep_spacing), kind)


def repeated_passages_report(spark, data_dir: str) -> DataFrame:
    """Words removed per document of ``documents``, and a digest of the words kept."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return (without_repeats(docs, keep_spacing=False)
            .select("row.doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))
