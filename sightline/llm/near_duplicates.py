"""Classes of near-duplicate documents by weighted minwise hashing with darts.

A document is the weighted set of its five-word shingles; the weight is how
often the shingle occurs.  Every unit of a shingle's weight is a region at
which an endless series of hashed darts is thrown, each with a rank (a
Poisson process) and a coordinate.  The earliest dart per coordinate is the
document's signature.  Two documents share a coordinate's dart with the
probability of their weighted Jaccard similarity.  Regions are only searched
up to the rank at which about ``k log k`` darts have landed, so the cost is
one hash per shingle plus a constant per document.

Bands of coordinates and the text's size class give buckets.  The members of a
bucket are first compared with its most central text, the hub, which joins most
near duplicates into classes at little cost.  Where members of different
classes are left, all of them are compared with each other: a block of texts
at a time, so that a large bucket is the work of many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.operators.components import smallest_member
from sightline.llm.tables import stored
from sightline.llm.words import Words, mixed, text_chunks, whole_windows, windows, words_of

BANDS, ROWS = 24, 5
SHINGLE_WORDS = 5
#: Texts of a block, and bytes of their regions, about.
BLOCK_TEXTS, BLOCK_BYTES = 1000, 32 << 20
#: Words of 64 bits in the bit map of texts to fetch.
MAP_WORDS = 1 << 19
_ODD = np.uint64(0x9E3779B97F4A7C15)


def weight_regions(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each unit of shingle weight, and the document it belongs to.

    The n-th occurrence of a shingle is its n-th unit.  A text of one to
    ``size`` - 1 words is a single shingle.
    """
    at = whole_windows(words, size)
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    doc = np.concatenate([words.documents()[at], short])
    whole = [windows(words.hashes[words.first[d]:words.first[d + 1]], int(counts[d]))[:1] for d in short]
    shingles = np.concatenate([windows(words.hashes, size)[at], *whole])
    order = np.argsort(mixed(shingles + doc.astype(np.uint64) * _ODD), kind="stable")
    shingles, doc = shingles[order], doc[order]
    new = np.ones(len(order), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (doc[1:] != doc[:-1])
    start = np.flatnonzero(new)
    nth = np.arange(len(order)) - np.repeat(start, np.diff(np.append(start, len(order))))
    return mixed(shingles + nth.astype(np.uint64) * _ODD), doc


def dart_signatures(regions: np.ndarray, doc: np.ndarray, n_docs: int, k: int) -> np.ndarray:
    """The rank of the earliest dart per document and coordinate; infinite for a document without regions."""
    out = np.full(n_docs * k, np.inf)
    weight = np.bincount(doc, minlength=n_docs)
    reach = np.where(weight > 0, k * (np.log(k) + 3) / np.maximum(weight, 1), 0)
    while len(regions):
        h, d, rank = regions, doc, np.zeros(len(regions))
        while len(h):
            h = mixed(h + _ODD)
            rank = rank - np.log(((h >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
            near = rank < reach[d]
            h, d, rank = h[near], d[near], rank[near]
            coordinate = ((h & np.uint64(2**32 - 1)) * np.uint64(k)) >> np.uint64(32)
            np.minimum.at(out, d * k + coordinate.astype(np.int64), rank)
        # Search further where a coordinate has no dart yet.
        missing = np.isinf(out.reshape(n_docs, k)).any(axis=1)
        left = missing[doc]
        regions, doc = regions[left], doc[left]
        reach = reach * 2
    return out.reshape(n_docs, k)


def _band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    parts = signatures.view(np.uint64).reshape(len(signatures), bands, -1)
    keys = np.repeat(np.arange(bands, dtype=np.uint64)[None, :], len(signatures), axis=0)
    for i in range(parts.shape[2]):
        keys = mixed(keys * _ODD + parts[:, :, i])
    return keys.view(np.int64)


def _size_class(weight: np.ndarray, similarity: float) -> np.ndarray:
    """Similar texts are in the same size class or in neighbouring ones."""
    return np.floor(np.log(np.maximum(weight, 1)) / -np.log(similarity - 1e-6)).astype(np.int64)


def _with_size(keys: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Each band's key for a text's size class, then each for the next one; similar texts share one of them."""
    both = [mixed(keys.view(np.uint64) + (size[:, None] + n).astype(np.uint64) * _ODD) for n in (0, 1)]
    return np.concatenate(both, axis=1).view(np.int64)


def _signed(bands: int, rows: int, similarity: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch):
                words = words_of(chunk.column("text"))
                regions, doc = weight_regions(words)
                keys = _band_keys(dart_signatures(regions, doc, chunk.num_rows, bands * rows), bands)
                size = _size_class(np.bincount(doc, minlength=chunk.num_rows), similarity)
                keys = _with_size(keys, size)
                some = np.diff(words.first) > 0
                offsets = np.concatenate([[0], np.cumsum(some * keys.shape[1])]).astype(np.int32)
                yield pa.record_batch({"doc_id": chunk.column("doc_id"), "digest": chunk.column("digest"), "size": pa.array(size),
                                       "keys": pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[some].ravel()))})

    return run


def _region_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's regions as sorted 32-bit hashes."""
    for batch in batches:
        for chunk in text_chunks(batch):
            regions, doc = weight_regions(words_of(chunk.column("text")))
            packed = np.unique((doc.astype(np.uint64) << np.uint64(32)) | (regions >> np.uint64(32)))
            cut = np.searchsorted(packed >> np.uint64(32), np.arange(chunk.num_rows + 1))
            low = packed.astype(np.uint32)
            yield pa.record_batch({"doc_id": chunk.column("doc_id"),
                                   "regions": pa.array([low[a:b].tobytes() for a, b in zip(cut, cut[1:])], pa.binary())})


def _compared(similarity: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for a, b in zip(batch.column("a_regions"), batch.column("b_regions")):
                a, b = np.frombuffer(a.as_buffer(), np.uint32), np.frombuffer(b.as_buffer(), np.uint32)
                if min(len(a), len(b)) < similarity * max(len(a), len(b)):
                    near.append(False)
                    continue
                both = np.concatenate([a, b])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                near.append(shared >= similarity * (len(both) - shared))
            yield pa.record_batch({"a": batch.column("a"), "b": batch.column("b"), "near": pa.array(near, pa.bool_())})

    return run


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sets have in common; right above the diagonal."""
    n = len(sets)
    out = np.zeros((n, n), np.float32)
    row = np.repeat(np.arange(n), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    row, values = row[order], values[order]
    times = np.diff(np.append(np.flatnonzero(np.diff(values, prepend=values[:1] + np.uint32(1))), len(values)))
    # Multiplying matrices is quicker for values of many sets, and counting pairs for those of few.
    common = np.repeat(times * 16 >= n, times)
    rare, group = row[~common], np.repeat(np.arange(len(times)), times)[~common]
    step = 1
    while len(at := np.flatnonzero(group[step:] == group[:-step])):
        np.add.at(out, (rare[at], rare[at + step]), 1)
        step += 1
    times = times[(times * 16 >= n)]
    column, row = np.repeat(np.arange(len(times)), times), row[common]
    for first in range(0, len(times), 4096):
        low, high = np.searchsorted(column, [first, first + 4096])
        part = np.zeros((n, min(4096, len(times) - first)), np.float32)
        part[row[low:high], column[low:high] - first] = 1
        out += part @ part.T
    return out


def _joined(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest number that each of 0 to n - 1 is connected with by the links (a, b)."""
    root = np.arange(n)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    return root


def _linked(similarity: float):
    """Links that join the near duplicates among a block's texts; links within a class are left out."""

    def run(block: pa.Table) -> pa.Table:
        ids, classes = block.column("doc_id").to_numpy(), block.column("class").to_numpy()
        sets = [np.frombuffer(r.as_buffer(), np.uint32) for r in block.column("regions")]
        sizes = np.array([len(s) for s in sets])
        shared = _shared(sets)
        a, b = np.nonzero(np.triu(shared >= similarity * (sizes[:, None] + sizes - shared), 1) & (classes[:, None] != classes))
        root = _joined(len(ids), a, b)
        new = root != np.arange(len(ids))
        return pa.table({"a": ids[new], "b": ids[root[new]]})

    return run


def _with_hubs(members: DataFrame) -> DataFrame:
    """The members of buckets of several texts, with their bucket's hub: the text whose buckets are the largest in sum.

    A bucket without a text of its own size class is left out: its members
    also share the bucket of their size class.
    """
    several = members.groupBy("key").agg(F.count("*").alias("n"), F.max("own").alias("any_own")).where("n > 1 and any_own")
    members = stored(members.join(several.select("key", "n"), "key"), "buckets")
    scores = members.groupBy("doc_id").agg(F.sum("n").alias("score"))
    hubs = members.join(scores, "doc_id").groupBy("key").agg(F.min(F.struct(-F.col("score"), "doc_id")).getField("doc_id").alias("hub"))
    return stored(members.drop("n").join(hubs, "key"), "hubs")


def _blocks(members: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """Texts that their hubs leave in different classes, by blocks (key, low, high) in which any two of a bucket meet."""
    left = (members.where("doc_id <> hub").join(classes.toDF("doc_id", "class"), "doc_id", "left")
            .select("key", "size", "own", "doc_id", F.coalesce("class", "doc_id").alias("class")))
    still = (left.groupBy("key").agg(F.count("*").alias("n"), F.max("size").alias("size"), F.max("own").alias("own"), F.min("class").alias("least"),
                                     F.max("class").alias("most"), F.bit_xor(F.xxhash64("doc_id")).alias("texts")).where("least <> most and own"))
    # Buckets of the same texts are one.
    still = still.groupBy("texts", "n", "least", "most").agg(F.min(F.struct("key", "size")).alias("one")).select("one.*", "n")
    regions = F.pow(F.lit(1 / similarity), F.col("size") + 1)
    parts = F.ceil(F.col("n") * F.greatest(F.lit(1 / BLOCK_TEXTS), 4 * regions / BLOCK_BYTES))
    return (left.drop("size").join(still.select("key", parts.alias("parts")), "key")
            .withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).where("parts = 1 or part <> other")
            .select("key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "doc_id", "class"))


def _texts_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts with one of the ids (doc_id), which are distinct.

    A bit map of the ids, which has ``MAP_WORDS`` rows at most, drops most
    other texts before the shuffle.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(64 * MAP_WORDS))
    marks = (ids.select(F.floor(bit / 64).alias("word"), F.expr("shiftleft(1L, cast(pmod(xxhash64(doc_id), 64) AS int))").alias("marks"))
             .groupBy("word").agg(F.bit_or("marks").alias("marks")))
    marked = (texts.withColumn("word", F.floor(bit / 64)).join(F.broadcast(marks), "word")
              .where(F.getbit("marks", F.pmod(F.xxhash64("doc_id"), F.lit(64)).cast("int")) == 1).drop("word", "marks"))
    # A semi-join would be moved before the filter.
    return marked.join(ids, "doc_id")


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """One row per input row: doc_id and class_id, the smallest id among its near duplicates.

    Two texts are linked when the weighted Jaccard similarity of their
    five-word shingles reaches ``similarity``; links are followed, so a class
    may hold texts that are only linked through others.  At the threshold
    itself a link escapes all default buckets in fewer than one of 10,000
    cases.  A text without words (null, empty or blank) and a row with a null
    id have no duplicates; a null id gives a null class.  Rows that share an
    id share a class.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(texts.withColumn("digest", F.unhex(F.md5("text")))
                    .mapInArrow(_signed(bands, rows, similarity), "doc_id long, digest binary, size long, keys array<long>"), "signatures")
    # Copies have equal signatures; one of each goes on.
    known = signed.where(F.col("doc_id").isNotNull() & (F.size("keys") > 0))
    one = known.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    copies = known.join(one, "digest").where("doc_id <> first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    firsts = known.join(one.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    keyed = (firsts.select("doc_id", "size", F.posexplode("keys").alias("at", "key"))
             .select("key", (F.col("size") + F.floor(F.col("at") / bands)).alias("size"), (F.col("at") < bands).alias("own"), "doc_id"))
    members = _with_hubs(keyed)
    sets = stored(_texts_of(texts, members.select("doc_id").distinct())
                  .mapInArrow(_region_sets, "doc_id long, regions binary"), "regions")
    pairs = members.where("doc_id <> hub").select(F.greatest("doc_id", "hub").alias("a"), F.least("doc_id", "hub").alias("b")).distinct()
    with_sets = pairs.join(sets.toDF("b", "b_regions"), "b").join(sets.toDF("a", "a_regions"), "a")
    near = with_sets.mapInArrow(_compared(similarity), "a long, b long, near boolean").where("near").select("a", "b")
    classes = smallest_member(copies.union(near))
    blocks = _blocks(members, classes, similarity).join(sets, "doc_id")
    links = blocks.groupBy("key", "low", "high").applyInArrow(_linked(similarity), "a long, b long")
    classes = smallest_member(classes.toDF("a", "b").union(links))
    return (texts.select("doc_id").join(classes.toDF("doc_id", "class_id"), "doc_id", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id")))


def one_per_class(docs: DataFrame, **options) -> DataFrame:
    """The rows whose id is the smallest of their class, with all columns; rows with a null id stay."""
    others = (near_duplicate_classes(docs, **options).where("doc_id <> class_id").select("doc_id").distinct())
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def near_duplicates_report(spark, data_dir: str) -> DataFrame:
    """The near-duplicate class of every row of ``documents``."""
    return near_duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))
