"""Pack documents into training sequences of fixed length with little padding.

Documents are cut into full sequences and one remainder each.  The histogram
of remainder lengths is small at any corpus size; a cutting-stock linear
program over it finds the patterns of lengths that fill sequences best.  Each
remainder then takes the place that its rank among those of its length has in
the patterns.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.cutting_stock import whole_patterns
from sightline.llm.tables import stored
from sightline.llm.tokens import WordEncoder, read_vocabulary
from sightline.llm.words import text_chunks

_PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def _pieces(vocabulary, capacity: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(vocabulary.value)
        for batch in batches:
            for chunk in text_chunks(batch):
                ids, first = encoder.encode(chunk.column("text"))
                size = np.diff(first)
                n = -(-size // capacity)
                doc = np.repeat(np.arange(len(size)), n)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)) * capacity
                length = np.minimum(capacity, size[doc] - start)
                at, data = (first[doc] + start) * 4, memoryview(ids.astype("<u4").tobytes())
                crcs = [crc32(data[a:b]) for a, b in zip(at.tolist(), (at + length * 4).tolist())]
                yield pa.record_batch({"doc_id": chunk.column("doc_id").take(pa.array(doc)), "start": pa.array(start), "length": pa.array(length),
                                       "ids_crc32": pa.array(crcs, pa.int64()), "doc_tokens": pa.array(size[doc])})

    return run


def _places(patterns: np.ndarray, times: np.ndarray) -> dict[int, tuple[np.ndarray, ...]]:
    """Per size: the rank at which each pattern's places begin, places a sequence, and its first sequence."""
    out, base = {}, np.cumsum(times) - times
    for size in np.flatnonzero(patterns.sum(axis=0)):
        own = np.flatnonzero(patterns[:, size])
        each = patterns[own, size]
        begin = np.cumsum(each * times[own]) - each * times[own]
        out[int(size) + 1] = (begin, each, base[own])
    return out


def _placed(places: dict[int, tuple[np.ndarray, ...]]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = batch.column("size").to_numpy(), batch.column("rank").to_numpy()
            sequence = np.empty(len(size), np.int64)
            for s in np.unique(size):
                own = size == s
                begin, each, base = places[int(s)]
                at = np.searchsorted(begin, rank[own], side="right") - 1
                sequence[own] = base[at] + (rank[own] - begin[at]) // each[at]
            rest = {n: batch.column(n) for n in batch.schema.names if n not in ("size", "rank")}
            yield pa.record_batch(rest | {"sequence_id": pa.array(sequence)})

    return run


def pack_documents(docs: DataFrame, capacity: int = 2048, unit: int = 8, vocabulary: str | None = None) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    Each text (null counts as empty) becomes its token ids and an end id, so
    every row has at least one piece.  Returns doc_id, start, length,
    ids_crc32 (of the piece's ids as little-endian unsigned 32-bit integers),
    doc_tokens, sequence_id and offset.  Pieces of a sequence follow each
    other without gaps.  Lengths are planned in multiples of ``unit``, which
    bounds the program's size; ``capacity`` must be a multiple of it.
    Repeated ids and null ids are kept as rows of their own; other columns are
    ignored.  ``vocabulary`` is the content of a tokenizer file.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary or read_vocabulary())
    pieces = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_pieces(shared, capacity), _PIECE), "pieces")
    # Ranks within a size are counted in many groups, as one size may hold most rows.
    order = ["doc_id", "start", "ids_crc32", "doc_tokens"]
    groups = 16 + pieces.count() // 1_000_000
    sized = pieces.withColumns({"size": F.ceil(F.col("length") / unit), "group": F.pmod(F.xxhash64(*order), F.lit(groups))})
    counts = sized.groupBy("size", "group").agg(F.count("*").alias("n")).withColumn(
        "before", F.sum("n").over(Window.partitionBy("size").orderBy("group")) - F.col("n"))
    demand = np.zeros(capacity // unit, np.int64)
    for row in counts.groupBy("size").agg(F.sum("n").alias("n")).collect():
        demand[row["size"] - 1] = row["n"]
    places = _places(*whole_patterns(demand, capacity // unit))
    ranked = (sized.withColumn("nth", F.row_number().over(Window.partitionBy("size", "group").orderBy(*order)))
              .join(counts.select("size", "group", "before"), ["size", "group"])
              .select(*pieces.columns, "size", (F.col("before") + F.col("nth") - 1).alias("rank")))
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), *order).rowsBetween(Window.unboundedPreceding, 0)
    return (ranked.mapInArrow(_placed(places), f"{_PIECE}, sequence_id long")
            .withColumn("offset", F.sum("length").over(inside) - F.col("length")))


def packed_sequences_report(spark, data_dir: str) -> DataFrame:
    """The place of every piece of ``documents`` in sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
