"""Token sequences in length-delimited binary files with a separate offset index.

A file is a run of records.  Each record is the byte length of its data
(unsigned 64-bit), the masked checksum of those eight bytes (32-bit), the data,
and the masked checksum of the data, all little-endian.  The data are token
ids as unsigned 16-bit integers, or 32-bit ones for vocabularies that need
them.  The index is a Parquet table with a row per record, so readers can
fetch records in any order.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.tables import stored
from sightline.llm.tokens import WordEncoder, read_vocabulary
from sightline.llm.words import text_chunks
from sightline.session import scratch_folder

HEAD = struct.Struct("<QI")
TAIL = struct.Struct("<I")
_READ_BYTES = 16 << 20
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_INDEX = "shard int, file string, doc_id long, position long, bytes long, start_in_shard long, n_tokens long, width int"


def masked_checksum(data: bytes) -> int:
    """CRC-32, rotated and shifted so that data holding their own checksum stay checkable."""
    crc = crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def framed(data: bytes) -> bytes:
    length = struct.pack("<Q", len(data))
    return length + TAIL.pack(masked_checksum(length)) + data + TAIL.pack(masked_checksum(data))


def unframed(record: bytes) -> bytes:
    """The data of a record; raises ValueError where a length or checksum doesn't hold."""
    length, check = HEAD.unpack_from(record)
    data = record[HEAD.size:HEAD.size + length]
    if masked_checksum(record[:8]) != check or len(record) != length + HEAD.size + TAIL.size or TAIL.unpack_from(record, HEAD.size + length)[0] != masked_checksum(data):
        raise ValueError("damaged record")
    return data


def arrow_uri(folder: str) -> str:
    """The folder under the name that Arrow gives its store; Spark's differ for S3."""
    scheme, colon, rest = folder.partition("://")
    return f"{ARROW_SCHEMES.get(scheme, scheme)}{colon}{rest}"


def _file_system(folder: str):
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(arrow_uri(folder))


def _written(vocabulary, folder: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        # Each attempt writes a file of its own; the index names the one that counts.
        name = f"{folder}/{shard:06d}-{uuid.uuid4().hex}.bin"
        encoder, out, position, tokens = WordEncoder(vocabulary.value), None, 0, 0
        wide = encoder.tokenizer.get_vocab_size() > 1 << 16
        files, path = _file_system(name)
        try:
            for batch in batches:
                for chunk in text_chunks(batch):
                    out = out or files.open_output_stream(path)
                    ids, first = encoder.encode(chunk.column("text"))
                    data = memoryview(ids.astype("<u4" if wide else "<u2").tobytes())
                    width = 4 if wide else 2
                    records = [framed(data[a:b]) for a, b in zip((first[:-1] * width).tolist(), (first[1:] * width).tolist())]
                    out.write(b"".join(records))
                    sizes, n = np.fromiter(map(len, records), np.int64, len(records)), chunk.num_rows
                    yield pa.record_batch({
                        "shard": pa.array(np.full(n, shard, np.int32)), "file": pa.array([name] * n), "doc_id": chunk.column("doc_id"),
                        "position": pa.array(position + np.cumsum(sizes) - sizes), "bytes": pa.array(sizes),
                        "start_in_shard": pa.array(tokens + first[:-1]), "n_tokens": pa.array(np.diff(first)), "width": pa.array(np.full(n, width, np.int32))})
                    position, tokens = position + int(sizes.sum()), tokens + len(ids)
        finally:
            if out:
                out.close()

    return run


def write_token_files(docs: DataFrame, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Write all texts in ascending order of doc_id and return the offset index.

    ``folder`` is a path or URI that every executor can reach; object stores take
    their credentials from the executors' environment.  A null text counts as empty; every sequence is closed by an end id.  Null ids come
    first, repeated ids lie next to each other.  Other columns are ignored.
    The index has, per record: file, doc_id, position, bytes, n_tokens, width
    and start (ids of all records before it).
    """
    files, path = _file_system(folder)
    files.create_dir(path, recursive=True)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary or read_vocabulary())
    index = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
                   .sortWithinPartitions("doc_id", "text").mapInArrow(_written(shared, folder), _INDEX), "token-index")
    before = index.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        "shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    return (index.join(before, "shard").withColumn("start", F.col("before") + F.col("start_in_shard"))
            .drop("before", "start_in_shard"))


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    name, file = None, None
    for batch in batches:
        crcs = []
        held, low = b"", 0
        for path, position, size, n, width in zip(*(batch.column(c).to_pylist() for c in ("file", "position", "bytes", "n_tokens", "width"))):
            if path != name:
                files, own = _file_system(path)
                name, file, held = path, files.open_input_file(own), b""
            if not low <= position <= position + size <= low + len(held):
                file.seek(position)
                held, low = file.read(max(size, _READ_BYTES)), position
            ids = np.frombuffer(unframed(held[position - low:position - low + size]), f"<u{width}")
            if len(ids) != n:
                raise ValueError("the index doesn't fit the file")
            crcs.append(crc32(ids.astype("<u4").tobytes()))
        yield pa.record_batch({n: batch.column(n) for n in ("doc_id", "start", "n_tokens")} | {"ids_crc32": pa.array(crcs, pa.int64())})


def read_token_files(index: DataFrame) -> DataFrame:
    """Read the index's records back and check them: doc_id, start, n_tokens and ids_crc32 of each."""
    return (index.repartition("file").sortWithinPartitions("file", "position")
            .mapInArrow(_read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def token_files_report(spark, data_dir: str) -> DataFrame:
    """Write ``documents`` as token files in the shared folder and read them back."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return read_token_files(write_token_files(docs, scratch_folder(spark, "token-files")))
