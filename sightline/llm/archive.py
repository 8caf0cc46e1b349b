"""Content-addressed archive of web pages as WARC records.

The archive is two tables: ``payloads`` holds each distinct payload once,
compressed, under its SHA-256 digest; ``heads`` holds the exact bytes before
each record's payload.  A join of the two gives the original records back.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.llm.tables import stored
from sightline.llm.words import text_chunks
from sightline.session import scratch_folder

#: Payloads below this size are always stored as responses of their own.
REVISIT_BYTES = 100
_END = b"\r\n\r\n"


def _compressed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import zstandard

    packer = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        for chunk in text_chunks(batch, "html"):
            data = [packer.compress(p.as_buffer()) for p in chunk.column("html").cast(pa.binary())]
            yield pa.record_batch({"page_id": chunk.column("page_id"), "digest": chunk.column("digest"), "data": pa.array(data, pa.binary())})


def _head(fetched: dt.datetime) -> Column:
    """The WARC header and HTTP header of each record.

    Record ids name the page and the row, as a page id may repeat.
    """
    http = F.format_string("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n", "payload_bytes")
    uri = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    name = lambda page, row: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("none")), F.lit(":"), F.col(row).cast("string"), F.lit(">"))
    revisit = F.col("refers_to").isNotNull()
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), name("page_id", "row"), F.lit(f"\r\nWARC-Date: {fetched.astimezone(dt.timezone.utc):%Y-%m-%dT%H:%M:%SZ}"),
        F.lit("\r\nWARC-Target-URI: "), uri,
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
                                 name("refers_to", "first_row"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), length.cast("string"),
        F.lit("\r\n\r\n"), http).cast("binary")


def write_archive(pages: DataFrame, folder: str, fetched: dt.datetime | None = None) -> None:
    """Store one record per page row in the tables ``heads`` and ``payloads`` under ``folder``.

    ``fetched`` is the date of the records; without it, it is now.

    A page has page_id, url and html; a null html is an empty payload, a null
    url an empty target.  Of the pages with equal payloads of at least
    ``REVISIT_BYTES``, the one with the smallest id is a response and the
    others are revisits of it; rows that repeat that id are responses too.
    Line breaks in a url are percent-encoded.  Other columns are ignored.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"))
    facts = stored(pages.select("page_id", "url", F.sha2(F.col("html").cast("binary"), 256).alias("digest"),
                                F.octet_length("html").cast("long").alias("payload_bytes"), F.monotonically_increasing_id().alias("row")), "page-facts")
    firsts = facts.groupBy("digest").agg(F.min(F.when(F.col("page_id").isNotNull(), F.struct("page_id", "row"))).alias("first")).select(
        "digest", F.col("first.page_id").alias("first_id"), F.col("first.row").alias("first_row"))
    other = (F.col("payload_bytes") >= REVISIT_BYTES) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    (facts.join(firsts, "digest").withColumn("refers_to", F.when(other, F.col("first_id")))
     .select("digest", _head(fetched or dt.datetime.now(dt.timezone.utc)).alias("head")).write.parquet(f"{folder}/heads"))
    # Ids may repeat with other payloads, so the digest is compared too.
    known = lambda column: F.coalesce(column, F.lit(-2**63)).alias("page_id")
    (pages.select(known("page_id"), "html", F.sha2(F.col("html").cast("binary"), 256).alias("digest"))
     .mapInArrow(_compressed, "page_id long, digest string, data binary")
     .join(firsts.select(known("first_id"), "digest"), ["page_id", "digest"], "left_semi")
     .select("digest", "data").dropDuplicates(["digest"]).write.parquet(f"{folder}/payloads"))


def _restored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import zstandard

    unpacker = zstandard.ZstdDecompressor()
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            records, payloads = [], []
            for head, digest, data in zip(*(part.column(n).to_pylist() for n in ("head", "digest", "data"))):
                payload = unpacker.decompress(data)
                if hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"damaged payload {digest}")
                payloads.append(payload)
                records.append(head + (b"" if b"\r\nWARC-Type: revisit\r\n" in head else payload) + _END)
            heads = [r.split(_END, 1)[0].decode() for r in records]
            yield pa.record_batch({"record": pa.array(records, pa.binary()), "head": pa.array(heads, pa.string()), "payload": pa.array(payloads, pa.binary())})


def read_archive(spark, folder: str) -> DataFrame:
    """The archive's records: ``record`` (exact bytes), ``head`` (its WARC fields) and ``payload`` (of a revisit: what it refers to)."""
    heads, payloads = spark.read.parquet(f"{folder}/heads"), spark.read.parquet(f"{folder}/payloads")
    return heads.join(payloads, "digest").mapInArrow(_restored, "record binary, head string, payload binary")


def record_facts(records: DataFrame) -> DataFrame:
    """What the records say: page_id, payload_bytes, payload_digest, record_type and refers_to."""
    field = lambda name, value: F.regexp_extract("head", f"\r\n{name}: {value}", 1)
    number = lambda name: F.expr("try_cast(nullif(x, '') as long)".replace("x", name))
    return (records.select("head", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"))
            .select("payload_bytes", "payload_digest", field("WARC-Type", "(\\w+)").alias("record_type"),
                    field("WARC-Record-ID", "<urn:page:(-?\\d+):").alias("own"), field("WARC-Refers-To", "<urn:page:(-?\\d+):").alias("other"))
            .select(number("own").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("other").alias("refers_to")))


def page_archive_report(spark, data_dir: str) -> DataFrame:
    """Archive ``pages`` in the shared folder, read the archive back and describe every record."""
    folder = scratch_folder(spark, "page-archive")
    write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return record_facts(read_archive(spark, folder))
