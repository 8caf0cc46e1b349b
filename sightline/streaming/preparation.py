"""Streaming preparation: clean sightings as they arrive.

Kept rows are appended to the prepared table and rejected rows, with the
first rule they fail, to a quarantine table beside it.  Lookups are static.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sightline.plans import prepare as pr
from sightline.sources.schemas import SIGHTINGS_SCHEMA
from sightline.streaming.sinks import read_batches, write_batch


def read_sighting_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None,
                         backlog_batches: int | None = None) -> DataFrame:
    """Stream of sightings from Parquet files arriving in ``landing_dir``.

    ``backlog_batches`` sets the files per batch so that the files there now make
    at most that many batches.  A large export has many files: one batch each
    would leave most cores idle and open the whole state once per file.
    """
    reader = spark.readStream.schema(SIGHTINGS_SCHEMA)
    if backlog_batches:
        landed = spark.read.schema(SIGHTINGS_SCHEMA).parquet(landing_dir).inputFiles()
        files_per_batch = max(1, -(-len(landed) // backlog_batches))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def start_preparation_stream(stream: DataFrame, taxon_names: DataFrame, areas: DataFrame,
                             prepared_dir: str, quarantine_dir: str, checkpoint_dir: str,
                             available_now: bool = True) -> StreamingQuery:
    """Start the stream; each micro-batch appends its kept rows to
    ``prepared_dir`` and its rejected rows to ``quarantine_dir``."""
    def process(batch: DataFrame, batch_id: int) -> None:
        # Two narrow passes cost less than keeping every flagged row for a second one.
        write_batch(pr.prepare_sightings(batch, taxon_names, areas), prepared_dir, batch_id)
        write_batch(pr.rejected_sightings(batch, areas), quarantine_dir, batch_id)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_prepared_stream_output(spark: SparkSession, prepared_dir: str) -> DataFrame:
    """All prepared rows the stream has written."""
    return read_batches(spark, prepared_dir, pr.PREPARED_COLUMNS)


def read_quarantine_output(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """All rejected rows the stream has written, with their reasons."""
    return read_batches(spark, quarantine_dir, pr.REJECTED_COLUMNS)
