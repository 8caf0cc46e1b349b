"""First sighting of each taxon in each area, kept right as rows arrive.

The state of a pair is its earliest date and that date's smallest id.  A pair
is emitted when it first appears and when a late row brings an earlier record;
rows that change nothing emit nothing.  The state has one small entry per pair,
however many rows arrive, and lives in the stream's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sightline.streaming.counts import prepared_stream
from sightline.streaming.sinks import BATCH_COLUMN, latest_per_key, write_batch

PAIR = ["taxon_id", "area"]
_RECORD = ["first_date", "first_obs_id"]


def _write_changed(records: DataFrame, updates_dir: str, batch_id: int) -> None:
    """Write the records that no earlier batch wrote.  A record only ever moves
    back in time, so one that was written before hasn't changed since."""
    if batch_id:
        log = records.sparkSession.read.parquet(updates_dir).where(F.col(BATCH_COLUMN).cast("long") < batch_id)
        records = records.join(log.select(*PAIR, *_RECORD), [*PAIR, *_RECORD], "left_anti")
    write_batch(records, updates_dir, batch_id)


def start_first_records(stream: DataFrame, taxon_names: DataFrame, areas: DataFrame, updates_dir: str,
                        checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start the watch over arriving sightings; each micro-batch writes the records that changed."""
    records = (prepared_stream(stream, taxon_names, areas).groupBy(*PAIR)
               .agg(F.min(F.struct(F.col("event_date").alias("first_date"), F.col("obs_id").alias("first_obs_id"))).alias("first"))
               .select(*PAIR, "first.*"))
    writer = (records.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda batch, batch_id: _write_changed(batch, updates_dir, batch_id)))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_first_records(spark: SparkSession, updates_dir: str) -> DataFrame:
    """The first record of every pair, from the stream's updates."""
    return latest_per_key(spark, updates_dir, PAIR, _RECORD)
