"""Streaming counts over cleaned sightings, kept current as rows arrive.

The aggregation state lives in the checkpoint and is keyed by the report's
cells (taxon and month, or area and day with the set of taxa seen), so it has
one entry per cell, however many rows arrive.  There is no watermark: late
rows update counts already emitted.  Each micro-batch writes the cells it
changed (update mode) into its own batch folder; the current table is the
latest value of each cell.  A periodic compaction writes the current values
as a snapshot, after which readers only scan newer batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sightline.plans import prepare as pr
from sightline.streaming.sinks import compact_updates, latest_per_key, write_batch

TAXON_MONTH_CELL = ["taxon_id", "month_start"]
AREA_DAY_CELL = ["area_code", "event_date"]
_AREA_DAY_VALUES = ["n_obs", "n_taxa"]


def compact_taxon_month_counts(spark: SparkSession, updates_dir: str, snapshot: str) -> None:
    """Snapshot the current taxon-month counts so readers skip old batches."""
    compact_updates(spark, updates_dir, TAXON_MONTH_CELL, ["n_obs"], snapshot)


def compact_area_day_counts(spark: SparkSession, updates_dir: str, snapshot: str) -> None:
    """Snapshot the current area-day counts so readers skip old batches."""
    compact_updates(spark, updates_dir, AREA_DAY_CELL, _AREA_DAY_VALUES, snapshot)


def prepared_stream(stream: DataFrame, taxon_names: DataFrame, areas: DataFrame) -> DataFrame:
    """The prepared-sightings plan applied to a stream (stream-static joins)."""
    return pr.prepare_sightings(stream, taxon_names, areas)


def start_cell_counts(prepared: DataFrame, cell: Sequence[str], updates_dir: str,
                      checkpoint_dir: str, available_now: bool = True,
                      measures: Sequence[Column] = ()) -> StreamingQuery:
    """Running row count per cell of a streaming frame, and any further
    aggregates in ``measures``, written as updates."""
    counts = prepared.groupBy(*cell).agg(F.count(F.lit(1)).alias("n_obs"), *measures)

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, updates_dir, batch_id)

    writer = (counts.writeStream.outputMode("update").foreachBatch(process)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_taxon_month_counts(stream: DataFrame, taxon_names: DataFrame, areas: DataFrame,
                             updates_dir: str, checkpoint_dir: str,
                             available_now: bool = True) -> StreamingQuery:
    """Start the running count per taxon and month of cleaned sightings."""
    return start_cell_counts(prepared_stream(stream, taxon_names, areas),
                             ["taxon_id", "month_start"], updates_dir, checkpoint_dir,
                             available_now)


def current_taxon_month_counts(spark: SparkSession, updates_dir: str,
                               snapshot: str | None = None) -> DataFrame:
    """Current count per taxon and month from the stream's update log."""
    return latest_per_key(spark, updates_dir, ["taxon_id", "month_start"], ["n_obs"], snapshot)


def start_area_day_counts(stream: DataFrame, taxon_names: DataFrame, areas: DataFrame,
                          updates_dir: str, checkpoint_dir: str,
                          available_now: bool = True) -> StreamingQuery:
    """Start the running sightings and distinct taxa per area code and day.

    The state of an area's day is one entry with the taxa seen.  An entry per
    taxon would make the state nearly as long as the sightings themselves."""
    n_taxa = F.size(F.collect_set("taxon_id")).cast("long").alias("n_taxa")
    return start_cell_counts(prepared_stream(stream, taxon_names, areas), AREA_DAY_CELL,
                             updates_dir, checkpoint_dir, available_now, [n_taxa])


def current_area_day_counts(spark: SparkSession, updates_dir: str,
                            snapshot: str | None = None) -> DataFrame:
    """Current sightings and distinct taxa per area code and day."""
    return latest_per_key(spark, updates_dir, AREA_DAY_CELL, _AREA_DAY_VALUES, snapshot)
