"""Incremental preparation: append each new export batch's kept rows.

Batches are processed in arrival order.  A batch's kept rows are written
into the prepared table's folder for that batch (replacing any earlier,
interrupted attempt), and only then is the batch recorded in a ledger
table.  A restart skips recorded batches and redoes an unrecorded one, so
no batch is lost or doubled.  Lookups are deduplicated deterministically,
so a taxon gets the same name in every batch and the appended table equals
a full preparation of all rows received so far.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from sightline.plans import prepare as pr
from sightline.plans.params import STUDY_START
from sightline.streaming.sinks import read_batches, write_batch

LEDGER_SCHEMA = StructType([StructField("batch_id", LongType(), False),
                            StructField("recorded_at", TimestampType(), False)])


def open_ledger(spark: SparkSession, ledger_dir: str) -> None:
    """Create the ledger folder with an empty record file if it is new."""
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("ignore").parquet(f"{ledger_dir}/empty")


def done_batches(spark: SparkSession, ledger_dir: str) -> set[int]:
    """Batch ids recorded as complete (one small row per batch)."""
    ledger = (spark.read.schema(LEDGER_SCHEMA).option("recursiveFileLookup", "true")
              .parquet(ledger_dir))
    return {r.batch_id for r in ledger.select("batch_id").distinct().collect()}


def append_batch(spark: SparkSession, batch: DataFrame, batch_id: int,
                 taxon_names: DataFrame, areas: DataFrame, table_dir: str,
                 ledger_dir: str, start: dt.date = STUDY_START) -> bool:
    """Prepare one batch and append its kept rows; False if already done."""
    open_ledger(spark, ledger_dir)
    if batch_id in done_batches(spark, ledger_dir):
        return False
    write_batch(pr.prepare_sightings(batch, taxon_names, areas, start), table_dir, batch_id)
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    record = spark.createDataFrame([(batch_id, now)], LEDGER_SCHEMA)
    record.write.mode("overwrite").parquet(f"{ledger_dir}/batch-{batch_id:012d}")
    return True


def read_incremental_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The prepared table built from every appended batch."""
    return read_batches(spark, table_dir, pr.PREPARED_COLUMNS)
