"""Idempotent per-batch writes and reading their results back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def batch_path(root: str, batch_id: int) -> str:
    """Folder of one micro-batch's output."""
    return f"{root.rstrip('/')}/{BATCH_COLUMN}={batch_id:012d}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows, replacing an earlier attempt of the
    same batch."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema_columns: Sequence[str]) -> DataFrame:
    """All rows written by :func:`write_batch`, without the batch column."""
    return spark.read.parquet(root).select(*schema_columns)


def latest_per_key(spark: SparkSession, root: str, keys: Sequence[str],
                   values: Sequence[str], snapshot: str | None = None) -> DataFrame:
    """Current value of each key from a log of update batches: the row of
    the highest batch id.  A partial aggregate, so hot keys stay cheap.

    With a ``snapshot`` written by :func:`compact_updates`, only batches
    after the snapshot are read (partition pruning on the batch id) and
    combined with it.
    """
    log = spark.read.parquet(root).withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("long"))
    if snapshot is not None:
        base = spark.read.parquet(snapshot)
        # A snapshot of an empty log covers no batch.
        covered = F.coalesce(base.select(F.max(BATCH_COLUMN)).scalar(), F.lit(-1))
        log = log.where(F.col(BATCH_COLUMN) > covered).unionByName(
            base.select(*keys, *values, F.col(BATCH_COLUMN).cast("long")))
    latest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN))
    return (log.groupBy(*keys).agg(latest.alias("_v"))
            .select(*keys, *[F.col("_v")[v].alias(v) for v in values]))


def compact_updates(spark: SparkSession, root: str, keys: Sequence[str],
                    values: Sequence[str], snapshot: str) -> None:
    """Write the current value of every key, tagged with the last batch id
    it covers, to ``snapshot`` (replacing an earlier snapshot there).

    Readers then skip the batches the snapshot covers.  Nothing is deleted;
    covered batch folders can be retired by the table's retention policy.
    """
    log = spark.read.parquet(root)
    last = log.select(F.max(F.col(BATCH_COLUMN).cast("long"))).scalar()
    current = latest_per_key(spark, root, keys, values)
    current.withColumn(BATCH_COLUMN, last).write.mode("overwrite").parquet(snapshot)
