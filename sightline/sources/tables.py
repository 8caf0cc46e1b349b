"""Parquet tables: where a named table lives and how it is read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.session import scratch_folder


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table; filters and projections push into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write the rows to the shared folder and read them back, which cuts their lineage.

    A lost executor then costs a reread, not a new computation.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
