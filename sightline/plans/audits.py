"""Audits of the raw tables: profiles, key checks and inspection samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators.lookup import dedupe_lookup
from sightline.operators.quality import (candidate_key_audit, duplicate_keys,
                                         duplicate_versions, key_uniqueness,
                                         profile)
from sightline.operators.ranking import tail_rows
from sightline.sources.tables import read_table

LOOKUPS = ["taxon_names", "areas", "area_stats", "countries"]


def approx_key_uniqueness(df: DataFrame, key: str, lg_k: int = 18) -> DataFrame:
    """Exact row count against a HyperLogLog estimate of distinct keys (a
    NULL key counts as one value).

    Each task builds one compact, mergeable sketch of 2^lg_k registers
    (relative error about 1.04 / sqrt(2^lg_k), 0.2% at the default) whatever
    the input volume; only sketches cross the network.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(F.col(key), lg_k))
    has_null = F.coalesce(F.max(F.col(key).isNull().cast("int")), F.lit(0))
    return df.agg(F.count(F.lit(1)).alias("n_rows"),
                  (estimate + has_null).cast("double").alias("n_distinct_ids_est"))


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Profiles of several tables, one row per (table, column)."""
    out = None
    for name, df in tables.items():
        one = profile(df).select(F.lit(name).alias("table_name"), "*")
        out = one if out is None else out.unionByName(one)
    return out


def profile_sightings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile(read_table(spark, data_dir, "sightings"))


def profile_lookups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_tables({name: read_table(spark, data_dir, name) for name in LOOKUPS})


def sightings_id_uniqueness_job(spark, data_dir):
    return key_uniqueness(read_table(spark, data_dir, "sightings"), "obs_id")


def approx_distinct_obs_ids_job(spark, data_dir):
    return approx_key_uniqueness(read_table(spark, data_dir, "sightings"), "obs_id")


def duplicate_obs_ids_job(spark, data_dir):
    return duplicate_versions(read_table(spark, data_dir, "sightings"), "obs_id")


def taxon_name_duplicates_job(spark, data_dir):
    return duplicate_keys(read_table(spark, data_dir, "taxon_names"), "taxon_id")


def dedupe_taxon_names_job(spark, data_dir):
    return dedupe_lookup(read_table(spark, data_dir, "taxon_names"), "taxon_id", "taxon_name")


def area_lookup_key_audit_job(spark, data_dir):
    return candidate_key_audit(read_table(spark, data_dir, "areas"), ["area_name", "area_code"])


def taxon_names_tail_job(spark, data_dir):
    return tail_rows(read_table(spark, data_dir, "taxon_names"), 20, ["taxon_id", "taxon_name"])
