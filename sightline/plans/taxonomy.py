"""A taxonomy lookup read out of the sightings themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.session import scratch_folder
from sightline.sources.delimited import write_table
from sightline.sources.tables import read_table, table_path

TAXONOMY_COLUMNS = ["scientific_name", "taxon_rank", "kingdom", "phylum", "taxon_class",
                    "taxon_order", "family", "genus"]


def build_taxonomy(raw: DataFrame) -> DataFrame:
    """One row per taxon id with the version of its eight taxonomy columns
    that most of its rows carry.

    All eight values come from one real row.  Of equally frequent versions
    the smallest is taken, column by column, null last; a version without
    any value is taken only if the taxon has no other.  ``n_versions``
    leaves that one out: above 1 it marks a conflict.

    Rows are counted per version first, map-side, so a taxon that holds much
    of the table reaches the second aggregate as a few versions.
    """
    versions = (raw.where(F.col("taxon_id").isNotNull())
                .groupBy("taxon_id", *TAXONOMY_COLUMNS).agg(F.count(F.lit(1)).alias("_n")))
    blank = F.coalesce(*TAXONOMY_COLUMNS).isNull()
    order = F.struct(blank.alias("blank"), (-F.col("_n")).alias("n"),
                     *[part for c in TAXONOMY_COLUMNS for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    best = versions.groupBy("taxon_id").agg(F.min(order).alias("_best"), F.sum("_n").cast("long").alias("n_rows"),
                                            F.count_if(~blank).alias("n_versions"))
    return best.select("taxon_id", *[f"_best.{c}" for c in TAXONOMY_COLUMNS], "n_rows", "n_versions")


def build_taxonomy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the taxonomy lookup and return it as written."""
    out_dir = scratch_folder(spark, "taxonomy")
    write_table(build_taxonomy(read_table(spark, data_dir, "sightings")), table_path(out_dir, "taxonomy"))
    return read_table(spark, out_dir, "taxonomy")
