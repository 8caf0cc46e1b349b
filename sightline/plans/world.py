"""World counts: pre-aggregated sightings per country, taxon and month.

Preparation attaches country codes and names by a left join, so counts of
unknown countries stay (with NULL names) and a code listed twice in the
country lookup yields two rows.  Reports sum the counts, never count rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.functions.dates import period_label, repair_dates
from sightline.operators.aggregate import count_by, sum_by, with_group_scale_joined
from sightline.operators.lookup import broadcast_if_bounded
from sightline.operators.quality import join_audit, repeated_cells
from sightline.operators.ranking import top_k, top_k_per_group
from sightline.plans.params import WORLD_FOCUS_TAXON, WORLD_TAXA
from sightline.sources.tables import read_table

PREPARED_COUNT_COLUMNS = ["country_code", "taxon_id", "month_label", "n_obs",
                          "iso2", "iso3", "country_name"]
FRAME_COLUMNS = ["taxon_id", "month_label", "country_code", "iso3", "country_name", "n_obs"]


def prepare_monthly_counts(counts: DataFrame, countries: DataFrame) -> DataFrame:
    """Attach country codes and names; unknown countries stay with NULL names."""
    lookup = broadcast_if_bounded(countries.select("iso2", "iso3", "country_name"))
    joined = counts.join(lookup, counts["country_code"] == lookup["iso2"], "left")
    return joined.select(*PREPARED_COUNT_COLUMNS)


def country_join_audit(counts: DataFrame, countries: DataFrame) -> DataFrame:
    """Rows before and after attaching countries; unknown countries stay."""
    return join_audit(counts, countries, "country_code", "iso2", "left")


def home_country(sightings: DataFrame) -> DataFrame:
    """The country code on most sightings, the first by code point among equals; no row without any code."""
    known = sightings.where(F.col("country_code").isNotNull())
    return top_k(count_by(known, ["country_code"]), "n_obs", ["country_code"], 1).select("country_code")


def reconcile_world_counts(sightings: DataFrame, counts: DataFrame) -> DataFrame:
    """Sightings of the home country beside its world counts, per taxon and month.

    Sightings are taken as exported, each id once per taxon and month; exact
    repeats among the world counts are counted once.  The two sides are
    stacked and summed rather than joined, so a null taxon or month is a
    cell like any other.
    """
    cell, home = ["taxon_id", "month_label"], home_country(sightings).scalar()
    at_home = F.col("country_code") == home
    seen = (repair_dates(sightings.where(at_home)).select("taxon_id", period_label(F.col("month_start")).alias("month_label"), "obs_id")
            .distinct().select(*cell, F.lit(1).cast("long").alias("n_sightings"), F.lit(0).cast("long").alias("n_world")))
    world = (counts.where(at_home).select(*cell, "n_obs").distinct()
             .select(*cell, F.lit(0).cast("long").alias("n_sightings"), F.coalesce("n_obs", F.lit(0)).alias("n_world")))
    both = seen.unionByName(world).groupBy(*cell).agg(F.sum("n_sightings").alias("n_sightings"), F.sum("n_world").alias("n_world"))
    return both.withColumn("difference", F.col("n_sightings") - F.col("n_world"))


def _of_taxa(df: DataFrame, taxa: Sequence[int]) -> DataFrame:
    return df.where(F.col("taxon_id").isin([int(t) for t in taxa]))


def world_by_country(prepared: DataFrame, taxon: int = WORLD_FOCUS_TAXON) -> DataFrame:
    """Summed world counts of one taxon per country name."""
    return sum_by(_of_taxa(prepared, [taxon]), ["country_name"], "n_obs")


def world_by_month(prepared: DataFrame, taxon: int = WORLD_FOCUS_TAXON) -> DataFrame:
    """Summed world counts of one taxon per month label."""
    return sum_by(_of_taxa(prepared, [taxon]), ["month_label"], "n_obs")


def migration_frames(prepared: DataFrame) -> DataFrame:
    """Each count row as a map frame, with one colour scale per taxon.

    Rows are not re-aggregated, so a taxon can hold a large share of them;
    its scale is a per-taxon partial aggregate joined back, not a window.
    """
    return with_group_scale_joined(prepared.select(*FRAME_COLUMNS), "n_obs", ["taxon_id"])


def world_migration_frames(prepared: DataFrame,
                           taxa: Sequence[int] = WORLD_TAXA) -> DataFrame:
    """Map frames of the chosen taxa, each with its own colour scale."""
    return migration_frames(_of_taxa(prepared, taxa))


def world_by_country_all_taxa(prepared: DataFrame) -> DataFrame:
    """Summed world counts per taxon and country name."""
    return sum_by(prepared, ["taxon_id", "country_name"], "n_obs")


def world_taxon_month_totals(prepared: DataFrame) -> DataFrame:
    """Summed world counts per taxon and month label."""
    return sum_by(prepared, ["taxon_id", "month_label"], "n_obs")


def world_top_countries_per_taxon(prepared: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` countries with the largest summed counts of each taxon."""
    sums = world_by_country_all_taxa(prepared).where(F.col("n_obs").isNotNull())
    return top_k_per_group(sums, ["taxon_id"], "n_obs", ["country_name"], k).select(
        "taxon_id", "country_name", "n_obs")


def world_country_month_share(prepared: DataFrame) -> DataFrame:
    """Each country's share of a taxon's world count per month.

    Counts are summed per (taxon, month, country name) first; the month
    total is a window over those sums, so a window group holds at most one
    row per country whatever the volume.  Months whose total is NULL or 0
    get a NULL share.
    """
    sums = sum_by(prepared, ["taxon_id", "month_label", "country_name"], "n_obs")
    total = F.sum("n_obs").over(Window.partitionBy("taxon_id", "month_label"))
    return (sums.withColumn("month_total", total)
            .withColumn("share", F.try_divide(F.col("n_obs").cast("double"),
                                              F.col("month_total").cast("double"))))


def world_count_duplicates(counts: DataFrame) -> DataFrame:
    """Count cells held by several rows, and whether their counts agree."""
    return repeated_cells(counts, ["country_code", "taxon_id", "month_label"], "n_obs")


# ---------------------------------------------------------------- entry points

def _raw(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "monthly_counts"),
            read_table(spark, data_dir, "countries"))


def prepared_counts_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared world counts built from the raw tables of ``data_dir``."""
    return prepare_monthly_counts(*_raw(spark, data_dir))


def prepare_monthly_counts_job(spark, data_dir):
    return prepared_counts_from(spark, data_dir)


def country_join_audit_job(spark, data_dir):
    return country_join_audit(*_raw(spark, data_dir))


def world_by_country_job(spark, data_dir):
    return world_by_country(prepared_counts_from(spark, data_dir))


def world_by_month_job(spark, data_dir):
    return world_by_month(prepared_counts_from(spark, data_dir))


def world_migration_frames_job(spark, data_dir):
    return world_migration_frames(prepared_counts_from(spark, data_dir))


def world_by_country_all_taxa_job(spark, data_dir):
    return world_by_country_all_taxa(prepared_counts_from(spark, data_dir))


def world_taxon_month_totals_job(spark, data_dir):
    return world_taxon_month_totals(prepared_counts_from(spark, data_dir))


def world_migration_frames_all_taxa_job(spark, data_dir):
    return migration_frames(prepared_counts_from(spark, data_dir))


def world_top_countries_per_taxon_job(spark, data_dir):
    return world_top_countries_per_taxon(prepared_counts_from(spark, data_dir))


def world_count_duplicates_job(spark, data_dir):
    return world_count_duplicates(read_table(spark, data_dir, "monthly_counts"))


def world_country_month_share_job(spark, data_dir):
    return world_country_month_share(prepared_counts_from(spark, data_dir))


def reconcile_world_counts_job(spark, data_dir):
    return reconcile_world_counts(read_table(spark, data_dir, "sightings"), read_table(spark, data_dir, "monthly_counts"))
