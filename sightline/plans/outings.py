"""Outings: which taxa an observer recorded in one area on one day.

More observers report more birds, so raw counts grow with the crowd.  Reports
over outings tell the two apart, and show which birds keep company.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators.trends import linear_trend
from sightline.plans.descriptive import complete_years
from sightline.plans.prepare import prepared_from
from sightline.session import scratch_folder
from sightline.sources.delimited import write_table
from sightline.sources.tables import read_table, table_path


def outings(prepared: DataFrame, observers: DataFrame) -> DataFrame:
    """One row per observer, day and area with the sorted list of its ``taxa``.

    Both tables are reduced to distinct rows before they meet, so ids that
    repeat on both sides don't multiply.  A list is never longer than the
    number of species.  Sightings without a known observer are left out.
    """
    seen = complete_years(prepared).select("obs_id", "event_date", "area", "taxon_id").distinct()
    known = observers.where(F.col("observer_id").isNotNull()).select("obs_id", "observer_id").distinct()
    return (seen.join(known, "obs_id").groupBy("observer_id", "event_date", "area")
            .agg(F.sort_array(F.collect_set("taxon_id")).alias("taxa")))


def outing_counts(trips: DataFrame) -> DataFrame:
    """Outings per year and taxon, and per year with a null taxon for all of them."""
    return (trips.select(F.year("event_date").alias("year"), F.explode(F.array_append("taxa", F.lit(None))).alias("taxon_id"))
            .groupBy("year", "taxon_id").agg(F.count(F.lit(1)).alias("n_outings")))


def yearly_shares(counts: DataFrame) -> DataFrame:
    """Each taxon's share of the outings of every year, 0 where it was missing.

    ``counts`` comes from :func:`outing_counts`; it is read twice, so it
    should be a stored table.
    """
    whole = F.col("taxon_id").isNull()
    years = counts.where(whole).select(F.collect_list(F.struct("year", F.col("n_outings").alias("all_outings")))).scalar()
    taxa = counts.where(~whole).groupBy("taxon_id").agg(
        F.map_from_entries(F.collect_list(F.struct("year", "n_outings"))).alias("_seen"))
    points = taxa.select("taxon_id", "_seen", F.inline(years))
    found = F.coalesce(F.try_element_at("_seen", F.col("year")), F.lit(0))
    return points.select("taxon_id", "year", found.alias("n_outings"), "all_outings",
                         (found / F.col("all_outings")).alias("share"))


def effort_corrected_trends(shares: DataFrame) -> DataFrame:
    """Linear trend of each taxon's share of all outings."""
    fits = linear_trend(shares, "year", "share", by=["taxon_id"], also={"n_outings": F.sum("n_outings")})
    return fits.select("taxon_id", "n_outings", "n_years", "slope", "p_value")


def pair_counts(trips: DataFrame) -> DataFrame:
    """Outings per two taxa: taxon_a, taxon_b, n_together.

    A taxon paired with itself counts its own outings, and the row of two
    nulls counts all.  Outings with the same taxa are counted first, so each
    list is paired off once however often it occurs.
    """
    lists = trips.groupBy("taxa").agg(F.count(F.lit(1)).alias("_n"))
    firsts = lists.select("_n", "taxa", F.posexplode("taxa").alias("_at", "taxon_a"))
    pairs = firsts.select("_n", "taxon_a", F.explode(F.expr("slice(taxa, _at + 1, size(taxa))")).alias("taxon_b"))
    none = F.lit(None).cast("long")
    return (pairs.unionByName(lists.select("_n", none.alias("taxon_a"), none.alias("taxon_b")))
            .groupBy("taxon_a", "taxon_b").agg(F.sum("_n").alias("n_together")))


def taxa_seen_together(counts: DataFrame) -> DataFrame:
    """Every two taxa that shared an outing, with how much more often than by chance they met.

    ``counts`` comes from :func:`pair_counts` and should be a stored table.
    """
    every = counts.where(F.col("taxon_a").isNull()).select("n_together").scalar()
    alone = counts.where("taxon_a = taxon_b")
    n_of = lambda end: alone.select(F.col("taxon_a").alias(f"taxon_{end}"), F.col("n_together").alias(f"n_{end}"))
    pairs = counts.where("taxon_a < taxon_b").join(n_of("a"), "taxon_a").join(n_of("b"), "taxon_b")
    by_chance = F.col("n_a").cast("double") * F.col("n_b")
    return pairs.select("taxon_a", "taxon_b", "n_together", "n_a", "n_b",
                        (F.col("n_together").cast("double") * every / by_chance).alias("lift"))


# ---------------------------------------------------------------- entry points

def _stored(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    write_table(df, table_path(out_dir, name))
    return read_table(df.sparkSession, out_dir, name)


def _outings_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return outings(prepared_from(spark, data_dir), read_table(spark, data_dir, "sighting_observers"))


def effort_corrected_trends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the yearly shares as the table ``outing_shares`` and return their trends."""
    out_dir = scratch_folder(spark, "outing-shares")
    counts = _stored(outing_counts(_outings_from(spark, data_dir)), out_dir, "outing_counts")
    return effort_corrected_trends(_stored(yearly_shares(counts), out_dir, "outing_shares"))


def taxa_seen_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out_dir = scratch_folder(spark, "taxa-together")
    return taxa_seen_together(_stored(pair_counts(_outings_from(spark, data_dir)), out_dir, "pair_counts"))
