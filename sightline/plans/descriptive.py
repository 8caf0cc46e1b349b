"""Descriptive reports over prepared sightings.

Each builder takes the prepared sightings (see :mod:`sightline.plans.prepare`)
and returns a small aggregated DataFrame: rankings, map tables with a colour
scale, calendar series, seasonal spreads, means of non-empty cells and
per-area correlations.  Single-taxon reports take the taxon as a parameter;
the ``all_taxa`` variants compute the same thing for every taxon in one job.

Complete-year reports keep rows with ``event_date`` before the end date.
The redundant test on ``year`` lets a prepared table partitioned by year
skip whole partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.functions.dates import as_date, repair_dates
from sightline.functions.stats import pearson_r
from sightline.operators.aggregate import (count_and_distinct, count_by,
                                           mean_of_counts, row_count)
from sightline.operators.lookup import broadcast_if_bounded
from sightline.operators.maps import map_frames, map_table
from sightline.operators.ranking import head_rows, top_k, top_k_per_group
from sightline.operators.summary import box_stats, summarize
from sightline.plans.params import COMPLETE_END, FOCUS_TAXON, FOCUS_YEAR
from sightline.plans.prepare import prepared_from
from sightline.sources.tables import read_table

BOX_COLUMNS = ["q1", "median", "q3", "lower_whisker", "upper_whisker", "is_outlier"]


# ------------------------------------------------------------------ row filters

def complete_years(prepared: DataFrame, end: str | dt.date = COMPLETE_END) -> DataFrame:
    """Rows dated before ``end`` (the complete years of the study).

    ``year`` is the year of ``event_date``, so a year boundary is a test on
    ``year`` alone, which also prunes year partitions and works on the
    count cube.
    """
    end = as_date(end)
    if (end.month, end.day) == (1, 1):
        return prepared.where(F.col("year") < end.year)
    return prepared.where((F.col("year") <= end.year) & (F.col("event_date") < F.lit(end)))


def in_year(prepared: DataFrame, year: int = FOCUS_YEAR) -> DataFrame:
    """Rows of one calendar year (``year`` is the year of ``event_date``)."""
    return prepared.where(F.col("year") == year)


def of_taxon(df: DataFrame, taxon: int = FOCUS_TAXON) -> DataFrame:
    """Rows of one taxon."""
    return df.where(F.col("taxon_id") == F.lit(taxon).cast("long"))


# ------------------------------------------------------------- area reports

def top_areas(prepared: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` areas with the most sightings in complete years."""
    return top_k(count_by(complete_years(prepared), ["area"]), "n_obs", ["area"], k)


def area_counts(prepared: DataFrame) -> DataFrame:
    """Sightings per area and area code in complete years."""
    return count_by(complete_years(prepared), ["area", "area_code"])


def area_counts_map(prepared: DataFrame) -> DataFrame:
    """Map table: sightings per area with a colour scale from 0 to the largest count."""
    return map_table(area_counts(prepared), "area_code", "area", "n_obs")


def stats_table(area_stats: DataFrame) -> DataFrame:
    """Area statistics (surface, population), broadcast when small."""
    return broadcast_if_bounded(area_stats.select("stats_code", "surface", "population"))


def area_covariates(prepared: DataFrame, area_stats: DataFrame) -> DataFrame:
    """Counts per area beside the area's surface and population (areas
    without a stats row are left out)."""
    counts = area_counts(prepared)
    stats = stats_table(area_stats)
    joined = counts.join(stats, counts["area_code"] == stats["stats_code"], "inner")
    return joined.select("area", "area_code", "n_obs", "surface", "population")


def area_correlations(prepared: DataFrame, area_stats: DataFrame) -> DataFrame:
    """Pearson r of per-area sightings with population and with surface."""
    cov = area_covariates(prepared, area_stats)
    return cov.agg(F.count(F.lit(1)).alias("n_areas"),
                   pearson_r("n_obs", "population").alias("r_population"),
                   pearson_r("n_obs", "surface").alias("r_surface"))


def population_map(prepared: DataFrame, area_stats: DataFrame) -> DataFrame:
    """Map table: population of each area with sightings and a stats row, one scale."""
    return map_table(area_covariates(prepared, area_stats), "area_code", "area", "population")


def area_taxon_counts(prepared: DataFrame) -> DataFrame:
    """The shared count table behind the area and species reports."""
    return count_by(complete_years(prepared), ["area", "area_code", "taxon_id", "taxon_name"])


def top_taxa(prepared: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` most sighted taxa in complete years, with their names."""
    counts = count_by(complete_years(prepared), ["taxon_id", "taxon_name"])
    return top_k(counts, "n_obs", ["taxon_id"], k)


def top_taxa_per_area(prepared: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` most sighted taxa of each area, numbered by rank."""
    ranked = top_k_per_group(area_taxon_counts(prepared), ["area"], "n_obs",
                             ["taxon_id"], k, rank_col="rank_in_area")
    return ranked.select("area", "taxon_id", "n_obs", "rank_in_area")


def top_areas_per_taxon(prepared: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` areas where each taxon was sighted most."""
    ranked = top_k_per_group(area_taxon_counts(prepared), ["taxon_id"], "n_obs", ["area"], k)
    return ranked.select("taxon_id", "area", "area_code", "n_obs")


def taxon_area_correlations(prepared: DataFrame, area_stats: DataFrame) -> DataFrame:
    """Per taxon, Pearson r of its per-area counts with population and surface."""
    counts = area_taxon_counts(prepared)
    stats = stats_table(area_stats)
    joined = counts.join(stats, counts["area_code"] == stats["stats_code"], "inner")
    return joined.groupBy("taxon_id").agg(
        F.count(F.lit(1)).alias("n_areas"),
        pearson_r("n_obs", "population").alias("r_population"),
        pearson_r("n_obs", "surface").alias("r_surface"))


def area_monthly_series(prepared: DataFrame) -> DataFrame:
    """Sightings and distinct taxa per area and calendar month, all prepared rows."""
    return count_and_distinct(prepared, ["area", "area_code", "month_start"], "taxon_id")


def taxon_richness_by_area_year(prepared: DataFrame) -> DataFrame:
    """Distinct taxa and sightings per area and year in complete years."""
    out = count_and_distinct(complete_years(prepared), ["area", "area_code", "year"], "taxon_id")
    return out.select("area", "area_code", "year", "n_taxa", "n_obs")


# Keys of the count cube: everything the descriptive reports group or filter
# on, without the per-sighting detail.
CUBE_KEYS = ["taxon_id", "taxon_name", "area", "area_code", "year", "month", "month_start"]


def count_cube(prepared: DataFrame) -> DataFrame:
    """Prepared rows counted per taxon, area and month (column ``_rows``).

    Every descriptive report except the row samples can be computed from
    this table instead of the sightings, and it is orders of magnitude
    smaller: its size is bounded by taxa x areas x months, not by volume.
    """
    return count_by(prepared, CUBE_KEYS, name="_rows")


def approx_distinct_taxa_by_area(prepared: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact rows and a HyperLogLog estimate of distinct taxa per area.

    Each task keeps one compact sketch per area (relative error about
    1.04 / sqrt(2^lg_k), under 1% at the default), so a hot area costs no
    more memory than a quiet one and no per-taxon rows are shuffled.
    """
    return complete_years(prepared).groupBy("area").agg(
        row_count(prepared).alias("n_obs"),
        F.hll_sketch_estimate(F.hll_sketch_agg("taxon_id", lg_k)).cast("double")
        .alias("n_taxa_est"))


def approx_taxon_month_quantiles(prepared: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of each taxon's monthly counts from a
    mergeable quantile sketch."""
    monthly = count_by(prepared, ["taxon_id", "month_start"])
    q = F.percentile_approx("n_obs", [0.5, 0.9], accuracy)
    return (monthly.groupBy("taxon_id")
            .agg(F.count(F.lit(1)).alias("n_months"), q.alias("_q"))
            .select("taxon_id", "n_months", F.col("_q")[0].alias("p50_est"),
                    F.col("_q")[1].alias("p90_est")))


def first_prepared_rows(prepared: DataFrame, n: int = 20) -> DataFrame:
    """Inspection sample: the ``n`` prepared rows with the smallest ids."""
    return head_rows(prepared, n, ["obs_id"])


def family_area_counts(prepared: DataFrame) -> DataFrame:
    """Sightings and distinct taxa per family and area over complete years
    (a NULL family is a group of its own)."""
    out = count_and_distinct(complete_years(prepared), ["family", "area", "area_code"], "taxon_id")
    return out.select("family", "area", "area_code", "n_obs", "n_taxa")


def taxon_peak_months(prepared: DataFrame) -> DataFrame:
    """Each taxon's busiest month of the year, pooled over complete years,
    with its count and its share of the taxon's sightings.  Ties go to the
    earliest month.  A taxon has at most twelve month rows, so the window
    over a taxon is small whatever the volume."""
    monthly = count_by(complete_years(prepared), ["taxon_id", "month"])
    with_total = monthly.withColumn("n_total", F.sum("n_obs").over(Window.partitionBy("taxon_id")))
    peak = top_k_per_group(with_total, ["taxon_id"], "n_obs", ["month"], 1)
    return peak.select("taxon_id", F.col("month").alias("peak_month"), "n_obs", "n_total",
                       (F.col("n_obs") / F.col("n_total")).alias("share"))


def area_season_peaks(prepared: DataFrame) -> DataFrame:
    """For each area and taxon, the month of the year with the most
    sightings, pooled over complete years (ties go to the earliest month),
    with its count and the area's total for the taxon.  Groups hold at most
    twelve month rows."""
    monthly = count_by(complete_years(prepared), ["area", "area_code", "taxon_id", "month"])
    with_total = monthly.withColumn(
        "n_total", F.sum("n_obs").over(Window.partitionBy("area", "area_code", "taxon_id")))
    peak = top_k_per_group(with_total, ["area", "area_code", "taxon_id"], "n_obs", ["month"], 1)
    return peak.select("area", "area_code", "taxon_id", F.col("month").alias("peak_month"),
                       "n_obs", "n_total")


# ------------------------------------------------------------ focus taxon

def taxon_by_area(prepared: DataFrame, taxon: int = FOCUS_TAXON) -> DataFrame:
    """Sightings of one taxon per area in complete years."""
    return count_by(of_taxon(complete_years(prepared), taxon), ["area", "area_code"])


def taxon_top_areas(prepared: DataFrame, taxon: int = FOCUS_TAXON, k: int = 20) -> DataFrame:
    """The ``k`` areas with the most sightings of one taxon."""
    return top_k(taxon_by_area(prepared, taxon), "n_obs", ["area"], k)


def taxon_by_year(prepared: DataFrame, taxon: int = FOCUS_TAXON) -> DataFrame:
    """Sightings of one taxon per year in complete years (empty years absent)."""
    return count_by(of_taxon(complete_years(prepared), taxon), ["year"])


def taxon_by_month(prepared: DataFrame, taxon: int = FOCUS_TAXON) -> DataFrame:
    """Sightings of one taxon per calendar month in complete years."""
    return count_by(of_taxon(complete_years(prepared), taxon), ["month_start"])


def taxon_year_frames(prepared: DataFrame, taxon: int = FOCUS_TAXON) -> DataFrame:
    """Animated map data: one taxon per year and area, one scale for all years."""
    counts = count_by(of_taxon(complete_years(prepared), taxon), ["year", "area", "area_code"])
    return map_frames(counts, "year", "area_code", "area", "n_obs")


def taxon_season_frames(prepared: DataFrame, taxon: int = FOCUS_TAXON) -> DataFrame:
    """Animated map data: one taxon per month of the year and area, years pooled."""
    counts = count_by(of_taxon(complete_years(prepared), taxon), ["month", "area", "area_code"])
    return map_frames(counts, "month", "area_code", "area", "n_obs")


def taxon_year_map(prepared: DataFrame, taxon: int = FOCUS_TAXON,
                   year: int = FOCUS_YEAR) -> DataFrame:
    """Map data for one taxon in one year, scaled on that year alone."""
    counts = count_by(of_taxon(in_year(prepared, year), taxon), ["area", "area_code"])
    return map_table(counts, "area_code", "area", "n_obs")


def taxon_months_in_year(prepared: DataFrame, taxon: int = FOCUS_TAXON,
                         year: int = FOCUS_YEAR) -> DataFrame:
    """Sightings of one taxon per month of one year."""
    return count_by(of_taxon(in_year(prepared, year), taxon), ["month"])


def taxon_by_year_and_month(prepared: DataFrame, taxon: int = FOCUS_TAXON) -> DataFrame:
    """Sightings of one taxon per year and month of the year."""
    return count_by(of_taxon(complete_years(prepared), taxon), ["year", "month"])


def taxon_seasonality_box(prepared: DataFrame, taxon: int = FOCUS_TAXON) -> DataFrame:
    """Box-plot data: spread across years of each month's count of one taxon."""
    points = taxon_by_year_and_month(prepared, taxon)
    return box_stats(points, "n_obs", ["month"], ["year"]).select(
        "year", "month", "n_obs", *BOX_COLUMNS)


def taxon_month_means(prepared: DataFrame, taxon: int = FOCUS_TAXON,
                      year: int = FOCUS_YEAR) -> DataFrame:
    """Per month of one year, one taxon's mean count over the areas that saw it."""
    rows = of_taxon(in_year(prepared, year), taxon)
    return mean_of_counts(rows, ["area", "month"], ["month"], "n_areas", "mean_per_area")


def taxon_month_means_summary(prepared: DataFrame, taxon: int = FOCUS_TAXON,
                              year: int = FOCUS_YEAR) -> DataFrame:
    """Summary statistics of :func:`taxon_month_means`."""
    return summarize(taxon_month_means(prepared, taxon, year), "mean_per_area")


def taxon_area_means(prepared: DataFrame, taxon: int = FOCUS_TAXON,
                     year: int = FOCUS_YEAR) -> DataFrame:
    """Per area, one taxon's mean monthly count in one year over months with sightings."""
    rows = of_taxon(in_year(prepared, year), taxon)
    return mean_of_counts(rows, ["area", "area_code", "month"], ["area", "area_code"],
                          "n_months", "mean_per_month")


def taxon_area_means_summary(prepared: DataFrame, taxon: int = FOCUS_TAXON,
                             year: int = FOCUS_YEAR) -> DataFrame:
    """Summary statistics of :func:`taxon_area_means`."""
    return summarize(taxon_area_means(prepared, taxon, year), "mean_per_month")


# --------------------------------------------------------------- every taxon

def all_taxa_year_frames(prepared: DataFrame) -> DataFrame:
    """Per taxon, year and area counts with one colour scale per taxon."""
    counts = count_by(complete_years(prepared), ["taxon_id", "year", "area", "area_code"])
    return map_frames(counts, "year", "area_code", "area", "n_obs", by=["taxon_id"])


def all_taxa_season_frames(prepared: DataFrame) -> DataFrame:
    """Per taxon, month-of-year and area counts with one colour scale per taxon."""
    counts = count_by(complete_years(prepared), ["taxon_id", "month", "area", "area_code"])
    return map_frames(counts, "month", "area_code", "area", "n_obs", by=["taxon_id"])


def all_taxa_seasonality_box(prepared: DataFrame) -> DataFrame:
    """Box-plot data of every taxon's monthly counts across years."""
    points = count_by(complete_years(prepared), ["taxon_id", "year", "month"])
    return box_stats(points, "n_obs", ["taxon_id", "month"], ["year"]).select(
        "taxon_id", "year", "month", "n_obs", *BOX_COLUMNS)


def all_taxa_month_means(prepared: DataFrame, year: int = FOCUS_YEAR) -> DataFrame:
    """Per taxon and month of one year, the mean count over areas that saw it."""
    return mean_of_counts(in_year(prepared, year), ["taxon_id", "area", "month"],
                          ["taxon_id", "month"], "n_areas", "mean_per_area")


def all_taxa_month_means_summary(prepared: DataFrame, year: int = FOCUS_YEAR) -> DataFrame:
    """Per taxon, summary statistics of its monthly mean-per-area values."""
    return summarize(all_taxa_month_means(prepared, year), "mean_per_area", by=["taxon_id"])


def all_taxa_area_means(prepared: DataFrame, year: int = FOCUS_YEAR) -> DataFrame:
    """Per taxon and area, the mean monthly count in one year over months seen."""
    return mean_of_counts(in_year(prepared, year), ["taxon_id", "area", "area_code", "month"],
                          ["taxon_id", "area", "area_code"], "n_months", "mean_per_month")


# ------------------------------------------------------------ raw-date counts

def raw_counts_by_year(raw: DataFrame) -> DataFrame:
    """Rows per year of the raw date text, before cleaning (NULL year is a
    group of its own)."""
    return count_by(repair_dates(raw), ["year"])


# ---------------------------------------------------------------- entry points

def _stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "area_stats")


def raw_counts_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_counts_by_year(read_table(spark, data_dir, "sightings"))


def top_areas_job(spark, data_dir):
    return top_areas(prepared_from(spark, data_dir))


def area_counts_map_job(spark, data_dir):
    return area_counts_map(prepared_from(spark, data_dir))


def area_covariates_job(spark, data_dir):
    return area_covariates(prepared_from(spark, data_dir), _stats(spark, data_dir))


def area_correlations_job(spark, data_dir):
    return area_correlations(prepared_from(spark, data_dir), _stats(spark, data_dir))


def population_map_job(spark, data_dir):
    return population_map(prepared_from(spark, data_dir), _stats(spark, data_dir))


def top_taxa_job(spark, data_dir):
    return top_taxa(prepared_from(spark, data_dir))


def area_taxon_counts_job(spark, data_dir):
    return area_taxon_counts(prepared_from(spark, data_dir))


def top_taxa_per_area_job(spark, data_dir):
    return top_taxa_per_area(prepared_from(spark, data_dir))


def top_areas_per_taxon_job(spark, data_dir):
    return top_areas_per_taxon(prepared_from(spark, data_dir))


def taxon_area_correlations_job(spark, data_dir):
    return taxon_area_correlations(prepared_from(spark, data_dir), _stats(spark, data_dir))


def area_monthly_series_job(spark, data_dir):
    return area_monthly_series(prepared_from(spark, data_dir))


def taxon_richness_by_area_year_job(spark, data_dir):
    return taxon_richness_by_area_year(prepared_from(spark, data_dir))


def approx_distinct_taxa_by_area_job(spark, data_dir):
    return approx_distinct_taxa_by_area(prepared_from(spark, data_dir))


def approx_taxon_month_quantiles_job(spark, data_dir):
    return approx_taxon_month_quantiles(prepared_from(spark, data_dir))


def first_prepared_rows_job(spark, data_dir):
    return first_prepared_rows(prepared_from(spark, data_dir))


def taxon_by_area_job(spark, data_dir):
    return taxon_by_area(prepared_from(spark, data_dir))


def taxon_top_areas_job(spark, data_dir):
    return taxon_top_areas(prepared_from(spark, data_dir))


def taxon_by_year_job(spark, data_dir):
    return taxon_by_year(prepared_from(spark, data_dir))


def taxon_by_month_job(spark, data_dir):
    return taxon_by_month(prepared_from(spark, data_dir))


def taxon_year_frames_job(spark, data_dir):
    return taxon_year_frames(prepared_from(spark, data_dir))


def taxon_season_frames_job(spark, data_dir):
    return taxon_season_frames(prepared_from(spark, data_dir))


def taxon_year_map_job(spark, data_dir):
    return taxon_year_map(prepared_from(spark, data_dir))


def taxon_months_in_year_job(spark, data_dir):
    return taxon_months_in_year(prepared_from(spark, data_dir))


def taxon_by_year_and_month_job(spark, data_dir):
    return taxon_by_year_and_month(prepared_from(spark, data_dir))


def taxon_seasonality_box_job(spark, data_dir):
    return taxon_seasonality_box(prepared_from(spark, data_dir))


def taxon_month_means_job(spark, data_dir):
    return taxon_month_means(prepared_from(spark, data_dir))


def taxon_month_means_summary_job(spark, data_dir):
    return taxon_month_means_summary(prepared_from(spark, data_dir))


def taxon_area_means_job(spark, data_dir):
    return taxon_area_means(prepared_from(spark, data_dir))


def taxon_area_means_summary_job(spark, data_dir):
    return taxon_area_means_summary(prepared_from(spark, data_dir))


def all_taxa_year_frames_job(spark, data_dir):
    return all_taxa_year_frames(prepared_from(spark, data_dir))


def all_taxa_season_frames_job(spark, data_dir):
    return all_taxa_season_frames(prepared_from(spark, data_dir))


def all_taxa_seasonality_box_job(spark, data_dir):
    return all_taxa_seasonality_box(prepared_from(spark, data_dir))


def all_taxa_month_means_job(spark, data_dir):
    return all_taxa_month_means(prepared_from(spark, data_dir))


def all_taxa_month_means_summary_job(spark, data_dir):
    return all_taxa_month_means_summary(prepared_from(spark, data_dir))


def all_taxa_area_means_job(spark, data_dir):
    return all_taxa_area_means(prepared_from(spark, data_dir))


def family_area_counts_job(spark, data_dir):
    return family_area_counts(prepared_from(spark, data_dir))


def taxon_peak_months_job(spark, data_dir):
    return taxon_peak_months(prepared_from(spark, data_dir))


def area_season_peaks_job(spark, data_dir):
    return area_season_peaks(prepared_from(spark, data_dir))
