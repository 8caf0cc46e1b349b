"""Run entry points: prepare the data and write every report as a table.

A run writes Parquet tables under an output folder and returns a small
DataFrame listing them with their row counts.  Written tables cut the
lineage: later steps read them back instead of recomputing from the raw
exports, so a lost executor only costs the tasks of the current step.

Scale notes:

* The prepared sightings are written partitioned by ``year`` and sorted by
  taxon within each task, so year filters prune partitions and taxon
  filters skip row groups.
* The descriptive run scans the prepared table once to build the count
  cube (taxon x area x month), writes it, and derives every report from
  it.  Report cost then depends on the cube's size, which is bounded by
  taxa x areas x months, not on the number of sightings.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sightline.plans import descriptive as d
from sightline.plans import forecast as fc
from sightline.plans import prepare as pr
from sightline.plans import world as w
from sightline.plans.params import FOCUS_TAXON
from sightline.session import scratch_folder
from sightline.sources.delimited import write_table
from sightline.sources.tables import read_table, table_path


def write_reports(spark: SparkSession, reports: Mapping[str, DataFrame],
                  out_dir: str) -> DataFrame:
    """Write each report to ``out_dir/<name>.parquet``; list them."""
    for name, df in reports.items():
        write_table(df, table_path(out_dir, name))
    listing = None
    for name in reports:
        one = read_table(spark, out_dir, name).agg(F.count(F.lit(1)).alias("n_rows")) \
            .select(F.lit(name).alias("table_name"), F.lit(table_path(out_dir, name)).alias("path"),
                    "n_rows")
        listing = one if listing is None else listing.unionByName(one)
    return listing


def read_prepared(spark: SparkSession, path: str) -> DataFrame:
    """The prepared table with its columns in their documented order.

    The schema is declared, as a preparation that keeps no row writes no file
    to infer it from."""
    return spark.read.schema(pr.PREPARED_SCHEMA).parquet(path).select(*pr.PREPARED_COLUMNS)


def run_preparation(spark: SparkSession, raw: DataFrame, taxon_names: DataFrame,
                    areas: DataFrame, out_dir: str) -> DataFrame:
    """Write the prepared sightings (partitioned by year), the quarantine
    of rejected rows beside it, and the cleaning audits.

    The raw table is read twice: the audits' counts are taken from the rows
    on their way to the quarantine.
    """
    write_table(pr.prepare_sightings(raw, taxon_names, areas),
                table_path(out_dir, "prepared_sightings"),
                partition_by=["year"], sort_within=["taxon_id"], rebalance=True)
    flags, counts = pr.flags_and_counts(raw, taxon_names, areas)
    seen = Observation()
    write_table(flags.observe(seen, *counts).where(F.col("reason").isNotNull()).select(*pr.REJECTED_COLUMNS),
                table_path(out_dir, "rejected_sightings"))
    schema = flags.agg(*counts).schema
    # A table without rows may leave nothing to observe.
    summary = spark.createDataFrame([[seen.get.get(c, 0) for c in schema.names]], schema)
    write_table(summary, table_path(out_dir, "cleaning_summary"))
    summary = read_table(spark, out_dir, "cleaning_summary")
    audits = {"cleaning_funnel": pr.funnel_from_summary(summary),
              "taxon_name_coverage": pr.coverage_from_summary(summary),
              "area_join_audit": pr.area_audit_from_summary(summary)}
    listing = write_reports(spark, audits, out_dir)
    written = {"prepared_sightings": read_prepared(spark, table_path(out_dir, "prepared_sightings")),
               "rejected_sightings": read_table(spark, out_dir, "rejected_sightings")}
    for name, table in written.items():
        one = table.agg(F.count(F.lit(1)).alias("n_rows")) \
            .select(F.lit(name).alias("table_name"), F.lit(table_path(out_dir, name)).alias("path"),
                    "n_rows")
        listing = listing.unionByName(one)
    return listing


CUBE_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "top_areas": d.top_areas, "area_counts_map": d.area_counts_map,
    "top_taxa": d.top_taxa, "area_taxon_counts": d.area_taxon_counts,
    "top_taxa_per_area": d.top_taxa_per_area, "top_areas_per_taxon": d.top_areas_per_taxon,
    "area_monthly_series": d.area_monthly_series,
    "taxon_richness_by_area_year": d.taxon_richness_by_area_year,
    "approx_distinct_taxa_by_area": d.approx_distinct_taxa_by_area,
    "approx_taxon_month_quantiles": d.approx_taxon_month_quantiles,
    "taxon_peak_months": d.taxon_peak_months, "area_season_peaks": d.area_season_peaks,
    "taxon_by_area": d.taxon_by_area, "taxon_top_areas": d.taxon_top_areas,
    "taxon_by_year": d.taxon_by_year, "taxon_by_month": d.taxon_by_month,
    "taxon_year_frames": d.taxon_year_frames, "taxon_season_frames": d.taxon_season_frames,
    "taxon_year_map": d.taxon_year_map, "taxon_months_in_year": d.taxon_months_in_year,
    "taxon_by_year_and_month": d.taxon_by_year_and_month,
    "taxon_seasonality_box": d.taxon_seasonality_box,
    "taxon_month_means": d.taxon_month_means,
    "taxon_month_means_summary": d.taxon_month_means_summary,
    "taxon_area_means": d.taxon_area_means,
    "taxon_area_means_summary": d.taxon_area_means_summary,
    "all_taxa_year_frames": d.all_taxa_year_frames,
    "all_taxa_season_frames": d.all_taxa_season_frames,
    "all_taxa_seasonality_box": d.all_taxa_seasonality_box,
    "all_taxa_month_means": d.all_taxa_month_means,
    "all_taxa_month_means_summary": d.all_taxa_month_means_summary,
    "all_taxa_area_means": d.all_taxa_area_means,
}

STATS_REPORTS: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "area_covariates": d.area_covariates, "area_correlations": d.area_correlations,
    "population_map": d.population_map, "taxon_area_correlations": d.taxon_area_correlations,
}


def run_descriptive_reports(spark: SparkSession, prepared: DataFrame,
                            area_stats: DataFrame, out_dir: str) -> DataFrame:
    """Scan the prepared sightings once into the count cube, write it, and
    write every descriptive report computed from it."""
    write_table(d.count_cube(prepared), table_path(out_dir, "count_cube"))
    cube = read_table(spark, out_dir, "count_cube")
    reports = {name: build(cube) for name, build in CUBE_REPORTS.items()}
    reports.update({name: build(cube, area_stats) for name, build in STATS_REPORTS.items()})
    reports["first_prepared_rows"] = d.first_prepared_rows(prepared)
    reports["family_area_counts"] = d.family_area_counts(prepared)
    return write_reports(spark, reports, out_dir)


def forecast_reports(cube: DataFrame, taxon: int = FOCUS_TAXON) -> dict[str, DataFrame]:
    """The trend and forecast tables, built from the count cube."""
    return {
        "taxon_annual_trend": fc.taxon_annual_trend(cube, taxon),
        "taxon_monthly_history": fc.taxon_monthly_history(cube, taxon),
        "taxon_monthly_trends": fc.taxon_monthly_trends(cube, taxon),
        "taxon_monthly_forecast": fc.taxon_monthly_forecast(cube, taxon),
        "taxon_timeline": fc.taxon_timeline(cube, taxon),
        "taxon_trend_lines": fc.taxon_trend_lines(cube, taxon),
        "all_taxa_annual_trends": fc.all_taxa_annual_trends(cube),
        "all_taxa_monthly_trends": fc.all_taxa_monthly_trends(cube),
        "all_taxa_monthly_forecast": fc.all_taxa_monthly_forecast(cube),
        "all_taxa_timeline": fc.all_taxa_timeline(cube),
    }


def run_forecast_reports(spark: SparkSession, prepared: DataFrame, out_dir: str,
                         taxon: int = FOCUS_TAXON) -> DataFrame:
    """Annual trend, monthly history, monthly trends, forecast, timeline and
    chart lines of one taxon, plus the all-taxa trend tables."""
    write_table(d.count_cube(prepared), table_path(out_dir, "count_cube"))
    cube = read_table(spark, out_dir, "count_cube")
    return write_reports(spark, forecast_reports(cube, taxon), out_dir)


def run_all_reports(spark: SparkSession, data_dir: str, out_dir: str,
                    taxon: int = FOCUS_TAXON) -> DataFrame:
    """Prepare once, build the count cube once, and write the preparation,
    descriptive, forecast and world tables of a data folder into
    ``out_dir``; list every table written."""
    listing = run_preparation(spark, read_table(spark, data_dir, "sightings"),
                              read_table(spark, data_dir, "taxon_names"),
                              read_table(spark, data_dir, "areas"), out_dir)
    prepared = read_prepared(spark, table_path(out_dir, "prepared_sightings"))
    descriptive = run_descriptive_reports(spark, prepared, read_table(spark, data_dir, "area_stats"),
                                          out_dir)
    cube = read_table(spark, out_dir, "count_cube")
    trends = write_reports(spark, forecast_reports(cube, taxon), out_dir)
    world = run_world_reports(spark, read_table(spark, data_dir, "monthly_counts"),
                              read_table(spark, data_dir, "countries"), out_dir)
    return listing.unionByName(descriptive).unionByName(trends).unionByName(world)


def run_world_reports(spark: SparkSession, counts: DataFrame, countries: DataFrame,
                      out_dir: str) -> DataFrame:
    """Prepare the world counts (written once), then write the per-country,
    per-month and migration frame tables from the written table."""
    write_table(w.prepare_monthly_counts(counts, countries),
                table_path(out_dir, "prepared_monthly_counts"))
    prepared = read_table(spark, out_dir, "prepared_monthly_counts")
    reports = {
        "country_join_audit": w.country_join_audit(counts, countries),
        "world_by_country": w.world_by_country(prepared),
        "world_by_month": w.world_by_month(prepared),
        "world_migration_frames": w.world_migration_frames(prepared),
        "world_by_country_all_taxa": w.world_by_country_all_taxa(prepared),
        "world_taxon_month_totals": w.world_taxon_month_totals(prepared),
        "world_migration_frames_all_taxa": w.migration_frames(prepared),
        "world_top_countries_per_taxon": w.world_top_countries_per_taxon(prepared),
        "world_count_duplicates": w.world_count_duplicates(counts),
        "world_country_month_share": w.world_country_month_share(prepared),
    }
    return write_reports(spark, reports, out_dir)


# ---------------------------------------------------------------- entry points
# Each writes into a new folder under the session's checkpoint root.

def _prepared_table(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "sightings")
    run_preparation(spark, raw, read_table(spark, data_dir, "taxon_names"),
                    read_table(spark, data_dir, "areas"), out_dir)
    return read_prepared(spark, table_path(out_dir, "prepared_sightings"))


def run_descriptive_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out_dir = scratch_folder(spark, "descriptive-reports")
    prepared = _prepared_table(spark, data_dir, out_dir)
    return run_descriptive_reports(spark, prepared, read_table(spark, data_dir, "area_stats"),
                                   out_dir)


def run_forecast_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out_dir = scratch_folder(spark, "forecast-reports")
    return run_forecast_reports(spark, _prepared_table(spark, data_dir, out_dir), out_dir)


def run_world_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out_dir = scratch_folder(spark, "world-reports")
    return run_world_reports(spark, read_table(spark, data_dir, "monthly_counts"),
                             read_table(spark, data_dir, "countries"), out_dir)


def prepare_sightings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prepared table, its quarantine and the cleaning audits into
    a new folder; return the prepared table as written."""
    out_dir = scratch_folder(spark, "prepared-sightings")
    return _prepared_table(spark, data_dir, out_dir)


def rejected_sightings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine table (the layout of :func:`run_preparation`,
    where it sits beside the prepared table) and return it as written."""
    out_dir = scratch_folder(spark, "prepared-sightings")
    raw, areas = read_table(spark, data_dir, "sightings"), read_table(spark, data_dir, "areas")
    write_table(pr.rejected_sightings(raw, areas), table_path(out_dir, "rejected_sightings"))
    return read_table(spark, out_dir, "rejected_sightings").select(*pr.REJECTED_COLUMNS)


def prepare_monthly_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prepared world counts and the country join audit; return
    the prepared counts as written."""
    out_dir = scratch_folder(spark, "prepared-monthly-counts")
    counts = read_table(spark, data_dir, "monthly_counts")
    countries = read_table(spark, data_dir, "countries")
    write_table(w.prepare_monthly_counts(counts, countries),
                table_path(out_dir, "prepared_monthly_counts"))
    write_table(w.country_join_audit(counts, countries), table_path(out_dir, "country_join_audit"))
    return read_table(spark, out_dir, "prepared_monthly_counts").select(*w.PREPARED_COUNT_COLUMNS)


def run_all_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_all_reports(spark, data_dir, scratch_folder(spark, "all-reports"))
