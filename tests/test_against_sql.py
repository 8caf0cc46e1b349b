"""Every job with a reference SQL statement gives the same rows as it."""

import pytest

from sightline.plans import (audits, audits_sql, descriptive, descriptive_sql,
                             prepare, prepare_sql, world, world_sql)
from tests.compare import assert_same_rows, duck

CASES = [
    (prepare.repair_event_dates_job, prepare_sql.REPAIR_EVENT_DATES_SQL),
    (prepare.prepare_sightings_job, prepare_sql.PREPARED_SIGHTINGS_SQL),
    (prepare.cleaning_funnel_job, prepare_sql.CLEANING_FUNNEL_SQL),
    (prepare.rejected_sightings_job, prepare_sql.REJECTED_SIGHTINGS_SQL),
    (prepare.name_coverage_job, prepare_sql.TAXON_NAME_COVERAGE_SQL),
    (prepare.unnamed_taxa_job, prepare_sql.UNNAMED_TAXA_SQL),
    (prepare.area_join_audit_job, prepare_sql.AREA_JOIN_AUDIT_SQL),
    (prepare.unmatched_area_values_job, prepare_sql.UNMATCHED_AREA_VALUES_SQL),
    (descriptive.raw_counts_by_year_job, prepare_sql.RAW_COUNTS_BY_YEAR_SQL),
    (descriptive.top_areas_job, descriptive_sql.TOP_AREAS_SQL),
    (descriptive.area_counts_map_job, descriptive_sql.AREA_COUNTS_MAP_SQL),
    (descriptive.area_covariates_job, descriptive_sql.AREA_COVARIATES_SQL),
    (descriptive.area_correlations_job, descriptive_sql.AREA_CORRELATIONS_SQL),
    (descriptive.population_map_job, descriptive_sql.POPULATION_MAP_SQL),
    (descriptive.top_taxa_job, descriptive_sql.TOP_TAXA_SQL),
    (descriptive.area_taxon_counts_job, descriptive_sql.AREA_TAXON_COUNTS_SQL),
    (descriptive.top_taxa_per_area_job, descriptive_sql.TOP_TAXA_PER_AREA_SQL),
    (descriptive.top_areas_per_taxon_job, descriptive_sql.TOP_AREAS_PER_TAXON_SQL),
    (descriptive.taxon_area_correlations_job, descriptive_sql.TAXON_AREA_CORRELATIONS_SQL),
    (descriptive.area_monthly_series_job, descriptive_sql.AREA_MONTHLY_SERIES_SQL),
    (descriptive.taxon_richness_by_area_year_job, descriptive_sql.TAXON_RICHNESS_BY_AREA_YEAR_SQL),
    (descriptive.taxon_by_area_job, descriptive_sql.TAXON_BY_AREA_SQL),
    (descriptive.taxon_top_areas_job, descriptive_sql.TAXON_TOP_AREAS_SQL),
    (descriptive.taxon_by_year_job, descriptive_sql.TAXON_BY_YEAR_SQL),
    (descriptive.taxon_by_month_job, descriptive_sql.TAXON_BY_MONTH_SQL),
    (descriptive.taxon_year_frames_job, descriptive_sql.TAXON_YEAR_FRAMES_SQL),
    (descriptive.taxon_season_frames_job, descriptive_sql.TAXON_SEASON_FRAMES_SQL),
    (descriptive.taxon_year_map_job, descriptive_sql.TAXON_YEAR_MAP_SQL),
    (descriptive.taxon_months_in_year_job, descriptive_sql.TAXON_MONTHS_IN_YEAR_SQL),
    (descriptive.taxon_by_year_and_month_job, descriptive_sql.TAXON_BY_YEAR_AND_MONTH_SQL),
    (descriptive.taxon_seasonality_box_job, descriptive_sql.TAXON_SEASONALITY_BOX_SQL),
    (descriptive.taxon_month_means_job, descriptive_sql.TAXON_MONTH_MEANS_SQL),
    (descriptive.taxon_month_means_summary_job, descriptive_sql.TAXON_MONTH_MEANS_SUMMARY_SQL),
    (descriptive.taxon_area_means_job, descriptive_sql.TAXON_AREA_MEANS_SQL),
    (descriptive.taxon_area_means_summary_job, descriptive_sql.TAXON_AREA_MEANS_SUMMARY_SQL),
    (descriptive.all_taxa_year_frames_job, descriptive_sql.ALL_TAXA_YEAR_FRAMES_SQL),
    (descriptive.all_taxa_season_frames_job, descriptive_sql.ALL_TAXA_SEASON_FRAMES_SQL),
    (descriptive.all_taxa_seasonality_box_job, descriptive_sql.ALL_TAXA_SEASONALITY_BOX_SQL),
    (descriptive.all_taxa_month_means_job, descriptive_sql.ALL_TAXA_MONTH_MEANS_SQL),
    (descriptive.all_taxa_month_means_summary_job, descriptive_sql.ALL_TAXA_MONTH_MEANS_SUMMARY_SQL),
    (descriptive.all_taxa_area_means_job, descriptive_sql.ALL_TAXA_AREA_MEANS_SQL),
    (descriptive.family_area_counts_job, descriptive_sql.FAMILY_AREA_COUNTS_SQL),
    (descriptive.taxon_peak_months_job, descriptive_sql.TAXON_PEAK_MONTHS_SQL),
    (descriptive.area_season_peaks_job, descriptive_sql.AREA_SEASON_PEAKS_SQL),
    (world.prepare_monthly_counts_job, world_sql.PREPARED_MONTHLY_COUNTS_SQL),
    (world.country_join_audit_job, world_sql.COUNTRY_JOIN_AUDIT_SQL),
    (world.world_by_country_job, world_sql.WORLD_BY_COUNTRY_SQL),
    (world.world_by_month_job, world_sql.WORLD_BY_MONTH_SQL),
    (world.world_migration_frames_job, world_sql.WORLD_MIGRATION_FRAMES_SQL),
    (world.world_migration_frames_all_taxa_job, world_sql.WORLD_MIGRATION_FRAMES_ALL_TAXA_SQL),
    (world.world_by_country_all_taxa_job, world_sql.WORLD_BY_COUNTRY_ALL_TAXA_SQL),
    (world.world_taxon_month_totals_job, world_sql.WORLD_TAXON_MONTH_TOTALS_SQL),
    (world.world_top_countries_per_taxon_job, world_sql.WORLD_TOP_COUNTRIES_PER_TAXON_SQL),
    (world.world_count_duplicates_job, world_sql.WORLD_COUNT_DUPLICATES_SQL),
    (world.world_country_month_share_job, world_sql.WORLD_COUNTRY_MONTH_SHARE_SQL),
    (audits.sightings_id_uniqueness_job, audits_sql.SIGHTINGS_ID_UNIQUENESS_SQL),
    (audits.duplicate_obs_ids_job, audits_sql.DUPLICATE_OBS_IDS_SQL),
    (audits.taxon_name_duplicates_job, audits_sql.TAXON_NAME_DUPLICATES_SQL),
    (audits.dedupe_taxon_names_job, audits_sql.DEDUPE_TAXON_NAMES_SQL),
    (audits.area_lookup_key_audit_job, audits_sql.AREA_LOOKUP_KEY_AUDIT_SQL),
    (audits.taxon_names_tail_job, audits_sql.TAXON_NAMES_TAIL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


def test_first_prepared_rows_are_the_smallest_ids(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = descriptive.first_prepared_rows_job(spark, data_dir)
    assert_same_rows(got.select("obs_id"), duck(data_dir),
                     descriptive_sql.FIRST_PREPARED_ROWS_SQL.replace("SELECT *", "SELECT obs_id", 1))
