"""Physical plans stay JVM-side, push filters down and avoid single-task steps."""

import contextlib
import io
import re

import pytest

from sightline.plans import audits, descriptive, forecast, prepare, world


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


JOBS = [prepare.prepare_sightings_job, prepare.cleaning_funnel_job, descriptive.top_areas_job,
        descriptive.area_correlations_job, descriptive.top_taxa_per_area_job,
        descriptive.all_taxa_seasonality_box_job, descriptive.taxon_year_frames_job,
        forecast.all_taxa_monthly_forecast_job, forecast.taxon_trend_lines_job,
        world.world_migration_frames_all_taxa_job, audits.duplicate_obs_ids_job,
        audits.profile_sightings_job]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_python_and_no_single_partition_steps(spark, data_root, job):
    text = plan_text(job(spark, f"{data_root}/sf0.001"))
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    # a window must always be partitioned by some key
    for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", text):
        assert not spec.startswith("specifiedwindowframe"), spec


def test_null_filters_reach_the_sightings_scan(spark, data_root):
    text = plan_text(prepare.prepare_sightings_job(spark, f"{data_root}/sf0.001"))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", text).group(1)
    for col in ("taxon_id", "lat", "lon", "area"):
        assert f"IsNotNull({col})" in pushed


def test_lookups_join_map_side(spark, data_root):
    text = plan_text(descriptive.top_taxa_job(spark, f"{data_root}/sf0.001"))
    assert text.count("BroadcastHashJoin") >= 2 and "SortMergeJoin" not in text


def test_reports_read_only_needed_columns(spark, data_root):
    text = plan_text(descriptive.taxon_by_year_job(spark, f"{data_root}/sf0.001"))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert "scientific_name" not in schema and "genus" not in schema


@pytest.mark.parametrize("job", [forecast.taxon_monthly_forecast_job, forecast.taxon_timeline_job, forecast.taxon_trend_lines_job,
                                 forecast.all_taxa_monthly_forecast_job, forecast.all_taxa_timeline_job], ids=lambda j: j.__name__)
def test_forecasts_read_the_sightings_once(spark, data_root, job):
    text = plan_text(job(spark, f"{data_root}/sf0.001"))
    assert len(re.findall(r"Location: .*sightings\.parquet", text)) == 1


def test_duplicate_ids_are_found_in_one_scan(spark, data_root):
    text = plan_text(audits.duplicate_obs_ids_job(spark, f"{data_root}/sf0.001"))
    assert len(re.findall(r"Location: .*sightings\.parquet", text)) == 1 and "Join" not in text


@pytest.mark.parametrize("job", [world.world_migration_frames_job, world.world_migration_frames_all_taxa_job], ids=lambda j: j.__name__)
def test_world_frames_do_not_shuffle_the_counts(spark, data_root, job):
    text = plan_text(job(spark, f"{data_root}/sf0.001"))
    assert "SortMergeJoin" not in text and "ShuffledHashJoin" not in text
