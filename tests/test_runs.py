"""Reports computed from the count cube equal reports computed from rows."""

import pytest

from sightline.plans import descriptive as d
from sightline.plans import forecast as fc
from sightline.plans.prepare import prepared_from
from sightline.plans.runs import CUBE_REPORTS, STATS_REPORTS
from sightline.sources.tables import read_table


def rows_of(df):
    """Rows in a fixed order, floats to 10 significant digits (summation
    order may change the last bits)."""
    def norm(v):
        return float(f"{v:.10g}") if isinstance(v, float) else v
    return sorted((tuple(norm(v) for v in r) for r in df.collect()),
                  key=lambda t: [(v is None, str(v)) for v in t])


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    prepared = prepared_from(spark, data_dir)
    return prepared, d.count_cube(prepared), read_table(spark, data_dir, "area_stats")


@pytest.mark.parametrize("name", sorted(CUBE_REPORTS))
def test_cube_report_equals_row_report(inputs, name):
    prepared, cube, _ = inputs
    build = CUBE_REPORTS[name]
    assert rows_of(build(cube)) == rows_of(build(prepared))


@pytest.mark.parametrize("name", sorted(STATS_REPORTS))
def test_cube_stats_report_equals_row_report(inputs, name):
    prepared, cube, stats = inputs
    build = STATS_REPORTS[name]
    assert rows_of(build(cube, stats)) == rows_of(build(prepared, stats))


def test_cube_forecast_equals_row_forecast(inputs):
    prepared, cube, _ = inputs
    assert rows_of(fc.all_taxa_monthly_forecast(cube)) == rows_of(fc.all_taxa_monthly_forecast(prepared))
    assert rows_of(fc.taxon_timeline(cube)) == rows_of(fc.taxon_timeline(prepared))


def test_cube_is_much_smaller_and_sums_to_rows(inputs):
    prepared, cube, _ = inputs
    n = prepared.count()
    assert cube.agg({"_rows": "sum"}).first()[0] == n
    assert cube.count() < n


def test_preparation_run_writes_tables_and_matching_audits(spark, data_root):
    import tempfile

    from sightline.plans import prepare_sql
    from sightline.plans.runs import read_prepared, run_preparation
    from tests.compare import assert_same_rows, duck

    data_dir = f"{data_root}/odd"
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    listing = {r.table_name: r.n_rows for r in run_preparation(
        spark, read_table(spark, data_dir, "sightings"), read_table(spark, data_dir, "taxon_names"),
        read_table(spark, data_dir, "areas"), out).collect()}
    con = duck(data_dir)
    assert_same_rows(read_prepared(spark, f"{out}/prepared_sightings.parquet"), con,
                     prepare_sql.PREPARED_SIGHTINGS_SQL)
    for name, sql in [("cleaning_funnel", prepare_sql.CLEANING_FUNNEL_SQL),
                      ("taxon_name_coverage", prepare_sql.TAXON_NAME_COVERAGE_SQL),
                      ("area_join_audit", prepare_sql.AREA_JOIN_AUDIT_SQL)]:
        assert_same_rows(read_table(spark, out, name), con, sql)
    raw_rows = read_table(spark, data_dir, "sightings").count()
    assert listing["prepared_sightings"] + listing["rejected_sightings"] == raw_rows


def test_run_all_reports_writes_every_table_once(spark, data_root):
    import tempfile

    from sightline.plans.runs import CUBE_REPORTS, run_all_reports

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    names = [r.table_name for r in run_all_reports(spark, f"{data_root}/sf0.001", out).collect()]
    assert len(names) == len(set(names))
    for name in ["prepared_sightings", "rejected_sightings", "cleaning_funnel", *CUBE_REPORTS,
                 "taxon_timeline", "all_taxa_monthly_forecast", "world_migration_frames"]:
        assert name in names, name


def test_preparation_that_keeps_no_row(spark, data_root, tmp_path):
    from sightline.plans.runs import read_prepared, run_preparation

    read = lambda name: spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
    for name, raw in (("none", read("sightings").limit(0)), ("rejected", read("sightings").where("taxon_id is null"))):
        out = str(tmp_path / name)
        listing = {r.table_name: r.n_rows for r in run_preparation(spark, raw, read("taxon_names"), read("areas"), out).collect()}
        assert listing["prepared_sightings"] == 0 and listing["rejected_sightings"] == raw.count()
        assert read_prepared(spark, f"{out}/prepared_sightings.parquet").count() == 0
