"""Whole-table laws: totals add up and results ignore the input partitioning."""

import pytest
from pyspark.sql import functions as F

from sightline.plans import descriptive as d
from sightline.plans import forecast as fc
from sightline.plans import prepare as pr
from sightline.sources.tables import read_table
from tests.compare import _close


@pytest.fixture(scope="module")
def odd(spark, data_root):
    data_dir = f"{data_root}/odd"
    return (read_table(spark, data_dir, "sightings"), read_table(spark, data_dir, "taxon_names"),
            read_table(spark, data_dir, "areas"))


def rows_of(df):
    """Rows sorted on their non-float values (floats differ in last bits
    with the summation order)."""
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda t: [(v is None, str(v)) for v in t if not isinstance(v, float)])


def same(a, b):
    # sums of doubles may differ in their last bits with the summation order
    return len(a) == len(b) and all(
        len(x) == len(y) and all(_close(u, v, 1e-9, 1e-9) for u, v in zip(x, y))
        for x, y in zip(a, b))


def test_totals_add_up(odd):
    raw, names, areas = odd
    n_raw = raw.count()
    prepared = pr.prepare_sightings(raw, names, areas)
    funnel = {r.step: r for r in pr.cleaning_funnel(raw, areas).collect()}
    assert funnel["raw"].rows_left == n_raw
    assert funnel["known_area"].rows_left == prepared.count()
    assert sum(r.rows_removed for r in funnel.values()) == n_raw - prepared.count()
    rejected = {r.reason: r["count"] for r in pr.rejected_sightings(raw, areas).groupBy("reason").count().collect()}
    for step in pr.STEPS[1:]:
        assert rejected.get(step, 0) == funnel[step].rows_removed
    assert d.raw_counts_by_year(raw).agg(F.sum("n_obs")).first()[0] == n_raw
    complete = d.complete_years(prepared).count()
    assert d.area_taxon_counts(prepared).agg(F.sum("n_obs")).first()[0] == complete
    assert d.area_counts(prepared).agg(F.sum("n_obs")).first()[0] == complete
    coverage = pr.name_coverage(raw, names).first()
    assert coverage.n_named + coverage.n_unnamed == funnel["valid_day"].rows_left
    assert pr.unnamed_taxa(raw, names).agg(F.sum("n_rows")).first()[0] == coverage.n_unnamed


@pytest.mark.parametrize("report", [d.top_areas, d.all_taxa_seasonality_box, d.taxon_area_means,
                                    d.all_taxa_month_means_summary, fc.all_taxa_annual_trends,
                                    fc.taxon_timeline])
def test_results_ignore_input_partitioning(odd, report):
    raw, names, areas = odd
    one = report(pr.prepare_sightings(raw.coalesce(1), names, areas))
    many = report(pr.prepare_sightings(raw.repartition(13), names, areas))
    assert same(rows_of(one), rows_of(many))
