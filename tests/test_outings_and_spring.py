"""Reports over outings, spring arrivals and the comparison of both exports."""

import datetime as dt
from collections import defaultdict

import pytest

from sightline.plans import outings, outings_sql, spring, spring_sql, world, world_sql
from tests.compare import assert_same_rows, duck
from tests.test_forecast_jobs import close, python_fit

CASES = [
    (outings.taxa_seen_together_job, outings_sql.TAXA_SEEN_TOGETHER_SQL),
    (spring.spring_arrivals_job, spring_sql.SPRING_ARRIVALS_SQL),
    (world.reconcile_world_counts_job, world_sql.RECONCILED_COUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert assert_same_rows(job(spark, data_dir), duck(data_dir), sql) > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_share_trends_match_a_plain_fit(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    points, n_outings = defaultdict(list), defaultdict(int)
    for taxon, year, n, _, share in duck(data_dir).sql(outings_sql.OUTING_SHARES_SQL).fetchall():
        points[taxon].append((year, share))
        n_outings[taxon] += n
    got = {r.taxon_id: r for r in outings.effort_corrected_trends_job(spark, data_dir).collect()}
    assert set(got) == set(points) and got
    for taxon, row in got.items():
        n, slope, _, _, p, _ = python_fit(points[taxon])
        assert (row.n_outings, row.n_years) == (n_outings[taxon], n)
        assert close(row.slope, slope, 1e-9) and close(row.p_value, p, 1e-5), (row, slope, p)


SIGHTING = "obs_id long, event_date date, year int, month int, area string, taxon_id long"


def sightings(spark, rows):
    """Prepared sightings from (id, date, area, taxon)."""
    full = [(i, day, day.year, day.month, area, taxon) for i, day, area, taxon in rows]
    return spark.createDataFrame(full, SIGHTING)


def test_repeats_and_unknown_observers_change_no_outing(spark):
    day = dt.date(2020, 5, 1)
    rows = [(1, day, "a", 7), (2, day, "a", 8), (2, day, "a", 8), (3, day, "b", 8), (4, day, "a", 9), (5, dt.date(2023, 1, 1), "a", 9)]
    seen_by = [(1, 10), (1, 10), (2, 10), (2, 11), (3, 10), (4, None), (5, 10)]
    observers = spark.createDataFrame(seen_by, "obs_id long, observer_id long")
    trips = outings.outings(sightings(spark, rows), observers)
    assert {(r.observer_id, r.area, tuple(r.taxa)) for r in trips.collect()} == {(10, "a", (7, 8)), (11, "a", (8,)), (10, "b", (8,))}
    pairs = outings.taxa_seen_together(outings.pair_counts(trips)).collect()
    assert [tuple(r) for r in pairs] == [(7, 8, 1, 1, 3, 1.0)]


def test_empty_tables_give_no_outings(spark):
    observers = spark.createDataFrame([], "obs_id long, observer_id long")
    trips = outings.outings(sightings(spark, []), observers)
    assert outings.taxa_seen_together(outings.pair_counts(trips)).count() == 0
    assert outings.effort_corrected_trends(outings.yearly_shares(outings.outing_counts(trips))).count() == 0
    assert spring.spring_arrivals(spring.arrival_days(sightings(spark, []))).count() == 0


def test_a_few_early_birds_do_not_set_the_arrival(spark):
    early, main = dt.date(2020, 1, 5), dt.date(2020, 4, 9)
    rows = [(0, early, "a", 7)] + [(i, main, "a", 7) for i in range(1, 11)] + [(99, dt.date(2021, 4, 9), "a", 7)]
    row, = spring.spring_arrivals(spring.arrival_days(sightings(spark, rows))).collect()
    assert (row.n_obs, row.n_years, row.mean_arrival, row.days_per_year) == (12, 2, 99.5, -1.0)


def test_home_country_of_equals_is_the_first(spark):
    rows = spark.createDataFrame([("b",), ("a",), (None,), (None,), (None,)], "country_code string")
    assert [r[0] for r in world.home_country(rows).collect()] == ["a"]
    assert world.home_country(rows.where("country_code IS NULL")).collect() == []
