"""Profiles against generated reference SQL; sketch estimates within bounds."""

import math
from collections import defaultdict

import pytest

from sightline.plans import audits, descriptive
from sightline.plans.prepare_sql import PREPARED_SIGHTINGS_SQL
from tests.compare import assert_same_rows, duck

NUMBER = r"'\s*[+-]?(\d+\.?\d*|\.\d+)\s*'"


def profile_sql(con, table: str) -> str:
    parts = []
    for name, kind in con.sql(f"SELECT column_name, column_type FROM (DESCRIBE {table})").fetchall():
        if kind in ("BIGINT", "DOUBLE", "INTEGER"):
            v = f"CASE WHEN NOT isnan(CAST({name} AS DOUBLE)) THEN CAST({name} AS DOUBLE) END"
            parts.append(f"""SELECT '{name}' AS column_name, CAST(count({name}) AS BIGINT) AS n_present,
                avg({v}) AS mean, stddev_samp({v}) AS stddev, min({v}) AS min_number,
                max({v}) AS max_number, CAST(NULL AS VARCHAR) AS min_text,
                CAST(NULL AS VARCHAR) AS max_text FROM {table}""")
        else:
            v = (f"CASE WHEN regexp_full_match({name}, {NUMBER}) THEN "
                 f"CAST(regexp_replace({name}, '\\s', '', 'g') AS DOUBLE) END")
            parts.append(f"""SELECT '{name}', CAST(count({name}) AS BIGINT), avg({v}), stddev_samp({v}),
                CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), min({name}), max({name}) FROM {table}""")
    return " UNION ALL ".join(parts)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profiles_match_reference(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    con = duck(data_dir)
    assert_same_rows(audits.profile_sightings_job(spark, data_dir), con,
                     profile_sql(con, "sightings"), rel=1e-9, abs_tol=1e-6)
    lookups = audits.profile_lookups_job(spark, data_dir)
    sql = " UNION ALL ".join(f"SELECT '{t}' AS table_name, * FROM ({profile_sql(con, t)})"
                             for t in audits.LOOKUPS)
    assert_same_rows(lookups, con, sql, rel=1e-9, abs_tol=1e-6)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_estimates_within_bounds(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    con = duck(data_dir)
    exact = con.sql("SELECT count(*), count(DISTINCT obs_id) + max(CASE WHEN obs_id IS NULL "
                    "THEN 1 ELSE 0 END) FROM sightings").fetchall()[0]
    row = audits.approx_distinct_obs_ids_job(spark, data_dir).first()
    assert row.n_rows == exact[0]
    assert abs(row.n_distinct_ids_est - exact[1]) <= 0.02 * exact[1]
    want = dict(con.sql(f"SELECT area, count(DISTINCT taxon_id) FROM ({PREPARED_SIGHTINGS_SQL}) "
                        "WHERE event_date < DATE '2023-01-01' GROUP BY area").fetchall())
    got = descriptive.approx_distinct_taxa_by_area_job(spark, data_dir).collect()
    assert {r.area for r in got} == set(want)
    for r in got:
        assert abs(r.n_taxa_est - want[r.area]) <= 0.05 * want[r.area], (r, want[r.area])


def test_quantile_estimates_within_rank_tolerance(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = duck(data_dir).sql(f"SELECT taxon_id, month_start, count(*) FROM ({PREPARED_SIGHTINGS_SQL}) "
                              "GROUP BY taxon_id, month_start").fetchall()
    values = defaultdict(list)
    for taxon, _, n in rows:
        values[taxon].append(n)
    got = {r.taxon_id: r for r in descriptive.approx_taxon_month_quantiles_job(spark, data_dir).collect()}
    assert set(got) == set(values)
    for taxon, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[taxon].n_months == n
        for p, est in ((0.5, got[taxon].p50_est), (0.9, got[taxon].p90_est)):
            target = math.ceil(p * n)
            slack = 0.01 * n + 1
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and any(abs(rank - target) <= slack for rank in ranks), (taxon, p, est)
