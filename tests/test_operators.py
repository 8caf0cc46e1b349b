"""Generic operators on small hand-built tables with odd rows."""

import datetime as dt

from sightline.functions.dates import repair_dates
from sightline.operators.aggregate import mean_of_counts
from sightline.operators.lookup import broadcast_if_bounded, dedupe_lookup
from sightline.operators.maps import map_frames, map_table
from sightline.operators.quality import (candidate_key_audit, duplicate_versions, join_audit,
                                         key_uniqueness, lookup_coverage, profile)
from sightline.operators.ranking import tail_rows, top_k, top_k_per_group


def test_date_repair_cases(spark):
    texts = ["2021-03-04", "2021/03/04", "2021-03-4", "2021-03-04T23:30:00-08:00",
             "2020-02-29", "2021-02-30", "2021-03", "2021", "2021-13-01", "2021-3-4",
             "junk", "", None, " 2021-03-04", "2021-03-04 10:00", "1066-10-14"]
    df = spark.createDataFrame([(t,) for t in texts], "event_text string")
    got = {r.event_text: (r.event_date, r.month_start) for r in repair_dates(df).collect()}
    d = dt.date
    assert got["2021-03-04"] == got["2021/03/04"] == got["2021-03-4"] == (d(2021, 3, 4), d(2021, 3, 1))
    assert got["2021-03-04T23:30:00-08:00"] == (d(2021, 3, 4), d(2021, 3, 1))
    assert got["2020-02-29"] == (d(2020, 2, 29), d(2020, 2, 1))
    assert got["2021-02-30"] == (None, d(2021, 2, 1))
    assert got["2021-03"] == (None, d(2021, 3, 1))
    for bad in ["2021", "2021-13-01", "2021-3-4", "junk", "", None]:
        assert got[bad] == (None, None), bad
    assert got[" 2021-03-04"] == (None, None)
    assert got["2021-03-04 10:00"] == (d(2021, 3, 4), d(2021, 3, 1))
    assert got["1066-10-14"] == (d(1066, 10, 14), d(1066, 10, 1))


def test_dedupe_and_coverage(spark):
    names = spark.createDataFrame(
        [(1, "b"), (1, "a"), (2, None), (3, "c"), (3, None)], "taxon_id long, taxon_name string")
    dd = {r.taxon_id: r.taxon_name for r in dedupe_lookup(names, "taxon_id", "taxon_name").collect()}
    assert dd == {1: "a", 2: None, 3: "c"}
    facts = spark.createDataFrame([(1,), (1,), (2,), (4,), (None,)], "taxon_id long")
    row = lookup_coverage(facts, names, "taxon_id", "taxon_name").first()
    assert (row.n_named, row.n_unnamed) == (2, 3)


def test_join_audit_catches_loss_and_fan_out_that_cancel(spark):
    facts = spark.createDataFrame([("A",), ("B",), ("Z",)], "area string")
    dim = spark.createDataFrame([("A", "1"), ("B", "2"), ("B", "3")], "name string, code string")
    row = join_audit(facts, dim, "area", "name", "inner").first()
    assert (row.rows_before, row.rows_after, row.rows_unmatched, row.rows_added) == (3, 3, 1, 1)
    assert row.same_count is True
    left = join_audit(facts, dim, "area", "name", "left").first()
    assert (left.rows_after, left.rows_added) == (4, 1)


def test_key_checks_count_null_as_a_value(spark):
    one_null = spark.createDataFrame([(1,), (None,)], "k long")
    two_null = spark.createDataFrame([(1,), (None,), (None,)], "k long")
    assert key_uniqueness(one_null, "k").first().is_unique is True
    assert key_uniqueness(two_null, "k").first().is_unique is False
    rows = {r.column_name: r for r in candidate_key_audit(
        spark.createDataFrame([("a", "x"), ("b", "x"), (None, "y"), (None, "z")],
                              "n string, c string"), ["n", "c"]).collect()}
    assert rows["n"].n_repeated_values == 1 and rows["c"].n_repeated_values == 1
    versions = duplicate_versions(spark.createDataFrame(
        [(1, float("nan")), (1, float("nan")), (2, 1.0), (2, 2.0), (3, 1.0)], "k long, v double"), "k")
    assert {(r.k, r.n_rows, r.n_versions) for r in versions.collect()} == {(1, 2, 1), (2, 2, 2)}


def test_rankings_break_ties_on_keys(spark):
    df = spark.createDataFrame([("a", 5), ("b", 7), ("c", 5), ("d", 1)], "k string, n long")
    assert [r.k for r in top_k(df, "n", ["k"], 2).collect()] == ["b", "a"]
    assert len(top_k(df, "n", ["k"], 10).collect()) == 4
    grouped = spark.createDataFrame([(1, "a", 3), (1, "b", 3), (1, "c", 9), (2, "a", 1)],
                                    "g int, k string, n long")
    got = sorted((r.g, r.k, r.rank) for r in
                 top_k_per_group(grouped, ["g"], "n", ["k"], 2, rank_col="rank").collect())
    assert got == [(1, "a", 2), (1, "c", 1), (2, "a", 1)]
    assert [r.k for r in tail_rows(df, 2, ["n", "k"]).collect()] == ["c", "b"]


def test_means_skip_empty_cells_and_scales_are_shared(spark):
    rows = spark.createDataFrame([("A", 1), ("A", 1), ("A", 2), ("B", 1)], "area string, month int")
    got = {r.month: (r.n_areas, r.mean) for r in
           mean_of_counts(rows, ["area", "month"], ["month"], "n_areas", "mean").collect()}
    assert got == {1: (2, 1.5), 2: (1, 1.0)}
    counts = spark.createDataFrame([("A", "a", 3), ("B", "b", 8)], "name string, code string, n long")
    assert {r.scale_max for r in map_table(counts, "code", "name", "n").collect()} == {8}
    frames = spark.createDataFrame([(1, 2020, "A", "a", 3), (1, 2021, "A", "a", 5), (2, 2020, "B", "b", 1)],
                                   "t int, year int, name string, code string, n long")
    got = {(r.t, r.year): r.scale_max for r in map_frames(frames, "year", "code", "name", "n", by=["t"]).collect()}
    assert got == {(1, 2020): 5, (1, 2021): 5, (2, 2020): 1}


def test_lookups_beyond_the_bound_are_not_broadcast(spark):
    stats = spark.createDataFrame([("A", 10), ("C", None)], "stats_code string, population long")
    assert broadcast_if_bounded(stats, max_rows=1) is stats


def test_profile_numbers_and_text(spark):
    df = spark.createDataFrame([(1.0, "12"), (float("nan"), " 3 "), (None, "zz"), (5.0, None)],
                               "x double, t string")
    rows = {r.column_name: r for r in profile(df).collect()}
    assert (rows["x"].n_present, rows["x"].mean, rows["x"].max_number) == (3, 3.0, 5.0)
    assert (rows["t"].n_present, rows["t"].mean, rows["t"].min_text, rows["t"].max_text) == (
        3, 7.5, " 3 ", "zz")


def test_date_repair_and_fits_do_not_depend_on_ansi_mode(spark):
    from sightline.operators.trends import linear_trend

    texts = [("2021-02-30",), ("2021-13-01",), ("junk",), ("2020-02-29",), (" 202-1-1",)]
    df = spark.createDataFrame(texts, "event_text string")
    points = spark.createDataFrame([(2017, 1.0), (2018, 1.0), (2019, 1.0)], "x int, y double")
    results = []
    original = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            dates = sorted((r.event_text, r.event_date, r.month_start)
                           for r in repair_dates(df).collect())
            fit = tuple(linear_trend(points, "x", "y").first())
            results.append((dates, fit))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", original)
    assert results[0] == results[1]


def test_broadcast_check_sees_a_rewritten_lookup(spark):
    import tempfile

    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/lookup"
    spark.createDataFrame([("A",), ("B",)], "code string").write.parquet(path)
    first = spark.read.parquet(path)
    assert broadcast_if_bounded(first, max_rows=1) is first
    spark.createDataFrame([("A",)], "code string").write.mode("overwrite").parquet(path)
    second = spark.read.parquet(path)
    assert broadcast_if_bounded(second, max_rows=1) is not second
