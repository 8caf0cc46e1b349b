"""Fits, p-values, summaries and box statistics on small hand-built inputs."""

import math

import pytest
from pyspark.sql import functions as F

from sightline.functions.stats import line_value, student_t_two_sided_p
from sightline.operators.summary import box_stats, summarize
from sightline.operators.trends import linear_trend, seasonal_forecast


def t_two_sided_p(t: float, dof: int, steps: int = 20000) -> float:
    """Brute force: 1 - integral of the t density over [-|t|, |t|] (Simpson)."""
    log_c = (math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)
             - 0.5 * math.log(dof * math.pi))
    f = lambda u: math.exp(log_c - (dof + 1) / 2 * math.log1p(u * u / dof))
    a, b = 0.0, abs(t)
    h = (b - a) / steps
    total = f(a) + f(b) + sum((4 if i % 2 else 2) * f(a + i * h) for i in range(1, steps))
    return max(0.0, 1.0 - 2 * total * h / 3)


def test_p_value_matches_logged_fit(spark):
    row = spark.range(1).select(
        student_t_two_sided_p(F.lit(0.9848640184150296), F.lit(4)).alias("p")).first()
    assert row.p == pytest.approx(0.00034191309672139354, abs=1e-12)


@pytest.mark.parametrize("dof", [1, 2, 3, 4, 5, 7, 30, 101])
@pytest.mark.parametrize("r", [0.05, 0.3, 0.7, 0.95])
def test_p_value_series_against_integration(spark, dof, r):
    p = spark.range(1).select(student_t_two_sided_p(F.lit(r), F.lit(dof)).alias("p")).first().p
    t = r * math.sqrt(dof / (1 - r * r))
    assert p == pytest.approx(t_two_sided_p(t, dof), abs=1e-7)


def fit(spark, points, by=None):
    schema = "g int, x int, y double" if by else "x int, y double"
    df = spark.createDataFrame(points, schema)
    return linear_trend(df, "x", "y", by=["g"] if by else (), keep_moments=True)


def test_january_counts_give_known_line(spark):
    row = fit(spark, [(2017, 228.0), (2018, 347.0), (2019, 502.0)]).first()
    assert row.n_years == 3
    assert row.slope == pytest.approx(137.0, abs=1e-9)
    assert row.intercept == pytest.approx(-276107.0, abs=1e-6)
    assert row.r == pytest.approx(0.997135, abs=1e-6)
    assert row.std_err == pytest.approx(10.392305, abs=1e-6)


def test_logged_standard_error_follows_from_slope_and_r(spark):
    # With six points, std_err = |slope / r| * sqrt((1 - r^2) / 4); build six
    # points with that slope and r and check the logged value.
    slope, r = 5248.6, 0.9848640184150296
    xs = [2017, 2018, 2019, 2020, 2021, 2022]
    mean_x = sum(xs) / 6
    sxx = sum((x - mean_x) ** 2 for x in xs)
    syy = (slope / r) ** 2 * sxx
    resid_ss = syy * (1 - r * r)
    e = [1, -1, 0, 0, -1, 1]  # residual direction orthogonal to x and 1
    scale = math.sqrt(resid_ss / sum(v * v for v in e))
    points = [(x, 20000 + slope * (x - mean_x) + scale * ei) for x, ei in zip(xs, e)]
    row = fit(spark, points).first()
    assert row.slope == pytest.approx(slope, rel=1e-9)
    assert row.r == pytest.approx(r, abs=1e-9)
    assert row.std_err == pytest.approx(461.8573764599581, rel=1e-9)
    assert row.p_value == pytest.approx(0.00034191309672139354, abs=1e-12)


def test_edge_rules(spark):
    points = [
        (1, 2017, 5.0),                                 # one point: no fit
        (2, 2017, 1.0), (2, 2018, 3.0),                 # two points
        (3, 2017, 4.0), (3, 2018, 4.0), (3, 2019, 4.0),  # constant y
        (4, 2017, 1.0), (4, 2017, 2.0),                 # constant x: no fit
        (5, 2017, 1.0), (5, 2018, 2.0), (5, 2019, 3.0),  # exact line
    ]
    rows = {r.g: r for r in fit(spark, points, by=True).collect()}
    assert rows[1].n_years == 1 and rows[1].slope is None and rows[1].p_value is None
    assert (rows[2].slope, rows[2].std_err, rows[2].p_value) == (2.0, 0.0, 0.0)
    assert rows[2].r == pytest.approx(1.0)
    assert (rows[3].slope, rows[3].r, rows[3].std_err, rows[3].p_value) == (0.0, 0.0, 0.0, 1.0)
    assert rows[3].intercept == 4.0
    assert rows[4].slope is None and rows[4].r is None and rows[4].intercept is None
    assert rows[5].r == pytest.approx(1.0) and rows[5].p_value == pytest.approx(0.0, abs=1e-12)
    assert rows[5].std_err == pytest.approx(0.0, abs=1e-9)


def test_empty_input_gives_one_null_fit(spark):
    row = fit(spark, []).first()
    assert row.n_years == 0 and row.slope is None and row.r is None


def test_prediction_is_unrounded_and_unclamped(spark):
    fits = fit(spark, [(2017, 10.0), (2018, 6.0), (2019, 2.0)])
    row = fits.select(line_value(F.lit(2023.0)).alias("y")).first()
    assert row.y == pytest.approx(-14.0)


def test_seasonal_forecast_crosses_new_year(spark):
    hist = spark.createDataFrame(
        # month 12 history only; month 1 has a single point (no fit)
        [(12, 2020, 1.0), (12, 2021, 3.0), (12, 2022, 5.0), (1, 2022, 9.0)],
        "month int, year int, n double")
    fits = linear_trend(hist, "year", "n", by=["month"], keep_moments=True)
    out = {r.month_start.isoformat(): r.projected
           for r in seasonal_forecast(fits, "2023-08-01", 12).collect()}
    assert len(out) == 12 and min(out) == "2023-08-01" and max(out) == "2024-07-01"
    assert out["2023-12-01"] == pytest.approx(7.0)
    assert out["2024-01-01"] is None and out["2023-09-01"] is None


MONTHLY_MEANS = [28.872340, 42.065217, 73.12, 109.08, 88.9, 57.734694, 41.1,
                 21.425532, 19.086957, 27.918367, 33.604167, 34.046512]


def test_summary_matches_logged_monthly_means(spark):
    df = spark.createDataFrame([(v,) for v in MONTHLY_MEANS], "v double")
    row = summarize(df, "v").first()
    assert row.n_values == 12
    assert row.mean == pytest.approx(48.079482, abs=1e-6)
    assert row.stddev == pytest.approx(28.485014, abs=1e-6)
    assert (row.q1, row.median, row.q3) == pytest.approx((28.633847, 37.573256, 61.581020), abs=1e-6)


def test_summary_of_nothing_is_one_row(spark):
    row = summarize(spark.createDataFrame([], "v double"), "v").first()
    assert row.n_values == 0 and row.mean is None and row.q1 is None


def test_box_stats_hazen_rule_and_outliers(spark):
    values = [1, 2, 3, 4, 100]
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate(values)] + [(2, 0, 7)],
                               "g int, i int, v long")
    rows = {(r.g, r.i): r for r in box_stats(df, "v", ["g"], ["i"]).collect()}
    one = rows[(1, 0)]
    # Hazen: q1 at position 1.75, median at 3, q3 at 4.25 (1-based)
    assert (one.q1, one.median, one.q3) == pytest.approx((1.75, 3.0, 28.0))
    # iqr 26.25: fences at -37.625 and 67.375, so 100 is flagged and the
    # upper whisker stops at 4
    assert rows[(1, 4)].is_outlier is True and rows[(1, 0)].is_outlier is False
    assert (one.lower_whisker, one.upper_whisker) == (1, 4)
    single = rows[(2, 0)]
    assert (single.q1, single.median, single.q3) == (7.0, 7.0, 7.0)
    assert (single.lower_whisker, single.upper_whisker, single.is_outlier) == (7, 7, False)
    df2 = spark.createDataFrame([(1, i, v) for i, v in enumerate([10, 11, 12, 13, 14, 15, 90])],
                                "g int, i int, v long")
    rows2 = {r.i: r for r in box_stats(df2, "v", ["g"], ["i"]).collect()}
    assert rows2[6].is_outlier is True and rows2[0].upper_whisker == 15


@pytest.mark.parametrize("dof", [250, 1000, 20000])
@pytest.mark.parametrize("r", [0.005, 0.03, 0.1])
def test_p_value_for_many_degrees_of_freedom(spark, dof, r):
    p = spark.range(1).select(student_t_two_sided_p(F.lit(r), F.lit(dof))
                              .alias("p")).first().p
    t = r * math.sqrt(dof / (1 - r * r))
    assert p == pytest.approx(t_two_sided_p(t, dof), abs=1e-9)


@pytest.mark.parametrize("factor", [1, 10**6, 10**9, 10**12])
def test_fit_of_counts_does_not_depend_on_their_size(spark, factor):
    points = [(2017, 310), (2018, 420), (2019, 395), (2020, 610), (2021, 880), (2022, 540)]
    df = spark.createDataFrame([(x, y * factor) for x, y in points], "year int, n long")
    fit = linear_trend(df, "year", "n").first()
    xs, ys = zip(*points)
    mx, my = sum(xs) / 6, sum(ys) / 6
    sxx, syy = sum((x - mx) ** 2 for x in xs), sum((y - my) ** 2 for y in ys)
    sxy = sum((x - mx) * (y - my) for x, y in points)
    r = sxy / math.sqrt(sxx * syy)
    assert fit.r == pytest.approx(r, rel=1e-12)
    assert fit.std_err / factor == pytest.approx(math.sqrt((1 - r * r) * syy / sxx / 4), rel=1e-9)
    assert fit.p_value == pytest.approx(t_two_sided_p(r * math.sqrt(4 / (1 - r * r)), 4), abs=1e-9)
