"""Trend and forecast jobs against a plain-Python fit of the same counts."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from sightline.plans import forecast
from sightline.plans.prepare_sql import PREPARED_SIGHTINGS_SQL
from tests.compare import duck
from tests.test_stats import t_two_sided_p


def python_fit(points):
    """(n, slope, intercept, r, p, std_err) by the documented rules."""
    n = len(points)
    xs = [float(x) for x, _ in points]
    ys = [float(y) for _, y in points]
    if n < 2 or min(xs) == max(xs):
        return n, None, None, None, None, None
    mx, my = sum(xs) / n, sum(ys) / n
    sxx = sum((x - mx) ** 2 for x in xs)
    syy = sum((y - my) ** 2 for y in ys)
    sxy = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
    if min(ys) == max(ys):
        return n, 0.0, my, 0.0, 1.0, 0.0
    slope = sxy / sxx
    r = max(-1.0, min(1.0, sxy / math.sqrt(sxx * syy)))
    if n == 2:
        return n, slope, my - slope * mx, r, 0.0, 0.0
    std_err = math.sqrt(max(0.0, 1 - r * r) * syy / sxx / (n - 2))
    t = math.inf if r * r >= 1 else r * math.sqrt((n - 2) / (1 - r * r))
    p = 0.0 if math.isinf(t) else t_two_sided_p(t, n - 2, steps=2000)
    return n, slope, my - slope * mx, r, p, std_err


def close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_all_taxa_annual_trends(spark, tables):
    rows = duck(tables).sql(f"""
        SELECT taxon_id, year, count(*) FROM ({PREPARED_SIGHTINGS_SQL})
        WHERE event_date < DATE '2023-01-01' GROUP BY taxon_id, year""").fetchall()
    series = defaultdict(list)
    for taxon, year, n in rows:
        series[taxon].append((year, n))
    got = {r.taxon_id: r for r in forecast.all_taxa_annual_trends_job(spark, tables).collect()}
    assert set(got) == set(series)
    for taxon, points in series.items():
        n, slope, intercept, r, p, se = python_fit(points)
        row = got[taxon]
        assert row.n_years == n
        for a, b in [(row.slope, slope), (row.intercept, intercept), (row.r, r),
                     (row.std_err, se)]:
            assert close(a, b, 1e-6), (taxon, row, (n, slope, intercept, r, p, se))
        assert close(row.p_value, p, 1e-5), (taxon, row.p_value, p)
        want = None if slope is None else intercept + slope * 2023
        assert close(row.predicted_2023, want, 1e-6)


def test_taxon_area_annual_trends(spark, tables):
    rows = duck(tables).sql(f"""
        SELECT taxon_id, area, area_code, year, count(*) FROM ({PREPARED_SIGHTINGS_SQL})
        WHERE event_date < DATE '2023-01-01' GROUP BY ALL""").fetchall()
    series = defaultdict(list)
    for taxon, area, code, year, n in rows:
        series[taxon, area, code].append((year, n))
    got = {(r.taxon_id, r.area, r.area_code): r for r in forecast.taxon_area_annual_trends_job(spark, tables).collect()}
    assert set(got) == set(series)
    for key, points in series.items():
        n, slope, intercept, r, p, se = python_fit(points)
        row = got[key]
        assert row.n_years == n
        for a, b in [(row.slope, slope), (row.intercept, intercept), (row.r, r), (row.std_err, se)]:
            assert close(a, b, 1e-6), (key, row)
        assert close(row.p_value, p, 1e-5)


def test_monthly_trends_and_forecast_for_every_taxon(spark, tables):
    rows = duck(tables).sql(f"""
        SELECT taxon_id, month_start, count(*) FROM ({PREPARED_SIGHTINGS_SQL})
        WHERE month_start < DATE '2023-08-01' GROUP BY taxon_id, month_start""").fetchall()
    series = defaultdict(list)
    for taxon, month_start, n in rows:
        series[(taxon, month_start.month)].append((month_start.year, n))
    trends = {(r.taxon_id, r.month): r
              for r in forecast.all_taxa_monthly_trends_job(spark, tables).collect()}
    assert set(trends) == set(series)
    fits = {}
    for key, points in series.items():
        n, slope, intercept, r, p, se = python_fit(points)
        fits[key] = (slope, intercept)
        row = trends[key]
        assert row.n_years == n and close(row.slope, slope, 1e-6) and close(row.r, r, 1e-6)
    projected = forecast.all_taxa_monthly_forecast_job(spark, tables).collect()
    taxa = {t for t, _ in series}
    assert len(projected) == 12 * len(taxa)
    for row in projected:
        slope, intercept = fits.get((row.taxon_id, row.month_start.month), (None, None))
        want = None if slope is None else intercept + slope * row.month_start.year
        assert close(row.projected, want, 1e-6), (row, want)
    assert {r.month_start for r in projected} == {
        dt.date(2023 + (7 + i) // 12, (7 + i) % 12 + 1, 1) for i in range(12)}


def focus_counts(tables, end):
    """Monthly counts of the focus taxon before ``end``."""
    return dict(duck(tables).sql(f"""
        SELECT month_start, count(*) FROM ({PREPARED_SIGHTINGS_SQL})
        WHERE taxon_id = 12727 AND month_start < DATE '{end}' GROUP BY month_start""").fetchall())


def yearly(counts):
    out = defaultdict(int)
    for month, n in counts.items():
        out[month.year] += n
    return sorted(out.items())


def monthly_fits(counts):
    return {m: python_fit([(d.year, n) for d, n in counts.items() if d.month == m]) for m in {d.month for d in counts}}


def line_at(fit, year):
    return None if fit is None or fit[1] is None else fit[2] + fit[1] * year


def assert_fit(row, fit):
    assert row.n_years == fit[0]
    for got, want in zip((row.slope, row.intercept, row.r, row.std_err), (*fit[1:4], fit[5])):
        assert close(got, want, 1e-6), (row, fit)
    assert close(row.p_value, fit[4], 1e-5), (row, fit)


def test_focus_trends(spark, tables):
    fit = python_fit(yearly(focus_counts(tables, "2023-01-01")))
    annual = forecast.taxon_annual_trend_job(spark, tables).first()
    assert_fit(annual, fit)
    assert close(annual.predicted_2023, line_at(fit, 2023), 1e-6)
    fits = monthly_fits(focus_counts(tables, "2023-08-01"))
    rows = {r.month: r for r in forecast.taxon_monthly_trends_job(spark, tables).collect()}
    assert set(rows) == set(fits)
    for month, row in rows.items():
        assert_fit(row, fits[month])


def test_focus_forecast_timeline_and_lines(spark, tables):
    counts = focus_counts(tables, "2023-08-01")
    fits = monthly_fits(counts)
    ahead = [dt.date(2023 + (7 + i) // 12, (7 + i) % 12 + 1, 1) for i in range(12)]
    projected = {r.month_start: r.projected for r in forecast.taxon_monthly_forecast_job(spark, tables).collect()}
    assert set(projected) == set(ahead)
    for month, value in projected.items():
        assert close(value, line_at(fits.get(month.month), month.year), 1e-6)
    timeline = {r.month_label: (r.observed, r.projected) for r in forecast.taxon_timeline_job(spark, tables).collect()}
    assert {k: v for k, v in timeline.items() if v[0] is not None} == {f"{m:%Y-%m}": (n, None) for m, n in counts.items()}
    assert {k: v[1] for k, v in timeline.items() if v[0] is None} == pytest.approx({f"{m:%Y-%m}": v for m, v in projected.items()})
    years = yearly(focus_counts(tables, "2023-01-01"))
    want = {(None, x): line_at(python_fit(years), x) for x in (years[0][0], 2024)}
    want |= {(m, x): line_at(fit, x) for m, fit in fits.items() for x in (2016, 2025)}
    lines = {(r.month, r.x_year): r.y for r in forecast.taxon_trend_lines_job(spark, tables).collect()}
    assert set(lines) == set(want)
    assert all(close(lines[k], want[k], 1e-6) for k in want)


def test_timeline_of_every_taxon(spark, tables):
    rows = forecast.all_taxa_timeline_job(spark, tables).collect()
    observed = {(r.taxon_id, r.month_label): r.observed for r in rows if r.observed is not None}
    assert observed == {(t, m): n for t, m, n in duck(tables).sql(f"""
        SELECT taxon_id, strftime(month_start, '%Y-%m'), count(*) FROM ({PREPARED_SIGHTINGS_SQL})
        WHERE month_start < DATE '2023-08-01' GROUP BY ALL""").fetchall()}
    projected = {(r.taxon_id, f"{r.month_start:%Y-%m}"): r.projected for r in forecast.all_taxa_monthly_forecast_job(spark, tables).collect()}
    assert {(r.taxon_id, r.month_label): r.projected for r in rows if r.observed is None} == pytest.approx(projected)


def test_backtest_compares_forecast_and_repetition(spark, tables):
    counts = defaultdict(dict)
    for taxon, month, n in duck(tables).sql(f"""
            SELECT taxon_id, month_start, count(*) FROM ({PREPARED_SIGHTINGS_SQL})
            WHERE month_start < DATE '2023-08-01' GROUP BY ALL""").fetchall():
        counts[taxon][month] = n
    got = {r.taxon_id: r for r in forecast.forecast_backtest_job(spark, tables).collect()}
    start = dt.date(2022, 8, 1)
    assert set(got) == {taxon for taxon, months in counts.items() if max(months) >= start}
    for taxon, row in got.items():
        fits = monthly_fits({m: n for m, n in counts[taxon].items() if m < start})
        tested = {m: n for m, n in counts[taxon].items() if m >= start}
        both = [(line_at(fits.get(m.month), m.year), counts[taxon].get(m.replace(year=m.year - 1)), n) for m, n in tested.items()]
        both = [b for b in both if b[0] is not None and b[1] is not None]
        assert (row.n_observed, row.n_compared) == (len(tested), len(both))
        mean = lambda values: sum(values) / len(both) if both else None
        assert close(row.trend_error, mean([abs(p - n) for p, _, n in both]), 1e-6)
        assert close(row.repeat_error, mean([abs(r - n) for _, r, n in both]), 1e-6)
        assert close(row.trend_bias, mean([p - n for p, _, n in both]), 1e-6)
