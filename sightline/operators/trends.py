"""Linear trends, projections and seasonal forecasts.

One least-squares fit per group is a grouped aggregate (see
:mod:`sightline.functions.stats`), so a single job fits every taxon, or
every taxon and month of the year, at once.  Projections explode a short
list of target periods per fitted group; no fit ever sees a projection.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from sightline.functions.dates import as_date
from sightline.functions.stats import (MOMENT_COLUMNS, fit_from_moments,
                                       fit_moments, line_value)

FIT_COLUMNS = ["slope", "intercept", "r", "p_value", "std_err"]


def linear_trend(df: DataFrame, x: str, y: str, by: Sequence[str] = (),
                 n_name: str = "n_years", keep_moments: bool = False,
                 also: Mapping[str, Column] | None = None) -> DataFrame:
    """Fit ``y`` on ``x`` per group of ``by``: count, slope, intercept, r,
    two-sided p-value and standard error of the slope.  Integer inputs
    (years, counts) use exact centred sums.  ``also`` names further
    aggregates to take in the same pass."""
    integral = all(isinstance(df.schema[c].dataType, IntegralType) for c in (x, y))
    more = also or {}
    fits = df.groupBy(*by).agg(*fit_moments(y, x, exact=integral), *[c.alias(name) for name, c in more.items()])
    for stage in fit_from_moments():
        fits = fits.withColumns(stage)
    fits = fits.withColumn(n_name, F.col("_n"))
    cols = [*by, n_name, *FIT_COLUMNS, *more]
    return fits.select(*cols, *MOMENT_COLUMNS) if keep_moments else fits.select(*cols)


def month_sequence(first: str | dt.date, count: int) -> list[dt.date]:
    """``count`` consecutive month starts from the month of ``first``."""
    start = as_date(first).replace(day=1)
    out = []
    for i in range(count):
        y, m = divmod(start.month - 1 + i, 12)
        out.append(dt.date(start.year + y, m + 1, 1))
    return out


def _with_projection(months: DataFrame, by: Sequence[str], month_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """Look each month's fit up in the map ``_fits`` and take its value at the month's year."""
    found = months.withColumn(month_col, F.month("month_start")).select(
        *by, "month_start", month_col, *keep, F.try_element_at("_fits", F.col(month_col)).alias("_fit"))
    return found.select(*by, "month_start", month_col, *keep, "_fit.*").select(
        *by, "month_start", month_col, *keep, line_value(F.year("month_start").cast("double")).alias("projected"))


def _fits_by_month(month_col: str) -> Column:
    """Aggregate: the fits of a group as a map from month of the year."""
    fit = F.struct("slope", *MOMENT_COLUMNS)
    return F.map_from_entries(F.collect_list(F.struct(F.col(month_col), fit))).alias("_fits")


def seasonal_forecast(monthly_fits: DataFrame, first_month: str | dt.date,
                      horizon: int = 12, by: Sequence[str] = (),
                      month_col: str = "month") -> DataFrame:
    """Project each of ``horizon`` months from ``first_month`` on from the
    fit of its month of the year.

    ``monthly_fits`` comes from ``linear_trend(..., by=[*by, month],
    keep_moments=True)``.  Every group of ``by`` present in the fits gets
    all ``horizon`` rows; a month with no fit or a NULL fit projects NULL.
    A group's twelve fits are gathered into one map, so the fits are read
    once.
    """
    targets = F.array(*[F.lit(d) for d in month_sequence(first_month, horizon)])
    months = monthly_fits.groupBy(*by).agg(_fits_by_month(month_col)).withColumn("month_start", F.explode(targets))
    return _with_projection(months, by, month_col)


def seasonal_timeline(history: DataFrame, first_month: str | dt.date, horizon: int = 12,
                      by: Sequence[str] = ()) -> DataFrame:
    """The months of ``history`` (``month_start``, ``year``, ``month``,
    ``n_obs``) with their count in ``observed``, then the projected ones.

    Each month's fit carries the counts that it was made of, so the history
    is read once for both parts.
    """
    seen = F.struct("month_start", F.col("n_obs").alias("observed"))
    fits = linear_trend(history, "year", "n_obs", by=[*by, "month"], keep_moments=True, also={"_seen": F.collect_list(seen)})
    series = fits.groupBy(*by).agg(_fits_by_month("month"), F.flatten(F.collect_list("_seen")).alias("_seen"))
    targets = F.array(*[F.struct(F.lit(d).alias("month_start"), F.lit(None).cast("long").alias("observed"))
                        for d in month_sequence(first_month, horizon)])
    months = series.select(*by, "_fits", F.inline(F.concat("_seen", targets)))
    return (_with_projection(months, by, "month", keep=["observed"])
            .withColumn("projected", F.when(F.col("observed").isNull(), F.col("projected"))))
