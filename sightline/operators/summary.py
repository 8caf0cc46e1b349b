"""Exact summaries and box-plot statistics.

``summarize`` uses the exact ``percentile`` aggregate: linear interpolation
between order statistics at 0-based position (n - 1) * p.  Approximate
percentiles disagree with it on small groups, so they are kept for the
``approx`` operators only.

``box_stats`` follows the Hazen rule (Hyndman and Fan 1996, type 5): the
quantile p sits at 1-based position n * p + 0.5, clamped to [1, n], linear
between neighbours.  Whiskers reach the furthest points inside 1.5 IQR.
Every point is kept and flagged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUMMARY_COLUMNS = ["n_values", "mean", "stddev", "min", "q1", "median", "q3", "max"]


def summary_aggregates(value: str) -> list[Column]:
    """Count, mean, deviation, extremes and exact quartiles of ``value``."""
    q = F.percentile(F.col(value), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return [F.count(value).alias("n_values"), F.avg(value).alias("mean"),
            F.stddev_samp(value).alias("stddev"), F.min(value).cast("double").alias("min"),
            q.alias("_q"), F.max(value).cast("double").alias("max")]


def summarize(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max.

    With no ``by`` the result is one row even for empty input (count 0,
    other statistics NULL).  Deviation is NULL below two values.
    """
    out = df.groupBy(*by).agg(*summary_aggregates(value))
    return out.select(*by, "n_values", "mean", "stddev", "min",
                      F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                      F.col("_q")[2].alias("q3"), "max")


def _hazen(n: Column, p: float) -> tuple[Column, Column, Column]:
    h = F.least(F.greatest(n * p + 0.5, F.lit(1.0)), n.cast("double"))
    lo = F.floor(h).cast("int")
    return lo, F.ceil(h).cast("int"), h - lo


def box_stats(df: DataFrame, value: str, by: Sequence[str],
              order_keys: Sequence[str] = ()) -> DataFrame:
    """Quartiles, whiskers and an outlier flag for every point of each group.

    Each group's points are numbered once by one window (one shuffle on
    ``by``); quantiles, whiskers and flags are window aggregates over the
    same partitioning, so no further exchange is planned.
    """
    group = Window.partitionBy(*by)
    ordered = group.orderBy(F.col(value).asc(), *[F.col(k).asc() for k in order_keys])
    pts = (df.withColumn("_pos", F.row_number().over(ordered))
           .withColumn("_n", F.count(F.lit(1)).over(group)))
    quant = {}
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        lo, hi, frac = _hazen(F.col("_n"), p)
        v_lo = F.max(F.when(F.col("_pos") == lo, F.col(value))).over(group)
        v_hi = F.max(F.when(F.col("_pos") == hi, F.col(value))).over(group)
        quant[name] = v_lo + frac * (v_hi - v_lo)
    pts = pts.withColumns(quant)
    iqr = F.col("q3") - F.col("q1")
    low_fence, high_fence = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    return (pts.withColumns({
        "lower_whisker": F.min(F.when(F.col(value) >= low_fence, F.col(value))).over(group),
        "upper_whisker": F.max(F.when(F.col(value) <= high_fence, F.col(value))).over(group),
        "is_outlier": (F.col(value) < low_fence) | (F.col(value) > high_fence),
    }).drop("_pos", "_n"))
