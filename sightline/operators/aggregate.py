"""Grouped counts, sums, calendar series and per-group scales.

All of these are hash aggregates with a partial (map-side) step, so a key
holding a large share of the rows is combined inside each task before the
shuffle and never lands whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.operators.lookup import broadcast_if_bounded

# Column holding how many original rows a pre-counted row stands for.  Tables
# that carry it (such as the count cube of the report runs) are counted by
# summing it, so every count below works unchanged on raw or pre-counted rows.
ROWS = "_rows"


def row_count(df: DataFrame) -> Column:
    """Aggregate: number of original rows in a group of ``df``."""
    if ROWS in df.columns:
        return F.sum(ROWS).cast("long")
    return F.count(F.lit(1))


def count_by(df: DataFrame, keys: Sequence[str], name: str = "n_obs") -> DataFrame:
    """Rows per group; NULL is a group of its own."""
    return df.groupBy(*keys).agg(row_count(df).alias(name))


def sum_by(df: DataFrame, keys: Sequence[str], weight: str,
           name: str = "n_obs") -> DataFrame:
    """Sum of a pre-counted weight per group; NULL weights are ignored and
    an all-NULL group sums to NULL."""
    return df.groupBy(*keys).agg(F.sum(weight).alias(name))


def count_and_distinct(df: DataFrame, keys: Sequence[str], distinct_col: str,
                       count_name: str = "n_obs",
                       distinct_name: str = "n_taxa") -> DataFrame:
    """Rows and exact distinct values of one column per group.

    Spark plans this as an aggregate on (keys, value) first, so only
    distinct pairs are shuffled to the group's task.
    """
    return df.groupBy(*keys).agg(row_count(df).alias(count_name),
                                 F.count_distinct(distinct_col).alias(distinct_name))


def mean_of_counts(df: DataFrame, cell_keys: Sequence[str], by: Sequence[str],
                   n_name: str, mean_name: str) -> DataFrame:
    """Count rows per cell, then average the non-empty cells per group.

    Empty cells have no row, so they are left out of the mean rather than
    counted as zero.
    """
    cells = df.groupBy(*cell_keys).agg(row_count(df).alias("_cell"))
    return cells.groupBy(*by).agg(F.count(F.lit(1)).alias(n_name),
                                  F.avg("_cell").alias(mean_name))


def with_scale(df: DataFrame, value: str, name: str = "scale_max") -> DataFrame:
    """Attach the largest ``value`` over all rows (a shared colour scale).

    The maximum is a scalar subquery: computed once and attached to every
    row, with no join and no single-partition window.
    """
    return df.withColumn(name, df.select(F.max(value)).scalar())


def with_group_scale(df: DataFrame, value: str, by: Sequence[str],
                     name: str = "scale_max") -> DataFrame:
    """Attach the largest ``value`` per group of ``by``.

    For aggregated inputs, whose groups are bounded by calendar and map
    cells (years x areas), a partitioned window is the cheapest form.
    """
    return df.withColumn(name, F.max(value).over(Window.partitionBy(*by)))


def with_group_scale_joined(df: DataFrame, value: str, by: Sequence[str],
                            name: str = "scale_max") -> DataFrame:
    """Attach the largest ``value`` per group for row-level inputs.

    A group may hold a large share of the rows, so its maximum is a partial
    aggregate (one small row per group) joined back on the group keys
    instead of a window that would pull the whole group into one task.
    Unless there are very many groups the join is map-side, so the rows
    aren't shuffled.
    """
    scales = df.groupBy(*by).agg(F.max(value).alias(name))
    return df.join(broadcast_if_bounded(scales), on=list(by), how="left")
