"""Sorts, top-k and inspection samples.

Ties are broken on the listed keys, ascending with NULLs last, so results are
the same on every run.  Global top-k plans as a per-task top-k followed by a
merge (``TakeOrderedAndProject``); per-group top-k uses ``row_number`` with a
rank filter, which Spark turns into a partial per-task group limit before
the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def measure_order(measure: str, keys: Sequence[str]) -> list[Column]:
    """Largest measure first, ties on the keys ascending."""
    return [F.col(measure).desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in keys]


def top_k(df: DataFrame, measure: str, keys: Sequence[str], k: int) -> DataFrame:
    """The ``k`` rows with the largest ``measure`` (all rows if fewer)."""
    return df.orderBy(*measure_order(measure, keys)).limit(k)


def top_k_per_group(df: DataFrame, by: Sequence[str], measure: str,
                    keys: Sequence[str], k: int,
                    rank_col: str | None = None) -> DataFrame:
    """The ``k`` largest rows of ``measure`` within each group of ``by``."""
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*measure_order(measure, keys)))
    ranked = df.withColumn("_rank", rank).where(F.col("_rank") <= k)
    if rank_col:
        return ranked.withColumnRenamed("_rank", rank_col)
    return ranked.drop("_rank")


def head_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """First ``n`` rows by ascending ``order_by``."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by]).limit(n)


def tail_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """Last ``n`` rows by ``order_by``, returned in ascending order."""
    last = df.orderBy(*[F.col(c).desc_nulls_last() for c in order_by]).limit(n)
    return last.orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
