"""Exact quantiles per group, also where one group holds much of the table.

Equal values are counted first, so a task never holds the rows of a group.
The counts are summed over bins of the value range; only the bins in which a
quantile lies are then counted through value by value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, by: Sequence[str], quantiles: Mapping[str, tuple[str, float]],
                    bin_width: float = 0.05) -> DataFrame:
    """One row per group of ``by``: each named quantile of a number column.

    ``quantiles`` maps result names to (column, p).  Of n sorted values the
    quantile is the one at position n * p + 0.5, counted from 1 and kept
    within 1 and n, with straight lines between neighbours; p = 0.5 is the
    median.  Values must not be null or NaN.  ``bin_width`` only splits the
    work: a bin's distinct values are counted through in one task.
    """
    by, columns = list(by), sorted({c for c, _ in quantiles.values()})
    stacked = df.select(*by, F.inline(F.array(*[
        F.struct(F.lit(c).alias("_column"), F.col(c).cast("double").alias("_value")) for c in columns])))
    values = (stacked.groupBy(*by, "_column", "_value").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_bin", F.floor(F.col("_value") / bin_width)))
    series = [*by, "_column"]
    up_to = lambda order, *keys: F.sum("_n").over(Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
    bins = (values.groupBy(*series, "_bin").agg(F.sum("_n").alias("_n"))
            .withColumns({"_to": up_to("_bin", *series), "_total": F.sum("_n").over(Window.partitionBy(*series))})
            .withColumn("_before", F.col("_to") - F.col("_n")))
    place = {name: F.least(F.greatest(F.col("_total") * F.lit(p) + 0.5, F.lit(1.0)), F.col("_total").cast("double"))
             for name, (_, p) in quantiles.items()}
    holds = lambda rank: (F.col("_before") < rank) & (F.col("_to") >= rank)
    wanted = [(F.col("_column") == c) & (holds(F.floor(place[name])) | holds(F.ceil(place[name])))
              for name, (c, _) in quantiles.items()]
    any_wanted = wanted[0]
    for one in wanted[1:]:
        any_wanted = any_wanted | one
    keys = [*series, "_bin"]
    held = bins.where(any_wanted).select(*[F.col(c).alias(f"_held_{i}") for i, c in enumerate(keys)],
                                         "_total", F.col("_before").alias("_below"))
    same = [F.col(c).eqNullSafe(F.col(f"_held_{i}")) for i, c in enumerate(keys)]
    ranked = (values.join(held, same)
              .withColumn("_to", F.col("_below") + up_to("_value", *keys))
              .withColumn("_before", F.col("_to") - F.col("_n")))
    ends = []
    for name, (c, _) in quantiles.items():
        at = lambda rank: F.max(F.when((F.col("_column") == c) & holds(rank), F.col("_value")))
        ends += [at(F.floor(place[name])).alias(f"_low_{name}"), at(F.ceil(place[name])).alias(f"_high_{name}"),
                 F.max(F.when(F.col("_column") == c, place[name] - F.floor(place[name]))).alias(f"_part_{name}")]
    between = lambda low, high, part: F.when(part == 0.5, (low + high) / 2).otherwise(low + part * (high - low))
    return ranked.groupBy(*by).agg(*ends).select(*by, *[
        between(F.col(f"_low_{name}"), F.col(f"_high_{name}"), F.col(f"_part_{name}")).alias(name) for name in quantiles])
