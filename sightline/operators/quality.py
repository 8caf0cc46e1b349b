"""Data-quality audits that return DataFrames instead of printing.

Each audit is a single aggregation pass (or two stacked aggregations) over
its input, so it costs about one scan of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from sightline.functions.text import number_or_null
from sightline.operators.lookup import broadcast_if_bounded, key_multiplicity

PROFILE_COLUMNS = ["column_name", "n_present", "mean", "stddev", "min_number",
                   "max_number", "min_text", "max_text"]


def profile(df: DataFrame, cols: Sequence[str] | None = None,
            columns_per_pass: int = 3) -> DataFrame:
    """One row per column: values present, mean, sample deviation, extremes.

    Number columns are profiled over non-null, non-NaN values.  Text columns
    get their extremes by code point order, and a mean and deviation over
    the values that read as decimal numbers.

    Columns are profiled a few at a time, each group one aggregation over a
    columnar scan of only its own columns: together the scans read the same
    bytes as one scan of every column, while each aggregation stays small
    enough to compile quickly.
    """
    cols = list(cols or df.columns)
    out = None
    for start in range(0, len(cols), columns_per_pass):
        part = _profile_pass(df, cols[start:start + columns_per_pass])
        out = part if out is None else out.unionByName(part)
    return out


def _profile_pass(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Every statistic of ``cols`` in one aggregation, unpivoted."""
    kinds = {f.name: f.dataType for f in df.schema.fields}
    aggs, rows = [], []
    for i, name in enumerate(cols):
        c = F.col(name)
        if isinstance(kinds[name], NumericType):
            value = F.when(~F.isnan(c.cast("double")), c.cast("double"))
            aggs += [F.count(c).alias(f"n{i}"), F.avg(value).alias(f"a{i}"),
                     F.stddev_samp(value).alias(f"s{i}"), F.min(value).alias(f"lo{i}"),
                     F.max(value).alias(f"hi{i}")]
            rows.append(F.struct(F.lit(name).alias("column_name"),
                                 F.col(f"n{i}").alias("n_present"),
                                 F.col(f"a{i}").alias("mean"), F.col(f"s{i}").alias("stddev"),
                                 F.col(f"lo{i}").alias("min_number"),
                                 F.col(f"hi{i}").alias("max_number"),
                                 F.lit(None).cast("string").alias("min_text"),
                                 F.lit(None).cast("string").alias("max_text")))
        else:
            text = c.cast("string") if not isinstance(kinds[name], StringType) else c
            value = number_or_null(text)
            aggs += [F.count(c).alias(f"n{i}"), F.avg(value).alias(f"a{i}"),
                     F.stddev_samp(value).alias(f"s{i}"), F.min(text).alias(f"lo{i}"),
                     F.max(text).alias(f"hi{i}")]
            rows.append(F.struct(F.lit(name).alias("column_name"),
                                 F.col(f"n{i}").alias("n_present"),
                                 F.col(f"a{i}").alias("mean"), F.col(f"s{i}").alias("stddev"),
                                 F.lit(None).cast("double").alias("min_number"),
                                 F.lit(None).cast("double").alias("max_number"),
                                 F.col(f"lo{i}").alias("min_text"),
                                 F.col(f"hi{i}").alias("max_text")))
    return (df.agg(*aggs).select(F.inline(F.array(*rows)))
            .withColumn("n_present", F.col("n_present").cast("long")))


def key_uniqueness(df: DataFrame, key: str) -> DataFrame:
    """Row count against distinct key count (a NULL key counts as one value)."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return (per_key.agg(F.sum("_n").cast("long").alias("n_rows"),
                        F.count(F.lit(1)).alias("n_distinct_ids"))
            .withColumn("n_rows", F.coalesce("n_rows", F.lit(0).cast("long")))
            .withColumn("is_unique", F.col("n_rows") == F.col("n_distinct_ids")))


def duplicate_keys(df: DataFrame, key: str, name: str = "n_rows") -> DataFrame:
    """Keys held by two or more rows, with their number of rows."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
            .where(F.col(name) >= 2))


def duplicate_versions(df: DataFrame, key: str) -> DataFrame:
    """Repeated keys with their row count and number of distinct rows.

    Distinct rows compare every column, NULL equal to NULL and NaN equal to
    NaN, by a 64-bit digest of the row; rows are only compared under one key,
    so two versions sharing a digest are out of practical reach.  The table
    is read once, and key and digest are all that is shuffled.
    """
    # Digests pass over nulls, so where they are is part of the digest.
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in df.columns])
    versions = df.groupBy(key, F.xxhash64(nulls, *df.columns).alias("_digest")).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy(key)
            .agg(F.sum("_n").cast("long").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_versions"))
            .where(F.col("n_rows") >= 2))


def candidate_key_audit(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """For each column, how many values are held by more than one row
    (NULL counted as a value), and whether the column passes (none)."""
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("_value"))
        for c in cols])))
    per_value = stacked.groupBy("column_name", "_value").agg(F.count(F.lit(1)).alias("_n"))
    return (per_value.groupBy("column_name")
            .agg(F.count_if(F.col("_n") > 1).alias("n_repeated_values"))
            .withColumn("passes", F.col("n_repeated_values") == 0))


def repeated_cells(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Cells (``keys``, NULLs as groups) held by two or more rows, with the
    number of distinct ``value``s (NULL counted) and whether all rows agree."""
    per_value = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    return (per_value.groupBy(*keys)
            .agg(F.sum("_n").cast("long").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_distinct_counts"))
            .where(F.col("n_rows") >= 2)
            .withColumn("exact_repeats", F.col("n_distinct_counts") == 1))


def lookup_coverage(facts: DataFrame, lookup: DataFrame, key: str, label: str) -> DataFrame:
    """Facts whose key finds a non-null label in ``lookup`` against those
    that do not (before any fallback), from one left join to the
    one-label-per-key table."""
    labels = lookup.where(F.col(label).isNotNull()).select(key).distinct() \
        .withColumn("_named", F.lit(True))
    joined = facts.join(broadcast_if_bounded(labels, bound=lookup), on=key, how="left")
    return joined.agg(F.count_if(F.col("_named").isNotNull()).alias("n_named"),
                      F.count_if(F.col("_named").isNull()).alias("n_unnamed"))


def join_audit(facts: DataFrame, dim: DataFrame, left_key: str, right_key: str,
               how: str = "inner") -> DataFrame:
    """Row counts before and after an equi-join, with unmatched and added rows.

    The dimension is reduced to one row per key with its multiplicity, so
    the audit never materialises the fan-out it measures.  ``how`` is
    ``inner`` (unmatched facts are lost) or ``left`` (they stay once).
    """
    mult = broadcast_if_bounded(key_multiplicity(dim, right_key), bound=dim)
    joined = facts.join(mult, facts[left_key] == mult[right_key], "left")
    kept = F.coalesce(F.col("_matches"), F.lit(0 if how == "inner" else 1))
    out = joined.agg(F.count(F.lit(1)).alias("rows_before"),
                     F.coalesce(F.sum(kept), F.lit(0)).cast("long").alias("rows_after"),
                     F.count_if(F.col("_matches").isNull()).alias("rows_unmatched"))
    lost = F.col("rows_unmatched") if how == "inner" else F.lit(0)
    return out.select("rows_before", "rows_after", "rows_unmatched",
                      (F.col("rows_after") - (F.col("rows_before") - lost)).alias("rows_added"),
                      (F.col("rows_before") == F.col("rows_after")).alias("same_count"))
