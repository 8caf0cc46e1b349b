"""Lookup tables: deduplication, size-checked broadcast and enrichment joins.

Lookups (species names, areas, area statistics, countries) are small next to
the fact tables.  Broadcasting them keeps every enrichment a map-side hash
join, so the facts are never shuffled for it and a hot area or taxon costs
nothing extra.  A lookup is only broadcast after its row count is checked
against a bound; above the bound the join is left to the planner, which
shuffles and lets adaptive execution split skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup (in rows) that is broadcast.  Lookup rows are short labels
# and codes, so this stays well under the broadcast size limit.
MAX_BROADCAST_ROWS = 200_000

# Verdicts of earlier checks, keyed by the probe's plan and its exact input
# files.  Spark writes new part-file names whenever a table is rewritten, so
# a changed lookup is checked again.
_CHECKED: dict[tuple, bool] = {}


def _within(probe: DataFrame, max_rows: int) -> bool:
    files = tuple(sorted(probe.inputFiles()))
    key = (probe.semanticHash(), files, max_rows) if files else None
    if key is not None and key in _CHECKED:
        return _CHECKED[key]
    verdict = probe.limit(max_rows + 1).count() <= max_rows
    if key is not None:
        _CHECKED[key] = verdict
    return verdict


def broadcast_if_bounded(lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                         bound: DataFrame | None = None) -> DataFrame:
    """Mark ``lookup`` for broadcast when it provably has at most ``max_rows``.

    ``bound`` is a table at least as large as the lookup (for example the
    raw table a deduplicated lookup came from); it defaults to the lookup.
    The check is one cheap job that stops after ``max_rows + 1`` rows, run
    once per lookup version.
    """
    probe = lookup if bound is None else bound
    if _within(probe, max_rows):
        return F.broadcast(lookup)
    return lookup


def dedupe_lookup(df: DataFrame, key: str, value: str) -> DataFrame:
    """One row per key with one of its non-null values.

    The smallest value by code point is kept, so the choice is the same on
    every run and every partitioning; the value is NULL only if all of the
    key's values are.  Idempotent.
    """
    return df.groupBy(key).agg(F.min(value).alias(value))


def key_multiplicity(dim: DataFrame, key: str, name: str = "_matches") -> DataFrame:
    """How many rows each non-null key has in ``dim``.

    Joining facts to this table (left) keeps one row per fact while still
    telling how many rows an inner join would have produced.
    """
    return (dim.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias(name)))
