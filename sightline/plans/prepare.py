"""Sighting preparation: from the raw export to the prepared table.

Steps, each applied on top of the ones before:

1. ``raw``                    every row
2. ``valid_month``            the date text gives a year and a month 1-12
3. ``study_start``            that month is on or after the study start
4. ``taxon_and_coordinates``  taxon, latitude and longitude present (not NaN)
5. ``valid_day``              the date text gives a real calendar day
6. ``known_area``             the area text equals a lookup name exactly

Kept rows get the species name (or the taxon id as text) and the area code.
Repeated rows and repeated ids are kept.  The funnel, the quarantine of
rejected rows and the lookup audits use the same predicates, so their counts
always agree with the prepared table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.dates import repair_dates
from sightline.functions.text import label_or_id
from sightline.operators.filters import all_present
from sightline.operators.lookup import (broadcast_if_bounded, dedupe_lookup,
                                        key_multiplicity)
from sightline.operators.quality import join_audit, lookup_coverage
from sightline.plans.params import STUDY_START
from sightline.sources.tables import read_table

PREPARED_COLUMNS = ["obs_id", "event_date", "month_start", "year", "month", "lat",
                    "lon", "country_code", "area", "area_code", "taxon_id",
                    "taxon_name", "scientific_name", "taxon_rank", "kingdom",
                    "phylum", "taxon_class", "taxon_order", "family", "genus"]

_COLUMN_TYPES = {"obs_id": "long", "event_date": "date", "month_start": "date", "year": "int",
                 "month": "int", "lat": "double", "lon": "double", "taxon_id": "long"}
PREPARED_SCHEMA = ", ".join(f"{c} {_COLUMN_TYPES.get(c, 'string')}" for c in PREPARED_COLUMNS)

STEPS = ["raw", "valid_month", "study_start", "taxon_and_coordinates",
         "valid_day", "known_area"]

REJECTED_COLUMNS = ["obs_id", "event_text", "area", "taxon_id", "lat", "lon", "reason"]


def has_month() -> Column:
    """Step 2: the date text gives a year and a month 1-12."""
    return F.col("month_start").isNotNull()


def from_study_start(start: dt.date) -> Column:
    """Step 3: the month is on or after the study start."""
    return F.col("month_start") >= F.lit(start)


def has_taxon_and_coordinates() -> Column:
    """Step 4: taxon, latitude and longitude present, coordinates not NaN."""
    return all_present(["taxon_id", "lat", "lon"], doubles=["lat", "lon"])


def has_day() -> Column:
    """Step 5: the date text gives a real calendar day."""
    return F.col("event_date").isNotNull()


def passes_date_and_content(start: dt.date = STUDY_START) -> Column:
    """Steps 2 to 5 together (before the area match)."""
    return from_study_start(start) & has_taxon_and_coordinates() & has_day()


def first_failed_step(start: dt.date, area_matched: Column) -> Column:
    """Name of the first step a repaired row fails, NULL if it is kept."""
    return (F.when(~has_month(), "valid_month")
            .when(~from_study_start(start), "study_start")
            .when(~has_taxon_and_coordinates(), "taxon_and_coordinates")
            .when(~has_day(), "valid_day")
            .when(~area_matched, "known_area"))


def name_table(taxon_names: DataFrame) -> DataFrame:
    """One species name per taxon id, broadcast when the lookup is small."""
    names = dedupe_lookup(taxon_names, "taxon_id", "taxon_name")
    return broadcast_if_bounded(names, bound=taxon_names)


def area_table(areas: DataFrame) -> DataFrame:
    """Exact area names with their codes, broadcast when small."""
    lookup = areas.where(F.col("area_name").isNotNull()).select("area_name", "area_code")
    return broadcast_if_bounded(lookup)


def area_matches(areas: DataFrame) -> DataFrame:
    """Per area name, how many lookup rows carry it (for one-row-per-fact
    audits that still know the size of the inner join)."""
    return broadcast_if_bounded(key_multiplicity(areas, "area_name", "_matches"),
                                bound=areas)


def screened(raw: DataFrame, start: dt.date = STUDY_START) -> DataFrame:
    """Rows that pass steps 1 to 5, with repaired dates."""
    return repair_dates(raw).where(passes_date_and_content(start))


def prepare_sightings(raw: DataFrame, taxon_names: DataFrame, areas: DataFrame,
                      start: dt.date = STUDY_START, keep: Sequence[str] = ()) -> DataFrame:
    """The prepared sightings table, as one lazy plan; ``keep`` names further
    columns of ``raw`` to carry along.

    The null tests on taxon, latitude, longitude and area reach the Parquet
    scan as pushed filters; both lookups join map-side by broadcast.
    """
    kept = screened(raw, start)
    named = kept.join(name_table(taxon_names), on="taxon_id", how="left")
    lookup = area_table(areas)
    placed = named.join(lookup, named["area"] == lookup["area_name"], "inner")
    return placed.select(
        *[label_or_id(F.col("taxon_name"), F.col("taxon_id")).alias(c)
          if c == "taxon_name" else F.col(c) for c in [*PREPARED_COLUMNS, *keep]])


def flag_steps(raw: DataFrame, areas: DataFrame,
               start: dt.date = STUDY_START) -> DataFrame:
    """Every raw row, once, with its repaired dates, the number of area
    lookup rows its area matches (``_matches``) and its first failed step
    (``reason``, NULL for kept rows)."""
    matches = area_matches(areas)
    repaired = repair_dates(raw)
    joined = repaired.join(matches, repaired["area"] == matches["area_name"], "left")
    return joined.withColumn("reason", first_failed_step(start, F.col("_matches").isNotNull()))


def rejected_sightings(raw: DataFrame, areas: DataFrame,
                       start: dt.date = STUDY_START) -> DataFrame:
    """Quarantine: each dropped row with the first rule it fails."""
    return flag_steps(raw, areas, start).where(F.col("reason").isNotNull()).select(*REJECTED_COLUMNS)


def flags_and_counts(raw: DataFrame, taxon_names: DataFrame | None, areas: DataFrame,
                     start: dt.date = STUDY_START) -> tuple[DataFrame, list[Column]]:
    """Each raw row flagged once (first failed step, number of area lookup
    rows it matches, whether its taxon has a name), and the aggregates over
    them that :func:`cleaning_summary` is made of."""
    flags = flag_steps(raw, areas, start)
    if taxon_names is not None:
        names = name_table(taxon_names).select(
            "taxon_id", F.when(F.col("taxon_name").isNotNull(), F.lit(True)).alias("_named"))
        flags = flags.join(names, "taxon_id", "left")
    else:
        flags = flags.withColumn("_named", F.lit(None).cast("boolean"))
    reason = F.col("reason")
    screened_rows = reason.isNull() | (reason == "known_area")
    aggs = [F.count(F.lit(1)).alias("left_1")]
    for i in range(2, 6):
        aggs.append(F.count_if(reason.isNull() | ~reason.isin(*STEPS[1:i])).alias(f"left_{i}"))
    aggs += [
        F.coalesce(F.sum(F.when(screened_rows, F.col("_matches"))), F.lit(0))
        .cast("long").alias("left_6"),
        F.count_if(screened_rows & F.col("_matches").isNull()).alias("unmatched"),
    ]
    if taxon_names is not None:
        aggs += [F.count_if(screened_rows & F.col("_named").isNotNull()).alias("named"),
                 F.count_if(screened_rows & F.col("_named").isNull()).alias("unnamed")]
    else:
        aggs += [F.lit(None).cast("long").alias("named"), F.lit(None).cast("long").alias("unnamed")]
    return flags, aggs


def cleaning_summary(raw: DataFrame, taxon_names: DataFrame | None, areas: DataFrame,
                     start: dt.date = STUDY_START) -> DataFrame:
    """One row with every count the cleaning audits need, from one scan.

    It holds the rows left after each step, the size of the exact area inner
    join, unmatched areas, and named and unnamed taxa (NULL when no name
    lookup is given).
    """
    flags, counts = flags_and_counts(raw, taxon_names, areas, start)
    return flags.agg(*counts)


def funnel_from_summary(summary: DataFrame) -> DataFrame:
    """Rows left and removed per step, from :func:`cleaning_summary`.

    The last step's rows left is the size of the exact-name inner join, so a
    name listed twice in the lookup shows up as added rows.
    """
    rows = [F.struct(F.lit(i + 1).alias("step_no"), F.lit(step).alias("step"),
                     F.col(f"left_{i + 1}").alias("rows_left"),
                     (F.col(f"left_{i}") - F.col(f"left_{i + 1}") if i else F.lit(0).cast("long"))
                     .alias("rows_removed"))
            for i, step in enumerate(STEPS)]
    return summary.select(F.inline(F.array(*rows)))


def coverage_from_summary(summary: DataFrame) -> DataFrame:
    """Named and unnamed screened rows, from :func:`cleaning_summary`."""
    return summary.select(F.col("named").alias("n_named"), F.col("unnamed").alias("n_unnamed"))


def area_audit_from_summary(summary: DataFrame) -> DataFrame:
    """Rows before and after the area match, from :func:`cleaning_summary`."""
    before, after, lost = F.col("left_5"), F.col("left_6"), F.col("unmatched")
    return summary.select(before.alias("rows_before"), after.alias("rows_after"),
                          lost.alias("rows_unmatched"),
                          (after - (before - lost)).alias("rows_added"),
                          (before == after).alias("same_count"))


def cleaning_funnel(raw: DataFrame, areas: DataFrame,
                    start: dt.date = STUDY_START) -> DataFrame:
    """Rows left and removed per step, from one aggregation over the flags."""
    return funnel_from_summary(cleaning_summary(raw, None, areas, start))


def name_coverage(raw: DataFrame, taxon_names: DataFrame,
                  start: dt.date = STUDY_START) -> DataFrame:
    """Screened rows that find a species name against those that fall back
    to the taxon id."""
    return lookup_coverage(screened(raw, start), taxon_names, "taxon_id", "taxon_name")


def unnamed_taxa(raw: DataFrame, taxon_names: DataFrame,
                 start: dt.date = STUDY_START) -> DataFrame:
    """Taxa of screened rows without any non-null name, with row counts."""
    named = broadcast_if_bounded(
        taxon_names.where(F.col("taxon_name").isNotNull()).select("taxon_id").distinct(),
        bound=taxon_names)
    rows = screened(raw, start).join(named, "taxon_id", "left_anti")
    return rows.groupBy("taxon_id").agg(F.count(F.lit(1)).alias("n_rows"))


def area_join_audit(raw: DataFrame, areas: DataFrame,
                    start: dt.date = STUDY_START) -> DataFrame:
    """Rows before and after the exact area match, with lost and added rows."""
    return join_audit(screened(raw, start), areas, "area", "area_name")


def unmatched_area_values(raw: DataFrame, areas: DataFrame,
                          start: dt.date = STUDY_START) -> DataFrame:
    """Area texts of screened rows that match no lookup name, with the rows
    each one loses (NULL area as one group)."""
    lookup = area_table(areas).select("area_name")
    rows = screened(raw, start)
    lost = rows.join(lookup, rows["area"] == lookup["area_name"], "left_anti")
    return lost.groupBy("area").agg(F.count(F.lit(1)).alias("n_rows"))


# ---------------------------------------------------------------- entry points

def _inputs(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "sightings"),
            read_table(spark, data_dir, "taxon_names"),
            read_table(spark, data_dir, "areas"))


def prepared_from(spark: SparkSession, data_dir: str,
                  start: dt.date = STUDY_START) -> DataFrame:
    """Prepared sightings built from the raw tables of ``data_dir``."""
    return prepare_sightings(*_inputs(spark, data_dir), start=start)


def prepare_sightings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_from(spark, data_dir)


def cleaning_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw, _, areas = _inputs(spark, data_dir)
    return cleaning_funnel(raw, areas)


def rejected_sightings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw, _, areas = _inputs(spark, data_dir)
    return rejected_sightings(raw, areas)


def name_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw, names, _ = _inputs(spark, data_dir)
    return name_coverage(raw, names)


def unnamed_taxa_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw, names, _ = _inputs(spark, data_dir)
    return unnamed_taxa(raw, names)


def area_join_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw, _, areas = _inputs(spark, data_dir)
    return area_join_audit(raw, areas)


def unmatched_area_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw, _, areas = _inputs(spark, data_dir)
    return unmatched_area_values(raw, areas)


def repair_event_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "sightings")
    return repair_dates(raw).select("obs_id", "event_text", "year", "month",
                                    "event_date", "month_start")
