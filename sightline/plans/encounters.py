"""Encounters: reports that probably mean the same birds.

Where many people watch, one bird is reported many times.  Reports of a taxon
on one day are taken together when they lie close to each other.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators.components import smallest_member
from sightline.operators.nearest import EARTH_RADIUS_KM, in_space, on_globe
from sightline.plans.prepare import prepared_from
from sightline.sources.tables import stored

AXES = ("_x", "_y", "_z")
REPORT_COLUMNS = ["obs_id", "taxon_id", "event_date", "area", "lat", "lon"]
# Boxes per side of the cells in which near boxes meet.
CELL_BOXES = 8


def _apart(a: Column, b: Column) -> Column:
    """The squared straight distance of two places in space."""
    return sum(((a[axis] - b[axis]) * (a[axis] - b[axis]) for axis in AXES), F.lit(0.0))


def report_links(reports: DataFrame, km: float = 1.0) -> DataFrame:
    """Links (a, b) between reports of one taxon and day that lie at most ``km`` apart.

    A report is its taxon, day and id.  Places are sorted into boxes so small
    that all reports of one box belong together: these are linked to the
    smallest id there, never to each other.  Two boxes near each other are
    linked once, if any of their places are close enough.
    """
    reach = 2 * math.sin(km / EARTH_RADIUS_KM / 2)
    edge = reach / math.sqrt(3) * (1 - 1e-9)
    day, box = ["taxon_id", "event_date"], [f"_box{axis}" for axis in AXES]
    placed = in_space(reports.where(on_globe(F.col("lat"), F.col("lon")))).withColumns(
        {f"_box{axis}": F.floor((F.col(axis) + 1) / edge) for axis in AXES})
    boxes = stored(placed.groupBy(*day, *box).agg(F.min("obs_id").alias("first"), F.collect_set(F.struct(*AXES)).alias("places")), "report-boxes")
    node = lambda name: F.struct(*day, F.col(name).alias("obs_id"))
    within = (placed.select(*day, *box, "obs_id").distinct().join(boxes.select(*day, *box, "first"), [*day, *box])
              .where("obs_id <> first").select(node("obs_id").alias("a"), node("first").alias("b")))

    cell = lambda name, by=0: F.floor((F.col(name) + by) / CELL_BOXES)
    one = boxes.select(*day, *[cell(c).alias(f"_cell{c}") for c in box], F.struct(*box).alias("_one"), F.col("first").alias("_first"), F.col("places").alias("_places"))
    other = boxes.withColumn("_other", F.struct(*box))
    for c in box:
        other = other.withColumn(f"_cell{c}", F.explode(F.array_distinct(F.array(cell(c, -2), cell(c, 2)))))
    near = F.col("_one") < F.col("_other")
    for c in box:
        near = near & (F.abs(F.col(f"_one.{c}") - F.col(f"_other.{c}")) <= 2)
    close = F.exists("_places", lambda p: F.exists("places", lambda q: _apart(p, q) <= reach * reach))
    between = (one.join(other.select(*day, *[f"_cell{c}" for c in box], "_other", "first", "places"), [*day, *[f"_cell{c}" for c in box]])
               .where(near).where(close).select(node("_first").alias("a"), node("first").alias("b")))
    return within.union(between)


def mark_double_reports(reports: DataFrame, km: float = 1.0) -> DataFrame:
    """Every report with the smallest id of its encounter and the encounter's number of distinct ids.

    Reports joined by a chain of links are one encounter, however long the
    chain; rows that share taxon, day and id always are.  Coordinates off the
    globe link with nothing.  ``reports`` is read several times and should be
    a stored table.
    """
    members = stored(smallest_member(report_links(reports, km)), "encounters")
    sizes = members.groupBy("root").agg(F.count(F.lit(1)).alias("_reports"))
    known = members.join(sizes, "root").select("node.*", F.col("root.obs_id").alias("_encounter"), "_reports")
    return reports.join(known, ["taxon_id", "event_date", "obs_id"], "left").select(
        *REPORT_COLUMNS, F.coalesce("_encounter", "obs_id").alias("encounter_id"), F.coalesce("_reports", F.lit(1)).cast("long").alias("n_reports"))


def mark_double_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mark_double_reports(stored(prepared_from(spark, data_dir).select(*REPORT_COLUMNS), "reports"))
