"""Where birds are seen: area names to mend, misplaced sightings, like areas
and the path of a taxon through the year."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators.aggregate import count_and_distinct, count_by
from sightline.operators.lookup import broadcast_if_bounded
from sightline.operators.nearest import nearest_places, on_globe
from sightline.operators.quantiles import exact_quantiles
from sightline.plans.descriptive import complete_years
from sightline.plans.params import STUDY_START
from sightline.plans.prepare import area_table, prepare_sightings, prepared_from, screened
from sightline.session import scratch_folder
from sightline.sources.delimited import write_table
from sightline.sources.tables import read_table, stored, table_path

MISPLACED_COLUMNS = ["obs_id", "event_date", "taxon_id", "area", "area_code", "lat", "lon",
                     "lat_low", "lat_high", "lon_low", "lon_high"]
UNMATCHED_COLUMNS = ["obs_id", "event_date", "taxon_id", "lat", "lon", "area_text"]
LOCATED_COLUMNS = [*UNMATCHED_COLUMNS, "area", "area_code", "distance_km"]
_OUTER_SPACE = " \t\n\v\f\r\u00a0"


def normal_name(text: str) -> str:
    """An area name without outer white space, in lower case and composed Unicode; accents stay."""
    return unicodedata.normalize("NFC", text.strip(_OUTER_SPACE).lower())


def _with_normal_name(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = [normal_name(text) for text in batch.column(0).to_pylist()]
        yield batch.append_column("alike", pa.array(names, pa.string()))


def area_spellings(texts: DataFrame, areas: DataFrame) -> DataFrame:
    """Area texts that name one area in another spelling: area_text, area_name.

    ``texts`` has one column.  Texts that equal a name exactly, or are alike
    to several, are left out.  Each distinct text is normalised once.
    """
    names = areas.where(F.col("area_name").isNotNull()).select("area_name")
    alike = names.mapInArrow(_with_normal_name, "area_name string, alike string")
    single = alike.groupBy("alike").agg(F.count(F.lit(1)).alias("_n"), F.min("area_name").alias("area_name")).where("_n = 1")
    text = F.col(texts.columns[0])
    typed = texts.where(text.isNotNull()).select(text.alias("area_text")).distinct()
    unknown = typed.join(area_table(areas), F.col("area_text") == F.col("area_name"), "left_anti")
    return (unknown.mapInArrow(_with_normal_name, "area_text string, alike string")
            .join(broadcast_if_bounded(single, bound=areas), "alike").select("area_text", "area_name"))


def recover_unmatched_areas(raw: DataFrame, taxon_names: DataFrame, areas: DataFrame,
                            start: dt.date = STUDY_START) -> DataFrame:
    """Sightings that preparation drops only for the spelling of their area,
    in the form of the prepared table, with the area as typed in ``area_text``."""
    spellings = area_spellings(raw.select("area"), areas)
    found = (raw.join(spellings, raw["area"] == spellings["area_text"])
             .withColumn("area", F.col("area_name")).drop("area_name"))
    return prepare_sightings(found, taxon_names, areas, start, keep=["area_text"])


def unmatched_sightings(raw: DataFrame, areas: DataFrame, start: dt.date = STUDY_START) -> DataFrame:
    """Sightings that preparation drops only for an area that is missing or
    unknown in every spelling, with the area as typed in ``area_text``.

    Sightings without a known area are stored, because their spellings are
    looked up first and the sightings would else be screened again.
    """
    rows = screened(raw, start).withColumnRenamed("area", "area_text").select(*UNMATCHED_COLUMNS)
    known = area_table(areas).select(F.col("area_name").alias("area_text"))
    unknown = stored(rows.join(known, "area_text", "left_anti").select(*UNMATCHED_COLUMNS), "unknown-areas")
    return unknown.join(area_spellings(unknown.select("area_text"), areas).select("area_text"), "area_text", "left_anti")


def known_places(prepared: DataFrame) -> DataFrame:
    """Each coordinate of prepared sightings with its area, the first by code
    point if several share it.  Latitude and longitude 0 stand for no place."""
    real = on_globe(F.col("lat"), F.col("lon")) & ~((F.col("lat") == 0) & (F.col("lon") == 0))
    return (prepared.where(real).groupBy("lat", "lon").agg(F.min(F.struct("area", "area_code")).alias("_first"))
            .select("lat", "lon", "_first.*"))


def locate_unmatched_areas(unmatched: DataFrame, places: DataFrame) -> DataFrame:
    """Each sighting of :func:`unmatched_sightings` with the area of the
    nearest of :func:`known_places` (a stored table) and its distance.

    Coordinates are located once, however many sightings share them; those
    off the globe get nulls.
    """
    located = nearest_places(unmatched, places, ["area", "area_code"])
    return unmatched.join(located, ["lat", "lon"], "left").select(*LOCATED_COLUMNS)


def usual_ranges(prepared: DataFrame) -> DataFrame:
    """Per area, the range of latitude and longitude within one and a half
    interquartile ranges of the quartiles."""
    quartiles = exact_quantiles(prepared, ["area"], {
        f"{c}_q{q}": (c, q / 4) for c in ("lat", "lon") for q in (1, 3)})
    spread = {c: 1.5 * (F.col(f"{c}_q3") - F.col(f"{c}_q1")) for c in ("lat", "lon")}
    return quartiles.select("area", *[end for c in ("lat", "lon") for end in (
        (F.col(f"{c}_q1") - spread[c]).alias(f"{c}_low"), (F.col(f"{c}_q3") + spread[c]).alias(f"{c}_high"))])


def misplaced_sightings(prepared: DataFrame, areas: DataFrame) -> DataFrame:
    """Prepared sightings whose latitude or longitude lies outside the usual
    range of their area.  ``areas`` bounds the number of ranges."""
    ranges = broadcast_if_bounded(usual_ranges(prepared), bound=areas)
    outside = F.lit(False)
    for c in ("lat", "lon"):
        outside = outside | ~F.col(c).between(F.col(f"{c}_low"), F.col(f"{c}_high"))
    return prepared.join(ranges, "area").where(outside).select(*MISPLACED_COLUMNS)


def area_similarity(prepared: DataFrame) -> DataFrame:
    """Every two areas with the taxa that they share and how alike the make-up of their sightings is.

    Sightings are counted per area and taxon first.  The areas of one taxon
    are a short list, whose pairs add up to the shared part of each two
    areas; pairs without a shared taxon are added with zeros.
    """
    counts = count_by(complete_years(prepared), ["area", "taxon_id"])
    totals = counts.groupBy("area").agg(F.sum("n_obs").alias("_total"), F.count(F.lit(1)).alias("n_taxa"))
    shares = counts.join(totals, "area").select("taxon_id", "area", (F.col("n_obs") / F.col("_total")).alias("share"))
    lists = shares.groupBy("taxon_id").agg(F.sort_array(F.collect_list(F.struct("area", "share"))).alias("seen"))
    pairs = (lists.select("seen", F.posexplode("seen").alias("at", "a"))
             .select("a", F.explode(F.expr("slice(seen, at + 2, size(seen))")).alias("b"))
             .groupBy(F.col("a.area").alias("area_a"), F.col("b.area").alias("area_b"))
             .agg(F.count(F.lit(1)).alias("n_shared"), F.sum(F.least("a.share", "b.share")).alias("share_similarity")))
    every = totals.select(F.collect_list(F.struct("area", "n_taxa"))).scalar()
    both = (totals.select("area", "n_taxa", F.explode(every).alias("b")).where(F.col("area") < F.col("b.area"))
            .select(F.col("area").alias("area_a"), F.col("b.area").alias("area_b"), (F.col("n_taxa") + F.col("b.n_taxa")).alias("_taxa")))
    shared = F.coalesce("n_shared", F.lit(0))
    either = F.col("_taxa") - shared
    return both.join(pairs, ["area_a", "area_b"], "left").select(
        "area_a", "area_b", shared.alias("n_shared"), either.alias("n_either"), (shared / either).alias("taxa_similarity"),
        F.coalesce("share_similarity", F.lit(0.0)).alias("share_similarity"))


def migration_tracks(prepared: DataFrame) -> DataFrame:
    """Per taxon and month of the year, years pooled: sightings, areas, and
    the exact median latitude and longitude."""
    rows, cell = complete_years(prepared), ["taxon_id", "month"]
    counts = count_and_distinct(rows, cell, "area", distinct_name="n_areas")
    middles = exact_quantiles(rows, cell, {"mid_lat": ("lat", 0.5), "mid_lon": ("lon", 0.5)})
    return counts.join(middles, cell).select(*cell, "n_obs", "n_areas", "mid_lat", "mid_lon")


# ---------------------------------------------------------------- entry points

def recover_unmatched_areas_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the recovered sightings as a table of their own and return it."""
    out_dir = scratch_folder(spark, "recovered-sightings")
    tables = [read_table(spark, data_dir, name) for name in ("sightings", "taxon_names", "areas")]
    write_table(recover_unmatched_areas(*tables), table_path(out_dir, "recovered_sightings"))
    return read_table(spark, out_dir, "recovered_sightings")


def locate_unmatched_areas_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the located sightings as a table of their own and return it."""
    out_dir = scratch_folder(spark, "located-sightings")
    write_table(known_places(prepared_from(spark, data_dir)), table_path(out_dir, "known_places"))
    unmatched = unmatched_sightings(read_table(spark, data_dir, "sightings"), read_table(spark, data_dir, "areas"))
    located = locate_unmatched_areas(unmatched, read_table(spark, out_dir, "known_places"))
    write_table(located, table_path(out_dir, "located_sightings"))
    return read_table(spark, out_dir, "located_sightings")


def misplaced_sightings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return misplaced_sightings(prepared_from(spark, data_dir), read_table(spark, data_dir, "areas"))


def area_similarity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_similarity(prepared_from(spark, data_dir))


def migration_tracks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return migration_tracks(prepared_from(spark, data_dir))
