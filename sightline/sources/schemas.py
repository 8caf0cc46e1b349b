"""Declared schemas of the six exports.

Columns bind by position, so each schema lists the export's fields in file
order.  Integers are 64-bit: a 32-bit overflow would silently read as NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (DoubleType, LongType, StringType, StructField,
                               StructType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


SIGHTINGS_SCHEMA = _schema(
    ("obs_id", LongType()), ("event_text", StringType()),
    ("lat", DoubleType()), ("lon", DoubleType()),
    ("country_code", StringType()), ("area", StringType()),
    ("taxon_id", LongType()), ("scientific_name", StringType()),
    ("taxon_rank", StringType()), ("kingdom", StringType()),
    ("phylum", StringType()), ("taxon_class", StringType()),
    ("taxon_order", StringType()), ("family", StringType()),
    ("genus", StringType()),
)

MONTHLY_COUNTS_SCHEMA = _schema(
    ("country_code", StringType()), ("taxon_id", LongType()),
    ("month_label", StringType()), ("n_obs", LongType()),
)

TAXON_NAMES_SCHEMA = _schema(("taxon_id", LongType()), ("taxon_name", StringType()))

AREAS_SCHEMA = _schema(("area_name", StringType()), ("area_code", StringType()))

AREA_STATS_SCHEMA = _schema(
    ("stats_code", StringType()), ("surface", LongType()), ("population", LongType()),
)

COUNTRIES_SCHEMA = _schema(
    ("iso2", StringType()), ("iso3", StringType()), ("country_name", StringType()),
)


@dataclass(frozen=True)
class ExportSpec:
    """How one export is laid out on disk.

    ``multi_line`` says that quoted text may hold line breaks.  Spark can't
    split such a file, so each one is read by a single task.
    """

    name: str
    schema: StructType
    sep: str
    multi_line: bool = False


# The six exports with their separators: the sighting export, the world
# counts, the species names and the countries use a pipe; the two area
# lookups use a semicolon.
EXPORTS: dict[str, ExportSpec] = {
    "sightings": ExportSpec("sightings", SIGHTINGS_SCHEMA, "|"),
    "monthly_counts": ExportSpec("monthly_counts", MONTHLY_COUNTS_SCHEMA, "|"),
    "taxon_names": ExportSpec("taxon_names", TAXON_NAMES_SCHEMA, "|"),
    "areas": ExportSpec("areas", AREAS_SCHEMA, ";"),
    "area_stats": ExportSpec("area_stats", AREA_STATS_SCHEMA, ";"),
    "countries": ExportSpec("countries", COUNTRIES_SCHEMA, "|"),
}
