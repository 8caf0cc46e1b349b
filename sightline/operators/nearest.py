"""The nearest place on the globe for many points, at any distance.

Places are sorted into boxes of space around the globe, large ones split into
ever smaller ones.  A point follows only the boxes that can hold its nearest
place, so it is compared with few places and none is missed.  In space there
is neither a date line nor a pole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.sources.tables import stored

EARTH_RADIUS_KM = 6371.0
AXES = ("_x", "_y", "_z")
# Halvings of space per axis that every place takes part in, and those of the smallest boxes, about 50 m wide.
HALVINGS, FINEST = (2, 4, 6, 8, 10, 12, 15), 18
# The surface of the globe passes through some 20,000 boxes after so many halvings, however many places there are.
FEW = 6
# On a globe of radius 1, squared distances that differ by a micrometre or by rounding differ by less than this.
SLACK = 1e-12


def on_globe(lat: Column, lon: Column) -> Column:
    """True for coordinates that exist."""
    return lat.between(-90, 90) & lon.between(-180, 180)


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance of two coordinates along the surface."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2.0))
    chord = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def in_space(df: DataFrame) -> DataFrame:
    """Add the place on a globe of radius 1 as ``_x``, ``_y`` and ``_z``."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return df.withColumns({"_x": F.cos(lat) * F.cos(lon), "_y": F.cos(lat) * F.sin(lon), "_z": F.sin(lat)})


def _box(halvings: int, corner: str = "") -> Column:
    """The number of the box that holds a point of space."""
    number = F.lit(0).cast("long")
    for axis in AXES:
        at = F.least(F.floor((F.col(corner + axis) + 1) * 2.0 ** (FINEST - 1)), F.lit(2 ** FINEST - 1))
        number = number * 2 ** FINEST + F.shiftright(at, FINEST - halvings)
    return number


def _boxes(inner: DataFrame, around: int, halvings: int) -> DataFrame:
    """Boxes that hold places, with the larger box around each and the extent of its places.

    ``inner`` has the extents of the places, or of smaller boxes that hold them.
    """
    ends = [f(f"{side}{axis}").alias(f"{side}{axis}") for axis in AXES for f, side in ((F.min, "_low"), (F.max, "_high"))]
    return inner.groupBy(_box(around, "_low").alias("_box"), _box(halvings, "_low").alias("_inner")).agg(*ends)


def _bounds() -> tuple[Column, Column]:
    """Squared distances from a point to a box: no place in it is nearer than the first, and one is within the second.

    The extent of a box has a place on each of its sides.  So on one axis, the
    one that gives the least, the nearer side is as far as that place can be.
    """
    near, sides = F.lit(0.0), [F.lit(0.0)] * 3
    for i, axis in enumerate(AXES):
        low, high = F.abs(F.col(axis) - F.col(f"_low{axis}")), F.abs(F.col(axis) - F.col(f"_high{axis}"))
        side, reach = F.least(low, high), F.greatest(low, high)
        gap = F.when(F.col(axis).between(F.col(f"_low{axis}"), F.col(f"_high{axis}")), 0.0).otherwise(side)
        near = near + gap * gap
        sides = [total + (side * side if i == k else reach * reach) for k, total in enumerate(sides)]
    return near, F.least(*sides)


def _enter(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Go on from each point's boxes to the boxes inside them that can hold its nearest place."""
    near, within = _bounds()
    inside = points.join(boxes, "_box").withColumns({"_near": near, "_within": within}).where("_near <= _limit")
    nearest = F.min("_within").over(Window.partitionBy("lat", "lon")) + SLACK
    return (inside.withColumn("_limit", F.least("_limit", nearest)).where("_near <= _limit")
            .select("lat", "lon", "_x", "_y", "_z", "_limit", F.col("_inner").alias("_box")))


def nearest_places(points: DataFrame, places: DataFrame, labels: Sequence[str]) -> DataFrame:
    """For each distinct ``lat``, ``lon`` of ``points``: the ``labels`` of the nearest of ``places``, and ``distance_km``.

    Of places equally near, the one with the smallest labels is taken.  Coordinates off
    the globe, or null, are left out on both sides; without places the result is
    empty.  ``places`` (lat, lon and labels) is read twice, so it should be a stored
    table of distinct coordinates.
    """
    valid = on_globe(F.col("lat"), F.col("lon"))
    places = in_space(places.where(valid))
    extent = lambda df: df.select(*[F.col(axis).alias(f"{side}{axis}") for side in ("_low", "_high") for axis in AXES])
    found = (in_space(points.where(valid).select("lat", "lon").distinct())
             .withColumns({"_limit": F.lit(float("inf")), "_box": F.lit(0).cast("long")}))
    # Each size of box is put together from the next smaller one.
    inner, sizes = extent(places), []
    for around, halvings in reversed(list(zip((0, *HALVINGS), HALVINGS))):
        inner = _boxes(inner, around, halvings)
        sizes.append((halvings, inner))
    for halvings, boxes in reversed(sizes):
        found = _enter(found, F.broadcast(boxes) if halvings <= FEW else boxes)
    # Most places are far from every point; only those in the boxes reached are divided further.
    found = stored(found, "boxes-reached")
    within = places.select("lat", "lon", *labels, _box(HALVINGS[-1]).alias("_box")).join(found.select("_box"), "_box", "left_semi")
    near = in_space(stored(within.drop("_box"), "places-within-reach"))
    found = _enter(found, _boxes(extent(near), HALVINGS[-1], FINEST))
    inside = near.select(_box(FINEST).alias("_box"), F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), *labels)
    km = great_circle_km(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon"))
    # One place can have several coordinates, as on the date line; a micrometre makes them equal.
    order = F.struct(F.round("distance_km", 9).alias("_about"), *labels, "distance_km")
    best = found.join(inside, "_box").withColumn("distance_km", km).groupBy("lat", "lon").agg(F.min(order).alias("_best"))
    return best.select("lat", "lon", *[f"_best.{c}" for c in labels], "_best.distance_km")
