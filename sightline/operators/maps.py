"""Map tables: the data behind choropleths and animated map frames.

A map table holds one value per area (or per frame and area) with the
colour scale's upper end, so every frame of an animation shares one scale.
Drawing is left to any plotting tool that reads the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sightline.operators.aggregate import with_group_scale, with_scale


def map_table(df: DataFrame, code: str, label: str, value: str,
              scale: str = "scale_max") -> DataFrame:
    """One value per area, with a scale from 0 to the largest value."""
    return with_scale(df.select(label, code, value), value, scale)


def map_frames(df: DataFrame, frame: str, code: str, label: str, value: str,
               by: Sequence[str] = (), scale: str = "scale_max") -> DataFrame:
    """A value per frame (year, month, ...) and area, with one scale shared
    by all frames (per group of ``by`` when given).

    Inputs are aggregated values, so each group holds at most frames x
    areas rows and the per-group maximum is a partitioned window.
    """
    cols = [*by, frame, label, code, value]
    if by:
        return with_group_scale(df.select(*cols), value, by, scale)
    return with_scale(df.select(*cols), value, scale)
