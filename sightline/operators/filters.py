"""Row filters shared by the preparation steps and the reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sightline.functions.dates import as_date


def present(col: str, is_double: bool = False) -> Column:
    """Neither NULL nor (for doubles) NaN."""
    c = F.col(col)
    return c.isNotNull() & ~F.isnan(c) if is_double else c.isNotNull()


def all_present(cols: Sequence[str], doubles: Sequence[str] = ()) -> Column:
    """Every column present (doubles also not NaN)."""
    cond = F.lit(True)
    for col in cols:
        cond = cond & present(col, col in doubles)
    return cond


def in_period(col: str, start: str | dt.date | None = None,
              end: str | dt.date | None = None) -> Column:
    """Half-open period test ``start <= col < end``; NULL dates fail."""
    cond = F.col(col).isNotNull()
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(as_date(start)))
    if end is not None:
        cond = cond & (F.col(col) < F.lit(as_date(end)))
    return cond
