"""Date repair for free-text event dates.

Exports carry dates as text in many shapes: ``yyyy-MM-dd``, timestamps with
or without a zone, ``/`` separators, an unpadded day, a year and month or a
year only, impossible days and junk.  The repair reads fixed character
positions (1-4 year, 6-7 month, 9-10 day) so the local calendar day survives
any zone offset, and never parses through a timestamp.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.functions.text import int_or_null


def year_text(text: Column) -> Column:
    """Characters 1-4: the year part."""
    return F.substring(text, 1, 4)


def month_text(text: Column) -> Column:
    """Characters 6-7: the month part."""
    return F.substring(text, 6, 2)


def day_text(text: Column) -> Column:
    """Characters 9-10: the day part."""
    return F.substring(text, 9, 2)


def make_date_or_null(year: Column, month: Column, day: Column) -> Column:
    """The calendar date of three ints, or NULL if any is NULL or no such
    date exists (month 13, 30 February, a year before 1).  Never raises, ANSI
    mode or not.

    Each part is referenced once, which keeps the expression small when the
    optimizer inlines it into filters pushed below the projection.
    """
    return F.try_make_timestamp_ntz(F.nullif(F.greatest(year, F.lit(0)), F.lit(0)), month, day, F.lit(0), F.lit(0),
                                    F.lit(0)).cast("date")


def month_start_of(year: Column, month: Column) -> Column:
    """First day of the month; NULL if the month is not 1-12."""
    return make_date_or_null(year, month, F.lit(1))


def repair_dates(df: DataFrame, text_col: str = "event_text") -> DataFrame:
    """Add ``year``, ``month``, ``day`` (ints), ``event_date`` and
    ``month_start`` (dates) read from ``text_col``.  Drops no row."""
    text = F.col(text_col)
    parts = df.withColumns({"year": int_or_null(year_text(text)),
                            "month": int_or_null(month_text(text)),
                            "day": int_or_null(day_text(text))})
    y, m, d = F.col("year"), F.col("month"), F.col("day")
    return parts.withColumns({"event_date": make_date_or_null(y, m, d),
                              "month_start": month_start_of(y, m)})


def period_label(month_start: Column) -> Column:
    """``yyyy-MM`` label of a month, zero-padded."""
    return F.date_format(month_start, "yyyy-MM")


def as_date(value: str | dt.date) -> dt.date:
    """Accept ISO text or a date for date parameters."""
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)
