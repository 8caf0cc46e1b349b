"""Reading numbers out of free text and turning ids into labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign and fraction, white space allowed
# around it: ' 201', '-0' and '3.5' count; '3-', '', '1e3' and 'NaN' do not.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"


def reads_as_number(text: Column) -> Column:
    """True when ``text`` reads as a decimal number, NULL for NULL text."""
    return text.rlike(DECIMAL_PATTERN)


def number_or_null(text: Column) -> Column:
    """The text's value as a double, or NULL when it is not a number."""
    return F.when(reads_as_number(text), F.trim(text).try_cast("double"))


# A decimal number with a fraction part, the only numbers the integer cast
# does not read itself.
FRACTION_PATTERN = r"^\s*[+-]?(\d+\.\d*|\.\d+)\s*$"


def int_or_null(text: Column) -> Column:
    """The text's value as an int (fraction dropped), or NULL.

    Whole numbers with optional sign and surrounding white space are read by
    the integer cast directly, which needs no pattern match; the pattern is
    only tried on text the cast rejects.  This keeps the expression cheap
    even where the optimizer repeats it inside pushed-down filters.
    """
    return F.coalesce(text.try_cast("int"),
                      F.when(text.rlike(FRACTION_PATTERN),
                             F.trim(text).try_cast("double").try_cast("int")))


def label_or_id(label: Column, key: Column) -> Column:
    """The label, or the key as decimal text where the label is missing."""
    return F.coalesce(label, key.cast("string"))
