"""Typing text and doubles into the staging table's column types.

The staging table stores keys and integers as BIGINT, the label as SMALLINT,
fractional numbers as DECIMAL(14,3) (rounded half away from zero) and text as
VARCHAR(100).  These expressions say whether a value fits and what it becomes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.functions.kinds import DECIMAL_PATTERN

DECIMAL_TYPE = T.DecimalType(14, 3)
DECIMAL_LIMIT = 10 ** 11  # |value| must stay below this to fit DECIMAL(14,3)
TEXT_LIMIT = 100
SMALLINT_RANGE = (-32768, 32767)

# Staging type names as the catalog reports them.
BIGINT = "bigint"
SMALLINT = "smallint"
DECIMAL = "decimal(14,3)"
STRING = "string"


def integral_from_text(text: Column, target: str = "bigint") -> Column:
    """NULL when the text is not an integral number in the target's range."""
    as_dec = F.when(text.rlike(DECIMAL_PATTERN), text).try_cast("decimal(38,10)")
    integral = F.when(as_dec == F.floor(as_dec), as_dec)
    return integral.try_cast(target)


def decimal_from_text(text: Column) -> Column:
    """NULL when the text is not a number that fits DECIMAL(14,3)."""
    return F.when(text.rlike(DECIMAL_PATTERN), text).try_cast(DECIMAL_TYPE)


def decimal_from_double(value: Column) -> Column:
    """Round a double half away from zero to 3 places; NULL (or NaN) stays NULL."""
    return F.when(~F.isnan(value), value).try_cast(DECIMAL_TYPE)


def text_too_long(text: Column, allow_trailing_spaces: bool = False) -> Column:
    """Over 100 characters (code points); optionally excess trailing spaces pass."""
    too_long = F.length(text) > TEXT_LIMIT
    if allow_trailing_spaces:
        too_long = too_long & (F.length(F.rtrim(text)) > TEXT_LIMIT)
    return F.coalesce(too_long, F.lit(False))


def decimal_out_of_range(value: Column) -> Column:
    """A double whose 3-place rounding does not fit; NULL and NaN pass."""
    fits = F.when(value.isNull() | F.isnan(value), F.lit(True)).otherwise(
        F.abs(F.round(value, 3)) < F.lit(DECIMAL_LIMIT))
    return ~fits


def round_half_even_2(value: Column) -> Column:
    """Round the binary double to cents, half to even on the scaled value.

    ``rint(x * 100) / 100`` gives 1.015 -> 1.01 and 0.125 -> 0.12, as a pandas
    ``round(2)`` does; neither ``round`` nor ``bround`` match it on doubles.
    """
    return F.rint(value * 100) / 100
