"""What counts as a missing value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The default missing-value tokens of pandas' CSV reader (19 strings): a CSV
# field exactly equal to one of these is read as missing.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def missing(col: Column | str, dtype: T.DataType) -> Column:
    """NULL, or NaN in a floating column."""
    c = F.col(col) if isinstance(col, str) else col
    if is_floating(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(col: Column | str, dtype: T.DataType) -> Column:
    """The value itself where it is not missing, else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~missing(c, dtype), c)


def missing_flags(df: DataFrame) -> dict[str, Column]:
    """One missing-test expression per column, in table order."""
    return {f.name: missing(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields}


def token_to_null(col: Column) -> Column:
    """A text field that is exactly a missing token becomes NULL."""
    return F.when(~col.isin(*MISSING_TOKENS), col)
