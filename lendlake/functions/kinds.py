"""Column kinds, named as a pandas-based profiler names them."""

from __future__ import annotations

from pyspark.sql import types as T

INT64 = "int64"
FLOAT64 = "float64"
OBJECT = "object"

# A text value is an integer when it is an optional sign and digits, and a
# decimal number when it also may have a fraction and an exponent.  Leading or
# trailing spaces make a value non-numeric.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def kind_of(dtype: T.DataType) -> str:
    """The kind of a typed column."""
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return INT64
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return FLOAT64
    return OBJECT


def numeric_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if kind_of(f.dataType) in (INT64, FLOAT64)]


def string_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
