"""Delivered CSV files read straight from storage.

Fields are read as text first (no inference), so missing-value tokens can be
turned into NULL and each column typed by the values it holds over all rows,
the way a pandas-based loader reads them: an integer column with a missing
value is a double, an all-missing column is a double, anything else non-numeric
is text.  Inference is one aggregate; only its one-row result reaches the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.functions.missing import token_to_null
from lendlake.sources import intake


def read_text_csv(spark: SparkSession, path: str, multi_line: bool = False,
                  malformed_column: str | None = None) -> DataFrame:
    """Every field as a string, exactly as written, outer spaces included.

    A line with too many or too few fields is an error, or, with
    ``malformed_column``, kept whole in that column, which is NULL for all other lines.
    """
    reader = (spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
              .option("inferSchema", False).option("emptyValue", "").option("columnPruning", False)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    schema = T.StructType([T.StructField(f.name, T.StringType()) for f in reader.csv(path).schema])
    if malformed_column is None:
        return reader.option("mode", "FAILFAST").schema(schema).csv(path)
    return (reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", malformed_column)
            .schema(schema.add(malformed_column, T.StringType())).csv(path))


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name; names that collide once lower-cased are an error."""
    names = [c.lower() for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide once lower-cased: {df.columns}")
    return df.toDF(*names)


def _typed(texts: DataFrame) -> DataFrame:
    nulled = texts.select(*[token_to_null(F.col(f"`{c}`")).alias(c) for c in texts.columns])
    return intake.apply_kinds(nulled, intake.collect_kinds(nulled, nulled.columns))


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV file set: missing tokens become NULL, types inferred from all values."""
    return _typed(read_text_csv(spark, path))


def csv_scan_columns(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Only the named header columns, in file order; an unknown name is an error."""
    texts = read_text_csv(spark, path)
    unknown = [c for c in columns if c not in texts.columns]
    if unknown:
        raise ValueError(f"columns not in the header: {unknown}")
    keep = [c for c in texts.columns if c in set(columns)]
    return _typed(texts.select(*[F.col(f"`{c}`") for c in keep]))


def csv_scan_first_n(spark: SparkSession, path: str, n: int = 100, order_by: list[str] | None = None) -> DataFrame:
    """The first n rows, typed from those rows only.

    Without ``order_by`` the rows are whichever the scan meets first; pass the
    key for a repeatable sample.
    """
    texts = read_text_csv(spark, path)
    head = texts.orderBy(*order_by).limit(n) if order_by else texts.limit(n)
    return _typed(head)
