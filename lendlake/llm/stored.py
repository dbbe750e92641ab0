"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

from lendlake.session import scratch_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table once and read it back: later steps repeat no work and survive lost executors."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def schema(ddl: str, **first: DataType) -> StructType:
    """A schema from DDL text, after columns whose types come from the data."""
    return StructType([*(StructField(n, t) for n, t in first.items()), *StructType.fromDDL(ddl).fields])


def join_with_nulls(left: DataFrame, right: DataFrame, *names: str) -> DataFrame:
    """Inner join on equal values, where NULL equals NULL; the key columns come once."""
    other = right.withColumnsRenamed({n: f"__{n}" for n in names})
    return left.join(other, [left[n].eqNullSafe(other[f"__{n}"]) for n in names]).drop(*(f"__{n}" for n in names))
