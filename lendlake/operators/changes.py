"""Rows that differ between two deliveries of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.sources import lake

SALTS = (11, 23)
SUMS = ("n", *(f"digest_{salt}" for salt in SALTS))


def _digests(df: DataFrame, leaf: F.Column, columns: list[str], sign: int) -> DataFrame:
    """Per row, its range of keys and two digests of its values, which are negative for one of the deliveries."""
    names = [F.col(f"`{c}`") for c in columns]
    nulls = F.concat(*[F.isnull(n).cast("int").cast("string") for n in names])  # hashes skip NULLs
    # Decimals add up without overflow, so equal rows cancel out in any order.
    return df.select(leaf.alias("leaf"), F.lit(sign).alias("n"), *[
        (F.xxhash64(F.lit(salt), nulls, *names).cast("decimal(20,0)") * sign).alias(f"digest_{salt}") for salt in SALTS])


def changed_rows(earlier: DataFrame, later: DataFrame, key: str, keys_per_range: int = 1_000) -> DataFrame:
    """key, change ('added', 'removed' or 'changed') and changed_columns, in table order, of each row that differs.

    Both deliveries have one row per key, a whole number.  NULL equals NULL and NaN
    equals NaN, but not each other.  Digests per range of keys are compared first, and
    only rows in ranges that differ are joined, so an unchanged range costs one read and
    no shuffle of its rows.  A column that one delivery lacks is an error.
    """
    columns = later.columns
    if sorted(columns) != sorted(earlier.columns):
        raise ValueError(f"only one of the deliveries has the columns {sorted({*columns} ^ {*earlier.columns})}")
    leaf = F.floor(F.col(f"`{key}`") / keys_per_range)
    sums = (_digests(earlier, leaf, columns, -1).unionByName(_digests(later, leaf, columns, 1))
            .groupBy("leaf").agg(*[F.sum(c).alias(c) for c in SUMS]))
    differing = lake.written(sums.filter(" OR ".join(f"{c} != 0" for c in SUMS)).select("leaf"), "changed-ranges")

    def rows(df: DataFrame, name: str) -> DataFrame:
        packed = df.select(leaf.alias("leaf"), F.col(f"`{key}`").alias("key"), F.struct(*[f"`{c}`" for c in columns]).alias(name))
        return packed.join(differing, "leaf", "left_semi").drop("leaf")

    old, new = F.col("old"), F.col("new")
    differs = F.array_compact(F.array(*[F.when(~old[c].eqNullSafe(new[c]), F.lit(c)) for c in columns]))
    one_sided = old.isNull() | new.isNull()
    pairs = rows(earlier, "old").join(rows(later, "new"), "key", "full").select(
        F.col("key").alias(key),
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed").alias("change"),
        F.when(one_sided, F.array().cast("array<string>")).otherwise(differs).alias("changed_columns"))
    return pairs.filter((F.col("change") != "changed") | (F.size("changed_columns") > 0))
