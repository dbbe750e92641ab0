"""Default rates of every large enough combination of characteristics.

With 16 columns there are 65,535 sets of columns, so grouping by each is out of
the question.  A combination that holds a given share of all rows also holds that
share of at least one part of the table.  The first pass lets each part list the
combinations that are large enough there, extending only those that are; the
second counts the listed ones over all rows.  Both keep one bitmap of rows per
value and intersect them, so no row is ever copied once per combination.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.sources import lake

ROWS_PER_PART = 500_000
COUNTED = "items array<int>, n long, n_default long"
RESULT = ("segment_columns array<string>, segment_values array<string>, n bigint, n_default bigint, "
          "default_rate double")


def frequent_values(rows: DataFrame, columns: list[str], at_least: float) -> list[Row]:
    """position of the column, value: those held by enough rows, at most 1 / share of them per column."""
    cells = rows.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), F.col(f"`{c}`").alias("value")) for i, c in enumerate(columns)])).alias("c"))
    counts = cells.groupBy("c.position", "c.value").count().filter(F.col("count") >= at_least)
    return sorted(counts.collect(), key=lambda r: (r.position, r.value is not None, r.value or ""))


def large_combinations(codes: np.ndarray, defaults: np.ndarray, n_items: int,
                       keep: Callable[[tuple[int, ...], int], bool]) -> Iterator[tuple[list[int], int, int]]:
    """items, rows and defaults of each combination that ``keep`` accepts and whose beginnings it accepts.

    ``codes`` has a row per table column and holds the item (1 to ``n_items``) of each table row, or 0.
    """
    pack = lambda flags: np.packbits(np.pad(flags, (0, -len(flags) % 64))).view(np.uint64)
    size = lambda bits: int(np.bitwise_count(bits).sum())
    column = {int(i): c for c, line in enumerate(codes) for i in np.unique(line) if i}
    items = [(i, column[i], pack(codes[column[i]] == i)) for i in sorted(column)]
    bad = pack(defaults)
    open_ends = [((), -1, None)]
    while open_ends:
        found, last, rows = open_ends.pop()
        for item, position, own in items:
            if position > last:
                both = own if rows is None else rows & own
                n, longer = size(both), (*found, item)
                if keep(longer, n):
                    yield list(longer), n, size(both & bad)
                    open_ends.append((longer, position, both))


def default_rates(rows: DataFrame, columns: list[str], label: str, min_rows: int = 30,
                  min_share: float = 0.05) -> DataFrame:
    """segment_columns, segment_values, n, n_default, default_rate of every segment with enough rows.

    A segment fixes the values of one or more ``columns``; NULL is a value.  Rows
    without a label are left out and repeated rows count each time.  An empty table
    has no segments.
    """
    spark, share_of = rows.sparkSession, lambda n: min_share * n - 1e-6  # a product may round upwards
    labelled = rows.filter(F.col(label).isNotNull()).select(label, *columns)
    total = labelled.count()
    at_least = max(min_rows, share_of(total))
    values = frequent_values(labelled, columns, at_least)
    if not values:
        return spark.createDataFrame([], RESULT)
    item = {(v.position, v.value): i for i, v in enumerate(values, 1)}

    def code(position: int) -> F.Column:
        own = [v.value for v in values if v.position == position and v.value is not None]
        at = F.array_position(F.array(*[F.lit(v) for v in own]).cast("array<string>"), F.col(f"`{columns[position]}`"))
        first = item[position, own[0]] if own else 0  # items of a column follow each other
        return (F.when(F.col(f"`{columns[position]}`").isNull(), item.get((position, None), 0))
                .when(at > 0, at + (first - 1)).otherwise(0).cast("int").alias(f"c{position}"))

    coded = lake.written(labelled.select((F.col(label) == 1).alias("bad"), *[code(i) for i in range(len(columns))])
                         .repartition(max(1, total // ROWS_PER_PART)), "segment-codes")

    def counted(wanted: frozenset[tuple[int, ...]] | None) -> DataFrame:
        def per_part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            parts = [b.to_numpy(np.int32) for b in batches if len(b)]
            if not parts:
                return
            table = np.concatenate(parts).T
            fits = (lambda found, n: found in wanted) if wanted else (lambda found, n: n >= share_of(table.shape[1]))
            found = large_combinations(table[1:], table[0] == 1, len(values), fits)
            yield pd.DataFrame(found, columns=["items", "n", "n_default"])
        return coded.mapInPandas(per_part, COUNTED)

    listed = frozenset(tuple(r[0]) for r in counted(None).select("items").distinct().collect())
    counts = counted(listed).groupBy("items").agg(F.sum("n").alias("n"), F.sum("n_default").alias("n_default"))
    names = F.array(*[F.lit(columns[v.position]) for v in values])
    texts = F.array(*[F.lit(v.value).cast("string") for v in values])
    pick = lambda source: F.transform("items", lambda i: F.get(source, i - 1))
    return counts.filter(F.col("n") >= at_least).select(
        pick(names).alias("segment_columns"), pick(texts).alias("segment_values"), "n", "n_default",
        (F.col("n_default") / F.col("n")).alias("default_rate"))


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]
