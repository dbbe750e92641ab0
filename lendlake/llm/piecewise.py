"""Context-triggered piecewise hashes: fingerprints of texts that stay alike where the texts do.

A rolling hash over eight bytes ends a chunk where its low bits are zero, so an
edit moves only the borders near it.  Each chunk gives one character.  The
number of bits, the level, is the least that leaves 64 chunks or fewer; a second
signature one level up makes texts of up to twice the length comparable.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendlake.llm.words import text_slices

LENGTH = 64
SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
MULTIPLIER = 0x2C1B3C6D


def fingerprint(text: bytes) -> str:
    """``level:signature:signature one level up``; equal texts have equal fingerprints."""
    if not text:
        return "0::"
    rolled = np.frombuffer(text, np.uint8).astype(np.uint32) + np.uint32(1)
    for span in (1, 2, 4):
        shifted = rolled[:-span] * np.uint32(pow(MULTIPLIER, span, 1 << 32))
        rolled = rolled.copy()
        rolled[span:] += shifted
    rolled ^= rolled >> np.uint32(15)
    rolled *= np.uint32(0x85EBCA6B)
    rolled ^= rolled >> np.uint32(13)
    level = max(0, (len(text) // LENGTH).bit_length() - 3)
    borders = np.flatnonzero(rolled & np.uint32((1 << level) - 1) == 0)
    while len(borders) >= LENGTH:
        level += 1
        borders = borders[rolled[borders] & np.uint32((1 << level) - 1) == 0]
    above = borders[rolled[borders] & np.uint32((2 << level) - 1) == 0]
    return f"{level}:{_signature(rolled, borders)}:{_signature(rolled, above)}"


def _signature(rolled: np.ndarray, borders: np.ndarray) -> str:
    starts = np.concatenate([[0], borders + 1])
    sums = np.add.reduceat(rolled, starts[starts < len(rolled)], dtype=np.uint32)
    return "".join([SYMBOLS[i] for i in ((sums * np.uint32(0x9E3779B1)) >> np.uint32(26)).tolist()])


def edit_distances(left: list[str], right: list[str]) -> np.ndarray:
    """Levenshtein distance of each pair of strings of at most 64 ASCII characters, all pairs at once."""
    n = len(left)
    a, b = (np.array(side, f"S{LENGTH}").view(np.uint8).reshape(n, LENGTH) if n else np.zeros((0, LENGTH), np.uint8)
            for side in (left, right))
    a_size, b_size = (a != 0).sum(1), (b != 0).sum(1)
    rows, one = np.arange(n), np.uint64(1)
    places = np.zeros((n, 128), np.uint64)
    for j in range(LENGTH):
        places[rows, a[:, j]] |= one << np.uint64(j)
    up, down = np.full(n, ~np.uint64(0)), np.zeros(n, np.uint64)
    last = one << np.maximum(a_size - 1, 0).astype(np.uint64)
    score = a_size.copy()
    for j in range(int(b_size.max(initial=0))):
        equal = places[rows, b[:, j]]
        vertical = equal | down
        across = (((equal & up) + up) ^ up) | equal
        more, less = down | ~(across | up), up & across
        change = ((more & last) != 0).astype(np.int64) - ((less & last) != 0)
        score += np.where(j < b_size, change, 0)
        more, less = (more << one) | one, less << one
        up, down = less | ~(vertical | more), more & vertical
    return np.where(a_size == 0, b_size, score)


def likeness(left: list[str], right: list[str]) -> np.ndarray:
    """From 0 to 1 for each pair of fingerprints; 0 where their levels are more than one apart."""
    best = np.zeros(len(left))
    split = [[f.split(":") for f in side] for side in (left, right)]
    levels = [np.array([int(f[0]) for f in side]) for side in split]
    for i, j in ((1, 1), (2, 2), (1, 2), (2, 1)):
        pairs = np.flatnonzero(levels[0] + (i == 2) == levels[1] + (j == 2))
        a, b = [split[0][p][i] for p in pairs], [split[1][p][j] for p in pairs]
        longest = np.maximum(1, np.maximum([*map(len, a)], [*map(len, b)]))
        best[pairs] = np.maximum(best[pairs], 1 - edit_distances(a, b) / longest)
    # One side without text is like nothing but another such side.
    empty = [np.array([f[1] == "" for f in side], bool) for side in split]
    return np.where(empty[0] | empty[1], (empty[0] & empty[1]).astype(float), best)


def with_next(docs: DataFrame, made: Callable[[list, list[str], list[str]], pa.RecordBatch], out: StructType,
              id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Call ``made(ids, texts, next_texts)`` for runs of documents in ascending order of their numeric ids.

    The document after the last is the first.  Rows with the same id are in an
    order that depends on their texts alone; NULL ids come first, and NULL texts
    are empty.  Documents are dealt to ranges of ids, and each range also gets the
    first document of the range after it, so texts are shuffled once.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    ranges = max(2, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cuts = rows.select("id").approxQuantile("id", [i / ranges for i in range(1, ranges)], 0.1 / ranges)
    borders = np.array(sorted(set(cuts)), float)

    @F.pandas_udf("int")
    def place(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(borders, ids.to_numpy(float)))

    no_id = F.col("id").isNull()
    number = F.coalesce("id", F.lit(0).cast(rows.schema["id"].dataType))  # pandas would round large ids beside NULL
    rows = rows.withColumn("range", F.when(no_id, 0).otherwise(place(number)))
    # One row per range.
    firsts = sorted((r["range"], r["has_null"], r["first"]) for r in rows.groupBy("range").agg(
        F.min("id").alias("first"), F.max(no_id).alias("has_null")).collect())
    used = np.array([f[0] for f in firsts], int)
    has_null, first = np.array([f[1] for f in firsts], bool), np.array([f[2] or 0 for f in firsts])

    @F.pandas_udf("int")
    def range_before(ranges: pd.Series, ids: pd.Series, missing: pd.Series) -> pd.Series:
        """The range that needs a document as its last one's next, or -1."""
        at = np.searchsorted(used, ranges.to_numpy())
        is_first = np.where(has_null[at], missing.to_numpy(bool), first[at] == ids.to_numpy())
        return pd.Series(np.where(is_first, used[at - 1], -1))

    before = range_before("range", number, no_id).alias("before")
    rows = rows.select("id", "text", "range", before)
    guest = F.array(F.struct(F.col("before").alias("range"), F.lit(True).alias("guest")))
    extra = F.when(F.col("before") >= 0, guest).otherwise(F.array().cast("array<struct<range:int,guest:boolean>>"))
    home = F.array(F.struct(F.col("range").alias("range"), F.lit(False).alias("guest")))
    dealt = rows.select("id", "text", F.xxhash64("text").alias("tie"), F.explode(F.concat(home, extra)).alias("at"))
    dealt = dealt.select("id", "text", "tie", "at.*")
    ordered = (dealt.repartition(ranges, "range")
               .sortWithinPartitions("range", "guest", F.col("id").asc_nulls_first(), "tie"))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in text_slices(batches):
            held += zip(*(batch[c].to_pylist() for c in ("range", "guest", "id", "text")))
            pairs = [(a[2], a[3], b[3]) for a, b in zip(held, held[1:]) if not a[1] and a[0] == b[0]]
            held = held[-1:]
            if pairs:
                yield made(*map(list, zip(*pairs)))

    return ordered.select("range", "guest", "id", "text").mapInArrow(runs, out)
