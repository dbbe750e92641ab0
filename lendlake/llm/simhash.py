"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked by their number of differing bits.

Candidates come from an embedding of the fingerprints.  Each is cut into 32
segments of two bits, and the numbers of set bits in them are its coordinates.
The Manhattan distance of two such points is never above the number of
differing bits, so fingerprints within ``d`` bits are within ``d`` in the
embedding.  Coordinates are dealt to ``d + 2`` groups; two points within ``d``
agree in all coordinates of two groups at least.  Each pair of groups is one
grid, whose cells hold equal coordinates in both, and only fingerprints that
share a cell are compared, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.components import components
from lendlake.llm.stored import schema, stored
from lendlake.llm.words import text_slices

CELL_ROWS = 1024
LANES = np.uint64(0x0101010101010101)
PAIRS_AT_ONCE = 1 << 22


def fingerprint(text: bytes, shingle: int) -> int:
    """A bit is set where over half of the shingles' hashes have it; zero for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = np.concatenate([[0], ends[:-1] + 1])[:n].tolist()
    ends = ends[min(shingle, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(begins, ends)), np.uint64, n)
    # Eight bits at a time, each in a byte of its own, summed over up to 255 hashes.
    blocks = np.arange(0, n, 255)
    value = 0
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & LANES, blocks)
        counts = lanes.view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
        for byte in np.flatnonzero(2 * counts > n):
            value |= 1 << (8 * int(byte) + bit)
    return value


def fingerprints(docs: DataFrame, shingle: int = 4, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``id``, ``text_hash`` and ``bits`` (the fingerprint as a signed long) of every whole text; NULL is empty."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       F.xxhash64(text_column).alias("text_hash"))

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = batch["text"].fill_null("").cast(pa.large_binary())
            bits = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["text_hash"], pa.array(bits.view(np.int64))],
                                             ["id", "text_hash", "bits"])

    return rows.mapInArrow(made, schema("text_hash long, bits long", id=rows.schema["id"].dataType))


def _grids(distance: int) -> list[int]:
    """For each grid, the mask of the segments whose coordinates its cells hold."""
    groups = np.array_split(np.arange(32), distance + 2)
    masks = [sum(3 << (2 * int(s)) for s in g) for g in groups]
    return [a | b for a, b in combinations(masks, 2)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _forest(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Links that hold the same components as those between ``a`` and ``b``, fewer than nodes."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, root = at[:len(a)], at[len(a):], np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while (new != (jump := new[new])).any():
            new = jump
        if (new == root).all():
            break
        root = new[root]
    inner = root != np.arange(len(nodes))
    return np.stack([nodes[root[inner]], nodes[inner]])


def links(bits: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``distance`` differing bits.

    Not every pair is returned: within a cell, links that join what is joined
    already are left out.  A cell of more than ``CELL_ROWS`` fingerprints is dealt
    to blocks, and every two blocks are compared in a task of their own.
    """
    spread = bits.select("bits").distinct()
    # The number of set bits in each two-bit segment, as a binary number in its place.
    odd = F.lit(0x5555555555555555)
    upper, lower = F.shiftrightunsigned("bits", 1).bitwiseAND(odd), F.col("bits").bitwiseAND(odd)
    point = upper.bitwiseXOR(lower).bitwiseOR(F.shiftleft(upper.bitwiseAND(lower), 1))
    coordinates = spread.select("bits", point.alias("point"))
    cells = F.array(*(F.col("point").bitwiseAND(F.lit(_signed(m))) for m in _grids(distance)))
    members = stored(coordinates.select("bits", F.posexplode(cells).alias("grid", "cell")), "simhash-cells")
    hot = (members.groupBy("grid", "cell").count().where(F.col("count") > CELL_ROWS)
           .select("grid", "cell", F.ceil(F.col("count") / CELL_ROWS).cast("int").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("bits"), blocks).cast("int")
    dealt = members.join(hot, ["grid", "cell"], "left").select(
        "grid", "cell", "bits", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    gathered = (dealt.groupBy("grid", "cell", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"))
                .agg(F.collect_list("bits").alias("bits")).where(F.size("bits") > 1).select("bits"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["bits"].flatten().to_numpy().view(np.uint64)
            sizes = np.diff(batch["bits"].offsets.to_numpy())
            after = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(values)) - 1  # cell mates behind each
            found, held, step, at = [], 0, 1, np.flatnonzero(after >= 1)
            while len(at):
                near = at[np.bitwise_count(values[at] ^ values[at + step]) <= distance]
                found.append((values[near], values[near + step]))
                held += len(near)
                step += 1
                at = at[after[at] >= step]
                if held and (held > PAIRS_AT_ONCE or not len(at)):
                    kept = _forest(*(np.concatenate(x) for x in zip(*found)))
                    found, held = [tuple(kept)], 0 if not len(at) else len(kept[0])
            if found:
                a, b = (np.concatenate(x).view(np.int64) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return gathered.mapInArrow(compared, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Groups of documents connected by fingerprints that differ in ``distance`` bits or fewer.

    Returns a row per document: its id, ``text_hash``, ``bits``, ``group_bits``
    (one fingerprint for each group) and ``component_id`` (the group's least id).
    Texts without words have the fingerprint zero and are linked like any other.
    """
    marks = stored(fingerprints(docs, shingle, id_column, text_column), "simhash")
    groups = components(links(marks, distance))
    least = marks.groupBy("bits").agg(F.min("id").alias("least")).join(
        groups.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "least", F.coalesce("root", "bits").alias("group_bits"))
    least = stored(least, "simhash-groups")
    named = least.join(least.groupBy("group_bits").agg(F.min("least").alias("component_id")), "group_bits")
    return marks.join(named.drop("least"), "bits").select(
        F.col("id").alias(id_column), "text_hash", "bits", "group_bits", "component_id")


def keep_one(docs: DataFrame, shingle: int = 4, distance: int = 4, id_column: str = "doc_id",
             text_column: str = "text") -> DataFrame:
    """One document of every group of near-duplicates: that with the least id (and of repeated rows only one)."""
    key = F.struct(F.col(id_column).alias("id"), "text_hash")
    groups = near_duplicates(docs, shingle, distance, id_column, text_column)
    kept = groups.groupBy("group_bits").agg(F.min(key).alias("row_key")).select("row_key")
    own = F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"))
    rows = docs.select(F.struct("*").alias("row"), own.alias("row_key")).dropDuplicates(["row_key"])
    return rows.join(kept, "row_key").select("row.*")
