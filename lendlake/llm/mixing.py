"""Mixing sources to target weights by fitting each source's budget with whole documents."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.llm.stored import join_with_nulls, schema

# Documents of one source and size are ranked in this many slots, so that no task ranks them all.
SLOTS = 64
# Up to this many words the knapsack fits a budget by itself.
EXACT_WORDS = 1 << 14


def subset_sum(sizes: list[int], counts: list[int], budget: int) -> list[int]:
    """How many documents of each size to take so that their sizes add up as close to ``budget`` as they can.

    Bounded knapsack over the sums that are within reach, kept as the bits of
    one number after each step; it ends as soon as the budget itself is reached.
    """
    taken = [0] * len(sizes)
    if budget <= 0:
        return taken
    mask, reach, steps = (1 << (2 * budget + 1)) - 1, [1], []
    for i, (size, count) in enumerate(zip(sizes, counts)):
        many = 1
        while count and size and not reach[-1] >> budget & 1 and size * many <= 2 * budget:
            many = min(many, count)
            steps.append((i, many))
            reach.append((reach[-1] | reach[-1] << (size * many)) & mask)
            count -= many
            many *= 2
    below = (reach[-1] & ((1 << (budget + 1)) - 1)).bit_length() - 1
    above = reach[-1] >> budget
    above = budget + (above & -above).bit_length() - 1 if above else 2 * budget + 1
    total = above if above - budget < budget - below else below
    for (i, many), before in zip(reversed(steps), reversed(reach[:-1])):
        if not before >> total & 1:
            taken[i] += many
            total -= many * sizes[i]
    return taken


def draw_counts(counts: np.ndarray, share: float, random: np.random.Generator) -> np.ndarray:
    """Take ``share`` of the documents of every size, rounded up or down by chance.

    Neighbouring sizes settle their fractions between them, so every document
    has the same chance and the sum over any run of sizes stays within a few documents of its share.
    """
    exact = counts * min(1.0, share)
    taken = exact.astype(np.int64)
    fractions = exact - taken
    open_, chance = -1, 0.0
    for i, luck in zip(np.flatnonzero(fractions).tolist(), random.random(len(counts)).tolist()):
        own = float(fractions[i])
        both = chance + own
        if both < 1:
            open_, chance = (i if luck * both < own else open_), both
        else:
            first = luck * (2 - both) < 1 - own
            taken[open_ if first else i] += 1
            open_, chance = (i if first else open_), both - 1
    if random.random() < chance:
        taken[open_] += 1
    return taken


def fit_counts(sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0) -> np.ndarray:
    """Documents to take of each size, in ascending order: the same share of every size, then whatever fits the rest.

    The rest is ``EXACT_WORDS`` at most.  Where the share is further off, by a long
    document, shorter ones are drawn in the same way and added or given back.
    """
    total = int((sizes * counts).sum())
    if total == 0:
        return np.zeros(len(sizes), np.int64)
    random = np.random.default_rng(seed % (1 << 64))
    spare = min(budget, EXACT_WORDS // 2)
    taken = draw_counts(counts, (budget - spare) / total, random)
    # The second time makes up for a long document that only the knapsack could place.
    for _ in range(2):
        while True:
            rest = budget - int((taken * sizes).sum())
            off = rest - spare
            free = counts - taken if off > 0 else taken
            small = np.where(4 * sizes <= abs(off), free, 0)
            words = int((small * sizes).sum())
            if 2 * abs(off) <= spare or words == 0:
                break
            taken = taken + (1 if off > 0 else -1) * draw_counts(small, abs(off) / words, random)
        free = counts - taken if rest > 0 else taken
        # In a drawn order, as the knapsack ends with the first documents that fit.
        order = random.permutation(len(sizes))
        more = np.array(subset_sum(sizes[order].tolist(), free[order].tolist(), abs(rest)), np.int64)
        taken[order] += more if rest > 0 else -more
        if abs(budget - int((taken * sizes).sum())) <= EXACT_WORDS:
            break
    return taken


def source_targets(totals: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to ``(source, source_size)``.

    Sources in order of their names, NULL last, get the weights in turn.  They
    share ``share`` times all sizes by weight.  A target stops at ``most`` times the
    source's size, and the others share the excess by weight.
    """
    # One row per source: single windows over them are small.
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    rows = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                    F.pmod(turn, F.lit(len(weights))) + 1))
    rows = rows.withColumn("limit", F.col("source_size") * float(most))
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    before = F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    behind = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    # Filled in this order, the level rises until the first source that stays under its limit.
    rows = rows.withColumn("level", (F.sum("source_size").over(everything) * float(share) - before) / behind)
    level = F.max("level").over(everything)
    return rows.select("source", "source_size", F.least("limit", level * F.col("weight")).alias("target"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2, seed: int = 0,
        source_column: str = "source", size_column: str = "size") -> DataFrame:
    """Decide how often each document enters the mix.

    Documents are counted by source and exact size.  A source whose target is
    above its own size takes all its documents once, or more often, and a part
    of them once more; the part's number of documents of each size is drawn by
    ``fit_counts``, and which ones they are by a seeded hash of the whole row.

    Returns ``docs`` with ``source_size``, ``target`` and ``copies``.  NULL is a source
    like any other; a document of size zero counts as one that adds nothing.
    """
    own = [c for c in docs.columns if c not in ("source_size", "target", "copies")]
    rows = docs.select(F.struct(*own).alias("row"), F.col(source_column).alias("source"),
                       F.coalesce(F.col(size_column), F.lit(0)).cast("long").alias("size"),
                       F.xxhash64(F.lit(seed), *own).alias("draw"))
    rows = rows.withColumn("slot", F.shiftrightunsigned("draw", 58).cast("int"))
    counted = rows.groupBy("source", "size", "slot").agg(F.count(F.lit(1)).alias("n"))
    totals = counted.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(totals, weights, share, most)
    sized = join_with_nulls(counted, targets, "source")

    def quotas(group: pd.DataFrame) -> pd.DataFrame:
        """One row for each source, size and slot; as many as sizes, not documents."""
        group = group.sort_values(["size", "slot"], ignore_index=True)
        whole, target = int(group["source_size"][0]), float(group["target"][0])
        every = min(most, int(target // whole)) if whole else 0
        sizes, first = np.unique(group["size"].to_numpy(), return_index=True)
        counts = np.add.reduceat(group["n"].to_numpy(), first)
        taken = fit_counts(sizes, counts, round(target) - every * whole, seed) if every < most else 0 * counts
        before = group["n"].cumsum() - group["n"]
        before -= np.repeat(before.to_numpy()[first], np.diff(np.append(first, len(group))))
        quota = np.repeat(taken, np.diff(np.append(first, len(group)))) - before
        return group.assign(every=every, quota=quota.clip(0, group["n"]))[
            ["source", "size", "slot", "source_size", "target", "every", "quota"]]

    kind = docs.schema[source_column].dataType
    quota = sized.groupBy("source").applyInPandas(quotas, schema(
        "size long, slot int, source_size long, target double, every long, quota long", source=kind))
    # Joined and ranked by one key, so that whole rows are shuffled once.
    key = F.struct("source", "size", "slot").alias("key")
    fitted = rows.select("row", "draw", key).join(
        quota.select(key, "source_size", "target", "every", "quota"), "key")
    rank = F.row_number().over(Window.partitionBy("key").orderBy("draw"))
    return fitted.withColumn("copies", (F.col("every") + (rank <= F.col("quota")).cast("int")).cast("int")).select(
        "row.*", "source_size", "target", "copies")
