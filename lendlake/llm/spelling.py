"""Spelling variants: words that differ from a much more frequent word by one character.

Replacing a character changes two letter counts of a word by one, and adding or
dropping a character changes one, so two such words are at a squared distance of
at most two in their letter counts.  The alphabet is cut into four groups of
letters; two of them at least have equal counts in both words, so blocks hold
words with the same letters of two groups.  In a block, one matrix product for
the words of the same or neighbouring lengths gives all squared distances, and
the few close pairs are compared by character.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm.stored import stored
from lendlake.llm.words import text_slices

# Runs of A-Z, a-z and U+00C0 to U+00FF, in UTF-8 with ASCII letters lower-cased.
RUN = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
SLOTS = 32  # letter counts; letters outside a-z share slots, which never adds distance
GROUPS = 4
SIDES = list(combinations(range(GROUPS), 2))
USUAL_WORDS, MOST_WORDS = 512, 4096  # in a block
TILE = 1024
PAIRS_AT_ONCE = 1 << 18
HALVINGS = 6  # each form has at least twice the count of its word, so paths have at most 63 steps


def _slipped(word: bytes, place: int) -> bytes:
    text = word.decode()
    place %= len(text)
    return (text[:place] + text[place + 1:]).encode()


def word_counts(docs: DataFrame, slip_every: int | None = None, shortest: int = 5, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """``word`` and ``n``: how often each word of at least ``shortest`` letters occurs in all texts.

    With ``slip_every``, about one in so many of the words of each document is
    counted without one of its letters, chosen by a hash of id and word: made
    misspellings, to see what the grouping does with them.
    """
    rows = docs.select(F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("id"),
                       F.col(text_column).alias("text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            total: Counter[bytes] = Counter()
            for key, text in zip(batch["id"].to_pylist(), batch["text"].cast(pa.large_binary())):
                runs = RUN.findall((text.as_py() or b"").lower())
                if slip_every:
                    start, own = zlib.crc32(f"{key}:".encode()), Counter(runs)
                    for word, n in own.items():
                        draw = zlib.crc32(word, start)
                        total[word if draw % slip_every else _slipped(word, draw)] += n
                else:
                    total.update(runs)
            found = pa.array(total.keys(), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([found, pa.array(total.values(), pa.int64())], ["word", "n"])

    parts = rows.mapInArrow(counted, "word string, n long").where(F.length("word") >= shortest)
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class _SameLength:
    """Words of one length in a block: their places, characters and letter counts."""

    places: np.ndarray
    codes: np.ndarray
    counts: np.ndarray


def _by_length(words: list[str]) -> dict[int, _SameLength]:
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    found = {}
    for size in np.unique(sizes).tolist():
        places = np.flatnonzero(sizes == size)
        codes = np.frombuffer("".join([words[i] for i in places]).encode("latin-1"), np.uint8).reshape(-1, size)
        # Sums of squares stay exact: below 2 ** 24 in single precision.
        counts = np.zeros((len(places), SLOTS), np.float32 if size < 4096 else np.float64)
        rows = np.arange(len(places))
        for column in (codes & np.uint8(SLOTS - 1)).T:
            counts[rows, column] += 1
        found[size] = _SameLength(places, codes, counts)
    return found


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of ``a`` becomes that of ``b`` by one replaced character, or by one added."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    ahead = np.logical_and.accumulate(a == b[:, :-1], 1).sum(1)
    behind = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], 1).sum(1)
    return ahead + behind >= a.shape[1]


def _side(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first two letter groups, as a place in ``SIDES``, in which the rows of letter counts are equal."""
    equal = [(a[:, g::GROUPS] == b[:, g::GROUPS]).all(1) for g in range(GROUPS)]
    return np.argmax([equal[g] & equal[h] for g, h in SIDES], 0)


def _close(a: _SameLength, b: _SameLength, same: bool, side: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the words that are one edit apart, ``a`` no longer than ``b``; within one block each pair once."""
    sizes, other_sizes = ((side.counts ** 2).sum(1) for side in (a, b))
    for i in range(0, len(sizes), TILE):
        for j in range(i if same else 0, len(other_sizes), TILE):
            products = a.counts[i:i + TILE] @ b.counts[j:j + TILE].T
            x, y = np.nonzero(sizes[i:i + TILE, None] + other_sizes[j:j + TILE] - 2 * products <= 2)
            x, y = x + i, y + j
            if same:
                x, y = x[x < y], y[x < y]
            for k in range(0, len(x), PAIRS_AT_ONCE):
                at, to = x[k:k + PAIRS_AT_ONCE], y[k:k + PAIRS_AT_ONCE]
                edit = _one_edit(a.codes[at], b.codes[to])
                at, to = at[edit], to[edit]
                new = _side(a.counts[at], b.counts[to]) == side
                yield a.places[at[new]], b.places[to[new]]


def near_pairs(left: list[str], right: list[str] | None, side: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in two blocks (or twice in ``left``) of words that are one edit apart and belong to this side."""
    own = _by_length(left)
    others = _by_length(right) if right is not None else own
    found = [(np.zeros(0, np.int64),) * 2]
    for size, words in own.items():
        for other in (size, size + 1):
            if other in others:
                found += _close(words, others[other], right is None and size == other, side)
        if right is not None and size - 1 in others:
            found += [(at, to) for to, at in _close(others[size - 1], words, False, side)]
    return tuple(np.concatenate(side) for side in zip(*found))


def _summed(words: list[str], counts: np.ndarray, near: list[str], near_counts: np.ndarray, at: np.ndarray,
            to: np.ndarray) -> pa.RecordBatch:
    """For every word with near words: how many, and the most frequent, the first in order if several are."""
    order = np.lexsort((np.array([near[i] for i in to], object) if len(to) else to, -near_counts[to], at))
    at, to = at[order], to[order]
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]])) if len(at) else at
    return pa.RecordBatch.from_arrays(
        [pa.array([words[i] for i in at[first]], pa.string()), pa.array(np.diff(np.append(first, len(at)))),
         pa.array(-near_counts[to[first]]), pa.array([near[i] for i in to[first]], pa.string())],
        ["word", "n_near", "less", "near"])


def _letters(side: tuple[int, int]) -> Column:
    """The letters of a word that are in two of the groups, in order; letters that share a slot are the same here."""
    letters = sorted([*range(97, 123), *range(0xC0, 0x100)], key=lambda c: c % SLOTS % GROUPS not in side)
    slots = [chr(96 + c % SLOTS) for c in letters if c % SLOTS % GROUPS in side]
    return F.array_join(F.array_sort(F.split(F.translate("word", "".join(map(chr, letters)), "".join(slots)), "")), "")


def near_words(words: DataFrame) -> DataFrame:
    """For every word with words one edit away: ``n_near``, and the most frequent of them as ``near`` with ``near_n``."""
    buckets = F.lit(words.count() // USUAL_WORDS + 1)
    sides = F.array(*(F.struct(F.lit(i).alias("side"), F.pmod(F.xxhash64(_letters(s)), buckets).alias("bucket"))
                      for i, s in enumerate(SIDES)))
    members = stored(words.select("word", "n", F.inline(sides)), "letter-groups")
    large = (members.groupBy("side", "bucket").count().where(F.col("count") > MOST_WORDS)
             .select("side", "bucket", F.ceil(F.col("count") / MOST_WORDS).cast("int").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = members.join(large, ["side", "bucket"], "left").select(
        "side", "bucket", "word", "n", blocks.alias("blocks"), F.pmod(F.xxhash64("word"), blocks).cast("int").alias("block"))
    packed = stored(dealt.groupBy("side", "bucket", "blocks", "block").agg(
        F.collect_list(F.struct("word", "n")).alias("words")), "word-blocks")
    few = packed.where("blocks = 1").select("side", "words", F.lit(None).cast(packed.schema["words"].dataType).alias("others"))
    many = packed.where("blocks > 1")
    key = ["side", "bucket", "block", "other"]
    first = many.select(*key[:3], F.explode(F.sequence("block", F.col("blocks") - 1)).alias("other"), "words")
    second = many.select("side", "bucket", F.explode(F.sequence(F.lit(0), "block")).alias("block"),
                         F.col("block").alias("other"), F.col("words").alias("others"))
    pairs = first.join(second, key).select(
        "side", "words", F.when(F.col("block") != F.col("other"), F.col("others")).alias("others"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for side, words, others in zip(batch["side"].to_pylist(), batch["words"], batch["others"]):
                left, n = (words.values.field(c) for c in ("word", "n"))
                right, m = (others.values.field(c) for c in ("word", "n")) if others.is_valid else (None, n)
                left, right, n, m = left.to_pylist(), right and right.to_pylist(), n.to_numpy(), m.to_numpy()
                at, to = near_pairs(left, right, side)
                if right is None:
                    yield _summed(left, n, left, n, np.concatenate([at, to]), np.concatenate([to, at]))
                else:
                    yield _summed(left, n, right, m, at, to)
                    yield _summed(right, m, left, n, to, at)

    # Blocks are small but take long to compare: a set number of tasks keeps Spark from merging them.
    tasks = max(2, int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    found = few.unionByName(pairs).repartition(2 * tasks).mapInArrow(
        compared, "word string, n_near long, less long, near string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less", "near")).alias("best")).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n"))


def variants(counts: DataFrame, fewest: int = 3, times: int = 2) -> DataFrame:
    """The more frequent spelling of every word that occurs at least ``fewest`` times.

    Takes ``word`` (distinct, letters up to U+00FF) and ``n``.  The ``form`` of a word is the
    most frequent word one edit away, if that occurs at least ``times`` as often
    (of equally frequent words the first in code point order); ``root`` follows
    forms to the last.  Also returns ``n_near`` (words one edit away) and
    ``form_n``.  A word without a form is its own root.
    """
    words = stored(counts.where(F.col("n") >= fewest).select("word", "n"), "words")
    found = words.join(near_words(words), "word", "left")
    is_form = F.col("near_n") >= times * F.col("n")
    found = stored(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                F.when(is_form, F.col("near")).alias("form"),
                                F.when(is_form, F.col("near_n")).alias("form_n")), "forms")
    steps = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(HALVINGS):  # every round doubles the steps that are followed
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(steps.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        steps = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            break
    return found.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
