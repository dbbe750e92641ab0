"""Removal of word passages that occur more than once in a corpus.

A passage is a window of consecutive words of one document.  Most windows occur
once, so a count-min sketch of the corpus finds those worth grouping.  To keep
it small it counts anchors instead of windows: every window has as its anchor
the shorter run of words with the least hash inside it.  Equal windows have
equal anchors, so a window whose anchor was counted once cannot repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from lendlake.llm.stored import stored
from lendlake.llm.tokens import forget_encoder
from lendlake.llm.words import SLICE_BYTES, Words, hashes, mixed, ranges, text_slices, words_of

SKETCH_BITS = 30  # counters in each of the two rows, as a power of two, at most
SLICE_BITS = 6
SEEDS = (np.uint64(0), np.uint64(0x5851F42D4C957F2D))
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


def _rolling(words: np.ndarray, length: int, base: int) -> np.ndarray:
    """A 64-bit polynomial hash of every ``length`` consecutive words."""
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(len(words) - 1, base, np.uint64)]), dtype=np.uint64)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers, dtype=np.uint64)])
        inverse = np.full(len(words) - length, pow(base, -1, 1 << 64), np.uint64)
        back = np.cumprod(np.concatenate([np.ones(1, np.uint64), inverse]), dtype=np.uint64)
        return mixed((sums[length:] - sums[:-length]) * back)


def _sliding(values: np.ndarray, span: int, best: np.ufunc) -> np.ndarray:
    """The best of every ``span`` neighbours; ``span`` is a power of two."""
    step = 1
    while step < span:
        values = best(values[:-step], values[step:])
        step *= 2
    return values


class _Windows:
    """Windows of the words of some texts, with their anchors."""

    def __init__(self, found: Words, window: int) -> None:
        self.hashes = hashes(found.distinct)[found.codes]
        self.window, self.span = window, 1 << max(0, (window // 2).bit_length() - 1)
        n, run = len(self.hashes), window - self.span + 1
        if n < window:
            self.starts = self.anchors = self.marks = np.zeros(0, np.uint64)
            return
        runs = _rolling(self.hashes, run, BASES[0])
        least = _sliding(runs, self.span, np.minimum)
        ends = np.repeat(found.begins[1:], np.diff(found.begins))
        inside = ends[:len(least)] >= np.arange(len(least)) + window
        self.starts, self.anchors = np.flatnonzero(inside), least[inside]
        edge = np.zeros(self.span - 1, np.uint64)
        chosen = _sliding(np.concatenate([edge, np.where(inside, least, 0), edge]), self.span, np.maximum)
        self.marks = runs[(runs == chosen) & (chosen > 0)]

    def keys(self, kept: np.ndarray) -> np.ndarray:
        """128-bit keys of the windows at the given places of ``starts``."""
        if not len(kept):
            return np.zeros((0, 2), np.uint64)
        return np.stack([_rolling(self.hashes, self.window, b)[self.starts[kept]] for b in BASES], 1)


def _counters(anchors: np.ndarray, row: int) -> np.ndarray:
    return (mixed(anchors ^ SEEDS[row]) >> np.uint64(64 - SKETCH_BITS)).astype(np.uint32)


def _sketch(texts: DataFrame, window: int, slice_bytes: int) -> tuple[list[np.ndarray], int]:
    """Merged sketch: for both rows a bit for each counter above one, and by how many bits counters were folded.

    Tasks send the counters they touch, each twice at most.  The merged
    sketch has eight counters for each anchor, up to ``2 ** SKETCH_BITS`` in a row;
    beyond that more windows are grouped than need be, and the result is the same.
    """
    def touched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoder()
        for batch in text_slices(batches, max_bytes=slice_bytes):
            marks = _Windows(words_of(batch["text"]), window).marks
            for row in range(2):
                found = np.sort(_counters(marks, row))
                found = found[np.concatenate([np.ones(min(2, len(found)), bool), found[2:] != found[:-2]])]
                cuts = np.searchsorted(found >> np.uint32(SKETCH_BITS - SLICE_BITS), np.arange(2 ** SLICE_BITS + 1))
                full = np.flatnonzero(np.diff(cuts))
                yield pa.RecordBatch.from_pydict({
                    "slice": pa.array(full + row * 2 ** SLICE_BITS, pa.int32()),
                    "counters": pa.array([found[cuts[i]:cuts[i + 1]].tobytes() for i in full], pa.binary())})

    partial = stored(texts.mapInArrow(touched, "slice int, counters binary"), "sketches")
    anchors = (partial.agg(F.sum(F.length("counters"))).first()[0] or 0) // 8
    bits = min(SKETCH_BITS, max(SLICE_BITS + 3, (8 * anchors).bit_length()))
    fold = SKETCH_BITS - bits

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for parts in batch["parts"]:
                found = np.sort(np.frombuffer(b"".join(parts.as_py()), np.uint32) >> np.uint32(fold))
                above = np.zeros(1 << (bits - SLICE_BITS), bool)
                above[found[1:][found[1:] == found[:-1]] & np.uint32(len(above) - 1)] = True
                out.append(np.packbits(above, bitorder="little").tobytes())
            yield pa.RecordBatch.from_arrays([batch["slice"], pa.array(out, pa.binary())], ["slice", "above"])

    slices = partial.groupBy("slice").agg(F.collect_list("counters").alias("parts"))
    rows = [np.zeros(1 << (bits - 3), np.uint8) for _ in SEEDS]
    size = 1 << (bits - 3 - SLICE_BITS)
    # At most 2 x 2 ** SLICE_BITS rows and 2 ** (SKETCH_BITS - 2) bytes in all.
    for found in slices.mapInArrow(merged, "slice int, above binary").toLocalIterator():
        row, at = divmod(found["slice"], 2 ** SLICE_BITS)
        rows[row][at * size:(at + 1) * size] = np.frombuffer(found["above"], np.uint8)
    return rows, fold


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that brings equal keys together, and whether each key in it equals its neighbour before or after."""
    order = np.lexsort((keys[:, 1], keys[:, 0]))
    same = (keys[order[1:]] == keys[order[:-1]]).all(1)
    return order, np.concatenate([[False], same]) | np.concatenate([same, [False]])


def repeated_windows(docs: DataFrame, window: int = 35, text_column: str = "text",
                     slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``text_hash`` and ``starts`` (arrays of 32-bit word numbers) of windows whose words start elsewhere too."""
    texts = docs.select(F.col(text_column).alias("text"))
    rows, fold = _sketch(texts, window, slice_bytes)
    sketch = docs.sparkSession.sparkContext.broadcast(rows)
    buckets = max(64, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above = sketch.value
        for batch in text_slices(batches, max_bytes=slice_bytes):
            found = words_of(batch["text"])
            windows = _Windows(found, window)
            keep = np.ones(len(windows.anchors), bool)
            for row in range(2):
                at = _counters(windows.anchors, row) >> np.uint32(fold)
                keep &= (above[row][at >> np.uint32(3)] >> (at & np.uint32(7)).astype(np.uint8)) & 1 == 1
            kept = np.flatnonzero(keep)
            if not len(kept):
                continue
            keys, starts = windows.keys(kept), windows.starts[kept]
            doc = np.searchsorted(found.begins, starts, "right") - 1
            texts = batch["text_hash"].to_numpy()[doc]
            starts = (starts - found.begins[doc]).astype(np.uint32)
            order, known = _repeated(keys)
            # Of equal windows here one goes on, to tell other tasks; its place and the others' are settled.
            first = np.concatenate([[True], (keys[order[1:]] != keys[order[:-1]]).any(1)])
            bucket = np.where(first, (keys[order, 0] >> np.uint64(33)) % np.uint64(buckets), buckets).astype(np.int64)
            settled, sent = order[known], order[first]
            yield _rows(np.full(len(settled), -1), texts[settled], starts[settled], None, None)
            yield _rows(bucket[first], texts[sent], starts[sent], keys[sent], known[first])

    def _rows(bucket, texts, starts, keys, known) -> pa.RecordBatch:
        """One row per bucket, or per text for settled windows."""
        by = np.lexsort((starts, texts, bucket))
        bucket, texts, starts = bucket[by], texts[by], starts[by]
        if keys is None:  # equal texts have equal windows: once is enough
            new = np.concatenate([np.ones(min(1, len(by)), bool), (texts[1:] != texts[:-1]) | (starts[1:] != starts[:-1])])
            bucket, texts, starts = bucket[new], texts[new], starts[new]
            cuts = np.flatnonzero(np.concatenate([np.ones(min(1, len(texts)), bool), texts[1:] != texts[:-1]]))
            spread = mixed(texts[cuts].view(np.uint64)) % np.uint64(buckets)
        else:
            cuts = np.flatnonzero(np.concatenate([np.ones(min(1, len(by)), bool), bucket[1:] != bucket[:-1]]))
            spread = bucket[cuts]
        ends = np.append(cuts[1:], len(texts))
        part = lambda values: pa.array([values[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary())
        empty = pa.nulls(len(cuts), pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array(spread.astype(np.int32)), part(texts), part(starts),
             empty if keys is None else part(keys[by]), empty if keys is None else part(known[by])],
            ["bucket", "texts", "starts", "keys", "known"])

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        bucket = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["keys"] is None:
                    text = np.frombuffer(row["texts"], np.int64)[:1]
                    yield pa.RecordBatch.from_arrays([pa.array(text), pa.array([row["starts"]], pa.binary())],
                                                     ["text_hash", "starts"])
                    continue
                if row["bucket"] != bucket and held:
                    yield _settled(held)
                    held = []
                bucket = row["bucket"]
                held.append(row)
        if held:
            yield _settled(held)

    def _settled(held: list[dict]) -> pa.RecordBatch:
        join = lambda name, kind: np.frombuffer(b"".join(r[name] for r in held), kind)
        keys, known = join("keys", np.uint64).reshape(-1, 2), join("known", bool)
        order, same = _repeated(keys)
        at = order[same & ~known[order]]
        texts, starts = join("texts", np.int64)[at], join("starts", np.uint32)[at]
        by = np.lexsort((starts, texts))
        texts, starts = texts[by], starts[by]
        cuts = np.flatnonzero(np.concatenate([np.ones(min(1, len(texts)), bool), texts[1:] != texts[:-1]]))
        ends = np.append(cuts[1:], len(texts))
        return pa.RecordBatch.from_arrays(
            [pa.array(texts[cuts]), pa.array([starts[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary())],
            ["text_hash", "starts"])

    sent = texts.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        candidates, "bucket int, texts binary, starts binary, keys binary, known binary")
    return (sent.repartition(buckets, "bucket").sortWithinPartitions("bucket")
            .mapInArrow(grouped, "text_hash long, starts binary"))


def remove_repeats(docs: DataFrame, window: int = 35, text_column: str = "text",
                   slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Cut every word covered by a window of ``window`` words that starts anywhere else too.

    All copies go, the first included; windows are judged on the input.  Other
    words keep their white space.  Returns the rows and columns of ``docs`` with
    the shortened text, ``n_words`` (before) and ``n_removed``, which replace columns of
    these names.  NULL texts stay NULL.  Tasks hold about ``slice_bytes`` of text at a time.
    """
    found = repeated_windows(docs, window, text_column, slice_bytes).groupBy("text_hash").agg(
        F.collect_list("starts").alias("repeat_starts"))
    own = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    hashed = docs.select(F.struct(*own).alias("row"), F.col(text_column).alias("text"),
                         F.xxhash64(text_column).alias("text_hash"))
    joined = hashed.join(found, "text_hash", "left").select("row", "text", "repeat_starts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=slice_bytes):
            words = words_of(batch["text"])
            covered = np.zeros(len(words.codes) + 1, np.int64)
            for i in np.flatnonzero(batch["repeat_starts"].is_valid().to_numpy(zero_copy_only=False)):
                starts = np.frombuffer(b"".join(batch["repeat_starts"][int(i)].as_py()), np.uint32) + words.begins[i]
                np.add.at(covered, starts, 1)
                np.subtract.at(covered, starts + window, 1)
            gone = np.cumsum(covered[:-1]) > 0
            before = np.concatenate([[0], np.cumsum(gone)])
            removed = np.diff(before[words.begins])
            texts = batch["text"].to_pylist() if removed.any() else None
            if texts:
                for i in np.flatnonzero(removed):
                    texts[i] = _without(words, int(i), gone)
            rows = batch["row"]
            fields = [pa.array(texts, pa.string()) if texts and f.name == text_column else rows.field(f.name)
                      for f in rows.type]
            yield pa.RecordBatch.from_arrays(
                [*fields, pa.array(np.diff(words.begins)), pa.array(removed)],
                [*(f.name for f in rows.type), "n_words", "n_removed"])

    out = StructType([docs.schema[c] for c in own]).add("n_words", LongType()).add("n_removed", LongType())
    return joined.mapInArrow(cut, out)


def _without(words: Words, text: int, gone: np.ndarray) -> str:
    """A text without some words and the white space that follows them."""
    a, b = words.begins[text], words.begins[text + 1]
    starts = words.starts[a:b]
    lengths = np.append(starts[1:], words.ends[b - 1]) - starts
    kept = ~gone[a:b]
    return words.data[ranges(starts[kept], lengths[kept])].tobytes().decode().rstrip(" \t\n\v\f\r")
