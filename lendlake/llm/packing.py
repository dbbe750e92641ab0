"""Concatenate and cut: all token ids in one line, cut into sequences of a fixed length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.llm.stored import schema, stored
from lendlake.llm.tokens import encoder, with_end
from lendlake.llm.words import ranges, text_slices


def _binary(values: np.ndarray, begins: np.ndarray) -> pa.Array:
    """Cut an array into binary values."""
    size = values.dtype.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(begins) - 1,
                                 [None, pa.py_buffer(begins.astype(np.int64) * size),
                                  pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, length: int = 4096,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pieces of documents in sequences of ``length`` token ids; only the last sequence can be shorter.

    The first pass tokenizes whole texts (NULL: empty), appends ``end_id`` and
    stores the ids with running totals within each partition.  Totals of the
    partitions before it then give every document its place in the whole line,
    and the second pass cuts there.  A document that crosses the border of a
    sequence has one piece on each side.

    Returns the document's id, ``start`` (its ids before the piece), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and ``ids``
    (unsigned 32-bit little-endian).  Repeated rows are packed as often as they occur.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, part, total = encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        small = np.uint16 if max(known.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else np.uint32
        for batch in text_slices(batches):
            ids, begins = with_end(*known.encode(batch["text"]), end_id)
            n = len(batch)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(np.full(n, part, np.int32)), pa.array(total + begins[:-1]),
                 pa.array(np.full(n, small().itemsize, np.int32)), _binary(ids.astype(small), begins)],
                ["id", "part", "before", "width", "ids"])
            total += len(ids)

    kind = rows.schema["id"].dataType
    tokens = stored(rows.mapInArrow(encoded, schema("part int, before long, width int, ids binary", id=kind)), "packing")
    # One row per partition: small enough for one running total and a broadcast.
    totals = tokens.groupBy("part").agg(F.sum(F.length("ids") / F.col("width")).cast("long").alias("n"))
    bases = totals.select("part", F.coalesce(
        F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base"))
    placed = tokens.join(F.broadcast(bases), "part").select(
        "id", (F.col("base") + F.col("before")).alias("place"), "width", "ids")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "ids"):
            width = batch["width"][0].as_py()
            binary = pa.concat_arrays([batch["ids"].cast(pa.large_binary())])
            begins = np.frombuffer(binary.buffers()[1], np.int64)[:len(batch) + 1] // width
            ids = np.frombuffer(binary.buffers()[2], f"<u{width}")[begins[0]:begins[-1]].astype("<u4")
            sizes, place = np.diff(begins), batch["place"].to_numpy()
            windows = (place + sizes - 1) // length - place // length + 1
            doc = np.repeat(np.arange(len(batch)), windows)
            sequence = ranges(place // length, windows)
            begin = np.maximum(sequence * length, place[doc])
            size = np.minimum((sequence + 1) * length, (place + sizes)[doc]) - begin
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(doc)), pa.array(begin - place[doc]), pa.array(size),
                 pa.array(sizes[doc]), pa.array(sequence), pa.array(begin - sequence * length),
                 _binary(ids, np.concatenate([[0], np.cumsum(size)]))],
                [id_column, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return placed.mapInArrow(cut, schema(
        "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary", **{id_column: kind}))


def sequences(pieces: DataFrame, length: int = 4096, pad_id: int = 0) -> DataFrame:
    """Whole sequences from the pieces: ``sequence_id``, ``n_tokens`` and ``ids``.

    ``ids`` is padded with ``pad_id`` to ``length``, except where the number of ids is a power of two.
    """
    whole = pieces.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"), F.sum("length").alias("n_tokens"))
    ids = F.aggregate("parts", F.lit(b""), lambda a, p: F.concat(a, p["ids"]))
    pad = F.lit(np.full(length, pad_id, "<u4").tobytes())
    missing = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(length - F.col("n_tokens"))
    return whole.select("sequence_id", "n_tokens",
                        F.concat(ids, F.substring(pad, F.lit(1), (missing * 4).cast("int"))).alias("ids"))
