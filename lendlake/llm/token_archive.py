"""Token archives: tokenized documents in document order, each shard compressed by its own grammar.

An archive is a Parquet table with one row per shard:

* ``part``, ``block``: their order is that of the documents' ids;
* ``ids``, ``counts``: the shard's document ids and the number of token ids of each;
* ``terminals``: symbols from this number on are rules;
* ``rules``: unsigned 32-bit little-endian pairs; ``lengths``: what each rule expands to, likewise;
* ``symbols``: the shard's text in symbols of ``width`` bytes each: first the
  lowest byte of every symbol, then the next.

Any range of ids is decoded from the symbols that cover it (``Grammar.decode``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lendlake.llm.grammar import Grammar, compress
from lendlake.llm.stored import schema
from lendlake.llm.tokens import encoder, with_end
from lendlake.llm.words import text_slices

SHARD = ("part int, block int, counts array<int>, terminals int, rules binary, lengths binary, "
         "width int, symbols binary")


def _packed(symbols: np.ndarray) -> tuple[int, bytes]:
    width = max(1, (int(symbols.max(initial=0)).bit_length() + 7) // 8)
    planes = symbols.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :width]
    return width, np.ascontiguousarray(planes.T).tobytes()


def _unpacked(width: int, data: bytes) -> np.ndarray:
    planes = np.zeros((len(data) // width, 4), np.uint8)
    planes[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return planes.view("<u4").ravel()


def write_archive(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                  id_column: str = "doc_id", text_column: str = "text") -> None:
    """Tokenize whole texts, append ``end_id`` to each, and write them as an archive.

    NULL texts count as empty.  Documents are in ascending order of their ids,
    NULL first; documents with the same id are in an order that depends on
    their texts alone.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    ordered = (rows.withColumn("tie", F.xxhash64("text")).repartitionByRange("id", "tie")
               .sortWithinPartitions("id", "tie").drop("tie"))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, part = encoder(tokenizer_file), TaskContext.get().partitionId()
        terminals = max(known.tokenizer.get_vocab_size(), end_id + 1)
        for block, batch in enumerate(text_slices(batches)):
            ids, begins = with_end(*known.encode(batch["text"]), end_id)
            grammar = compress(ids, terminals)
            width, symbols = _packed(grammar.symbols)
            yield pa.RecordBatch.from_pydict({
                "ids": pa.array([batch["id"]], pa.list_(batch["id"].type)),
                "part": pa.array([part], pa.int32()), "block": pa.array([block], pa.int32()),
                "counts": pa.array([np.diff(begins)], pa.list_(pa.int32())),
                "terminals": pa.array([terminals], pa.int32()),
                "rules": [grammar.rules.astype("<u4").tobytes()],
                "lengths": [grammar.lengths.astype("<u4").tobytes()],
                "width": pa.array([width], pa.int32()), "symbols": [symbols]})

    kind = ArrayType(rows.schema["id"].dataType)
    ordered.mapInArrow(shards, schema(SHARD, ids=kind)).write.parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``id``, ``start`` (token ids of all documents before it) and ``tokens``.

    ``tokens`` holds the document's ids as unsigned 32-bit little-endian integers.
    """
    shards = spark.read.parquet(path)
    # One short row per shard: the running total and its broadcast stay small.
    sizes = shards.select("part", "block", F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    before = sizes.select("part", "block", F.coalesce(
        F.sum("n").over(Window.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("before"))
    found = shards.join(F.broadcast(before), ["part", "block"])
    kind = shards.schema["ids"].dataType.elementType

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.drop_columns(["ids"]).to_pylist()):
                grammar = Grammar(row["terminals"], np.frombuffer(row["rules"], "<u4").reshape(-1, 2),
                                  np.frombuffer(row["lengths"], "<u4"), _unpacked(row["width"], row["symbols"]))
                begins = np.concatenate([[0], np.cumsum(row["counts"], dtype=np.int64)])
                data = pa.py_buffer(grammar.decode().astype("<u4"))
                tokens = pa.Array.from_buffers(pa.large_binary(), len(begins) - 1,
                                               [None, pa.py_buffer(begins * 4), data])
                yield pa.RecordBatch.from_arrays(
                    [batch["ids"][i].values, pa.array(row["before"] + begins[:-1]), tokens.cast(pa.binary())],
                    ["id", "start", "tokens"])

    return found.mapInArrow(documents, schema("start long, tokens binary", id=kind))
