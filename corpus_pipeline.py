"""From raw documents to packed training sequences, stage by stage.

Every stage takes a session, the documents that the stage before it kept, and
the folder of the tables.  All but the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm import language, mixing, packing, repeats, simhash
from lendlake.llm.stored import stored


# Of 2,499 held-out documents in four known languages, none scored lower.
LEAST_SCORE = 0.38
SLICE_BYTES = 2 << 20  # of text that a task holds at a time


def _apart(docs: DataFrame) -> DataFrame:
    """The text beside one column for all others, whose names then clash with none of a stage's own."""
    return docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("others"), "text")


def _together(found: DataFrame, docs: DataFrame) -> DataFrame:
    return found.select(*(F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns))


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter, and those that fit none of the languages that the others are labelled with.

    Where no document has a label, all with a letter stay.
    """
    found = language.identify(_apart(docs), language.fit(docs), slice_bytes=SLICE_BYTES)
    return _together(found.where(F.col("score") >= LEAST_SCORE), docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return simhash.keep_one(docs, shingle=4, distance=4)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that occur more than once; every document stays."""
    found = _together(repeats.remove_repeats(_apart(docs), window=35, slice_bytes=SLICE_BYTES), docs)
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have the shares they should have."""
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    found = mixing.mix(docs.select(F.struct("*").alias("document"), "source", size.alias("size")))
    times = F.explode(F.array_repeat(F.lit(True), F.col("copies")))
    return found.select("document", times.alias("copy")).select("document.*")


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 4,096 token ids."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each_group),
    ("repeated passage removal", without_repeats),
    ("source mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read back before the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
