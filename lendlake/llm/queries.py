"""Jobs over the corpus tables ``documents`` and ``pages``, with production parameters.

Each takes a session and the folder that holds the tables.  Tokenizer files are
in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendlake.llm import (
    brown, fill_middle, language, mixing, packing, piecewise, private_data, repeats, simhash, spelling,
    token_archive, warc,
)
from lendlake.llm.stored import stored
from lendlake.session import scratch_dir


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_archive_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document, decoded from a grammar-compressed token archive."""
    path = scratch_dir(spark, "token-archive")
    token_archive.write_archive(_documents(spark, data_dir), path, _tokenizer("byte_bpe_50k.json"), end_id=0)
    return token_archive.read_archive(spark, path).select(
        F.col("id").alias("doc_id"), "start", (F.length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences of 4,096 tokens."""
    pieces = packing.pack(_documents(spark, data_dir), _tokenizer("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by fingerprints of four-word shingles within four bits."""
    found = simhash.near_duplicates(_documents(spark, data_dir), shingle=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 35-word passages that occur more than once."""
    found = repeats.remove_repeats(_documents(spark, data_dir), window=35)
    words = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.trim(words), 256).alias("kept_sha256"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document enter a mix of all sources, weighted 5, 2, 1 in turn."""
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = stored(_documents(spark, data_dir).select("doc_id", "source", size.alias("size")), "mixing")
    return mixing.mix(sized, weights=(5, 2, 1), share=1.5, most=2).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of the training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = _documents(spark, data_dir).withColumn("held_out", held_out)
    model = language.fit(docs.where("NOT held_out"))
    return language.identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def piecewise_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its text with the second half replaced by the next document's start.

    The likeness of a document to the edited text and to the next document shows
    what the fingerprints tell apart.
    """
    def compared(ids: list, texts: list[str], following: list[str]) -> pa.RecordBatch:
        edited = [t[:len(t) - len(t) // 2] + n[:len(t) // 2] for t, n in zip(texts, following)]
        known = {t: piecewise.fingerprint(t.encode()) for t in {*texts, *edited, *following}}
        own, changed, after = ([known[t] for t in group] for group in (texts, edited, following))
        return pa.RecordBatch.from_pydict({
            "doc_id": pa.array(ids, pa.int64()), "n_chars": pa.array([*map(len, texts)], pa.int64()),
            "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
            "fingerprint": own, "edited_fingerprint": changed,
            "near_edited": piecewise.likeness(own, changed), "near_next": piecewise.likeness(own, after)})

    return piecewise.with_next(_documents(spark, data_dir), compared, StructType.fromDDL(
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record after a round trip through WARC files and their merged index.

    Pages come without a capture time; one second per id stands in for it.
    """
    path = scratch_dir(spark, "warc")
    seconds = F.pmod(F.col("page_id"), F.lit(100_000_000)) + 1_700_000_000
    warc.write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path, F.timestamp_seconds(seconds))
    return warc.capture_histories(warc.read_captures(spark, path)).select(
        F.col("page_id").cast("long"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a word-class model; a fifth of the documents is held out of it."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    found = brown.score(_documents(spark, data_dir), ~held_out)
    return found.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score")


def filled_in_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rewritten so that its middle comes last, and rebuilt from that."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    found = fill_middle.rewrite(docs, percent=90, suffix_first_percent=20, seed=1)
    return found.select("doc_id", F.col("n_units").alias("n"), "form", F.col("prefix_units").alias("prefix_chars"),
                        F.col("middle_units").alias("middle_chars"), F.sha2("text", 256).alias("output_sha256"),
                        F.sha2(fill_middle.restored(F.col("text"), F.col("form")), 256).alias("restored_sha256"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usual spelling of every word of the documents, where about one word in 97 has lost a letter."""
    counts = spelling.word_counts(_documents(spark, data_dir), slip_every=97, shortest=5)
    return spelling.variants(counts, fewest=3, times=2).select("word", "form", "root", "n", "n_near", "form_n")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of what fixed patterns find, and all spans with those of the model."""
    docs = _documents(spark, data_dir)
    found = private_data.find(docs.select("doc_id", "text"), private_data.fit(docs))
    known = F.filter("spans", lambda s: s["by_pattern"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform(known, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in private_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
