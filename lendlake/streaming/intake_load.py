"""Chunked, restartable load of delivered application files into staging.

Every delivered file is a batch of its own: its rows, its rejects and its counts are
committed under its number.  A micro-batch commits a tenth of the waiting files
together, since its steps cost seconds however few lines a file has.  Each record is
typed to the staging types; it is rejected when malformed, missing its key or
label, holding an over-long text or a value that does not fit, or when its key
was loaded by an earlier record (file name, then line).  Loaded rows and
rejects (file, line, reasons) and the file's row counts are written to the
file's own partition (the counts beside the rejects, in ``<rejects>_batches``), so a
replayed micro-batch rewrites rather than duplicates.  Keys loaded by earlier ones are
found through a stored filter (``<table>_keys``), so a batch does not read them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.operators.loading import first_acceptable_per_key
from lendlake.sources import intake
from lendlake.streaming.common import (
    BATCH, LINES_SCHEMA, read_batches, run_available, spread, tenth_of_files, write_parts,
)
from lendlake.streaming.loaded_keys import LoadedKeys

KEY = "sk_id_curr"
MICRO_BATCH = "micro_batch"
REJECTS = "source_file string, line_no bigint, reasons array<string>, raw_line string"


def _numbered(lines: DataFrame, batch_id: int, batches_path: str) -> DataFrame:
    """The micro-batch's files with their numbers, which go on from those of earlier micro-batches."""
    spark = lines.sparkSession
    earlier = read_batches(spark, batches_path)
    first = earlier.filter(F.col(MICRO_BATCH) < batch_id).count() if earlier is not None else 0
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())  # a name per delivered file
    return spark.createDataFrame([*enumerate(names, first)], f"{BATCH} long, source_file string")


def load_batch(batch: DataFrame, batch_id: int, table_path: str, rejects_path: str) -> None:
    spark = batch.sparkSession
    lines = spread(batch).persist()
    try:
        header = intake.header_columns(lines)
    except intake.NoHeader:
        lines.unpersist()
        return
    columns = [h.lower() for h in header]
    typed = intake.typed_with_reasons(intake.split_records(lines, header), header).persist()
    acceptable = first_acceptable_per_key(typed).persist()
    marked = acceptable
    keys = LoadedKeys(spark, f"{table_path}_keys", KEY)
    seen = keys.seen(marked.filter("loaded"), before=batch_id)
    if seen is not None:
        seen = seen.withColumn("__seen", F.lit(True))
        marked = marked.join(seen, KEY, "left").withColumn(
            "reasons", F.when(F.col("loaded") & F.col("__seen").isNotNull(), F.array(F.lit("duplicate_key")))
            .otherwise(F.col("reasons"))).drop("__seen").withColumn("loaded", F.size("reasons") == 0).persist()
    keys.add(marked.filter("loaded"), batch_id)
    files = F.broadcast(_numbered(lines, batch_id, f"{rejects_path}_batches"))
    write_parts(marked.filter("loaded").select(*columns, F.col("file_name").alias("source_file")).join(files, "source_file")
                .select(*columns, "source_file", BATCH), table_path)
    write_parts(marked.filter(~F.col("loaded")).select(
        F.col("file_name").alias("source_file"), "line_no", "reasons", F.col("line").alias("raw_line")).join(files, "source_file"),
        rejects_path)
    counts = marked.groupBy(F.col("file_name").alias("source_file")).agg(
        F.count_if("loaded").alias("n_rows"), F.count_if(~F.col("loaded")).alias("n_rejected"))
    write_parts(files.join(counts, "source_file", "left").na.fill(0).withColumn(MICRO_BATCH, F.lit(batch_id).cast("long")),
                f"{rejects_path}_batches")
    marked.unpersist()
    acceptable.unpersist()
    typed.unpersist()
    lines.unpersist()


def chunked_stream_load(spark: SparkSession, landing: str, checkpoint: str, table_path: str,
                        rejects_path: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the load over everything in ``landing``; return the loaded rows.

    A micro-batch takes ``files_per_batch`` files, by default a tenth of those in ``landing``.
    """
    files_per_batch = files_per_batch or tenth_of_files(spark, landing, LINES_SCHEMA)
    stream = (spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).option("recursiveFileLookup", "true")
              .parquet(landing))
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: load_batch(df, bid, table_path, rejects_path))
    run_available(writer, checkpoint)
    loaded = read_batches(spark, table_path)
    if loaded is None:
        lines = spark.read.schema(LINES_SCHEMA).option("recursiveFileLookup", "true").parquet(landing)
        return spark.createDataFrame([], loaded_schema(intake.header_columns(lines)))
    return loaded.drop(BATCH)


def loaded_schema(header: list[str]) -> T.StructType:
    """Columns of the loaded rows."""
    types = ", ".join(f"`{h.lower()}` {intake.staging_type(h.lower())}" for h in header)
    return T.StructType.fromDDL(f"{types}, source_file string")


def batch_report(spark: SparkSession, rejects_path: str) -> DataFrame:
    """batch (from 1), source_file, n_rows, n_rejected per committed batch."""
    return spark.read.parquet(f"{rejects_path}_batches").select(
        (F.col(BATCH) + 1).cast("int").alias("batch"), "source_file", "n_rows", "n_rejected")
