"""Scoring delivered applications as their files arrive.

Each batch parses its records (malformed records and missing keys skipped),
scores them with the fixed model, and merges them into the score table: per
applicant, the record latest in (file name, line) order wins.  The table is
current after every batch.  The merge is order-independent, so restarts,
replays and batch sizes do not change it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.functions.kinds import DECIMAL_PATTERN
from lendlake.operators import scoring
from lendlake.sources import intake
from lendlake.sources.keyed_table import KeyedTable
from lendlake.streaming.common import LINES_SCHEMA, run_available, spread

KEY = "sk_id_curr"
SCORES = T.StructType([
    T.StructField(KEY, T.LongType()), T.StructField("probability", T.DoubleType()),
    T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())])


def _number(c: str):
    v = F.col(c)
    return F.when(v.rlike(DECIMAL_PATTERN), v).cast("double")


def score_records(lines: DataFrame) -> DataFrame:
    """sk_id_curr, probability, source_file, line_no for well-formed keyed records."""
    header = intake.header_columns(lines)
    records = intake.split_records(lines, header).filter(~F.col("is_malformed"))
    texts = intake.text_fields(records, header)
    key = F.when(F.col(KEY).rlike(r"^[+-]?[0-9]+$"), F.col(KEY)).try_cast("bigint")
    ext = [_number(f"ext_source_{i}") for i in (1, 2, 3)]
    present = [F.when(~F.isnan(e), e) for e in ext]
    n = sum((p.isNotNull().cast("int") for p in present), F.lit(0))
    total = sum((F.coalesce(p, F.lit(0.0)) for p in present), F.lit(0.0))
    feats = texts.select(
        key.alias(KEY), F.col("file_name").alias("source_file"), "line_no",
        F.when(n > 0, total / n).alias("ext_source_mean"),
        F.try_divide(_number("amt_credit"), _number("amt_income_total")).alias("credit_income_ratio"),
        F.lit(0.0).alias("inst_late_share"))
    return feats.filter(F.col(KEY).isNotNull()).select(
        KEY, scoring.probability(scoring.logit()).alias("probability"), "source_file", "line_no")


def current_scores(scores: DataFrame) -> DataFrame:
    """One row per applicant: the score of its latest record."""
    latest = F.max_by(F.struct("probability", "source_file", "line_no"), F.struct("source_file", "line_no"))
    return scores.groupBy(KEY).agg(latest.alias("s")).select(KEY, "s.probability", "s.source_file", "s.line_no")


def score_intake_stream(spark: SparkSession, landing: str, checkpoint: str, table_path: str,
                        files_per_batch: int = 1) -> DataFrame:
    """Score everything in ``landing`` that was not scored before; return the score table kept at ``table_path``."""
    table = KeyedTable(spark, table_path, KEY, SCORES)
    stream = (spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).option("recursiveFileLookup", "true")
              .parquet(landing))

    def per_batch(df: DataFrame, batch_id: int) -> None:
        try:
            scores = score_records(spread(df))
        except intake.NoHeader:
            return
        table.update(batch_id, scores, current_scores)

    run_available(stream.writeStream.foreachBatch(per_batch), checkpoint)
    return table.read()
