"""Typed staging loads: conformance, gated refreshes and clean layers.

A load never changes a published table until its checks pass: new data is
written to a fresh version folder and the catalog table is repointed only
then, so a failed or interrupted refresh leaves the previous version
readable, and a rerun replaces rather than appends.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.functions.conform import (
    BIGINT, DECIMAL, DECIMAL_TYPE, SMALLINT, STRING, decimal_from_text, integral_from_text,
    text_too_long,
)
from lendlake.operators.features import single_version_rows
from lendlake.session import scratch_dir
from lendlake.sources import lake
from lendlake.sources.csv_files import lowercase_columns, read_text_csv
from lendlake.sources.intake import FILE, LINE_NO

KEY = "sk_id_curr"
LABEL = "target"


# --------------------------------------------------------------------------
# The staging schema
# --------------------------------------------------------------------------

@dataclass(frozen=True)
class StagingColumn:
    ordinal: int
    name: str
    data_type: str  # bigint, smallint, decimal(14,3) or string
    nullable: bool


def staging_spec(schema: T.StructType, key: str = KEY, label: str = LABEL) -> list[StagingColumn]:
    """Staging types of a typed table: key BIGINT, label SMALLINT, integers
    BIGINT, doubles DECIMAL(14,3), text VARCHAR(100) (stored as string)."""
    out = []
    for i, f in enumerate(schema.fields):
        if f.name == key:
            t = BIGINT
        elif f.name == label:
            t = SMALLINT
        elif isinstance(f.dataType, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            t = BIGINT
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType, T.DecimalType)):
            t = DECIMAL
        else:
            t = STRING
        out.append(StagingColumn(i + 1, f.name, t, f.name not in (key, label)))
    return out


def spec_frame(spark: SparkSession, spec: list[StagingColumn]) -> DataFrame:
    return spark.createDataFrame([(c.ordinal, c.name, c.data_type, c.nullable) for c in spec],
                                 "ordinal int, column_name string, data_type string, nullable boolean")


def spec_ddl(spec: list[StagingColumn]) -> str:
    return ", ".join(f"`{c.name}` {c.data_type}" for c in spec)


def conform_typed(df: DataFrame, spec: list[StagingColumn]) -> DataFrame:
    """Cast a typed table to its staging types (decimals round half away from zero, NaN is NULL).

    A number that does not fit its type is an error: it would be lost otherwise.
    """
    cols = []
    for c in spec:
        v = F.col(f"`{c.name}`")
        if c.data_type == DECIMAL:
            v = F.when(~F.isnan(v), v).cast(DECIMAL_TYPE)
        elif c.data_type in (BIGINT, SMALLINT):
            v = v.cast(c.data_type)
        cols.append(v.alias(c.name))
    return df.select(*cols)


def conform_text_columns(texts: DataFrame, spec: list[StagingColumn], keep: list[str],
                         allow_trailing_spaces: bool = True) -> DataFrame:
    """Type text columns to the staging types; add ``__bad`` = count of values
    that do not fit (over-long text, non-numbers, out-of-range numbers)."""
    typed, bad = [], []
    for c in spec:
        text = F.col(f"`{c.name}`")
        if c.data_type in (BIGINT, SMALLINT):
            v = integral_from_text(text, c.data_type)
            bad.append(text.isNotNull() & v.isNull())
        elif c.data_type == DECIMAL:
            v = decimal_from_text(text)
            bad.append(text.isNotNull() & v.isNull())
        else:
            v = text
            bad.append(text_too_long(text, allow_trailing_spaces))
        typed.append(v.alias(c.name))
    n_bad = sum((b.cast("int") for b in bad), F.lit(0))
    return texts.select(*keep, *typed, n_bad.alias("__bad"))


# --------------------------------------------------------------------------
# Refresh of a staging table from text records
# --------------------------------------------------------------------------

def refresh_report(typed: DataFrame, key: str = KEY, label: str | None = LABEL) -> DataFrame:
    """n_records, n_null_keys, n_repeated_keys, n_constraint_violations, passed.

    ``typed`` carries ``__bad``.  Keys are counted per value first, so a hot
    key is combined map-side.
    """
    unlabelled = F.col(label).isNull() if label else F.lit(False)
    per_key = typed.groupBy(F.col(key).alias("__k")).agg(
        F.count(F.lit(1)).alias("c"), F.count_if(unlabelled | (F.col("__bad") > 0)).alias("v"))
    return per_key.agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("n_records"),
        F.coalesce(F.sum(F.when(F.col("__k").isNull(), F.col("c"))), F.lit(0)).cast("bigint").alias("n_null_keys"),
        F.count_if(F.col("__k").isNotNull() & (F.col("c") >= 2)).alias("n_repeated_keys"),
        F.coalesce(F.sum("v"), F.lit(0)).cast("bigint").alias("n_constraint_violations"),
    ).withColumn("passed", (F.col("n_null_keys") == 0) & (F.col("n_repeated_keys") == 0)
                 & (F.col("n_constraint_violations") == 0))


def gated_replace(typed: DataFrame, report_row, layer: str, table: str,
                  columns: list[str]) -> int:
    """Publish ``typed`` (its ``columns``) as ``layer.table`` if the report passed.

    Returns the number of rows in the published table, or 0.
    """
    if not report_row["passed"]:
        return 0
    spark = typed.sparkSession
    path = lake.write_version(typed.select(*[F.col(f"`{c}`") for c in columns]), layer, table)
    lake.point_table(spark, layer, table, path)
    return spark.table(f"`{layer}`.`{table}`").count()


MALFORMED = "malformed_line"


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """A headed CSV file set read as text: names lower-cased, empty fields NULL.

    No inference: every field stays a string, so nothing is lost before typing.
    A line with too many or too few fields is kept whole in ``malformed_line``.
    """
    texts = lowercase_columns(read_text_csv(spark, path, multi_line, MALFORMED))
    return texts.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in texts.columns])


def full_refresh_from_csv(spark: SparkSession, path: str, spec: list[StagingColumn],
                          layer: str = "staging", table: str = "application_train",
                          multi_line: bool = False, label: str | None = LABEL) -> DataFrame:
    """Reload ``layer.table`` from CSV files, only when key and value checks pass.

    A malformed line counts as a constraint violation, and so does a missing
    label where the layout has one.

    One row: n_records, n_null_keys, n_repeated_keys, n_constraint_violations,
    passed, n_rows_written (the published table's count after the load, or 0).
    Set ``multi_line`` when quoted fields may hold line breaks (each file is
    then read by one task).
    """
    texts = read_csv_text(spark, path, multi_line)
    missing = [c.name for c in spec if c.name not in texts.columns]
    if missing:
        raise ValueError(f"delivered file lacks columns: {missing}")
    typed = conform_text_columns(texts, spec, [MALFORMED]).withColumn(
        "__bad", F.col("__bad") + F.col(MALFORMED).isNotNull().cast("int"))
    report = refresh_report(typed, label=label)
    row = report.first()
    written = gated_replace(typed, row, layer, table, [c.name for c in spec])
    return spark.createDataFrame([(row["n_records"], row["n_null_keys"], row["n_repeated_keys"],
                                   row["n_constraint_violations"], row["passed"], written)],
                                 "n_records bigint, n_null_keys bigint, n_repeated_keys bigint, "
                                 "n_constraint_violations bigint, passed boolean, n_rows_written bigint")


# --------------------------------------------------------------------------
# Loading rules for delivered intake records
# --------------------------------------------------------------------------

def first_acceptable_per_key(typed: DataFrame, key: str = KEY) -> DataFrame:
    """Mark each record loaded or rejected under the chunked-load rules.

    A record is rejected for its own reasons, or because an earlier acceptable
    record (file_name, then line_no) already holds its key.  The earliest
    acceptable record per key is found with one aggregate; the join back is
    on the key, whose acceptable records are few unless the key is hot, and
    a hot key's record list is split by adaptive skew-join handling.
    """
    ok = F.size("reasons") == 0
    acceptable = typed.filter(ok & F.col(key).isNotNull())
    first = acceptable.groupBy(key).agg(F.min(F.struct(FILE, LINE_NO)).alias("__first"))
    marked = typed.join(first, key, "left")
    is_first = ok & (F.col("__first")[FILE] == F.col(FILE)) & (F.col("__first")[LINE_NO] == F.col(LINE_NO))
    reasons = F.when(ok & ~F.coalesce(is_first, F.lit(False)), F.array(F.lit("duplicate_key"))).otherwise(F.col("reasons"))
    return (marked.withColumn("reasons", reasons).drop("__first")
            .withColumn("loaded", F.size("reasons") == 0))


def batch_audit(marked: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """batch, file_name, n_rows, n_rejected per delivered file, batches by file name.

    ``files`` lists all delivered files, those without a record included.

    The numbering window runs over one row per file.
    """
    per_file = marked.groupBy(FILE).agg(F.count_if(F.col("loaded")).alias("n_rows"),
                                        F.count_if(~F.col("loaded")).alias("n_rejected"))
    if files is not None:
        per_file = files.select(FILE).distinct().join(per_file, FILE, "left").na.fill(0)
    return per_file.select(F.row_number().over(Window.orderBy(FILE)).cast("int").alias("batch"),
                           FILE, "n_rows", "n_rejected")


# --------------------------------------------------------------------------
# Clean layers
# --------------------------------------------------------------------------

def split_by_parent(rows: DataFrame, column: str, parent_keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, quarantined): distinct rows whose ``column`` is / is not a parent key.

    Copies are removed and parents looked up once; both parts read the stored outcome.
    """
    keys = parent_keys.select(F.col(column)).filter(F.col(column).isNotNull()).distinct()
    marked = rows.dropDuplicates().join(keys.withColumn("__known", F.lit(True)), column, "left")
    path = scratch_dir(rows.sparkSession, "parents")
    marked.write.parquet(path)
    marked = rows.sparkSession.read.schema(marked.schema).parquet(path)
    return (marked.filter("__known").select(*rows.columns),
            marked.filter("__known IS NULL").select(*rows.columns))


def clean_records(typed: DataFrame, columns: list[str], key: str = KEY) -> tuple[DataFrame, DataFrame]:
    """(clean, rejects) from typed intake records with reasons.

    Identical accepted records count once; a key left with two or more
    different accepted records has them all rejected as a duplicate key.
    """
    ok = F.size("reasons") == 0
    accepted = typed.filter(ok)
    clean, dup_keys = single_version_rows(accepted, key, columns)
    dup_records = accepted.join(dup_keys, key, "left_semi").withColumn(
        "reasons", F.array(F.lit("duplicate_key")))
    rejects = typed.filter(~ok).unionByName(dup_records).select(
        F.col(FILE).alias("source_file"), LINE_NO, "reasons", F.col("line").alias("raw_line"))
    return clean, rejects
