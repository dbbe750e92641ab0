"""Reading and typing the delivered application CSV files.

The delivery is the ``intake_lines`` table: one row per text line of each
delivered file.  These jobs split the lines into fields, turn missing-value
tokens into NULL, infer or enforce column types, and detect type drift
between files before a chunked load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.kinds import FLOAT64, INT64, OBJECT
from lendlake.sources import intake
from lendlake.sources.tables import INTAKE, read_table

# The first load reads only these header columns.
FIRST_LOAD_COLUMNS = ["SK_ID_CURR", "TARGET", "AMT_INCOME_TOTAL", "NAME_CONTRACT_TYPE", "CODE_GENDER"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, INTAKE)


def stage_text(lines: DataFrame) -> DataFrame:
    """Every data line as text fields, malformed lines kept and flagged."""
    header = intake.header_columns(lines)
    records = intake.split_records(lines, header)
    texts = intake.text_fields(records, header, tokens_to_null=False, keep=["is_malformed", "line"])
    return texts.select(
        F.col("file_name").alias("source_file"), "line_no",
        *[F.col(f"`{h.lower()}`") for h in header], "is_malformed",
        F.when(F.col("is_malformed"), F.col("line")).alias("raw_line"))


def stage_intake_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines staged as text, nothing dropped."""
    return stage_text(_lines(spark, data_dir))


def read_application_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed records typed by the values they hold."""
    return intake.read_typed(_lines(spark, data_dir))


def read_csv_columns(spark: SparkSession, data_dir: str,
                     columns: list[str] | None = None) -> DataFrame:
    """Only the named header columns, in header order, typed from them alone."""
    return intake.read_typed(_lines(spark, data_dir), columns or FIRST_LOAD_COLUMNS)


def read_csv_first_rows(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The first n records, typed from those records only."""
    return intake.first_records(_lines(spark, data_dir), n).drop("file_name", "line_no")


def _wellformed_texts(lines: DataFrame) -> tuple[DataFrame, list[str]]:
    header = intake.header_columns(lines)
    records = intake.split_records(lines, header).filter(~F.col("is_malformed"))
    return intake.text_fields(records, header), [h.lower() for h in header]


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column's kind over all well-formed records."""
    texts, columns = _wellformed_texts(_lines(spark, data_dir))
    return intake.infer_kinds(texts, columns)


def derive_schema(kinds: DataFrame, key: str = "sk_id_curr", label: str = "target") -> DataFrame:
    """Staging column types from inferred kinds: first match wins."""
    name = F.col("column_name")
    sql_type = (F.when(name == key, "BIGINT").when(name == label, "SMALLINT")
                .when(F.col("kind") == INT64, "BIGINT").when(F.col("kind") == FLOAT64, "NUMERIC(14,3)")
                .otherwise("VARCHAR(100)"))
    return kinds.select("ordinal", "column_name", sql_type.alias("sql_type"),
                        (~name.isin(key, label)).alias("nullable"), (name == key).alias("is_key"))


def derive_application_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed staging schema of the delivered CSV."""
    return derive_schema(infer_column_types(spark, data_dir))


def batch_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns whose inferred kind differs between delivered files."""
    texts, columns = _wellformed_texts(_lines(spark, data_dir))
    per_file = texts.groupBy("file_name").agg(*intake.kind_counters(columns))
    kinds = per_file.select("file_name", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), intake.kind_expr(i).alias("kind"))
        for i, c in enumerate(columns)])))
    summary = kinds.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.array_sort(F.collect_set("kind")).alias("kinds"),
        F.count_if(F.col("kind") == INT64).alias("n_int64"),
        F.count_if(F.col("kind") == FLOAT64).alias("n_float64"),
        F.count_if(F.col("kind") == OBJECT).alias("n_object"))
    return summary.filter(F.size("kinds") > 1)
