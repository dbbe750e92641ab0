"""Source tables: one Parquet dataset per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The eight typed tables of the applicant domain, in staging order.
TYPED_SOURCES = (
    "application_train",
    "application_test",
    "bureau",
    "bureau_balance",
    "previous_application",
    "pos_cash_balance",
    "installments_payments",
    "credit_card_balance",
)
INTAKE = "intake_lines"
ALL_SOURCES = TYPED_SOURCES + (INTAKE,)

APPLICANT_KEY = "sk_id_curr"
LABEL = "target"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))
