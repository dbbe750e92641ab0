"""Pre-load checks over the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators import checks
from lendlake.sources.tables import ALL_SOURCES, INTAKE, read_table


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicant keys present, unique, and not already stored among test applicants."""
    return checks.check_unique_key(read_table(spark, data_dir, "application_train"), "sk_id_curr",
                                   read_table(spark, data_dir, "application_test"))


def check_column_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values the typed staging table would reject, per column and rule."""
    return checks.check_column_constraints(read_table(spark, data_dir, "application_train"))


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies and repeated keys per source table."""
    parts = []
    for name in ALL_SOURCES:
        df = read_table(spark, data_dir, name)
        if name == INTAKE:
            parts.append(checks.duplicate_rows(df, name, ["file_name", "line"], "file_name"))
        else:
            parts.append(checks.duplicate_rows(df, name))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows whose parent applicant, credit or loan is missing."""
    def t(name):
        return read_table(spark, data_dir, name)

    applicants = (t("application_train").select(F.col("sk_id_curr").alias("k"))
                  .unionByName(t("application_test").select(F.col("sk_id_curr").alias("k"))))
    credits = t("bureau").select(F.col("sk_id_bureau").alias("k"))
    loans = t("previous_application").select(F.col("sk_id_prev").alias("k"), F.col("sk_id_curr").alias("o"))
    parts = [
        checks.orphan_rows(t("bureau"), "bureau.sk_id_curr", "sk_id_curr", applicants),
        checks.orphan_rows(t("previous_application"), "previous_application.sk_id_curr", "sk_id_curr", applicants),
        checks.orphan_rows(t("bureau_balance"), "bureau_balance.sk_id_bureau", "sk_id_bureau", credits),
    ]
    for child in ("pos_cash_balance", "installments_payments", "credit_card_balance"):
        parts.append(checks.orphan_rows(t(child), f"{child}.sk_id_prev", "sk_id_prev",
                                        loans.select("k"), "sk_id_curr", loans))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
