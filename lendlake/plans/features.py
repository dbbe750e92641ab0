"""Feature jobs: per-applicant summaries and the modeling and scoring tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.operators import features
from lendlake.operators.checks import check_unique_key
from lendlake.sources import lake
from lendlake.sources.tables import read_table


def application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-applicant ratios, ages and score summary from the application row."""
    return features.application_features(read_table(spark, data_dir, "application_train"))


def bureau_balance_status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly bureau statuses rolled up per credit."""
    return features.bureau_balance_rollup(read_table(spark, data_dir, "bureau_balance"))


def bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits at other lenders, per applicant."""
    return features.bureau_features(read_table(spark, data_dir, "bureau"),
                                    read_table(spark, data_dir, "bureau_balance"))


def previous_loan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier applications at this lender, per applicant."""
    return features.previous_loan_features(read_table(spark, data_dir, "previous_application"))


def pos_cash_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-of-sale and cash loan snapshots, per applicant."""
    return features.pos_cash_features(read_table(spark, data_dir, "pos_cash_balance"))


def installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instalment payment behaviour, per applicant."""
    return features.installment_features(read_table(spark, data_dir, "installments_payments"))


def card_utilization_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit card use, per applicant."""
    return features.card_utilization_features(read_table(spark, data_dir, "credit_card_balance"))


def _histories(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    def t(name):
        return read_table(spark, data_dir, name)
    return features.history_features(t("bureau"), t("bureau_balance"), t("previous_application"),
                                     t("pos_cash_balance"), t("installments_payments"),
                                     t("credit_card_balance"))


def build_modeling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled feature table, not yet written."""
    apps = features.application_features(read_table(spark, data_dir, "application_train"))
    return features.feature_table(apps, _histories(spark, data_dir))


def build_scoring_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unlabelled feature table of applicants awaiting a decision, not yet written."""
    apps = features.application_features(read_table(spark, data_dir, "application_test"),
                                         with_label=False)
    return features.feature_table(apps, _histories(spark, data_dir))


def publish_feature_table(df: DataFrame, table: str) -> DataFrame:
    """Write a new version, check one row per applicant on it, then publish it."""
    spark = df.sparkSession
    path = lake.write_version(df, "features", table)
    written = spark.read.parquet(path)
    report = check_unique_key(written, features.KEY).first()
    if not (report["is_unique"] and report["n_null"] == 0):
        raise ValueError(f"features.{table} is not one row per applicant: {report.asDict()}")
    lake.point_table(spark, "features", table, path)
    return spark.table(f"features.{table}")


def applicant_modeling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per labelled applicant, written to the features layer."""
    return publish_feature_table(build_modeling_table(spark, data_dir), "applicant_modeling_table")


def scoring_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per applicant awaiting a decision, written to the features layer."""
    return publish_feature_table(build_scoring_table(spark, data_dir), "scoring_feature_table")
