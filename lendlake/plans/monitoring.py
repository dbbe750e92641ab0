"""Monitoring jobs: payment behaviour from month to month, drift of the model's features, and risk by segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.operators import delinquency, drift, segments
from lendlake.operators.features import KEY
from lendlake.plans.features import build_modeling_table, build_scoring_table
from lendlake.sources.tables import LABEL, read_table


def delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often bureau credits of each type worsen, stay or are cured from one month to the next."""
    return delinquency.roll_rates(read_table(spark, data_dir, "bureau_balance"), read_table(spark, data_dir, "bureau"))


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature of applicants awaiting a decision has moved from the training applicants."""
    return drift.stability_index(build_modeling_table(spark, data_dir), build_scoring_table(spark, data_dir), KEY)


def default_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default rate of every combination of text values that at least 5% of the labelled applicants share."""
    applications = read_table(spark, data_dir, "application_train")
    return segments.default_rates(applications, segments.text_columns(applications), LABEL)
