"""Ranking quality of the risk score and the cost of decision thresholds.

The benchmark score is the negated second external score (higher = riskier),
the label the default flag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators import metrics, scoring
from lendlake.plans.features import build_modeling_table
from lendlake.sources.tables import read_table

# Decision thresholds on the default probability: 0.05, 0.10, ..., 0.50.
THRESHOLDS = [round(0.05 * i, 2) for i in range(1, 11)]
COST_FALSE_POSITIVE = 1.0  # a good applicant declined
COST_FALSE_NEGATIVE = 5.0  # a defaulter approved


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    apps = read_table(spark, data_dir, "application_train")
    return metrics.labelled_scores(apps, -F.col("ext_source_2"), F.col("target"))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the benchmark score."""
    return metrics.roc_auc(_scored(spark, data_dir))


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass binned estimate of the ROC AUC."""
    return metrics.roc_auc_binned(_scored(spark, data_dir))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at every distinct score."""
    return metrics.precision_recall_curve(_scored(spark, data_dir))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-wise average precision of the benchmark score."""
    return metrics.average_precision(_scored(spark, data_dir))


def error_cost_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and business cost per threshold of the fixed model."""
    table = build_modeling_table(spark, data_dir).filter(F.col("target").isNotNull())
    scored = table.select(scoring.probability(scoring.logit()).alias(metrics.SCORE),
                          F.col("target").alias(metrics.LABEL))
    return metrics.error_costs(scored, THRESHOLDS, COST_FALSE_POSITIVE, COST_FALSE_NEGATIVE)
