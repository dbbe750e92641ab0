"""Jobs that look back: credits at other lenders as they stood on past days, and what changed between deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.operators import credit_history
from lendlake.sources.tables import read_table


def bureau_status_at_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the bureau knew of each applicant when an earlier application was decided."""
    return credit_history.status_at_application(*(
        read_table(spark, data_dir, t) for t in ("previous_application", "bureau", "bureau_balance")))


def peak_open_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most credits that each applicant had open on one day, and the most money."""
    return credit_history.peak_open_credits(read_table(spark, data_dir, "bureau"))
