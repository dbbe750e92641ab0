"""How credits move between payment statuses from one month to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CREDIT = "sk_id_bureau"
WHITE_SPACE = " \t\n\v\f\r"


def status_transitions(balance: DataFrame) -> DataFrame:
    """sk_id_bureau, from_status, to_status: one row per pair of statuses in consecutive months.

    Every row is sent once as the start of a transition and once as the end of
    the one that began a month earlier, so a single shuffle on (credit, first
    month) takes the place of a self-join.  Sets make copies harmless.
    """
    status = F.trim("status", F.lit(WHITE_SPACE))
    nothing = F.lit(None).cast("string")
    roles = F.array(
        F.struct(F.col("months_balance").alias("start"), status.alias("before"), nothing.alias("after")),
        F.struct((F.col("months_balance") - 1).alias("start"), nothing.alias("before"), status.alias("after")))
    months = balance.select(CREDIT, F.inline(roles)).groupBy(CREDIT, "start").agg(
        F.collect_set("before").alias("before"), F.collect_set("after").alias("after"))
    return (months.select(CREDIT, F.explode("before").alias("from_status"), "after")
            .select(CREDIT, "from_status", F.explode("after").alias("to_status")))


def roll_rates(balance: DataFrame, bureau: DataFrame) -> DataFrame:
    """credit_type, from_status, to_status, n and share of the transitions out of that status.

    Credits that ``bureau`` lacks have credit type NULL.  The window runs over
    the counted combinations only.
    """
    types = bureau.select(CREDIT, "credit_type").dropDuplicates([CREDIT])
    counted = (status_transitions(balance).join(types, CREDIT, "left")
               .groupBy("credit_type", "from_status", "to_status").agg(F.count(F.lit(1)).alias("n")))
    out_of = Window.partitionBy("credit_type", "from_status")
    return counted.withColumn("share", F.col("n") / F.sum("n").over(out_of))
