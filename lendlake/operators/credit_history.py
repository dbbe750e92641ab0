"""What an applicant's credits at other lenders looked like on past days.

Both jobs turn credits into changes on days, add the changes up per applicant
and day, and run over the days in order.  An applicant has no more rows in that
window than days, however many credits and applications share them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.operators.delinquency import CREDIT, WHITE_SPACE

KEY = "sk_id_curr"
DAYS_PER_MONTH = 30
WORST = 5  # months past due, the highest status
AMOUNT = "decimal(28,6)"  # sums of amounts are exact, in any order


def _so_far():
    return Window.partitionBy(KEY).orderBy("day")


def _status_changes(bureau: DataFrame, balance: DataFrame) -> DataFrame:
    """Per applicant and day: by how much the number of known credits and of those in each status changes."""
    status = F.trim("status", F.lit(WHITE_SPACE))
    delay = F.when(status.isin([str(d) for d in range(WORST + 1)]), status.cast("int"))
    months = balance.groupBy(CREDIT, "months_balance").agg(F.max(delay).alias("delay"))
    by_month = Window.partitionBy(CREDIT).orderBy("months_balance")
    steps = months.select(
        CREDIT, (F.col("months_balance") * DAYS_PER_MONTH).alias("day"), "delay",
        F.lag("delay").over(by_month).alias("before"),
        (F.row_number().over(by_month) == 1).cast("long").alias("known"))
    moved = lambda d: F.coalesce((F.col("delay") == d).cast("long"), F.lit(0)) - F.coalesce(
        (F.col("before") == d).cast("long"), F.lit(0))
    # Well compressed files look small, but a table of all credits is too much for the driver to pass around.
    return (steps.join(bureau.select(CREDIT, KEY).distinct().hint("merge"), CREDIT).groupBy(KEY, "day")
            .agg(F.sum("known").alias("known"), *[F.sum(moved(d)).alias(f"in_{d}") for d in range(WORST + 1)]))


def status_at_application(applications: DataFrame, bureau: DataFrame, balance: DataFrame) -> DataFrame:
    """sk_id_prev, n_known, n_late, worst_status: the bureau's view on the day each application was decided.

    A month counts from its last day on, 30 * months_balance.  Applications
    without a decision day get NULLs, and those before any report zero credits.
    Repeated rows change nothing.
    """
    asked = applications.select("sk_id_prev", KEY, F.col("days_decision").alias("day")).distinct()
    changes = _status_changes(bureau, balance)
    counts = [c for c in changes.columns if c not in (KEY, "day")]
    days = asked.filter(F.col("day").isNotNull()).select(KEY, "day", *[F.lit(0).cast("long").alias(c) for c in counts])
    per_day = changes.unionByName(days).groupBy(KEY, "day").agg(*[F.sum(c).alias(c) for c in counts])
    view = per_day.select(KEY, "day", *[F.sum(c).over(_so_far()).alias(c) for c in counts])
    late = sum((F.col(f"in_{d}") for d in range(2, WORST + 1)), F.col("in_1"))
    worst = F.coalesce(*[F.when(F.col(f"in_{d}") > 0, d) for d in range(WORST, -1, -1)])
    view = view.select(KEY, "day", F.col("known").alias("n_known"), late.alias("n_late"), worst.alias("worst_status"))
    count = lambda c: F.when(F.col("day").isNotNull(), F.coalesce(c, F.lit(0))).alias(c)
    return asked.join(view.hint("merge"), [KEY, "day"], "left").select("sk_id_prev", count("n_known"), count("n_late"), "worst_status")


def peak_open_credits(bureau: DataFrame) -> DataFrame:
    """sk_id_curr, n_credits, max_open, max_open_day, max_amount: the most credits and money open on one day.

    A credit is open from days_credit to days_enddate_fact, both included; without
    an end (NULL or NaN) for good, and for a day if the end precedes the start.
    Credits without days_credit are left out; missing amounts count as 0.
    """
    end = F.greatest(F.floor("days_enddate_fact").cast("long"), F.col("days_credit"))
    ends = F.col("days_enddate_fact").isNotNull() & ~F.isnan("days_enddate_fact")
    amount = F.coalesce(F.nanvl("amt_credit_sum", F.lit(None).cast("double")), F.lit(0.0)).cast(AMOUNT)
    change = lambda day, sign: F.struct(
        day.alias("day"), F.lit(sign).cast("long").alias("credits"), (amount * sign).cast(AMOUNT).alias("amount"),
        F.lit(int(sign > 0)).alias("started"))
    credits = bureau.filter(F.col("days_credit").isNotNull())
    changes = credits.select(KEY, F.explode(F.array(change(F.col("days_credit"), 1), F.when(ends, change(end + 1, -1)))).alias("c"))
    per_day = changes.filter("c is not null").select(KEY, "c.*").groupBy(KEY, "day").agg(
        F.sum("credits").alias("credits"), F.sum("amount").alias("amount"), F.sum("started").alias("started"))
    running = per_day.select(KEY, "day", "started", F.sum("credits").over(_so_far()).alias("open"),
                             F.sum("amount").over(_so_far()).alias("amount"))
    peak = F.max(F.struct("open", (-F.col("day")).alias("day")))
    return running.groupBy(KEY).agg(
        F.sum("started").alias("n_credits"), peak["open"].alias("max_open"), (-peak["day"]).alias("max_open_day"),
        F.max(F.when(F.col("open") > 0, F.col("amount"))).cast("double").alias("max_amount"))
