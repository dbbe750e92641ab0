"""Spells of arrears and alerts per loan, kept current as payments stream in.

Payments can arrive in any order and more than once, so both jobs store facts
that repeats don't change: the last day of arrears per instalment and due day, and
the worst delay per loan and recording time.  After each batch the results of the
loans whose part of the store changed are derived anew.  A late record can thus join
two spells or withdraw an alert, and a restart neither loses nor repeats one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.sources import lake
from lendlake.sources.keyed_table import KeyedTable
from lendlake.streaming.common import run_available, tenth_of_files
from lendlake.streaming.instalments import PAYMENTS_SCHEMA

LOAN = "sk_id_prev"
DAYS_PER_MONTH = 30
WORST = 5  # months past due, the highest state
DUE, PAID = "days_instalment", "days_entry_payment"
NO_END = float("inf")

Step = Callable[[DataFrame], DataFrame]


def _known(day: str) -> F.Column:
    return F.col(day).isNotNull() & ~F.isnan(day)


def periods(payments: DataFrame) -> DataFrame:
    """Per instalment and due day: the last day on which a late or missing payment kept the loan in arrears."""
    end = F.when(_known(PAID), F.col(PAID)).otherwise(NO_END)
    late = payments.select(LOAN, "num_instalment_version", "num_instalment_number", F.col(DUE).alias("start_day"),
                           end.alias("end_day")).filter(_known("start_day") & (F.col("end_day") > F.col("start_day")))
    return last_days(late)


def last_days(rows: DataFrame) -> DataFrame:
    return rows.groupBy(LOAN, "num_instalment_version", "num_instalment_number", "start_day").agg(
        F.max("end_day").alias("end_day"))


def spells(rows: DataFrame) -> DataFrame:
    """sk_id_prev, start_day, end_day (NULL without an end), n_instalments of periods joined where they share a day.

    The window holds a row per loan and due day, whatever the number of payments.
    """
    in_order = Window.partitionBy(LOAN).orderBy("start_day")
    days = rows.groupBy(LOAN, "start_day").agg(F.max("end_day").alias("end_day"))
    reached = F.max("end_day").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = days.select(LOAN, "start_day", F.when(reached.isNull() | (reached < F.col("start_day")), F.col("start_day")).alias("first"))
    member = begins.select(LOAN, "start_day", F.max("first").over(in_order).alias("first"))
    end = F.max("end_day")
    return rows.join(member, [LOAN, "start_day"]).groupBy(LOAN, F.col("first").alias("start_day")).agg(
        F.when(end < NO_END, end).alias("end_day"),
        F.count_distinct(F.struct("num_instalment_version", "num_instalment_number")).alias("n_instalments"))


def states(payments: DataFrame) -> DataFrame:
    """Per loan and recording time: months past due of the latest payment, 0 to 5."""
    months = F.least(F.ceil((F.col(PAID) - F.col(DUE)) / DAYS_PER_MONTH), F.lit(WORST))
    return worst_states(payments.filter(_known(PAID) & _known(DUE)).select(
        LOAN, "recorded_at", F.greatest(months, F.lit(0)).cast("int").alias("state")))


def worst_states(rows: DataFrame) -> DataFrame:
    return rows.groupBy(LOAN, "recorded_at").agg(F.max("state").alias("state"))


def alerts(rows: DataFrame) -> DataFrame:
    """sk_id_prev, recorded_at, from_state, to_state wherever a loan's state is worse than at the time before.

    States are compared within each month; the first of a month is compared with the
    last of the month before, so that no task holds the whole past of a busy loan.
    """
    by_month = rows.withColumn("month", F.trunc("recorded_at", "month"))
    last = by_month.groupBy(LOAN, "month").agg(F.max_by("state", "recorded_at").alias("last"))
    carried = last.select(LOAN, "month", F.lag("last", 1, 0).over(Window.partitionBy(LOAN).orderBy("month")).alias("carried"))
    before = F.lag("state").over(Window.partitionBy(LOAN, "month").orderBy("recorded_at"))
    compared = by_month.withColumn("before", before).join(carried, [LOAN, "month"])
    return compared.select(LOAN, "recorded_at", F.coalesce("before", "carried").alias("from_state"),
                           F.col("state").alias("to_state")).filter("to_state > from_state")


def _keep_current(spark: SparkSession, landing: str, checkpoint: str, path: str, files_per_batch: int | None,
                  facts: Step, merge: Step, derive: Step) -> DataFrame:
    """Merge the facts of each batch into a store and renew what follows from them; return the results."""
    empty = facts(spark.createDataFrame([], PAYMENTS_SCHEMA))
    store = KeyedTable(spark, f"{path}/facts", LOAN, empty.schema)
    results = KeyedTable(spark, f"{path}/results", LOAN, derive(empty).schema)

    def per_batch(df: DataFrame, batch_id: int) -> None:
        changes = lake.written(facts(df), "payment-facts")
        store.update(batch_id, changes, merge)
        touched = store.touched(changes)
        results.update(batch_id, derive(store.read(touched)), replaced=touched)

    files_per_batch = files_per_batch or tenth_of_files(spark, landing, PAYMENTS_SCHEMA)
    stream = (spark.readStream.schema(PAYMENTS_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .option("recursiveFileLookup", "true").parquet(landing))
    run_available(stream.writeStream.foreachBatch(per_batch), checkpoint)
    return results.read()


def arrears_spells_stream(spark: SparkSession, landing: str, checkpoint: str, path: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Read what is new in ``landing``, by default a tenth of its files at a time; return the table of spells of arrears."""
    return _keep_current(spark, landing, checkpoint, path, files_per_batch, periods, last_days, spells)


def arrears_alerts_stream(spark: SparkSession, landing: str, checkpoint: str, path: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Read what is new in ``landing``, by default a tenth of its files at a time; return the table of alerts that hold by now."""
    return _keep_current(spark, landing, checkpoint, path, files_per_batch, states, worst_states, alerts)
