"""How far the distribution of each feature has moved between two tables.

The measure is the population stability index over ten bins of the training
values.  Values are first reduced to one row per distinct value.  The bin of a
number follows from how many training values lie below it, so exact deciles
need no sketch and no join back: running sums inside ordered ranges of values,
plus an offset for each range, give that count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.functions.missing import present
from lendlake.session import scratch_dir

LEAST_SHARE = 0.0001
VALUE = ["feature", "text", "number"]


def _entry(field: T.StructField) -> Column:
    """A feature's value as text or as a number; both are NULL where it is missing."""
    value = present(F.col(f"`{field.name}`"), field.dataType)
    is_text = isinstance(field.dataType, T.StringType)
    return F.struct(
        F.lit(field.name).alias("feature"),
        (value if is_text else F.lit(None).cast("string")).alias("text"),
        (F.lit(None).cast("double") if is_text else F.round(value.cast("double"), 9)).alias("number"))


def value_counts(training: DataFrame, scoring: DataFrame, key: str) -> DataFrame:
    """feature, text, number, n_training and n_scoring for every distinct value of a column of ``scoring``.

    Every feature has a row for missing values, with counts of 0 where there are none.
    """
    def entries(table: DataFrame, is_training: int) -> DataFrame:
        fields = [table.schema[f.name] for f in scoring.schema.fields if f.name != key]
        return table.select(F.inline(F.array(*map(_entry, fields))), F.lit(is_training).alias("n_training"),
                            F.lit(1 - is_training).alias("n_scoring"))

    names = F.array(*[F.lit(f) for f in scoring.columns if f != key])
    none = scoring.sparkSession.range(1).select(
        F.explode(names).alias("feature"), F.lit(None).cast("string").alias("text"),
        F.lit(None).cast("double").alias("number"), F.lit(0).alias("n_training"), F.lit(0).alias("n_scoring"))
    return (entries(training, 1).unionByName(entries(scoring, 0)).unionByName(none)
            .groupBy(*VALUE).agg(F.sum("n_training").alias("n_training"), F.sum("n_scoring").alias("n_scoring")))


def with_bins(counts: DataFrame, bins: int = 10) -> DataFrame:
    """Add ``bin`` to every number: how many of the training values' quantile cuts lie below it."""
    spark = counts.sparkSession
    # Range borders come from a sample, so all uses below must see one and the same layout.
    path = scratch_dir(spark, "feature-ranges")
    ranged = counts.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "feature", "number", "text")
    ranged = ranged.withColumn("range", F.spark_partition_id())
    ranged.write.parquet(path)
    ranged = spark.read.schema(ranged.schema).parquet(path)
    known = F.when(F.col("number").isNotNull(), F.col("n_training")).otherwise(0)
    totals = ranged.groupBy("feature", "range").agg(F.sum(known).alias("n"))
    earlier = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("feature", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"),
                            F.sum("n").over(Window.partitionBy("feature")).alias("total"))
    inside = Window.partitionBy("feature", "range").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("offset") + F.coalesce(F.sum(known).over(inside), F.lit(0))
    # offsets has at most one row per feature and range, so broadcasting it is bounded.
    summed = ranged.join(F.broadcast(offsets), ["feature", "range"]).withColumn("below", below)
    cuts = F.least(F.coalesce(F.expr(f"{bins} * below div nullif(total, 0)"), F.lit(0)), F.lit(bins - 1))
    return summed.select(*VALUE, "n_training", "n_scoring", F.when(F.col("number").isNotNull(), cuts).alias("bin"))


def stability_index(training: DataFrame, scoring: DataFrame, key: str) -> DataFrame:
    """feature, n_bins and psi for every column of ``scoring`` but the key.

    Missing values form one bin, each text value forms one, and numbers are
    split at the training values' deciles.  ``psi`` is NULL if a table is empty.
    """
    binned = with_bins(value_counts(training, scoring, key)).groupBy("feature", "text", "bin").agg(
        F.sum("n_training").alias("n_training"), F.sum("n_scoring").alias("n_scoring"))
    totals = binned.groupBy("feature").agg(F.sum("n_training").alias("training"), F.sum("n_scoring").alias("scoring"))
    share = lambda n, of: F.greatest(F.try_divide(F.col(n), F.col(of)), F.lit(LEAST_SHARE))
    p, q = share("n_training", "training"), share("n_scoring", "scoring")
    # totals has one row per feature.
    used = (F.col("n_training") > 0) | (F.col("n_scoring") > 0)
    both = (F.col("training") > 0) & (F.col("scoring") > 0)
    return (binned.join(F.broadcast(totals), "feature").groupBy("feature")
            .agg(F.count_if(used).alias("n_bins"), F.sum(F.when(used & both, (q - p) * F.ln(q / p))).alias("psi")))
