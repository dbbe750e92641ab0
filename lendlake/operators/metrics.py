"""Ranking metrics of a risk score, exact and distributed.

Rows are first reduced to one row per distinct score (positives, negatives).
Prefix sums over the sorted scores are computed in two levels so no task ever
holds the whole table: ``repartitionByRange`` cuts the scores into ordered,
balanced ranges; each range gets its running sums with a window partitioned by
range, and each range's offset comes from a window over the per-range totals
(one row per range, a number bounded by the partition count).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.session import scratch_dir

SCORE = "score"
LABEL = "label"


def labelled_scores(df: DataFrame, score: Column, label: Column) -> DataFrame:
    """score, label for rows where both are present (NULL and NaN are missing)."""
    s = score.cast("double")
    return (df.select(s.alias(SCORE), label.alias(LABEL))
            .filter(F.col(SCORE).isNotNull() & ~F.isnan(SCORE) & F.col(LABEL).isNotNull()))


def score_counts(scored: DataFrame) -> DataFrame:
    """One row per distinct score: pos, neg (label 1 is positive)."""
    return scored.groupBy(SCORE).agg(
        F.count_if(F.col(LABEL) == 1).alias("pos"),
        F.count_if(F.col(LABEL) != 1).alias("neg"))


def with_prefix_sums(counts: DataFrame, partitions: int | None = None) -> DataFrame:
    """Add pos_below, neg_below (strictly lower scores), n_pos and n_neg."""
    spark = counts.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range borders come from a sample, so both uses below must see one and the same layout.
    path = scratch_dir(spark, "score-ranges")
    ranged = counts.repartitionByRange(n, SCORE).withColumn("__range", F.spark_partition_id())
    ranged.write.parquet(path)
    ranged = spark.read.schema(ranged.schema).parquet(path)
    inside = Window.partitionBy("__range").orderBy(SCORE).rowsBetween(Window.unboundedPreceding, -1)
    local = (ranged
             .withColumn("__pos_in", F.coalesce(F.sum("pos").over(inside), F.lit(0)))
             .withColumn("__neg_in", F.coalesce(F.sum("neg").over(inside), F.lit(0))))
    totals = ranged.groupBy("__range").agg(F.sum("pos").alias("__bpos"), F.sum("neg").alias("__bneg"))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    offsets = totals.select(
        "__range",
        F.coalesce(F.sum("__bpos").over(before), F.lit(0)).alias("__pos_off"),
        F.coalesce(F.sum("__bneg").over(before), F.lit(0)).alias("__neg_off"),
        F.sum("__bpos").over(every).alias("n_pos"),
        F.sum("__bneg").over(every).alias("n_neg"))
    # offsets holds one row per range (at most ``n`` rows), so broadcasting it is bounded.
    joined = local.join(F.broadcast(offsets), "__range")
    return joined.select(
        SCORE, "pos", "neg",
        (F.col("__pos_off") + F.col("__pos_in")).cast("bigint").alias("pos_below"),
        (F.col("__neg_off") + F.col("__neg_in")).cast("bigint").alias("neg_below"),
        F.col("n_pos").cast("bigint").alias("n_pos"), F.col("n_neg").cast("bigint").alias("n_neg"))


def roc_auc(scored: DataFrame, partitions: int | None = None) -> DataFrame:
    """n_pos, n_neg, roc_auc: P(positive outranks negative), ties counting half."""
    sums = with_prefix_sums(score_counts(scored), partitions)
    agg = sums.agg(
        F.coalesce(F.max("n_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.max("n_neg"), F.lit(0)).cast("bigint").alias("n_neg"),
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("wins"))
    return agg.select(
        "n_pos", "n_neg",
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("wins") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("roc_auc"))


def roc_auc_binned(scored: DataFrame, digits: int = 4, partitions: int | None = None) -> DataFrame:
    """n_pos, n_neg (exact) and roc_auc_est from scores rounded to ``digits`` places.

    The rows are read once and reduced to one row per occupied bin; pairs
    within a bin count as ties, so the error is at most half the share of
    positive-negative pairs that share a bin.  The bins then go through the
    same range-partitioned prefix sums as the exact metric.
    """
    binned = scored.select(F.round(SCORE, digits).alias(SCORE), LABEL)
    sums = with_prefix_sums(score_counts(binned), partitions)
    agg = sums.agg(
        F.coalesce(F.max("n_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.max("n_neg"), F.lit(0)).cast("bigint").alias("n_neg"),
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("wins"))
    return agg.select(
        "n_pos", "n_neg",
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("wins") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("roc_auc_est"))


def precision_recall_curve(scored: DataFrame, partitions: int | None = None) -> DataFrame:
    """threshold, tp, fp, precision, recall for every distinct score."""
    sums = with_prefix_sums(score_counts(scored), partitions)
    tp = F.col("n_pos") - F.col("pos_below")
    fp = F.col("n_neg") - F.col("neg_below")
    return sums.select(
        F.col(SCORE).alias("threshold"), tp.alias("tp"), fp.alias("fp"),
        (tp / (tp + fp)).alias("precision"),
        F.when(F.col("n_pos") > 0, tp / F.col("n_pos")).alias("recall"))


def average_precision(scored: DataFrame, partitions: int | None = None) -> DataFrame:
    """n_pos and step-wise average precision.

    Recall rises by pos(t) / n_pos at threshold t, so the step-wise sum is
    sum_t pos(t) * precision(t) / n_pos, with no ordering needed after the
    prefix sums.
    """
    sums = with_prefix_sums(score_counts(scored), partitions)
    tp = F.col("n_pos") - F.col("pos_below")
    fp = F.col("n_neg") - F.col("neg_below")
    agg = sums.agg(F.coalesce(F.max("n_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
                   F.sum(F.col("pos") * tp / (tp + fp)).alias("s"))
    return agg.select(
        "n_pos", F.when(F.col("n_pos") > 0, F.col("s") / F.col("n_pos")).alias("average_precision"))


def error_costs(scored: DataFrame, thresholds: list[float], cost_fp: float = 1.0,
                cost_fn: float = 5.0) -> DataFrame:
    """Confusion counts and cost per threshold from one aggregate over the rows.

    ``scored`` has ``score`` (a probability) and ``label``.
    """
    pos = F.col(LABEL) == 1
    exprs = []
    for i, t in enumerate(thresholds):
        flagged = F.col(SCORE) >= t
        exprs += [F.count_if(flagged & pos).alias(f"tp{i}"), F.count_if(flagged & ~pos).alias(f"fp{i}"),
                  F.count_if(~flagged & ~pos).alias(f"tn{i}"), F.count_if(~flagged & pos).alias(f"fn{i}")]
    agg = scored.agg(*exprs)
    rows = agg.select(F.inline(F.array(*[
        F.struct(F.lit(float(t)).alias("threshold"), F.col(f"tp{i}").alias("tp"), F.col(f"fp{i}").alias("fp"),
                 F.col(f"tn{i}").alias("tn"), F.col(f"fn{i}").alias("fn"))
        for i, t in enumerate(thresholds)])))
    return rows.withColumn("total_cost", F.col("fp") * float(cost_fp) + F.col("fn") * float(cost_fn))


def ranking_summary(scored: DataFrame, partitions: int | None = None) -> DataFrame:
    """n_pos, n_neg, roc_auc and average_precision from one set of prefix sums."""
    sums = with_prefix_sums(score_counts(scored), partitions)
    tp = F.col("n_pos") - F.col("pos_below")
    fp = F.col("n_neg") - F.col("neg_below")
    agg = sums.agg(
        F.coalesce(F.max("n_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.max("n_neg"), F.lit(0)).cast("bigint").alias("n_neg"),
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("wins"),
        F.sum(F.col("pos") * tp / (tp + fp)).alias("s"))
    both = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    return agg.select(
        "n_pos", "n_neg",
        F.when(both, F.col("wins") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("roc_auc"),
        F.when(F.col("n_pos") > 0, F.col("s") / F.col("n_pos")).alias("average_precision"))
