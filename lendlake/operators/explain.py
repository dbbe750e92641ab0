"""Attributions of default scores to features.

Linear model: phi_i = b_i * (x_i - mean x_i) in log-odds (the exact Shapley
value of a linear model with independent features).

Tree model: sampled feature orderings (Strumbelj and Kononenko, 2014).  For
each applicant and sample m, a random ordering of the source features and a
background row z are drawn from hashes of (key, m).  Starting at z, one feature
after the other takes the applicant's value; phi_j is the mean change of the
model's probability at the step of feature j.  Neighbouring features share the
evaluation between them.  Every (applicant, sample, step) row is independent, so
the work spreads over all tasks; the background sample is bounded by its size
parameter.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.operators import scoring

KEY = "sk_id_curr"


def linear_attributions(table: DataFrame, key: str = KEY) -> DataFrame:
    """key, feature, phi for the fixed linear model; background = all rows."""
    filled = table.select(key, *[scoring.filled(f, fill).alias(f) for f, _, fill in scoring.COEFFICIENTS])
    means = filled.agg(*[F.avg(f).alias(f) for f, _, _ in scoring.COEFFICIENTS]).first()
    phis = F.array(*[
        F.struct(F.lit(f).alias("feature"),
                 (F.lit(coef) * (F.col(f) - F.lit(means[f] if means[f] is not None else 0.0))).alias("phi"))
        for f, coef, _ in scoring.COEFFICIENTS])
    return filled.select(key, F.inline(phis))


def global_influence(attributions: DataFrame) -> DataFrame:
    """feature, mean_abs_phi, rank (1 = most influential, ties by name).

    The ranking window runs over one row per feature.
    """
    agg = attributions.groupBy("feature").agg(F.avg(F.abs("phi")).alias("mean_abs_phi"))
    w = Window.orderBy(F.desc("mean_abs_phi"), "feature")
    return agg.withColumn("rank", F.row_number().over(w))


def top_reasons(attributions: DataFrame, k: int = 2, key: str = KEY) -> DataFrame:
    """Up to k features with positive phi per applicant, largest first.

    Each applicant's few attributions are gathered with one aggregate and
    sorted as an array, never with a window over the whole table.
    """
    per_app = attributions.filter(F.col("phi") > 0).groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct((-F.col("phi")).alias("neg"), "feature", "phi"))).alias("r"))
    return per_app.select(key, F.posexplode(F.slice("r", 1, k)).alias("pos", "x")).select(
        key, (F.col("pos") + 1).cast("int").alias("reason_rank"), F.col("x.feature").alias("feature"),
        F.col("x.phi").alias("phi"))


def sampled_tree_attributions(vectors: DataFrame, background: DataFrame, classifier,
                              slot_sources: list[int], source_names: list[str],
                              n_samples: int = 8, key: str = KEY) -> DataFrame:
    """key, feature, phi for a fitted tree classifier on assembled vectors.

    ``vectors``: key, features (applicants).  ``background``: bid (0..B-1),
    features, a sample of training vectors.  ``slot_sources[s]`` is the source
    feature index of vector slot s.
    """
    n_src = len(source_names)
    n_bg = background.count()
    x = vectors.select(key, vector_to_array("features").alias("x"))
    bg = background.select("bid", vector_to_array("features").alias("z"))
    draws = x.select(key, "x", F.explode(F.sequence(F.lit(0), F.lit(n_samples - 1))).alias("m"))
    draws = draws.withColumn("bid", F.pmod(F.xxhash64(F.col(key), F.col("m"), F.lit(7)), F.lit(n_bg)))
    # the background has n_bg rows, a bounded sample size, so broadcasting it is safe
    draws = draws.join(F.broadcast(bg), "bid")
    prio = F.transform(F.sequence(F.lit(0), F.lit(n_src - 1)),
                       lambda i: F.xxhash64(F.col(key), F.col("m"), i))
    order = F.array_sort(F.transform(F.col("prio"), lambda p, i: F.struct(p.alias("p"), i.alias("j"))))
    draws = draws.withColumn("prio", prio).withColumn("order", order)
    # Step k takes the first k features of the ordering from the applicant.
    step = F.explode(F.sequence(F.lit(0), F.lit(n_src))).alias("k")
    steps = draws.select(key, "x", "z", "prio", "order", step).select(
        key, "x", "z", "prio", F.get("order", F.col("k") - 1).alias("last"), F.get("order", F.col("k")).alias("next"))
    sources = F.array(*[F.lit(s) for s in slot_sources])

    def pick(slot):
        taken = F.element_at(F.col("prio"), slot["s"] + 1) <= F.col("last.p")
        return F.when(taken, slot["xv"]).otherwise(slot["zv"])

    zipped = F.arrays_zip(F.col("x").alias("xv"), F.col("z").alias("zv"), sources.alias("s"))
    hybrids = steps.select(key, F.col("last.j").alias("gained"), F.col("next.j").alias("lost"),
                           array_to_vector(F.transform(zipped, pick)).alias("features"))
    # A step's probability counts for the feature taken last and against the one taken next.
    scored = classifier.transform(hybrids).select(key, "gained", "lost", vector_to_array("probability")[1].alias("y"))
    contrib = scored.select(key, F.inline(F.array(
        F.struct(F.col("gained").alias("j"), F.col("y").alias("d")),
        F.struct(F.col("lost").alias("j"), (-F.col("y")).alias("d"))))).where("j IS NOT NULL")
    names = F.array(*[F.lit(n) for n in source_names])
    return (contrib.groupBy(key, "j").agg((F.sum("d") / n_samples).alias("phi"))
            .select(key, F.element_at(names, F.col("j") + 1).alias("feature"), "phi"))
