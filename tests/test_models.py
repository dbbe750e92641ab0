"""Models: held-out quality, leakage-free preprocessing, explanations."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lendlake.operators import explain, metrics, models, scoring
from lendlake.plans import features as feature_plans
from lendlake.plans import models as plans


@pytest.fixture(scope="module")
def labelled(spark, data_root):
    table = feature_plans.build_modeling_table(spark, f"{data_root}/sf0.1")
    return table.filter(F.col("target").isNotNull()).persist()


@pytest.mark.parametrize("kind", plans.MODEL_KINDS)
def test_held_out_auc(spark, labelled, kind):
    train, test = models.holdout(labelled)
    model, spec = models.fit(train, kind)
    scored = models.predict(model, spec, test, ["sk_id_curr", "target"])
    s = metrics.ranking_summary(metrics.labelled_scores(scored, F.col("probability"), F.col("target"))).first()
    assert s.n_pos >= 100 and s.n_neg >= 100
    assert s.roc_auc >= 0.60
    assert s.average_precision > s.n_pos / (s.n_pos + s.n_neg)


def test_unseen_categories_are_scored(spark, labelled):
    train, test = models.holdout(labelled)
    model, spec = models.fit(train.filter(F.col("code_gender") != "M"), "logistic")
    out = models.predict(model, spec, test, ["sk_id_curr"])
    assert out.count() == test.count() and out.filter(F.col("probability").isNull()).count() == 0


def test_linear_attributions_add_up(spark, odd):
    table = feature_plans.build_scoring_table(spark, odd)
    phis = explain.linear_attributions(table)
    sums = phis.groupBy("sk_id_curr").agg(F.sum("phi").alias("s"))
    logits = table.select("sk_id_curr", scoring.logit().alias("z"))
    filled = table.select(*[scoring.filled(f, v).alias(f) for f, _, v in scoring.COEFFICIENTS])
    means = filled.agg(*[F.avg(f).alias(f) for f, _, _ in scoring.COEFFICIENTS]).first()
    base = scoring.INTERCEPT + sum(c * means[f] for f, c, _ in scoring.COEFFICIENTS)
    diff = sums.join(logits, "sk_id_curr").select(F.max(F.abs(F.col("s") + base - F.col("z")))).first()[0]
    assert diff < 1e-9


def test_top_reasons_are_positive_and_ordered(spark, odd):
    reasons = plans.top_reasons_per_applicant(spark, odd).collect()
    assert all(r.phi > 0 for r in reasons)
    by_app = {}
    for r in reasons:
        by_app.setdefault(r.sk_id_curr, []).append((r.reason_rank, r.phi))
    for ranks in by_app.values():
        ranks.sort()
        assert [k for k, _ in ranks] == list(range(1, len(ranks) + 1))
        assert all(a[1] >= b[1] for a, b in zip(ranks, ranks[1:]))


def test_sampled_attributions_of_an_additive_model_are_exact(spark):
    from pyspark.ml.functions import array_to_vector, vector_to_array

    class Additive:
        """Its probability is a sum over slots, so every ordering gives the same attributions."""

        def transform(self, df):
            x = F.expr("0.1 * v[0] + 0.2 * v[1] + 0.3 * v[2]")
            values = df.withColumn("v", vector_to_array("features"))
            return values.withColumn("probability", array_to_vector(F.array(1 - x, x)))

    vectors = spark.createDataFrame([(1, [1.0, 0.0, 0.5]), (2, [0.0, 1.0, 1.0])], "sk_id_curr long, v array<double>")
    background = spark.createDataFrame([(0, [0.0, 0.0, 1.0])], "bid long, v array<double>")
    as_vector = lambda df, key: df.select(key, array_to_vector("v").alias("features"))
    # Slots 0 and 2 belong to one source feature.
    got = explain.sampled_tree_attributions(as_vector(vectors, "sk_id_curr"), as_vector(background, "bid"), Additive(),
                                            [1, 0, 1], ["a", "b"], n_samples=3)
    assert {(r.sk_id_curr, r.feature): round(r.phi, 9) for r in got.collect()} == {
        (1, "a"): 0.0, (1, "b"): -0.05, (2, "a"): 0.2, (2, "b"): 0.0}


def test_tree_attributions_add_up_exactly(spark, odd):
    from pyspark.ml import PipelineModel
    from pyspark.ml.functions import vector_to_array

    rows = feature_plans.build_modeling_table(spark, odd).filter(F.col("target").isNotNull())
    train, _ = models.holdout(rows)
    model, spec = models.fit(train, "boosted_trees")
    prefix, tree = PipelineModel(stages=model.stages[:-1]), model.stages[-1]
    vectors = prefix.transform(models.as_model_input(rows, spec, ["sk_id_curr"])).select("sk_id_curr", "features")
    applicants = vectors.orderBy("sk_id_curr").limit(20)
    background = (vectors.orderBy(F.desc("sk_id_curr")).limit(8)
                  .withColumn("bid", F.row_number().over(Window.orderBy("sk_id_curr")) - 1)
                  .select(F.col("bid").cast("long"), "features"))
    attrs = applicants.schema["features"].metadata["ml_attr"]["attrs"]
    names = {a["idx"]: a["name"] for group in attrs.values() for a in group}
    slot_sources = [spec.all.index(names[s].split("__")[0]) for s in range(len(names))]
    phis = explain.sampled_tree_attributions(applicants, background, tree, slot_sources, spec.all, n_samples=4)
    total = phis.groupBy("sk_id_curr").agg(F.sum("phi").alias("s"))
    fx = tree.transform(applicants).select("sk_id_curr", vector_to_array("probability")[1].alias("fx"))
    fz = tree.transform(background).select("bid", vector_to_array("probability")[1].alias("fz"))
    draws = applicants.select("sk_id_curr", F.explode(F.sequence(F.lit(0), F.lit(3))).alias("m")).withColumn(
        "bid", F.pmod(F.xxhash64(F.col("sk_id_curr"), F.col("m"), F.lit(7)), F.lit(8)))
    base = draws.join(fz, "bid").groupBy("sk_id_curr").agg(F.avg("fz").alias("fz"))
    check = total.join(fx, "sk_id_curr").join(base, "sk_id_curr")
    worst = check.select(F.max(F.abs(F.col("s") - (F.col("fx") - F.col("fz"))))).first()[0]
    assert check.count() == 20 and worst < 1e-9


def test_loaded_model_scores_like_the_saved_one(spark, sf001):
    train, test = models.holdout(plans.labelled_rows(spark, sf001))
    model, spec = models.fit(train, "boosted_trees")
    before = {r.sk_id_curr: r.probability for r in models.predict(model, spec, test, [models.KEY]).collect()}
    models.save_model(spark, model, spec, "default_boosted_trees")
    loaded = models.load_latest(spark, "default_boosted_trees")
    assert {r.sk_id_curr: r.probability for r in models.predict(*loaded, test, [models.KEY]).collect()} == before
    scores = plans.score_with_saved_model(spark, sf001)
    waiting = models.predict(model, spec, feature_plans.build_scoring_table(spark, sf001), [models.KEY])
    assert sorted(map(tuple, scores.collect())) == sorted(map(tuple, waiting.collect()))


def test_importances_over_folds(spark, sf001):
    rows = plans.importance_stability(spark, sf001, folds=3).collect()
    assert {r.feature for r in rows} == set(models.feature_spec(plans.labelled_rows(spark, sf001)).all)
    assert all(r.n_folds == 3 and 1 <= r.min_rank <= r.max_rank <= len(rows) for r in rows)
    assert sum(r.mean_importance for r in rows) == pytest.approx(1)


def test_models_are_compared_on_one_split(spark, sf001):
    rows = plans.train_default_models(spark, sf001).collect()
    train, test = models.holdout(plans.labelled_rows(spark, sf001))
    assert sorted(r.model for r in rows) == sorted(plans.MODEL_KINDS)
    assert {(r.n_train, r.n_test) for r in rows} == {(train.count(), test.count())}
    assert all(0 <= r.roc_auc <= 1 and 0 < r.average_precision <= 1 for r in rows)
