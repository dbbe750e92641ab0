"""Training, comparing, applying and explaining default models.

Training reads the published modeling table (a written table, so iterative
fits never recompute the feature joins).  Held-out applicants are those with
``sk_id_curr mod 5 == 0``; everything fitted - imputation, category encoding,
the model - sees training rows only.  Fitted models are saved under the
warehouse's ``models`` folder for later scoring.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.operators import explain, metrics, models, scoring
from lendlake.plans.features import applicant_modeling_table, build_scoring_table, scoring_feature_table
from lendlake.sources import lake

MODEL_KINDS = ("logistic", "random_forest", "boosted_trees")


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return applicant_modeling_table(spark, data_dir).filter(F.col(models.LABEL).isNotNull())


def _publish_fit(spark: SparkSession, kind: str, model: PipelineModel, spec: models.FeatureSpec,
                 train: DataFrame) -> None:
    """Save the fitted model; for tree models also write its importances table."""
    models.save_model(spark, model, spec, f"default_{kind}")
    if kind != "logistic":
        imp = models.source_importances(model, spec, train)
        lake.replace_table(spark.createDataFrame(imp, "feature string, importance double"),
                           "features", f"default_{kind}_importances")


def _held_out_scores(model: PipelineModel, spec: models.FeatureSpec, test: DataFrame) -> DataFrame:
    return models.predict(model, spec, test, [models.KEY, F.col(models.LABEL).alias(models.LABEL)])


def _train_and_score(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    train, test = models.holdout(labelled_rows(spark, data_dir))
    model, spec = models.fit(train, kind)
    _publish_fit(spark, kind, model, spec, train)
    return _held_out_scores(model, spec, test)


def train_logistic_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression: held-out applicants with their default probability."""
    return _train_and_score(spark, data_dir, "logistic")


def train_random_forest_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest: held-out applicants with their default probability."""
    return _train_and_score(spark, data_dir, "random_forest")


def train_boosted_trees_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees: held-out applicants with their default probability."""
    return _train_and_score(spark, data_dir, "boosted_trees")


def train_default_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three models on one split, compared on held-out AUC and average precision.

    Preprocessing is fitted once on the training rows and shared by the three
    classifiers.
    """
    train, test = models.holdout(labelled_rows(spark, data_dir))
    n_train = train.count()
    fitted, spec = models.fit_many(train, list(MODEL_KINDS))
    parts = []
    for kind in MODEL_KINDS:
        _publish_fit(spark, kind, fitted[kind], spec, train)
        predicted = _held_out_scores(fitted[kind], spec, test)
        scored = metrics.labelled_scores(predicted, F.col("probability"), F.col(models.LABEL))
        summary = metrics.ranking_summary(scored)
        parts.append(summary.select(
            F.lit(kind).alias("model"), F.lit(n_train).cast("bigint").alias("n_train"),
            (F.col("n_pos") + F.col("n_neg")).alias("n_test"), F.col("n_pos").alias("n_test_positive"),
            "roc_auc", "average_precision"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def importance_stability(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Random forest importances across key folds: mean, spread and rank range."""
    rows = labelled_rows(spark, data_dir)
    every = models.feature_spec(rows)
    records = []
    for fold in range(folds):
        train = rows.filter(F.pmod(F.col(models.KEY), F.lit(folds)) != fold)
        model, spec = models.fit(train, "random_forest", every)
        for feature, value in models.source_importances(model, spec, train, every.all):
            records.append((fold, feature, value))
    imp = spark.createDataFrame(records, "fold int, feature string, importance double")
    ranked = imp.withColumn("rank", F.row_number().over(
        Window.partitionBy("fold").orderBy(F.desc("importance"), "feature")))
    return ranked.groupBy("feature").agg(
        F.count(F.lit(1)).cast("int").alias("n_folds"),
        F.avg("importance").alias("mean_importance"),
        F.stddev_samp("importance").alias("std_importance"),
        F.min("rank").cast("int").alias("min_rank"),
        F.max("rank").cast("int").alias("max_rank"))


def score_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default probability of every applicant awaiting a decision, written to a table."""
    scores = scoring.score(scoring_feature_table(spark, data_dir))
    return lake.replace_table(scores, "features", "applicant_scores")


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every applicant awaiting a decision with the latest saved boosted-tree model.

    Trains that model first only where none was ever saved.
    """
    found = models.load_latest(spark, "default_boosted_trees")
    if found is None:
        train_boosted_trees_default_model(spark, data_dir)
        found = models.load_latest(spark, "default_boosted_trees")
    scores = models.predict(*found, scoring_feature_table(spark, data_dir), [models.KEY])
    return lake.replace_table(scores, "features", "applicant_model_scores")


def explain_linear_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-applicant log-odds attributions of the fixed linear model.

    Only the histories behind the model's few features are read.
    """
    return explain.linear_attributions(build_scoring_table(spark, data_dir))


def global_feature_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by mean absolute attribution."""
    return explain.global_influence(explain_linear_predictions(spark, data_dir))


def top_reasons_per_applicant(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two features that raise each applicant's score most."""
    return explain.top_reasons(explain_linear_predictions(spark, data_dir))


def explain_tree_predictions(spark: SparkSession, data_dir: str, n_samples: int = 8,
                             background_size: int = 32) -> DataFrame:
    """Sampled-ordering attributions of the boosted-tree model for applicants awaiting a decision."""
    rows = labelled_rows(spark, data_dir)
    train, _ = models.holdout(rows)
    model, spec = models.fit(train, "boosted_trees")
    prefix = PipelineModel(stages=model.stages[:-1])
    tree = model.stages[-1]
    applicants = prefix.transform(models.as_model_input(scoring_feature_table(spark, data_dir), spec,
                                                        [models.KEY]))
    drawn = train.orderBy(F.xxhash64(F.lit(models.SEED), models.KEY)).limit(background_size)
    sample = (prefix.transform(models.as_model_input(drawn, spec, [models.KEY]))
              .select("features").collect())
    schema = T.StructType([T.StructField("bid", T.LongType()), T.StructField("features", VectorUDT())])
    background = spark.createDataFrame([(i, r["features"]) for i, r in enumerate(sample)], schema)
    attrs = applicants.schema["features"].metadata["ml_attr"]["attrs"]
    slot_names = {}
    for group in attrs.values():
        for a in group:
            slot_names[a["idx"]] = a["name"]
    sources = spec.all
    slot_sources = [sources.index(slot_names[s].split("__")[0]) for s in range(len(slot_names))]
    return explain.sampled_tree_attributions(applicants.select(models.KEY, "features"), background,
                                             tree, slot_sources, sources, n_samples)
