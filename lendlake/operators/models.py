"""Default-probability models with MLlib.

Preprocessing is part of the fitted pipeline, so means, category indexes and
encodings come from training rows only: numeric features are cast to double
and mean-imputed, string features are indexed (unseen values get their own
slot) and one-hot encoded, then everything is assembled into one vector.
Logistic regression standardizes features internally.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier, LogisticRegression, RandomForestClassifier,
)
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.session import ensure_checkpoint_dir, warehouse_root

KEY = "sk_id_curr"
LABEL = "target"
HOLDOUT_FOLDS = 5  # rows with key mod 5 == 0 are held out
SEED = 42
SAVED = "name string, saved_at bigint, path string, numeric array<string>, categorical array<string>"


@dataclass
class FeatureSpec:
    numeric: list[str]
    categorical: list[str]

    @property
    def all(self) -> list[str]:
        return self.numeric + self.categorical


def feature_spec(df: DataFrame, exclude: tuple[str, ...] = (KEY, LABEL)) -> FeatureSpec:
    num, cat = [], []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        (cat if isinstance(f.dataType, T.StringType) else num).append(f.name)
    return FeatureSpec(num, cat)


def usable_features(train: DataFrame, spec: FeatureSpec) -> FeatureSpec:
    """Drop numeric features with no value among the training rows (nothing to learn)."""
    counts = train.agg(*[F.count(F.when(~F.isnan(F.col(c).cast("double")), F.col(c))).alias(c)
                         for c in spec.numeric]).first()
    return FeatureSpec([c for c in spec.numeric if counts[c] > 0], spec.categorical)


def as_model_input(df: DataFrame, spec: FeatureSpec, keep: list[str]) -> DataFrame:
    return df.select(*keep, *[F.col(c).cast("double").alias(c) for c in spec.numeric],
                     *spec.categorical)


def preprocessing(spec: FeatureSpec) -> list:
    imputed = [f"{c}__filled" for c in spec.numeric]
    indexed = [f"{c}__index" for c in spec.categorical]
    encoded = [f"{c}__onehot" for c in spec.categorical]
    stages = []
    if spec.numeric:
        stages.append(Imputer(inputCols=spec.numeric, outputCols=imputed, strategy="mean"))
    if spec.categorical:
        stages += [StringIndexer(inputCols=spec.categorical, outputCols=indexed,
                                 handleInvalid="keep", stringOrderType="alphabetAsc"),
                   OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep",
                                 dropLast=False)]
    stages.append(VectorAssembler(inputCols=imputed + encoded, outputCol="features",
                                  handleInvalid="keep"))
    return stages


def classifier(kind: str):
    if kind == "logistic":
        return LogisticRegression(featuresCol="features", labelCol=LABEL, maxIter=100,
                                  standardization=True)
    if kind == "random_forest":
        return RandomForestClassifier(featuresCol="features", labelCol=LABEL, numTrees=60,
                                      maxDepth=6, seed=SEED)
    if kind == "boosted_trees":
        return GBTClassifier(featuresCol="features", labelCol=LABEL, maxIter=40, maxDepth=4,
                             stepSize=0.1, seed=SEED, checkpointInterval=10)
    raise ValueError(f"unknown model kind {kind!r}")


def holdout(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(train, test): test rows are those with key mod 5 == 0."""
    test = F.pmod(F.col(KEY), F.lit(HOLDOUT_FOLDS)) == 0
    return df.filter(~test), df.filter(test)


def fit(train: DataFrame, kind: str, spec: FeatureSpec | None = None) -> tuple[PipelineModel, FeatureSpec]:
    """Fit preprocessing and the classifier on the training rows."""
    ensure_checkpoint_dir(train.sparkSession)
    spec = usable_features(train, spec or feature_spec(train))
    data = as_model_input(train, spec, [KEY, F.col(LABEL).cast("double").alias(LABEL)])
    model = Pipeline(stages=preprocessing(spec) + [classifier(kind)]).fit(data)
    return model, spec


def fit_many(train: DataFrame, kinds: list[str],
             spec: FeatureSpec | None = None) -> tuple[dict[str, PipelineModel], FeatureSpec]:
    """Fit the preprocessing once, then one classifier per kind on the same vectors.

    The assembled training vectors are persisted for the classifiers' passes
    and released afterwards; each returned model carries the shared
    preprocessing stages, so it scores raw feature rows on its own.
    """
    ensure_checkpoint_dir(train.sparkSession)
    spec = usable_features(train, spec or feature_spec(train))
    data = as_model_input(train, spec, [KEY, F.col(LABEL).cast("double").alias(LABEL)])
    prep = Pipeline(stages=preprocessing(spec)).fit(data)
    vectors = prep.transform(data).select(KEY, LABEL, "features").persist()
    try:
        fitted = {k: PipelineModel(stages=prep.stages + [classifier(k).fit(vectors)]) for k in kinds}
    finally:
        vectors.unpersist()
    return fitted, spec


def predict(model: PipelineModel, spec: FeatureSpec, df: DataFrame, keep: list[str]) -> DataFrame:
    """keep columns plus probability of default."""
    data = as_model_input(df, spec, keep)
    out = model.transform(data)
    return out.select(*keep, vector_to_array("probability")[1].alias("probability"))


def save_model(spark: SparkSession, model: PipelineModel, spec: FeatureSpec, name: str) -> str:
    """Save a fitted pipeline and its feature list, and record it beside the models.

    The record is written last, so a save that broke off is never loaded.
    """
    saved_at = time.time_ns()
    path = f"{warehouse_root(spark)}/models/{name}/v_{saved_at}_{uuid.uuid4().hex[:8]}"
    model.write().save(path)
    record = spark.createDataFrame([(name, saved_at, path, spec.numeric, spec.categorical)], SAVED)
    record.coalesce(1).write.mode("append").parquet(f"{warehouse_root(spark)}/models/saved")
    return path


def load_latest(spark: SparkSession, name: str) -> tuple[PipelineModel, FeatureSpec] | None:
    """The model saved last under a name, with its feature list; None where there is none."""
    try:
        records = spark.read.schema(SAVED).parquet(f"{warehouse_root(spark)}/models/saved")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = records.filter(F.col("name") == name).orderBy(F.desc("saved_at")).first()
    return row and (PipelineModel.load(row["path"]), FeatureSpec(list(row["numeric"]), list(row["categorical"])))


def source_importances(model: PipelineModel, spec: FeatureSpec, sample: DataFrame,
                       all_features: list[str] | None = None) -> list[tuple[str, float]]:
    """Importances of the tree model summed per source column, normalized to 1.

    Features in ``all_features`` that the model did not use (for instance, no
    training value) are listed with importance 0.
    """
    tree = model.stages[-1]
    vec = model.transform(as_model_input(sample.limit(1), spec, [KEY]))
    attrs = vec.schema["features"].metadata["ml_attr"]["attrs"]
    names = {}
    for group in attrs.values():
        for a in group:
            names[a["idx"]] = a["name"]
    totals: dict[str, float] = {}
    values = tree.featureImportances.toArray()
    for idx, value in enumerate(values):
        source = names.get(idx, str(idx)).split("__")[0]
        totals[source] = totals.get(source, 0.0) + float(value)
    total = sum(totals.values()) or 1.0
    for c in all_features or spec.all:
        totals.setdefault(c, 0.0)
    return sorted(((k, v / total) for k, v in totals.items()), key=lambda kv: (-kv[1], kv[0]))
