"""Training and scoring of the sentiment classifiers with MLlib.

Both classifiers read the TF-IDF vectors of the training rows. MLlib caches
what it iterates over (logistic regression its blocks of instances, one pass
per L-BFGS iteration), spilling to disk; a lost executor recomputes its
partitions from the scan.
"""

from __future__ import annotations

import time
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.operators.explain import LinearWeights
from textlens.operators.features import TextFeatures

# Classifier settings of the sentiment job: unregularised logistic regression
# with an intercept and standardised features, at most 50 iterations; a random
# forest of 100 trees of depth at most 10 with seed 42 and Gini impurity.
LR_MAX_ITER = 50
LR_REG_PARAM = 0.0
LR_ELASTIC_NET = 0.0
RF_NUM_TREES = 100
RF_MAX_DEPTH = 10
RF_SEED = 42


@contextmanager
def persisted(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Persist ``df`` for the duration of a block, then release it."""
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


def logistic_regression(
    max_iter: int = LR_MAX_ITER,
    reg_param: float = LR_REG_PARAM,
    elastic_net: float = LR_ELASTIC_NET,
    features_col: str = "tfidf",
    label_col: str = "label",
) -> LogisticRegression:
    return LogisticRegression(
        featuresCol=features_col,
        labelCol=label_col,
        maxIter=max_iter,
        regParam=reg_param,
        elasticNetParam=elastic_net,
        standardization=True,
        fitIntercept=True,
        threshold=0.5,
    )


def random_forest(
    num_trees: int = RF_NUM_TREES,
    max_depth: int = RF_MAX_DEPTH,
    seed: int = RF_SEED,
    features_col: str = "tfidf",
    label_col: str = "label",
) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol=features_col,
        labelCol=label_col,
        numTrees=num_trees,
        maxDepth=max_depth,
        seed=seed,
        impurity="gini",
        # Cached node ids spare deep trees from re-walking every tree for each
        # row at each level; the model's settings are unchanged.
        cacheNodeIds=True,
    )


@dataclass
class FittedModel:
    model: object
    seconds: float


def computed(df: DataFrame) -> float:
    """Compute every row and column of a persisted frame; the seconds it took."""
    t0 = time.perf_counter()
    df.write.format("noop").mode("overwrite").save()
    return time.perf_counter() - t0


def fit_timed(train_vectors: DataFrame, *estimators) -> list[FittedModel]:
    """Fit each estimator on the training vectors, which are computed once for all.

    A model's seconds cover its own fit and the vectors. Logistic regression
    caches its own blocks of standardised instances in memory and the forest
    its packed rows on disk, but each first reads the input several times
    (statistics, splits, conversion). The input is therefore kept on disk only,
    so those passes neither recompute tokenising nor hold a second in-memory
    copy of the training data.
    """
    with persisted(train_vectors.select("tfidf", "label"), StorageLevel.DISK_ONLY) as data:
        vector_seconds, fitted = computed(data), []
        for estimator in estimators:
            t0 = time.perf_counter()
            model = estimator.fit(data)
            fitted.append(FittedModel(model, vector_seconds + time.perf_counter() - t0))
        return fitted


def scored_by_each(models: dict[str, object], vectors: DataFrame, *keep: str) -> DataFrame:
    """``model, prediction`` and the kept columns: a row for every row and named model.

    All models score a row in the same projection, so the vectors are read once.
    """
    for at, model in enumerate(models.values()):
        vectors = model.copy().setPredictionCol(f"_prediction{at}").setProbabilityCol("").setRawPredictionCol("").transform(vectors)
    predictions = [F.struct(F.lit(name).alias("model"), F.col(f"_prediction{at}").alias("prediction")) for at, name in enumerate(models)]
    return vectors.select(*keep, F.inline(F.array(*predictions)))


def lr_linear_weights(features: TextFeatures, model: LogisticRegressionModel) -> LinearWeights:
    """The fitted coefficients and intercept as explainable linear weights."""
    coef = model.coefficients.toArray().tolist()
    return LinearWeights(features, tuple(float(c) for c in coef), float(model.intercept))


def positive_probability(col: str = "probability"):
    """Positive-class probability from MLlib's probability vector."""
    return vector_to_array(F.col(col))[1]


def lr_scores(model: LogisticRegressionModel, vectors: DataFrame) -> DataFrame:
    """Score with a fitted LR: adds ``raw_margin``, ``probability`` (class 1) and ``prediction``."""
    out = model.transform(vectors)
    return out.withColumn("raw_margin", vector_to_array("rawPrediction")[1]).withColumn(
        "probability", positive_probability("probability")
    ).drop("rawPrediction")


def rf_scores(model: RandomForestClassificationModel, vectors: DataFrame) -> DataFrame:
    """Score with a fitted forest: adds ``probability`` (class 1) and ``prediction``."""
    out = model.transform(vectors)
    return out.withColumn("probability", positive_probability("probability")).drop("rawPrediction")


def term_weight_frame(spark: SparkSession, features: TextFeatures, weights: list[float], value_name: str) -> DataFrame:
    """``term_index, token, <value_name>`` for a vector of per-term weights.

    A weight vector whose length differs from the vocabulary is an error.
    """
    if len(weights) != features.size:
        raise ValueError(f"weight vector has {len(weights)} entries but the vocabulary has {features.size} terms")
    rows = [(i, t, float(w)) for i, (t, w) in enumerate(zip(features.terms, weights))]
    return spark.createDataFrame(rows, f"term_index int, token string, {value_name} double")


def rf_importances(model: RandomForestClassificationModel) -> list[float]:
    return model.featureImportances.toArray().tolist()


def raw_text_model(features: TextFeatures, classifier, text: str = "text") -> PipelineModel:
    """A saveable raw-text-to-prediction model: tokens, counts, IDF, classifier."""
    return PipelineModel(stages=[*features.stages(text), classifier])


def objective_history(model: LogisticRegressionModel) -> list[float]:
    """Training loss after each optimiser iteration (iteration 0 is the start)."""
    return list(model.summary.objectiveHistory)

