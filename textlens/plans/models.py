"""Queries that train and score the sentiment classifiers.

Features (vocabulary and IDF) are fitted once on training rows and shared by
both classifiers. Fitted weights are bounded by the vocabulary size, so they
are the only model state brought to the driver.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.operators import evaluate
from textlens.operators.explain import explain
from textlens.operators.forest import SparseForest
from textlens.operators.models import (
    fit_timed,
    logistic_regression,
    lr_linear_weights,
    lr_scores,
    objective_history,
    persisted,
    random_forest,
    raw_text_model,
    rf_importances,
    rf_scores,
    scored_by_each,
    term_weight_frame,
)
from textlens.operators.terms import top_importance_terms as top_importance
from textlens.operators.terms import top_negative_terms as top_negative
from textlens.operators.terms import top_positive_terms as top_positive
from textlens.plans.corpus import PreparedCorpus, job_dir, prepare_corpus
from textlens.sources.models import live_model
from textlens.sources.tables import read_feed

LR_NAME = "Logistic Regression"
RF_NAME = "Random Forest"


def fit_lr(corpus: PreparedCorpus, reg_param: float = 0.0, elastic_net: float = 0.0):
    """The logistic regression fitted on the corpus training rows."""
    return fit_timed(corpus.vectors("train"), logistic_regression(reg_param=reg_param, elastic_net=elastic_net))[0]


def corpus_forest(corpus: PreparedCorpus) -> SparseForest:
    return SparseForest(random_forest(), job_dir(corpus.spark, "forest"))


def fit_rf(corpus: PreparedCorpus):
    """The random forest fitted on the corpus training rows."""
    return fit_timed(corpus.vectors("train"), corpus_forest(corpus))[0]


def fit_both(corpus: PreparedCorpus):
    """The logistic regression and the forest, fitted on the same training vectors."""
    return fit_timed(corpus.vectors("train"), logistic_regression(), corpus_forest(corpus))


def lr_coefficients(spark: SparkSession, corpus: PreparedCorpus, model: LogisticRegressionModel) -> DataFrame:
    return term_weight_frame(spark, corpus.features, model.coefficients.toArray().tolist(), "coefficient")


def lr_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted LR coefficients per term, plus the intercept as term_index -1."""
    corpus = prepare_corpus(spark, tables_dir)
    model = fit_lr(corpus).model
    intercept = spark.createDataFrame([(-1, None, float(model.intercept))], "term_index int, token string, coefficient double")
    return lr_coefficients(spark, corpus, model).unionByName(intercept)


def lr_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out rows scored by the fitted LR: margin, probability, prediction."""
    corpus = prepare_corpus(spark, tables_dir)
    model = fit_lr(corpus).model
    return lr_scores(model, corpus.vectors("test")).select("doc_id", "label", "raw_margin", "probability", "prediction")


def rf_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random forest feature importance of every vocabulary term."""
    corpus = prepare_corpus(spark, tables_dir)
    model = fit_rf(corpus).model
    return term_weight_frame(spark, corpus.features, rf_importances(model), "importance")


def rf_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out rows scored by the fitted random forest."""
    corpus = prepare_corpus(spark, tables_dir)
    model = fit_rf(corpus).model
    return rf_scores(model, corpus.vectors("test")).select("doc_id", "label", "probability", "prediction")


def top_positive_terms(spark: SparkSession, tables_dir: str, k: int = 30) -> DataFrame:
    """The k terms with the largest LR coefficients."""
    corpus = prepare_corpus(spark, tables_dir)
    return top_positive(lr_coefficients(spark, corpus, fit_lr(corpus).model), "coefficient", k)


def top_negative_terms(spark: SparkSession, tables_dir: str, k: int = 30) -> DataFrame:
    """The k terms with the smallest LR coefficients."""
    corpus = prepare_corpus(spark, tables_dir)
    return top_negative(lr_coefficients(spark, corpus, fit_lr(corpus).model), "coefficient", k)


def top_importance_terms(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The k terms with the largest random forest importance."""
    return top_importance(rf_fit(spark, tables_dir), "importance", k)


def lr_explanations(corpus: PreparedCorpus, model: LogisticRegressionModel, test: DataFrame | None = None) -> DataFrame:
    """Test rows scored by the LR and explained by their top token contributions.

    ``test`` are the rows' vectors, if they are at hand.
    """
    scored = lr_scores(model, corpus.vectors("test") if test is None else test)
    return explain(scored, lr_linear_weights(corpus.features, model))


def explain_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every test row with its LR prediction and the tokens behind it."""
    corpus = prepare_corpus(spark, tables_dir)
    out = lr_explanations(corpus, fit_lr(corpus).model)
    return out.select("text", "label", "prediction", "top_pos_tokens", "top_neg_tokens", "explanations")


def contribution_additivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per test row: intercept, sum of all contributions, and the model's margin."""
    corpus = prepare_corpus(spark, tables_dir)
    model = fit_lr(corpus).model
    out = lr_explanations(corpus, model)
    return out.select(
        "doc_id",
        F.lit(float(model.intercept)).alias("intercept"),
        (F.col("score") - F.lit(float(model.intercept))).alias("contribution_sum"),
        "raw_margin",
    )


def term_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two rows per term: its LR coefficient and its forest importance."""
    corpus = prepare_corpus(spark, tables_dir)
    lr_model, rf_model = (fitted.model for fitted in fit_both(corpus))
    lr = lr_coefficients(spark, corpus, lr_model).select(
        F.lit(LR_NAME).alias("model"), "term_index", "token", F.col("coefficient").alias("weight")
    )
    rf = term_weight_frame(spark, corpus.features, rf_importances(rf_model), "weight").select(
        F.lit(RF_NAME).alias("model"), "term_index", "token", "weight"
    )
    return lr.unionByName(rf)


def model_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows on which the LR and the forest predict differently.

    Both models score the same vectors in one projection, so no join is needed.
    """
    corpus = prepare_corpus(spark, tables_dir)
    lr, rf = (fitted.model for fitted in fit_both(corpus))
    vec = corpus.vectors("test")
    lr.setPredictionCol("lr_prediction").setProbabilityCol("lr_probability").setRawPredictionCol("lr_raw")
    rf.setPredictionCol("rf_prediction").setProbabilityCol("rf_probability").setRawPredictionCol("rf_raw")
    both = rf.transform(lr.transform(vec))
    return both.where(F.col("lr_prediction") != F.col("rf_prediction")).select(
        "doc_id", "text", "label", "lr_prediction", "rf_prediction"
    )


def l1_lr_comparison(spark: SparkSession, tables_dir: str, l1_reg: float = 0.02) -> DataFrame:
    """Test accuracy of unregularised LR, L1-regularised LR and the majority guess."""
    corpus = prepare_corpus(spark, tables_dir)
    fitted = fit_timed(corpus.vectors("train"), logistic_regression(), logistic_regression(reg_param=l1_reg, elastic_net=1.0))
    models = {name: fit.model for name, fit in zip(("unregularised", "l1"), fitted)}
    metrics = evaluate.classification_metrics(scored_by_each(models, corpus.vectors("test"), "label"), by=("model",)).collect()
    accuracy = {row["model"]: row["accuracy"] for row in metrics}
    rows = [(name, accuracy.get(name, 0.0)) for name in models]
    train_counts = corpus.side("train").agg(
        F.sum(F.when(F.col("label") == 1.0, 1).otherwise(0)).alias("pos"), F.count(F.lit(1)).alias("n")
    ).first()
    majority = 1.0 if (train_counts["pos"] or 0) * 2 >= train_counts["n"] else 0.0
    test_counts = corpus.side("test").agg(
        F.sum(F.when(F.col("label") == majority, 1).otherwise(0)).alias("hit"), F.count(F.lit(1)).alias("n")
    ).first()
    n_test = int(test_counts["n"])
    rows.append(("majority", (test_counts["hit"] or 0) / n_test if n_test else 0.0))
    return spark.createDataFrame([(name, float(acc), n_test) for name, acc in rows], "model string, accuracy double, n_test bigint")


# Penalty strengths and mixes of the regularisation sweep (0 = ridge, 1 = lasso).
SWEEP_REG_PARAMS = (0.0, 0.001, 0.01, 0.02, 0.1)
SWEEP_ELASTIC_NETS = (0.0, 1.0)


def lr_regularization_sweep(spark: SparkSession, tables_dir: str, parallelism: int = 4) -> DataFrame:
    """Held-out accuracy, F1 and non-zero coefficients over a penalty grid.

    Training vectors are persisted once for the whole grid, and up to
    ``parallelism`` grid points are fitted at the same time (each fit is a
    series of Spark jobs; concurrent jobs share the cluster's cores). All
    models then score the test rows in one pass.
    """
    corpus = prepare_corpus(spark, tables_dir)
    train = corpus.vectors("train").select("tfidf", "label")
    test = corpus.vectors("test").select("tfidf", "label")
    grid = [(float(reg), float(mix)) for reg in SWEEP_REG_PARAMS for mix in SWEEP_ELASTIC_NETS]

    with persisted(train) as data:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            fitted = list(pool.map(lambda point: logistic_regression(reg_param=point[0], elastic_net=point[1]).fit(data), grid))
    models = {str(at): model for at, model in enumerate(fitted)}
    metrics = {row["model"]: row for row in evaluate.classification_metrics(scored_by_each(models, test, "label"), by=("model",)).collect()}
    rows = []
    for (at, model), (reg, mix) in zip(models.items(), grid):
        accuracy, f1 = (metrics[at]["accuracy"], metrics[at]["f1"]) if at in metrics else (0.0, 0.0)
        rows.append((reg, mix, accuracy, f1, int(model.coefficients.numNonzeros())))
    schema = "reg_param double, elastic_net double, accuracy double, f1 double, nonzero_terms int"
    return spark.createDataFrame(rows, schema)


def lr_objective_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LR training loss after each optimiser iteration."""
    corpus = prepare_corpus(spark, tables_dir)
    history = objective_history(fit_lr(corpus).model)
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(history)], "iteration int, objective double")


def fit_raw_text_lr(corpus: PreparedCorpus) -> PipelineModel:
    """The raw-text-to-prediction LR model, feature stages fitted on training rows only."""
    return raw_text_model(corpus.features, fit_lr(corpus).model)


def score_feed(model: PipelineModel, feed: DataFrame) -> DataFrame:
    """Score feed rows with a raw-text model; NULL text scores as empty text."""
    out = model.transform(feed)
    return out.withColumn("probability", F.get(F.unwrap_udt("probability")["values"], 1))


def score_feed_batch(spark: SparkSession, tables_dir: str, models_dir: str | None = None) -> DataFrame:
    """Every feed delivery scored by the raw-text LR model: the live one of
    ``models_dir``, or else one trained on the corpus now."""
    model = live_model(spark, models_dir) if models_dir else None
    model = model or fit_raw_text_lr(prepare_corpus(spark, tables_dir))
    return score_feed(model, read_feed(spark, tables_dir)).select("feed_seq", "tweet_id", "probability", "prediction")


def model_save_and_reload(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Save the raw-text LR model, reload it, and score the feed with both copies."""
    corpus = prepare_corpus(spark, tables_dir)
    live = fit_raw_text_lr(corpus)
    path = os.path.join(job_dir(spark, "model_save_and_reload", model_dir), "raw_text_lr")
    live.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    feed = read_feed(spark, tables_dir).select("feed_seq", "text")
    # Both copies score the same rows in one map-only projection (no join).
    live_scored = score_feed(live, feed).select("feed_seq", "text", F.col("probability").alias("probability_live"))
    both = score_feed(reloaded, live_scored)
    return both.select("feed_seq", "probability_live", F.col("probability").alias("probability_reloaded"))


def model_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under the ROC and precision-recall curves of both models on held-out rows.

    Threshold-free quality: unlike accuracy it does not depend on the 0.5
    cut-off, which matters when the classes are unbalanced.
    """
    corpus = prepare_corpus(spark, tables_dir)
    test = corpus.vectors("test").select("tfidf", "label")
    rows = []
    for name, fitted in zip((LR_NAME, RF_NAME), fit_both(corpus)):
        scored = fitted.model.transform(test).select("rawPrediction", "label").persist()
        try:
            roc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(scored)
            pr = BinaryClassificationEvaluator(metricName="areaUnderPR").evaluate(scored)
            n = scored.count()
        finally:
            scored.unpersist()
        rows.append((name, float(roc), float(pr), int(n)))
    return spark.createDataFrame(rows, "model string, area_under_roc double, area_under_pr double, n_test bigint")
