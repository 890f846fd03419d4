"""End-to-end jobs that train, evaluate and write report files.

``sentiment_model_run`` is the whole sentiment run: fit features once on the
training rows, train logistic regression and random forest, evaluate both on
held-out rows, and write the comparison, term reports and per-tweet
explanations. The other jobs are its parts, runnable on their own. Every run
replaces the previous run's files in its output folder.
"""

from __future__ import annotations

import os
import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.operators import evaluate
from textlens.operators.models import computed, persisted, rf_importances, scored_by_each, term_weight_frame
from textlens.operators.prepare import clean_corpus
from textlens.operators.terms import top_importance_terms, top_negative_terms, top_positive_terms, two_sided_terms
from textlens.plans.corpus import PreparedCorpus, job_dir, prepare_corpus, prepare_rows
from textlens.plans.models import LR_NAME, RF_NAME, fit_both, fit_lr, fit_rf, lr_coefficients, lr_explanations
from textlens.sources.exports import parse_exports
from textlens.sources.reports import write_json_lines, write_report_csv
from textlens.sources.tables import RAW_COLUMNS, read_exports

EXPLANATION_COLUMNS = ("text", "label", "prediction", "top_pos_tokens", "top_neg_tokens", "explanations")


def _write_lr_terms(coefficients: DataFrame, out: str, k: int = 30) -> None:
    write_report_csv(top_positive_terms(coefficients, k=k).select("token", "coefficient"), os.path.join(out, "lr_top_positive_terms.csv"))
    write_report_csv(top_negative_terms(coefficients, k=k).select("token", "coefficient"), os.path.join(out, "lr_top_negative_terms.csv"))


def _write_rf_terms(importances: DataFrame, out: str, k: int = 50) -> None:
    write_report_csv(top_importance_terms(importances, k=k).select("token", "importance"), os.path.join(out, "rf_top_features.csv"))


def sentiment_model_run(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Train, evaluate and report both classifiers; return the model comparison.

    Training seconds cover the shared feature fit plus each model's fit;
    prediction seconds cover scoring every test row.
    """
    out = job_dir(spark, "sentiment_model_run", output_dir)
    t0 = time.perf_counter()
    corpus = prepare_corpus(spark, tables_dir)
    return _train_and_report(corpus, time.perf_counter() - t0, out)


def export_sentiment_run(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """:func:`sentiment_model_run` from raw export files, whose rows lose their id.

    Adds ``train_rows`` and ``test_rows``. Each record's side of the split is drawn
    by its place, so repeated texts and ids fall on both sides.
    """
    out = job_dir(spark, "export_sentiment_run", output_dir)
    t0 = time.perf_counter()
    records = parse_exports(read_exports(spark, tables_dir)).withColumn("id", F.concat_ws(":", "file_name", "position"))
    corpus = prepare_rows(clean_corpus(records.select(*RAW_COLUMNS)))
    comparison = _train_and_report(corpus, time.perf_counter() - t0, out)
    sides = {row["split"]: row["count"] for row in corpus.rows.groupBy("split").count().collect()}
    counts = [F.lit(sides.get(side, 0)).cast("long").alias(f"{side}_rows") for side in ("train", "test")]
    return comparison.select("model", *counts, *[name for name in comparison.columns if name != "model"])


def _train_and_report(corpus: PreparedCorpus, feature_seconds: float, out: str) -> DataFrame:
    spark = corpus.spark
    lr, rf = fit_both(corpus)
    with persisted(corpus.vectors("test").select("text", "label", "tfidf"), StorageLevel.DISK_ONLY) as test:
        vector_seconds = computed(test)
        runs = [
            evaluate.scored_run(name, fitted.model.transform(test), feature_seconds + fitted.seconds, vector_seconds)
            for name, fitted in ((LR_NAME, lr), (RF_NAME, rf))
        ]
        comparison = evaluate.model_comparison(spark, runs)
        write_json_lines(
            lr_explanations(corpus, lr.model, test).select(*EXPLANATION_COLUMNS),
            os.path.join(out, "tweet_level_explanations"),
            limit=2000,
        )
    write_report_csv(
        comparison.select(
            F.col("model").alias("Model"),
            F.col("accuracy").alias("Accuracy"),
            F.col("precision").alias("Precision"),
            F.col("recall").alias("Recall"),
            F.col("f1").alias("F1"),
            F.col("training_seconds").alias("Training Time (sec)"),
            F.col("prediction_seconds").alias("Prediction Time (sec)"),
        ),
        os.path.join(out, "evaluation_results.csv"),
    )
    _write_lr_terms(lr_coefficients(spark, corpus, lr.model), out)
    _write_rf_terms(term_weight_frame(spark, corpus.features, rf_importances(rf.model), "importance"), out)
    return comparison


def lr_term_report_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None, k: int = 30) -> DataFrame:
    """Fit the LR and report its k most positive and k most negative terms."""
    out = job_dir(spark, "lr_term_report_job", output_dir)
    corpus = prepare_corpus(spark, tables_dir)
    coefficients = lr_coefficients(spark, corpus, fit_lr(corpus).model)
    _write_lr_terms(coefficients, out, k)
    return two_sided_terms(coefficients, "coefficient", k, "coefficient")


def rf_importance_report_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None, k: int = 50) -> DataFrame:
    """Fit the random forest and report its k most important terms."""
    out = job_dir(spark, "rf_importance_report_job", output_dir)
    corpus = prepare_corpus(spark, tables_dir)
    importances = term_weight_frame(spark, corpus.features, rf_importances(fit_rf(corpus).model), "importance")
    _write_rf_terms(importances, out, k)
    return top_importance_terms(importances, k=k)


def explanation_export_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None, limit: int = 2000) -> DataFrame:
    """Explain every test row's LR prediction; export at most ``limit`` rows as JSON lines."""
    out = job_dir(spark, "explanation_export_job", output_dir)
    corpus = prepare_corpus(spark, tables_dir)
    explained = lr_explanations(corpus, fit_lr(corpus).model).select(*EXPLANATION_COLUMNS)
    write_json_lines(explained, os.path.join(out, "tweet_level_explanations"), limit)
    return explained


def confusion_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2x2 confusion counts on test rows for both fitted models (eight rows)."""
    corpus = prepare_corpus(spark, tables_dir)
    lr, rf = fit_both(corpus)
    scored = scored_by_each({LR_NAME: lr.model, RF_NAME: rf.model}, corpus.vectors("test"), "label")
    return evaluate.confusion_matrix(scored, by=("model",))
