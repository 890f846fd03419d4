"""Queries that score held-out tweets with stand-in term weights.

Stand-in weights are derived from each token's md5, so they are the same in
any engine. Feeding them through the real scoring, ranking, evaluation and
explanation operators checks everything downstream of model training exactly,
which fitted models (not bit-reproducible across partitionings) cannot.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.operators import evaluate
from textlens.operators.explain import (
    LinearWeights,
    explain,
    explanation_preview as preview_rows,
    explanation_token_frequency as token_frequency,
    predict_from_score,
)
from textlens.operators.models import term_weight_frame
from textlens.operators.terms import normalised_abs, top_terms, two_sided_terms
from textlens.plans.corpus import PreparedCorpus, job_dir, prepare_corpus, with_corpus_ctes
from textlens.sources.reports import read_report_csv, write_json_lines, write_report_csv

TERM_REPORT_SCHEMA = "token string, coefficient double"


def score_with(corpus: PreparedCorpus, model: LinearWeights, split: str = "test", keep_all: bool = False) -> DataFrame:
    """Rows of one side scored and explained by a linear model."""
    out = explain(corpus.vectors(split), model, keep_all_contributions=keep_all)
    return out.withColumn("prediction", predict_from_score("score"))


def stand_in_scored(spark: SparkSession, tables_dir: str, keep_all: bool = False):
    corpus = prepare_corpus(spark, tables_dir)
    model = corpus.stand_in_model()
    return corpus, model, score_with(corpus, model, "test", keep_all)


def fixed_weight_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per test row: id, label, decision score and prediction under stand-in weights."""
    _, _, scored = stand_in_scored(spark, tables_dir)
    return scored.select("doc_id", "label", "score", "prediction")


def prediction_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer (label, prediction) pairs of the stand-in model on test rows."""
    _, _, scored = stand_in_scored(spark, tables_dir)
    return evaluate.prediction_pairs(scored)


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and weighted precision, recall, F1 of the stand-in model."""
    _, _, scored = stand_in_scored(spark, tables_dir)
    return evaluate.classification_metrics(scored)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stand-in model's 2x2 confusion counts on test rows."""
    _, _, scored = stand_in_scored(spark, tables_dir)
    return evaluate.confusion_matrix(scored)


def _stand_in_runs(spark: SparkSession, tables_dir: str) -> list[evaluate.ModelRun]:
    t0 = time.perf_counter()
    corpus = prepare_corpus(spark, tables_dir)
    fixed = corpus.stand_in_model()
    fit_seconds = time.perf_counter() - t0
    runs = []
    for name, model in (("fixed", fixed), ("negated", fixed.negated())):
        runs.append(evaluate.scored_run(name, score_with(corpus, model, "test"), fit_seconds))
    return runs


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics and seconds of the stand-in model and its negation."""
    return evaluate.model_comparison(spark, _stand_in_runs(spark, tables_dir))


def comparison_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model comparison as one row per model and metric."""
    return evaluate.comparison_long(model_comparison(spark, tables_dir))


def per_user_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in model accuracy per author on test rows."""
    _, _, scored = stand_in_scored(spark, tables_dir)
    return evaluate.per_user_accuracy(scored).select("user", "n", "correct", "accuracy")


def misclassified_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows the stand-in model gets wrong, with the tokens behind each decision."""
    _, _, scored = stand_in_scored(spark, tables_dir)
    return scored.where(F.col("prediction") != F.col("label")).select(
        "doc_id", "text", "label", "prediction", "top_pos_tokens", "top_neg_tokens"
    )


def explanation_token_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each token is among a row's top positive or negative tokens."""
    _, _, scored = stand_in_scored(spark, tables_dir)
    return token_frequency(scored)


def token_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vocabulary term's contribution per test row, in feature-index order."""
    _, _, scored = stand_in_scored(spark, tables_dir, keep_all=True)
    return scored.select("doc_id", "contributions")


def top_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each test row's ten largest contributions by absolute value."""
    _, _, scored = stand_in_scored(spark, tables_dir)
    return scored.select("doc_id", "explanations")


def signed_top_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each test row's top tokens towards positive and towards negative."""
    _, _, scored = stand_in_scored(spark, tables_dir)
    return scored.select("doc_id", "top_pos_tokens", "top_neg_tokens", "explanations")


def explanation_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """A five-row readable preview of stand-in explanations."""
    _, _, scored = stand_in_scored(spark, tables_dir)
    return preview_rows(scored, n)


def _stand_in_weight_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = prepare_corpus(spark, tables_dir)
    model = corpus.stand_in_model()
    return term_weight_frame(spark, corpus.features, list(model.weights), "weight")


def fixed_weight_top_terms(spark: SparkSession, tables_dir: str, k: int = 30) -> DataFrame:
    """The k largest and k smallest stand-in weights, ranked."""
    return two_sided_terms(_stand_in_weight_frame(spark, tables_dir), "weight", k, "weight")


def fixed_weight_importance_terms(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The k terms with the largest normalised absolute stand-in weight."""
    weights = normalised_abs(_stand_in_weight_frame(spark, tables_dir), "weight", "importance")
    return top_terms(weights, "importance", k, True, "importance")


def sink_explanations_json(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, limit: int = 2000
) -> DataFrame:
    """Export at most ``limit`` explanation rows as one JSON lines file and read it back."""
    _, _, scored = stand_in_scored(spark, tables_dir)
    rows = scored.select("text", "label", "prediction", "top_pos_tokens", "top_neg_tokens", "explanations")
    path = os.path.join(job_dir(spark, "sink_explanations_json", output_dir), "tweet_level_explanations")
    write_json_lines(rows, path, limit)
    return spark.read.schema(rows.schema).json(path)


def report_csv_round_trip(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every term with its stand-in weight as a headed CSV report and read it back."""
    weights = _stand_in_weight_frame(spark, tables_dir).select("token", F.col("weight").alias("coefficient"))
    path = os.path.join(job_dir(spark, "report_csv_round_trip", output_dir), "term_report.csv")
    write_report_csv(weights, path)
    return read_report_csv(spark, path, TERM_REPORT_SCHEMA)


# Reference SQL (DuckDB dialect) of the exact queries above, over a ``tweets`` view.
FIXED_WEIGHT_PREDICTIONS_SQL = with_corpus_ctes("SELECT doc_id, label, score, prediction FROM scored")
PREDICTION_PAIRS_SQL = with_corpus_ctes("SELECT label::INTEGER AS label, prediction::INTEGER AS prediction FROM scored")
_METRICS_BY_MODEL_SQL = """
cells AS (
  SELECT model,
    count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn, count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn, count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
  FROM preds GROUP BY model),
m AS (
  SELECT model, tn, fp, fn, tp, (tn + fp + fn + tp)::DOUBLE AS n,
    CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn)::DOUBLE END AS p0,
    CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp)::DOUBLE END AS r0,
    CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp)::DOUBLE END AS p1,
    CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn)::DOUBLE END AS r1
  FROM cells),
metrics AS (
  SELECT model,
    CASE WHEN n = 0 THEN 0 ELSE (tn + tp) / n END AS accuracy,
    CASE WHEN n = 0 THEN 0 ELSE ((tn + fp) / n) * p0 + ((tp + fn) / n) * p1 END AS precision,
    CASE WHEN n = 0 THEN 0 ELSE ((tn + fp) / n) * r0 + ((tp + fn) / n) * r1 END AS recall,
    CASE WHEN n = 0 THEN 0 ELSE ((tn + fp) / n) * (CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END)
      + ((tp + fn) / n) * (CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END) END AS f1
  FROM m)"""
CLASSIFICATION_METRICS_SQL = with_corpus_ctes(
    ", preds AS (SELECT 'fixed' AS model, label, prediction FROM scored), " + _METRICS_BY_MODEL_SQL
    + "\nSELECT accuracy, precision, recall, f1 FROM metrics"
)
CONFUSION_MATRIX_SQL = with_corpus_ctes(
    """SELECT g.label, g.prediction, count(s.rid) AS n
FROM (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(label, prediction)) g
LEFT JOIN scored s ON s.label::INTEGER = g.label AND s.prediction::INTEGER = g.prediction
GROUP BY g.label, g.prediction"""
)
COMPARISON_LONG_SQL = with_corpus_ctes(
    """, preds AS (
  SELECT 'fixed' AS model, label, prediction FROM scored
  UNION ALL SELECT 'negated' AS model, label, CASE WHEN -score > 0 THEN 1.0 ELSE 0.0 END AS prediction FROM scored),"""
    + _METRICS_BY_MODEL_SQL
    + """
SELECT model, measure, value FROM (
  UNPIVOT (SELECT model, accuracy AS "Accuracy", precision AS "Precision", recall AS "Recall", f1 AS "F1" FROM metrics)
  ON "Accuracy", "Precision", "Recall", "F1" INTO NAME measure VALUE value)"""
)
PER_USER_ACCURACY_SQL = with_corpus_ctes(
    """SELECT "user", count(*) AS n, count(*) FILTER (WHERE prediction = label) AS correct,
  (count(*) FILTER (WHERE prediction = label))::DOUBLE / count(*) AS accuracy
FROM scored GROUP BY "user\""""
)
MISCLASSIFIED_EXAMPLES_SQL = with_corpus_ctes(
    "SELECT doc_id, text, label, prediction, top_pos_tokens, top_neg_tokens FROM explained WHERE prediction <> label"
)
EXPLANATION_TOKEN_FREQUENCY_SQL = with_corpus_ctes(
    """SELECT token, sum(p) AS pos_rows, sum(n) AS neg_rows FROM (
  SELECT unnest(top_pos_tokens) AS token, 1 AS p, 0 AS n FROM explained
  UNION ALL SELECT unnest(top_neg_tokens) AS token, 0 AS p, 1 AS n FROM explained)
GROUP BY token"""
)
FIXED_WEIGHT_TOP_TERMS_SQL = with_corpus_ctes(
    """SELECT 'positive' AS side, (row_number() OVER (ORDER BY weight DESC, token))::INTEGER AS rank, token, weight
FROM weights QUALIFY rank <= 30
UNION ALL
SELECT 'negative' AS side, (row_number() OVER (ORDER BY weight ASC, token))::INTEGER AS rank, token, weight
FROM weights QUALIFY rank <= 30"""
)
FIXED_WEIGHT_IMPORTANCE_TERMS_SQL = with_corpus_ctes(
    """SELECT (row_number() OVER (ORDER BY importance DESC, token))::INTEGER AS rank, token, importance FROM (
  SELECT token, abs(weight) / (SELECT sum(abs(weight)) FROM weights) AS importance FROM weights)
QUALIFY rank <= 50"""
)
TOKEN_CONTRIBUTIONS_SQL = with_corpus_ctes("SELECT doc_id, contributions FROM explained")
TOP_CONTRIBUTIONS_SQL = with_corpus_ctes("SELECT doc_id, explanations FROM explained")
SIGNED_TOP_TOKENS_SQL = with_corpus_ctes("SELECT doc_id, top_pos_tokens, top_neg_tokens, explanations FROM explained")
REPORT_CSV_ROUND_TRIP_SQL = with_corpus_ctes("SELECT token, weight AS coefficient FROM weights")
