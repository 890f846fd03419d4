"""Fitted-model queries and jobs checked by their laws on the smallest tables."""

import glob
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from textlens.plans import jobs, models
from textlens.plans.cleaning import train_test_split


def test_lr_predict_laws(spark, small_dir):
    rows = models.lr_predict(spark, small_dir).collect()
    n_test = train_test_split(spark, small_dir).where(F.col("split") == "test").count()
    assert len(rows) == n_test
    for r in rows:
        assert math.isclose(r["probability"], 1.0 / (1.0 + math.exp(-r["raw_margin"])), rel_tol=1e-9, abs_tol=1e-12)
        assert r["prediction"] == (1.0 if r["probability"] > 0.5 else 0.0)


def test_lr_fit_has_intercept_row_and_finite_coefficients(spark, small_dir):
    rows = models.lr_fit(spark, small_dir).collect()
    assert sum(1 for r in rows if r["term_index"] == -1 and r["token"] is None) == 1
    assert all(math.isfinite(r["coefficient"]) for r in rows)


def test_rf_predict_and_importances(spark, small_dir):
    imp = [r["importance"] for r in models.rf_fit(spark, small_dir).collect()]
    assert min(imp) >= 0.0 and (math.isclose(sum(imp), 1.0, abs_tol=1e-9) or sum(imp) == 0.0)
    for r in models.rf_predict(spark, small_dir).collect():
        assert 0.0 <= r["probability"] <= 1.0
        assert r["prediction"] == (1.0 if r["probability"] > 0.5 else 0.0)


def test_confusion_report_job_grids(spark, small_dir):
    rows = jobs.confusion_report_job(spark, small_dir).collect()
    n_test = train_test_split(spark, small_dir).where(F.col("split") == "test")
    total, positives = n_test.count(), n_test.where(F.col("label") == 1.0).count()
    assert len(rows) == 8
    for model in ("Logistic Regression", "Random Forest"):
        cells = [r for r in rows if r["model"] == model]
        assert sorted((r["label"], r["prediction"]) for r in cells) == [(0, 0), (0, 1), (1, 0), (1, 1)]
        assert sum(r["n"] for r in cells) == total
        assert sum(r["n"] for r in cells if r["label"] == 1) == positives


def test_sentiment_model_run_writes_every_report(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-report-")
    rows = jobs.sentiment_model_run(spark, small_dir, out).collect()
    assert sorted(r["model"] for r in rows) == ["Logistic Regression", "Random Forest"]
    for r in rows:
        assert math.isclose(r["recall"], r["accuracy"], abs_tol=1e-12)
        assert all(0.0 <= r[c] <= 1.0 for c in ("accuracy", "precision", "recall", "f1"))
        assert r["training_seconds"] > 0 and r["prediction_seconds"] > 0
    for name, n in (("lr_top_positive_terms.csv", 30), ("lr_top_negative_terms.csv", 30), ("rf_top_features.csv", 50)):
        part = glob.glob(os.path.join(out, name, "part-*.csv"))
        assert len(part) == 1
        with open(part[0]) as fh:
            lines = fh.read().splitlines()
        assert lines[0] in ("token,coefficient", "token,importance") and 1 <= len(lines) - 1 <= n
    header = open(glob.glob(os.path.join(out, "evaluation_results.csv", "part-*.csv"))[0]).readline().strip()
    assert header == "Model,Accuracy,Precision,Recall,F1,Training Time (sec),Prediction Time (sec)"
    exported = glob.glob(os.path.join(out, "tweet_level_explanations", "part-*.json"))
    assert len(exported) == 1
    assert 1 <= sum(1 for _ in open(exported[0])) <= 2000


def test_saved_model_scores_like_the_live_one(spark, small_dir):
    rows = models.model_save_and_reload(spark, small_dir, tempfile.mkdtemp(prefix="run-model-")).collect()
    assert rows and all(abs(r["probability_live"] - r["probability_reloaded"]) <= 1e-12 for r in rows)


def test_score_feed_batch_is_per_tweet(spark, small_dir):
    df = models.score_feed_batch(spark, small_dir)
    spread = df.groupBy("tweet_id").agg((F.max("probability") - F.min("probability")).alias("d"))
    assert spread.where(F.col("d") > 1e-12).count() == 0
    assert df.where(F.col("probability").isNull()).count() == 0


def test_explanations_hold_present_terms_only(spark, small_dir):
    rows = models.explain_predictions(spark, small_dir).collect()
    for r in rows:
        tokens = [e["token"] for e in r["explanations"]]
        assert len(tokens) <= 10 and len(set(tokens)) == len(tokens)
        mags = [abs(e["contribution"]) for e in r["explanations"]]
        assert mags == sorted(mags, reverse=True)
        assert set(r["top_pos_tokens"]) <= set(tokens) and set(r["top_neg_tokens"]) <= set(tokens)


@pytest.mark.parametrize("query", [models.l1_lr_comparison, models.lr_regularization_sweep])
def test_regularised_comparisons(spark, small_dir, query):
    rows = query(spark, small_dir).collect()
    assert rows and all(0.0 <= r["accuracy"] <= 1.0 for r in rows)
