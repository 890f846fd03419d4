"""Queries that return some of the rows: each returned row is a real, unchanged row."""

import tempfile

from pyspark.sql import functions as F

from textlens.functions.text import one_line_snippet
from textlens.plans import cleaning, models, stand_in


def _explained(spark, folder):
    _, _, scored = stand_in.stand_in_scored(spark, folder)
    return scored


def test_bounded_sample_rows_are_clean_rows(spark, small_dir):
    sample = cleaning.bounded_sample(spark, small_dir).collect()
    clean = {tuple(r) for r in cleaning.clean_rows(spark, small_dir).collect()}
    assert len(sample) == min(5, len(clean)) and all(tuple(r) in clean for r in sample)


def test_explanation_preview_rows_match_explained_rows(spark, small_dir):
    full = _explained(spark, small_dir).select(
        one_line_snippet("text").alias("snippet"), F.col("prediction").cast("int").alias("prediction"), "top_pos_tokens", "top_neg_tokens"
    )
    candidates = {(r[0], r[1], tuple(r[2]), tuple(r[3])) for r in full.collect()}
    preview = stand_in.explanation_preview(spark, small_dir).collect()
    assert len(preview) == min(5, len(candidates))
    assert all((r[0], r[1], tuple(r[2]), tuple(r[3])) in candidates for r in preview)
    assert all("\n" not in r["snippet"] and len(r["snippet"]) <= 120 for r in preview)


def test_json_sink_exports_whole_candidate_rows(spark, small_dir):
    def key(r):
        return (r["text"], r["label"], r["prediction"], tuple(r["top_pos_tokens"]), tuple(r["top_neg_tokens"]),
                tuple((e["token"], round(e["contribution"], 12)) for e in r["explanations"]))

    full = _explained(spark, small_dir).select("text", "label", "prediction", "top_pos_tokens", "top_neg_tokens", "explanations")
    candidates = [key(r) for r in full.collect()]
    back = stand_in.sink_explanations_json(spark, small_dir, tempfile.mkdtemp(prefix="run-sink-")).collect()
    assert len(back) == min(2000, len(candidates))
    remaining = list(candidates)
    for r in back:
        remaining.remove(key(r))  # each exported row is a candidate, used at most as often as it occurs


def test_model_auc_report(spark, small_dir):
    rows = models.model_auc(spark, small_dir).collect()
    n_test = cleaning.train_test_split(spark, small_dir).where(F.col("split") == "test").count()
    assert sorted(r["model"] for r in rows) == ["Logistic Regression", "Random Forest"]
    assert all(0.0 <= r["area_under_roc"] <= 1.0 and 0.0 <= r["area_under_pr"] <= 1.0 and r["n_test"] == n_test for r in rows)
