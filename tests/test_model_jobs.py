"""Jobs and queries that fit both models: their values, and the files they write."""

import glob
import json
import math
import os
import tempfile

from pyspark.sql import functions as F

from textlens.plans import cleaning, features, jobs, models, stand_in
from textlens.sources.reports import read_report_csv


def test_term_weights_pair_every_term_with_both_models(spark, small_dir):
    weights = models.term_weights(spark, small_dir).collect()
    terms = [(row.term_index, row.token) for row in features.build_vocabulary(spark, small_dir).select("term_index", "token").orderBy("term_index").collect()]
    by_model = {name: sorted((row.term_index, row.token, row.weight) for row in weights if row.model == name) for name in (models.LR_NAME, models.RF_NAME)}
    for found in by_model.values():
        assert [row[:2] for row in found] == terms
    importances = [row[2] for row in by_model[models.RF_NAME]]
    assert min(importances) >= 0 and math.isclose(sum(importances), 1, abs_tol=1e-9)
    fitted = {row.term_index: row.coefficient for row in models.lr_fit(spark, small_dir).collect()}
    assert all(math.isclose(weight, fitted[at], rel_tol=1e-3, abs_tol=1e-3) for at, _, weight in by_model[models.LR_NAME])


def test_model_comparison_holds_the_metrics_of_its_models(spark, small_dir):
    rows = stand_in.model_comparison(spark, small_dir).collect()
    expected = stand_in.classification_metrics(spark, small_dir).first()
    assert len(rows) == len({row.model for row in rows}) > 1
    assert any(all(math.isclose(row[name], expected[name]) for name in ("accuracy", "precision", "recall", "f1")) for row in rows)
    assert all(math.isclose(row.recall, row.accuracy) and row.training_seconds > 0 and row.prediction_seconds > 0 for row in rows)


def test_disagreements_are_test_rows_on_which_predictions_differ(spark, small_dir):
    found = models.model_disagreement(spark, small_dir).collect()
    texts = {(row.doc_id, row.text, row.label) for row in cleaning.train_test_split(spark, small_dir).where("split = 'test'").select("doc_id", "text", "label").collect()}
    assert all(row.lr_prediction != row.rf_prediction and (row.doc_id, row.text, row.label) in texts for row in found)


def test_clean_corpus_table_is_written(spark, small_dir):
    table = cleaning.clean_corpus_table(spark, small_dir)
    assert table.count() == cleaning.row_count(spark, small_dir).first()[0]
    assert {row[0] for row in table.select("label").distinct().collect()} == {0.0, 1.0}


def test_term_reports_hold_what_is_returned(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-terms-")
    terms = jobs.lr_term_report_job(spark, small_dir, out).collect()
    read = lambda name, value: read_report_csv(spark, os.path.join(out, name), f"token string, {value} double").collect()
    positive, negative = (read(f"lr_top_{side}_terms.csv", "coefficient") for side in ("positive", "negative"))
    assert len(positive) == len(negative) == 30 and len(terms) == 60
    assert {row.token for row in positive + negative} == {row.token for row in terms}
    assert [row.coefficient for row in positive] == sorted((row.coefficient for row in positive), reverse=True)
    important = jobs.rf_importance_report_job(spark, small_dir, out).orderBy("rank").collect()
    assert [row.token for row in read("rf_top_features.csv", "importance")] == [row.token for row in important] and len(important) == 50


def test_exported_explanations_are_the_returned_ones(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-explained-")
    explained = jobs.explanation_export_job(spark, small_dir, out, limit=7)
    assert explained.count() == cleaning.train_test_split(spark, small_dir).where("split = 'test'").count()
    (part,) = glob.glob(os.path.join(out, "tweet_level_explanations", "part-*.json"))
    written = [json.loads(line) for line in open(part, encoding="utf-8")]
    known = {(row.text, row.prediction) for row in explained.select("text", "prediction").collect()}
    assert len(written) == 7 and all((row["text"], row["prediction"]) in known for row in written)


def test_regularised_models_beside_the_majority(spark, small_dir):
    found = {row.model: row for row in models.l1_lr_comparison(spark, small_dir).collect()}
    test = cleaning.train_test_split(spark, small_dir).where("split = 'test'")
    shares = test.agg(F.avg("label")).first()[0]
    assert set(found) == {"unregularised", "l1", "majority"} and {row.n_test for row in found.values()} == {test.count()}
    assert any(math.isclose(found["majority"].accuracy, share) for share in (shares, 1 - shares))
    plain = [row for row in models.lr_regularization_sweep(spark, small_dir).collect() if row.reg_param == 0]
    assert all(math.isclose(row.accuracy, found["unregularised"].accuracy, abs_tol=0.05) for row in plain)
