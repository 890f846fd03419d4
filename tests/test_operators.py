"""Operators on small rows built here, including odd ones (NULL, blank, ties)."""

import math
import os
import tempfile

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from textlens.functions.text import clean_tokens, tokens
from textlens.operators import evaluate
from textlens.operators.explain import LinearWeights, explain
from textlens.operators.features import EmptyVocabularyError, TextFeatures, fit_text_features


def test_tokens_and_stop_words(spark):
    rows = [
        ("I don't LIKE it!!", "i don t like it", "like"),
        ("not good", "not good", "good"),
        ("didn't won't I'm", "didn t won t i m", "didn won m"),
        ("@Bob_1 http://t.co/Ab #Win :)", "bob_1 http t co ab win", "bob_1 http co ab win"),
        ("café Über niño", "caf ber ni o", "caf ber ni o"),
        ("&quot;hi&quot; &amp; bye", "quot hi quot amp bye", "quot hi quot amp bye"),
        ("مرحبا world ١٢٣", "مرحبا world", "مرحبا world"),
        ("   ", "", ""),
        ("İzmir", "i zmir", "zmir"),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows] + [(None,)], "text string")
    got = df.select(tokens("text").alias("t"), clean_tokens("text").alias("c")).collect()
    for (text, want_t, want_c), g in zip(rows, got):
        assert g["t"] == want_t.split(), text
        assert g["c"] == want_c.split(), text
    assert got[-1]["t"] == [] and got[-1]["c"] == []


def _vocab_rows(spark):
    return spark.createDataFrame(
        [(["a", "a", "a", "b", "z"],), (["b", "c", "z"],), (["b", "c", "z"],), (["z"],)], "tokens_clean array<string>"
    )


def test_vocabulary_and_idf(spark):
    f = fit_text_features(_vocab_rows(spark), min_df=1)
    assert f.terms == ("z", "a", "b", "c")
    assert f.term_counts == (4, 3, 3, 2) and f.doc_freqs == (4, 1, 3, 2) and f.n_train == 4
    assert [round(x, 6) for x in f.idf] == [0.0, 0.916291, 0.223144, 0.510826]
    row = f.transform(_vocab_rows(spark).limit(1)).select("tfidf").first()["tfidf"]
    assert list(row.indices) == [0, 1, 2]  # the IDF-0 term stays as an explicit zero
    assert [round(v, 6) for v in row.values] == [0.0, 2.748872, 0.223144]
    assert fit_text_features(_vocab_rows(spark), min_df=2).terms == ("z", "b", "c")
    assert fit_text_features(_vocab_rows(spark), min_df=1, vocab_size=2).terms == ("z", "a")
    with pytest.raises(EmptyVocabularyError):
        fit_text_features(_vocab_rows(spark), min_df=5)


@pytest.mark.parametrize(
    "cells, want",
    [
        ((4, 2, 1, 3), (0.7, 0.72, 0.7, 0.703030)),
        ((0, 1, 0, 3), (0.75, 0.5625, 0.75, 0.642857)),
    ],
)
def test_metrics_match_mllib(spark, cells, want):
    tn, fp, fn, tp = cells
    rows = [(0.0, 0.0)] * tn + [(0.0, 1.0)] * fp + [(1.0, 0.0)] * fn + [(1.0, 1.0)] * tp
    pred = spark.createDataFrame(rows, "label double, prediction double")
    m = evaluate.classification_metrics(pred).first()
    assert [round(m[c], 6) for c in ("accuracy", "precision", "recall", "f1")] == list(want)
    for name, col in (("accuracy", "accuracy"), ("weightedPrecision", "precision"), ("weightedRecall", "recall"), ("f1", "f1")):
        assert math.isclose(MulticlassClassificationEvaluator(metricName=name).evaluate(pred), m[col], abs_tol=1e-12)
    cm = {(r["label"], r["prediction"]): r["n"] for r in evaluate.confusion_matrix(pred).collect()}
    assert cm == {(0, 0): tn, (0, 1): fp, (1, 0): fn, (1, 1): tp}
    wide = {r["label"]: (r["predicted_0"], r["predicted_1"]) for r in evaluate.confusion_matrix_wide(pred).collect()}
    assert wide == {0: (tn, fp), 1: (fn, tp)}


def test_explanations(spark):
    terms = tuple("abcdefghijklm")
    weights = (3, -3, 2.5, 2, 1.5, 1.25, 1, -0.75, 0.5, 0.375, -0.25, -0.125, 0)
    f = TextFeatures(terms, (1,) * 13, (1,) * 13, 1)
    model = LinearWeights(f, tuple(float(w) for w in weights))
    rows = [
        (1, Vectors.sparse(13, list(range(13)), [1.0] * 13)),
        (2, Vectors.sparse(13, [7, 8, 12], [2.0, 1.0, 4.0])),
        (3, Vectors.sparse(13, [], [])),
        (4, Vectors.dense([1.0] + [0.0] * 12)),
    ]
    df = spark.createDataFrame(rows, ["doc_id", "tfidf"])
    got = {r["doc_id"]: r for r in explain(df, model).collect()}
    assert [e["token"] for e in got[1]["explanations"]] == list("abcdefghij")
    assert got[1]["top_pos_tokens"] == list("acdef") and got[1]["top_neg_tokens"] == ["b", "h"]
    assert [(e["token"], e["contribution"]) for e in got[2]["explanations"]] == [("h", -1.5), ("i", 0.5), ("m", 0.0)]
    assert got[2]["top_pos_tokens"] == ["i"] and got[2]["top_neg_tokens"] == ["h"]
    assert got[3]["explanations"] == [] and got[3]["top_pos_tokens"] == [] and got[3]["score"] == 0.0
    assert [e["token"] for e in got[4]["explanations"]] == ["a"]  # a dense vector explains its non-zero entries
    with pytest.raises(ValueError):
        LinearWeights(f, (1.0,))


@pytest.fixture(scope="module")
def planted_dir(spark):
    """A corpus in export layout where 'great' marks positives and 'awful' negatives."""
    folder = tempfile.mkdtemp(prefix="run-planted-")
    rows = [
        (
            "4" if i % 2 else "0",
            str(i),
            "Mon Apr 06 22:19:45 PDT 2026",
            "NO_QUERY",
            f"user{i % 3}",
            f"{'great' if i % 2 else 'awful'} filler{i % 7} topic{i % 5}",
        )
        for i in range(400)
    ]
    schema = "target string, id string, date string, flag string, user string, text string"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, "tweets.parquet"))
    return folder


def test_models_recover_planted_words(spark, planted_dir):
    from textlens.plans import models

    assert models.top_positive_terms(spark, planted_dir, k=1).first()["token"] == "great"
    assert models.top_negative_terms(spark, planted_dir, k=1).first()["token"] == "awful"
    top2 = {r["token"] for r in models.top_importance_terms(spark, planted_dir, k=2).collect()}
    assert top2 == {"great", "awful"}
    lr = models.lr_predict(spark, planted_dir)
    assert lr.where(F.col("prediction") != F.col("label")).count() == 0
    rf = models.rf_predict(spark, planted_dir)
    assert rf.where(F.col("prediction") != F.col("label")).count() == 0


def test_model_laws(spark, planted_dir):
    from textlens.plans import models

    add = models.contribution_additivity(spark, planted_dir).collect()
    assert add and all(abs(r["intercept"] + r["contribution_sum"] - r["raw_margin"]) < 1e-9 for r in add)
    imp = [r["importance"] for r in models.rf_fit(spark, planted_dir).collect()]
    assert min(imp) >= 0 and math.isclose(sum(imp), 1.0, abs_tol=1e-9)
    hist = [r["objective"] for r in models.lr_objective_history(spark, planted_dir).orderBy("iteration").collect()]
    assert 1 <= len(hist) <= 51
    assert all(b <= a * (1 + 1e-9) + 1e-12 for a, b in zip(hist, hist[1:]))


def test_split_is_stable_under_partitioning(spark, small_dir):
    from textlens.plans import cleaning

    a = cleaning.train_test_split(spark, small_dir)
    b = a.repartition(7)
    assert sorted(a.select("doc_id", "split").collect()) == sorted(b.select("doc_id", "split").collect())
    per_id = a.groupBy("doc_id").agg(F.count_distinct("split").alias("sides"))
    assert per_id.where(F.col("sides") > 1).count() == 0


def test_test_only_tokens_never_enter_the_vocabulary(spark, small_dir):
    from textlens.plans.corpus import prepare_corpus

    corpus = prepare_corpus(spark, small_dir)
    train = corpus.side("train").select(F.explode("tokens_clean").alias("t")).distinct()
    test = corpus.side("test").select(F.explode("tokens_clean").alias("t")).distinct()
    test_only = {r["t"] for r in test.join(train, "t", "left_anti").collect()}
    assert test_only and not (test_only & set(corpus.features.terms))


def test_token_columns_and_scoring_timer(spark):
    from textlens.operators.features import with_clean_tokens, with_tokens

    df = spark.createDataFrame([("Not GOOD at all",), (None,)], "text string")
    rows = with_clean_tokens(with_tokens(df)).collect()
    assert rows[0]["tokens"] == ["not", "good", "at", "all"] and rows[0]["tokens_clean"] == ["good"]
    assert rows[1]["tokens"] == [] and rows[1]["tokens_clean"] == []
    pred = spark.createDataFrame([(1.0, 1.0), (0.0, 1.0)], "label double, prediction double")
    assert evaluate.time_scoring(pred) > 0
