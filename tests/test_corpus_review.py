"""Probable label errors, phrases and topics of the corpus."""

from pyspark.sql import functions as F

from textlens.functions.text import tokens
from textlens.operators.features import with_clean_tokens
from textlens.plans import cleaning, corpus_review, models


def test_wrong_labels_are_suspects(spark):
    # Made-up tweets whose words tell their label, but for every twentieth, which is mislabelled.
    words = {1.0: "sunny happy great".split(), 0.0: "awful broken sad".split()}
    rows = []
    for k in range(400):
        truth = float(k % 2)
        text = f"{words[truth][k % 3]} {words[truth][k // 3 % 3]} filler{k % 7}"
        rows.append((str(k), 1 - truth if k % 20 == 0 else truth, text, k // 4 % 5))
    frame = with_clean_tokens(spark.createDataFrame(rows, "doc_id string, label double, text string, fold int"))
    scored = [part.select("doc_id", "label", "probability") for part in corpus_review.scores_by_others(frame)]
    together = scored[0]
    for part in scored[1:]:
        together = together.union(part)
    found = {row.doc_id for row in corpus_review.suspects(together).where("suspect").collect()}
    wrong = {str(k) for k in range(0, 400, 20)}
    assert len(found & wrong) >= 15 and len(found - wrong) <= 4


def test_every_clean_row_is_reviewed_and_copies_agree(spark, small_dir):
    found = corpus_review.label_error_review(spark, small_dir)
    assert found.columns == ["doc_id", "label", "probability", "suspect"]
    assert found.count() == cleaning.row_count(spark, small_dir).first()[0]
    contradicted = (F.col("probability") > 0.5) != (F.col("label") == 1.0)
    assert found.where(F.col("suspect") & ~contradicted).count() == 0


def test_neighbour_pairs(spark):
    texts = ["This is not good, not good", "one", "", None]
    pairs = spark.createDataFrame([(text,) for text in texts], "text string").select(corpus_review.neighbour_pairs(tokens("text")))
    assert [row[0] for row in pairs.collect()] == [["this is", "is not", "not good", "good not", "not good"], [], [], []]


def test_phrases_are_compared_on_the_same_rows(spark, small_dir):
    found = {row.feature_set: row for row in corpus_review.phrase_model_comparison(spark, small_dir).collect()}
    words, both = found["words"], found["words_and_pairs"]
    assert words.test_rows == both.test_rows == cleaning.train_test_split(spark, small_dir).where("split = 'test'").count()
    assert words.pairs == 0 < both.pairs < both.terms and words.terms < both.terms
    assert words.terms == models.rf_fit(spark, small_dir).count() and abs(both.recall - both.accuracy) < 1e-9


def test_every_row_with_a_term_has_one_topic(spark, small_dir):
    found = corpus_review.topic_sentiment(spark, small_dir, topics=4).collect()
    rows = models.prepare_corpus(spark, small_dir)
    known = F.arrays_overlap("tokens_clean", F.array(*map(F.lit, rows.features.terms)))
    total, positives = rows.rows.where(known).agg(F.count("*"), F.sum("label")).first()
    assert sorted(row.topic for row in found) == [0, 1, 2, 3]
    assert sum(row.tweets for row in found) == total and sum(row.positives for row in found) == positives
    assert all(len(set(row.terms)) == 10 and (row.share_positive is None) == (row.tweets == 0) for row in found)


def test_texts_are_split_into_tokens_once_for_words_and_pairs(spark):
    rows = spark.createDataFrame([("This is not good_1 \u0621, not good", 0.0, "train")], "text string, label double, split string")
    frame = corpus_review.words_and_pairs(rows)
    assert frame.first().words_and_pairs == ["good_1", "\u0621", "good", "this is", "is not", "not good_1", "good_1 \u0621", "\u0621 not", "not good"]
    assert frame._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1
