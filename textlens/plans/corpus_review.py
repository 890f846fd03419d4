"""What the labelled corpus tells beyond one model: wrong labels, phrases and topics."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.ml.clustering import LDA
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.functions.hashing import split_bucket
from textlens.functions.text import remove_stop_words, tokens
from textlens.operators import evaluate
from textlens.operators.features import features_from_counts, fit_text_features, merged_counts, training_counts
from textlens.operators.models import fit_timed, logistic_regression, lr_scores, persisted
from textlens.plans.corpus import job_dir, labelled_rows, prepare_corpus

FOLDS = 5
TOPICS = 20


def scores_by_others(rows: DataFrame, folds: int = FOLDS) -> list[DataFrame]:
    """The rows of each fold with the ``probability`` that a model of the other folds gives.

    Needs ``fold`` (from 0), ``label`` and ``tokens_clean``. Tokens are counted once by
    fold; each model's vocabulary and IDF come from the counts of its own folds.
    """
    scored = []
    with persisted(training_counts(rows, by=("fold",)), StorageLevel.DISK_ONLY) as counts:
        for fold in range(folds):
            features = features_from_counts(merged_counts(counts.where(F.col("fold") != fold)))
            model = fit_timed(features.transform(rows.where(F.col("fold") != fold)), logistic_regression())[0].model
            scored.append(lr_scores(model, features.transform(rows.where(F.col("fold") == fold))))
    return scored


def suspects(scored: DataFrame) -> DataFrame:
    """Adds ``suspect``: whether the prediction contradicts the label, and is at least as
    sure of its class as predictions are on average for rows that have that label."""
    sure = scored.agg(
        F.avg(F.when(F.col("label") == 1.0, F.col("probability"))).alias("positive"), F.avg(F.when(F.col("label") == 0.0, 1 - F.col("probability"))).alias("negative")
    ).first()
    says_positive = F.col("probability") > 0.5
    firm = F.when(says_positive, F.col("probability") >= F.lit(sure.positive)).otherwise(1 - F.col("probability") >= F.lit(sure.negative))
    return scored.withColumn("suspect", F.coalesce((says_positive != (F.col("label") == 1.0)) & firm, F.lit(False)))


def label_error_review(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every clean row, with whether its label is probably wrong.

    All copies of an id are in one fold, so no row is scored by a model that saw it.
    """
    out = os.path.join(job_dir(spark, "label_error_review", output_dir), "scored")
    rows = labelled_rows(spark, tables_dir).select("doc_id", "label", "tokens_clean", split_bucket("doc_id", buckets=FOLDS).alias("fold"))
    with persisted(rows, StorageLevel.DISK_ONLY) as rows:
        for fold, scored in enumerate(scores_by_others(rows)):
            scored.select("doc_id", "label", "probability").write.mode("overwrite").parquet(os.path.join(out, f"fold={fold}"))
    return suspects(spark.read.parquet(out).drop("fold"))


def neighbour_pairs(words: Column) -> Column:
    """Every two neighbouring tokens, joined by a space."""
    after = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    return F.zip_with(F.slice(words, F.lit(1), F.size(after)), after, lambda first, second: F.concat_ws(" ", first, second))


def words_and_pairs(rows: DataFrame) -> DataFrame:
    """``label, split`` with the clean ``words`` of each text, and ``words_and_pairs``.

    Tokens are a column of their own first, as they are asked for many times.
    """
    rows = rows.select("label", "split", tokens("text").alias("tokens"))
    rows = rows.select("label", "split", remove_stop_words("tokens", tokens_are_lower_case=True).alias("words"), neighbour_pairs(F.col("tokens")).alias("pairs"))
    return rows.select("label", "split", "words", F.concat("words", "pairs").alias("words_and_pairs"))


def phrase_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether word pairs such as 'not good' improve predictions over single words."""
    results = []
    with persisted(words_and_pairs(labelled_rows(spark, tables_dir)), StorageLevel.DISK_ONLY) as rows:
        train, test = (rows.where(F.col("split") == split) for split in ("train", "test"))
        n_test = test.count()
        for name in ("words", "words_and_pairs"):
            features = fit_text_features(train, name)
            model = fit_timed(features.transform(train), logistic_regression())[0].model
            metrics = evaluate.classification_metrics(model.transform(features.transform(test))).first()
            results.append((name, features.size, sum(" " in term for term in features.terms), n_test, *metrics))
    return spark.createDataFrame(results, "feature_set string, terms int, pairs int, test_rows long, accuracy double, precision double, recall double, f1 double")


def topic_sentiment(spark: SparkSession, tables_dir: str, topics: int = TOPICS, seed: int = 42) -> DataFrame:
    """The topics of the corpus, with each topic's share of positive tweets.

    A row belongs to its largest topic. Labels play no part in finding topics.
    """
    corpus = prepare_corpus(spark, tables_dir)
    with persisted(corpus.features.count_stage().transform(corpus.rows).select("label", "tf"), StorageLevel.DISK_ONLY) as counts:
        # Filtered once stored: a filter before would count every row's terms a second time.
        counts = counts.where(F.size(F.unwrap_udt("tf")["indices"]) > 0)
        model = LDA(k=topics, featuresCol="tf", seed=seed).fit(counts)
        mix = vector_to_array("topicDistribution")
        largest = (F.array_position(mix, F.array_max(mix)) - 1).cast("int").alias("topic")
        found = model.transform(counts).groupBy(largest).agg(F.count("*").alias("tweets"), F.count_if(F.col("label") == 1.0).alias("positives"))
        sizes = {row.topic: (row.tweets, row.positives) for row in found.collect()}
    rows = []
    for row in model.describeTopics(10).collect():
        tweets, positives = sizes.get(row.topic, (0, 0))
        rows.append((row.topic, [corpus.features.terms[at] for at in row.termIndices], tweets, positives, positives / tweets if tweets else None))
    return spark.createDataFrame(rows, "topic int, terms array<string>, tweets long, positives long, share_positive double")
