"""Whether models hold as language changes, and whether to replace the live one."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.functions.dates import export_posting_day
from textlens.operators import evaluate
from textlens.operators.features import EmptyVocabularyError, features_from_counts, fit_text_features, merged_counts, training_counts, with_clean_tokens
from textlens.operators.models import fit_timed, logistic_regression, persisted
from textlens.operators.prepare import is_clean, label_column
from textlens.plans.corpus import PreparedCorpus, job_dir, prepare_corpus, spread
from textlens.plans.feed_quality import labelled_deliveries
from textlens.plans.models import fit_raw_text_lr, score_feed
from textlens.sources.exports import newest_per_id, parse_exports, with_numeric_id
from textlens.sources.models import publish_model
from textlens.sources.tables import read_exports, read_feed, read_raw_tweets, table_path


def monthly_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every month but the first: a model trained on all earlier months, tested on it."""
    month = F.trunc(export_posting_day("date"), "month").alias("month")
    clean = spread(read_raw_tweets(spark, tables_dir).where(is_clean()).select(month, "text", label_column().alias("label")))
    return backtest(with_clean_tokens(clean.where("month IS NOT NULL")))


def backtest(rows: DataFrame) -> DataFrame:
    """``month, train_rows, test_rows, accuracy, f1`` for every month but the first.

    Needs ``month``, ``label`` and ``tokens_clean``. Tokens are counted once, by
    month; the counts of all earlier months together give a month's vocabulary
    and IDF. Where these hold no frequent term, the more frequent class is the
    prediction.
    """
    results = []
    with persisted(rows.select("month", "label", "tokens_clean"), StorageLevel.DISK_ONLY) as rows:
        with persisted(training_counts(rows, by=("month",)), StorageLevel.DISK_ONLY) as counts:
            sizes = rows.groupBy("month").agg(F.count("*").alias("n"), F.sum("label").alias("positives")).orderBy("month").collect()
            for at, this in enumerate(sizes[1:], 1):
                earlier = merged_counts(counts.where(F.col("month") < this.month))
                test = rows.where(F.col("month") == this.month)
                train_rows = sum(row.n for row in sizes[:at])
                try:
                    features = features_from_counts(earlier)
                except EmptyVocabularyError:
                    majority = float(2 * sum(row.positives for row in sizes[:at]) > train_rows)
                    scored = test.withColumn("prediction", F.lit(majority))
                else:
                    train = features.transform(rows.where(F.col("month") < this.month))
                    scored = fit_timed(train, logistic_regression())[0].model.transform(features.transform(test))
                metrics = evaluate.classification_metrics(scored).first()
                results.append((this.month, train_rows, this.n, metrics.accuracy, metrics.f1))
    return rows.sparkSession.createDataFrame(results, "month date, train_rows long, test_rows long, accuracy double, f1 double")


def model_refresh_decision(spark: SparkSession, tables_dir: str, models_dir: str | None = None) -> DataFrame:
    """Compare the live model with one that also learnt from the export files, on
    labelled feed tweets, and publish the better one in ``models_dir``.

    Of an exported id, the last record of the newest file counts. The live model
    stays unless the other is right more often.
    """
    models_dir = models_dir or os.path.join(job_dir(spark, "model_refresh_decision"), "models")
    corpus = prepare_corpus(spark, tables_dir)
    exported, _ = with_numeric_id(parse_exports(read_exports(spark, tables_dir)).where(is_clean()))
    exported = with_clean_tokens(newest_per_id(exported).select("text", label_column().alias("label")))
    together = corpus.side("train").select("text", "label", "tokens_clean").unionByName(exported)
    labels = spark.read.parquet(table_path(tables_dir, "feed_labels"))
    tested = labelled_deliveries(read_feed(spark, tables_dir), labels).select("text", "label")

    with persisted(together, StorageLevel.DISK_ONLY) as together, persisted(tested) as tested:
        refreshed = PreparedCorpus(spark, together.withColumn("split", F.lit("train")), fit_text_features(together))
        models = {"live": fit_raw_text_lr(corpus), "refreshed": fit_raw_text_lr(refreshed)}
        train_rows = {"live": corpus.features.n_train, "refreshed": refreshed.features.n_train}
        metrics = {name: evaluate.classification_metrics(score_feed(model, tested)).first() for name, model in models.items()}
        test_rows = tested.count()
    best = "refreshed" if metrics["refreshed"].accuracy > metrics["live"].accuracy else "live"
    publish_model(spark, models[best], models_dir)
    rows = [(name, train_rows[name], test_rows, *metrics[name], name == best) for name in models]
    return spark.createDataFrame(rows, "model string, train_rows long, test_rows long, accuracy double, precision double, recall double, f1 double, promoted boolean")
