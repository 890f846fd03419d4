"""Retraining over time, the choice of the live model, and its folder of versions."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from textlens.operators.prepare import clean_corpus
from textlens.plans import models, retraining
from textlens.plans.corpus import prepare_corpus
from textlens.plans.profiling import daily_polarity_trend
from textlens.sources.models import live_model, publish_model
from textlens.sources.exports import parse_exports
from textlens.sources.tables import read_exports, read_feed
from tests.conftest import tables_dir


def test_backtest_learns_from_earlier_months_only(spark):
    # Made-up months: 'sun' is positive until May, when it turns negative.
    def rows(month, sun, n):
        return [(dt.date(2026, month, 1), float(k % 2 == sun), ["sun" if k % 2 else "rain", "word"]) for k in range(n)]

    frame = spark.createDataFrame(rows(5, 0, 60) + rows(3, 1, 2) + rows(4, 1, 40), "month date, label double, tokens_clean array<string>")
    found = [tuple(row) for row in retraining.backtest(frame).orderBy("month").collect()]
    assert [row[:3] for row in found] == [(dt.date(2026, 4, 1), 2, 40), (dt.date(2026, 5, 1), 42, 60)]
    assert found[0][3] == 0.5  # two rows hold no frequent term
    assert found[1][3] == 0.0  # what 'sun' means in May is not known in April


def test_monthly_backtest_covers_every_month(spark):
    folder = tables_dir("sf0.01")
    found = retraining.monthly_backtest(spark, folder).orderBy("month").collect()
    days = daily_polarity_trend(spark, folder).where("day IS NOT NULL").groupBy(F.trunc("day", "month").alias("month"))
    months = days.agg(F.sum(F.col("positives") + F.col("negatives")).alias("n")).orderBy("month").collect()
    assert [(row.month, row.test_rows) for row in found] == [tuple(row) for row in months[1:]]
    assert [row.train_rows for row in found] == [sum(month.n for month in months[:at]) for at in range(1, len(months))]
    assert all(0.5 < row.accuracy <= 1 and 0 < row.f1 <= 1 for row in found)


def test_the_better_model_goes_live(spark):
    folder, models_dir = tables_dir("sf0.01"), tempfile.mkdtemp(prefix="run-models-")
    found = {row.model: row for row in retraining.model_refresh_decision(spark, folder, models_dir).collect()}
    live, refreshed = found["live"], found["refreshed"]
    assert live.promoted != refreshed.promoted and refreshed.promoted == (refreshed.accuracy > live.accuracy)
    assert live.test_rows == refreshed.test_rows > 0
    numeric = clean_corpus(parse_exports(read_exports(spark, folder))).where(F.col("doc_id").rlike("^[0-9]+$"))
    assert refreshed.train_rows - live.train_rows == numeric.select("doc_id").distinct().count()
    # The jobs that score the feed read the published model.
    published = models.score_feed_batch(spark, folder, models_dir)
    expected = models.score_feed(live_model(spark, models_dir), read_feed(spark, folder)).select("feed_seq", F.col("probability").alias("p"))
    assert published.join(expected, "feed_seq").where(F.abs(F.col("probability") - F.col("p")) > 1e-12).count() == 0


def test_the_last_published_model_is_live(spark, small_dir):
    folder = os.path.join(tempfile.mkdtemp(prefix="run-versions-"), "models")
    assert live_model(spark, folder) is None
    corpus = prepare_corpus(spark, small_dir)
    first = models.fit_raw_text_lr(corpus)
    publish_model(spark, first, folder)
    second = first.copy()
    second.stages[-1].setThreshold(0.9)
    publish_model(spark, second, folder)
    assert live_model(spark, folder).stages[-1].getThreshold() == 0.9
    assert len(os.listdir(os.path.join(folder, "versions"))) == 2
