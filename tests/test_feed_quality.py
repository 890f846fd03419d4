"""Feed sentiment per hashtag and feed accuracy per day, on rows made up for the test."""

import math
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from textlens.operators.explain import LinearWeights
from textlens.operators.features import TextFeatures
from textlens.plans import feed_quality
from textlens.sources.tables import read_feed, table_path


def at(day: int, hour: int) -> datetime:
    return datetime(2026, 7, day, hour, tzinfo=timezone.utc)


def test_hashtag_sentiment(spark):
    rows = [
        ("#Coffee and #coffee\t#tea", 1.0),
        ("no#tag ##none # #coffee-time", 0.0),
        ("#شاي\n#a_1 #tea", 1.0),
        ("", 1.0),
        (None, 0.0),
    ]
    found = feed_quality.hashtag_sentiment(spark.createDataFrame(rows, "text string, prediction double"))
    assert {tuple(row) for row in found.collect()} == {("coffee", 2, 1, 0.5), ("tea", 2, 2, 1.0), ("شاي", 1, 1, 1.0), ("a_1", 1, 1, 1.0)}


def test_quality_counts_first_deliveries_of_labelled_tweets(spark):
    feed = [(1, 10, at(6, 23), "a"), (2, 10, at(6, 23), "a"), (3, 11, at(7, 0), None), (4, 12, None, ""), (5, 13, at(7, 1), "b"), (6, 14, at(7, 1), "c")]
    labels = [(10, at(8, 0), "4"), (11, at(8, 0), "0"), (12, at(8, 0), "0"), (13, at(8, 0), "2"), (14, at(8, 0), None), (99, at(8, 0), "4")]
    feed = spark.createDataFrame(feed, "feed_seq long, tweet_id long, created_at timestamp, text string")
    labels = spark.createDataFrame(labels, "tweet_id long, labelled_at timestamp, target string")
    scored = feed_quality.labelled_deliveries(feed, labels).selectExpr("*", "1D AS prediction")
    found = {tuple(row) for row in feed_quality.quality_by_day(scored).collect()}
    assert found == {(date(2026, 7, 6), 1, 1, 1, 1, 1.0), (date(2026, 7, 7), 1, 0, 1, 0, 0.0), (None, 1, 0, 1, 0, 0.0)}


def test_queries_cover_the_feed(spark, small_dir):
    days = feed_quality.feed_quality_by_day(spark, small_dir).collect()
    assert days and all(0 <= row.correct <= row.labelled for row in days)
    hashtags = feed_quality.feed_hashtag_sentiment(spark, small_dir).collect()
    assert all(0 <= row.positives <= row.tweets for row in hashtags)


def test_known_truth_corrects_the_predicted_share(spark):
    rows = [(at(6, 1), 1.0, 1.0), (at(6, 2), 1.0, 0.0), (at(6, 3), 0.0, 0.0), (at(6, 4), 1.0, None), (at(7, 1), 1.0, 0.0), (at(8, 1), 1.0, None), (None, 0.0, 1.0), (None, 0.0, 1.0)]
    found = {row.day: tuple(row)[1:] for row in feed_quality.corrected_shares(spark.createDataFrame(rows, "created_at timestamp, prediction double, truth double")).collect()}
    errors = [0, -1, 0]
    variance = sum((error + 1 / 3) ** 2 for error in errors) / 2
    assert found[date(2026, 7, 6)] == pytest.approx((4, 3, 0.75, 0.75 - 1 / 3, 1.96 * math.sqrt((1 - 3 / 4) * variance / 3)))
    assert found[date(2026, 7, 7)] == (1, 1, 1.0, 0.0, None) and found[date(2026, 7, 8)] == (1, 0, 1.0, None, None)
    assert found[None] == (2, 2, 0.0, 1.0, 0.0)


def test_texts_are_queued_once_and_never_after_a_label(spark):
    first = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "b"), (5, None), (6, "B"), (7, "c")], "tweet_id long, text string")
    labels = spark.createDataFrame([(4, None), (7, "4"), (7, "0"), (99, "4")], "tweet_id long, target string")
    assert {tuple(row) for row in feed_quality.unlabelled_texts(first, labels).collect()} == {(1, "a"), (6, "B")}


def test_mood_changes_are_those_of_the_average_score(spark):
    features = TextFeatures(("sun", "rain", "wind"), (9, 9, 9), (4, 1, 9), 9)
    weights = LinearWeights(features, (2.0, -1.0, 5.0), 0.5)
    rows = [(at(6, 1), "sun sun"), (at(6, 2), "rain"), (at(8, 1), "rain rain wind"), (at(9, 1), "wind"), (at(9, 2), None), (None, "sun")]
    found = feed_quality.mood_changes(spark.createDataFrame(rows, "created_at timestamp, text string"), weights).collect()
    sun, rain = 2 * features.idf[0], -features.idf[1]  # 'wind' is in every row, so it weighs nothing
    changes = {(row.day.day, row.rank): (row.previous_day.day, row.tweets, row.token, row.change) for row in found}
    expected = {(8, 1): (6, 1, "rain", 2 * rain - rain / 2), (8, 2): (6, 1, "sun", -sun), (9, 1): (8, 2, "rain", -2 * rain)}
    assert set(changes) == set(expected)
    for key, (*same, change) in expected.items():
        assert changes[key][:3] == tuple(same) and changes[key][3] == pytest.approx(change)
    assert {row.day.day: round(row.margin_change, 9) for row in found} == {8: round(1.5 * rain - sun, 9), 9: round(-2 * rain, 9)}


def test_estimates_queue_and_drivers_of_the_feed(spark, small_dir):
    feed = read_feed(spark, small_dir)
    days = feed_quality.feed_sentiment_estimate(spark, small_dir).collect()
    assert sum(row.tweets for row in days) == feed.select("tweet_id").distinct().count()
    queue = feed_quality.labelling_queue(spark, small_dir, k=50).orderBy("rank").collect()
    assert [row.rank for row in queue] == list(range(1, len(queue) + 1)) and len({row.text for row in queue}) == len(queue) > 0
    distances = [abs(row.probability - 0.5) for row in queue]
    assert distances == sorted(distances)
    labelled = {row.tweet_id for row in spark.read.parquet(table_path(small_dir, "feed_labels")).collect()}
    assert not labelled & {row.tweet_id for row in queue}
    drivers = feed_quality.feed_mood_drivers(spark, small_dir)
    assert drivers.groupBy("day").agg(F.max("rank").alias("most")).where("most > 10").count() == 0 and drivers.count() > 0
