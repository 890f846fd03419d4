"""What the corpus-trained model says about the live feed, and how often it is right."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from textlens.functions.text import clean_tokens
from textlens.functions.vectors import vector_entries
from textlens.operators.explain import LinearWeights
from textlens.operators.models import lr_linear_weights
from textlens.plans.corpus import prepare_corpus
from textlens.plans.models import fit_lr, fit_raw_text_lr, score_feed
from textlens.sources.tables import read_feed, table_path
from textlens.streaming.operators import utc_day

# '#' at the start or after white space, then letters, digits and '_' as in tokens.
HASHTAG_PATTERN = r"(?:^|[ \t\n\r])#([A-Za-z0-9_ء-ي]+)"


def first_deliveries(feed: DataFrame) -> DataFrame:
    """One row per tweet: ``tweet_id, created_at, text`` of its first delivery."""
    first = F.min(F.struct("feed_seq", "created_at", "text")).alias("first")
    return feed.groupBy("tweet_id").agg(first).select("tweet_id", "first.created_at", "first.text")


def hashtag_sentiment(scored: DataFrame) -> DataFrame:
    """Tweets and predicted positive tweets per hashtag, whatever its case.

    ``scored`` has one row per tweet with ``text`` and ``prediction``. A tweet
    counts once for each of its hashtags.
    """
    hashtags = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(HASHTAG_PATTERN), F.lit(1)))
    counts = scored.select(F.explode(hashtags).alias("hashtag"), "prediction").groupBy("hashtag").agg(F.count("*").alias("tweets"), F.count_if(F.col("prediction") == 1.0).alias("positives"))
    return counts.withColumn("share_positive", F.col("positives") / F.col("tweets"))


def labelled_deliveries(feed: DataFrame, labels: DataFrame) -> DataFrame:
    """First deliveries of tweets later labelled negative (0.0) or positive (1.0).

    Other codes do not count; of several labels for a tweet the latest does.
    """
    known = labels.where(F.col("target").isin("0", "4")).groupBy("tweet_id").agg(F.max_by("target", "labelled_at").alias("target"))
    return first_deliveries(feed).join(known.select("tweet_id", (F.col("target") == "4").cast("double").alias("label")), "tweet_id")


def quality_by_day(scored: DataFrame) -> DataFrame:
    """Counts and accuracy per UTC posting day of rows with ``label`` and ``prediction``."""
    days = scored.groupBy(utc_day("created_at").alias("day")).agg(
        F.count("*").alias("labelled"),
        F.count_if(F.col("label") == 1.0).alias("positives"),
        F.count_if(F.col("prediction") == 1.0).alias("predicted_positives"),
        F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
    )
    return days.withColumn("accuracy", F.col("correct") / F.col("labelled"))


def corrected_shares(scored: DataFrame) -> DataFrame:
    """Each day's share of positive tweets with a margin of error (95 %).

    ``scored`` has ``created_at``, ``prediction`` and ``truth`` (1, 0 or null for
    unlabelled). What the model gets wrong on average where the truth is known
    corrects its share over all tweets.
    """
    error = F.col("truth") - F.col("prediction")
    days = scored.groupBy(utc_day("created_at").alias("day")).agg(
        F.count("*").alias("tweets"),
        F.count("truth").alias("labelled"),
        F.avg("prediction").alias("predicted_share"),
        F.avg(error).alias("error"),
        F.var_samp(error).alias("variance"),
    )
    share = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("predicted_share") + F.col("error")))
    margin = 1.96 * F.sqrt((1 - F.col("labelled") / F.col("tweets")) * F.col("variance") / F.col("labelled"))
    return days.select(
        "day", "tweets", "labelled", "predicted_share",
        F.when(F.col("labelled") > 0, share).alias("share_positive"),
        F.when(F.col("labelled") > 1, margin).alias("margin_of_error"),
    )


def unlabelled_texts(first: DataFrame, labels: DataFrame) -> DataFrame:
    """``tweet_id, text`` of every text that nobody has seen yet, once: its smallest tweet."""
    seen = labels.select("tweet_id", F.lit(True).alias("seen")).distinct()
    texts = first.where(F.col("text").isNotNull()).join(seen, "tweet_id", "left").groupBy("text")
    return texts.agg(F.min("tweet_id").alias("tweet_id"), F.max("seen").alias("seen")).where("seen IS NULL").select("tweet_id", "text")


def mood_changes(first: DataFrame, weights: LinearWeights, k: int = 10) -> DataFrame:
    """The ``k`` terms that moved each day's average score most since the day before.

    Scores are linear in the term counts, so these are summed by day and term
    before anything is weighted. A day's averages enter its own change, and with
    the opposite sign that of the next day with tweets.
    """
    spark, features = first.sparkSession, weights.features
    first = first.where(F.col("created_at").isNotNull()).select(utc_day("created_at").alias("day"), clean_tokens("text").alias(features.tokens_col))
    by_day = Window.orderBy("day")  # a row for each day
    days = first.groupBy("day").agg(F.count("*").alias("tweets"))
    days = days.select("day", "tweets", F.lag("day").over(by_day).alias("previous_day"), F.lead("day").over(by_day).alias("next_day"))

    counts = features.count_stage().transform(first).select("day", F.inline(vector_entries("tf")))
    counts = counts.groupBy("day", F.col("index").alias("term_index")).agg(F.sum("value").alias("n"))
    terms = [(at, term, idf * weight) for at, (term, idf, weight) in enumerate(zip(features.terms, features.idf, weights.weights))]
    terms = spark.createDataFrame(terms, "term_index int, token string, weight double")
    average = counts.join(days, "day").join(terms, "term_index").select("day", "next_day", "token", (F.col("n") * F.col("weight") / F.col("tweets")).alias("average"))
    both = average.select(F.inline(F.array(F.struct("day", "token", F.col("average").alias("change")), F.struct(F.col("next_day").alias("day"), "token", (-F.col("average")).alias("change")))))
    changes = both.groupBy("day", "token").agg(F.sum("change").alias("change"))

    totals = changes.groupBy("day").agg(F.sum("change").alias("margin_change"))
    largest = Window.partitionBy("day").orderBy(F.desc(F.abs("change")), "token")
    top = changes.where("change <> 0").withColumn("rank", F.row_number().over(largest)).where(F.col("rank") <= k)
    compared = days.where("previous_day IS NOT NULL").join(totals, "day")
    return top.join(compared, "day").select("day", "rank", "previous_day", "tweets", "margin_change", "token", "change")


def feed_hashtag_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What people feel about each topic: sentiment of the feed's tweets per hashtag."""
    model = fit_raw_text_lr(prepare_corpus(spark, tables_dir))
    tagged = first_deliveries(read_feed(spark, tables_dir)).where(F.col("text").contains("#"))
    return hashtag_sentiment(score_feed(model, tagged))


def feed_quality_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the corpus-trained model scores the live feed, per posting day."""
    model = fit_raw_text_lr(prepare_corpus(spark, tables_dir))
    labels = spark.read.parquet(table_path(tables_dir, "feed_labels"))
    return quality_by_day(score_feed(model, labelled_deliveries(read_feed(spark, tables_dir), labels)))


def feed_sentiment_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's share of positive feed tweets, corrected by the labels people gave."""
    model = fit_raw_text_lr(prepare_corpus(spark, tables_dir))
    labels = spark.read.parquet(table_path(tables_dir, "feed_labels")).where(F.col("target").isin("0", "2", "4"))
    truth = labels.groupBy("tweet_id").agg((F.max_by("target", "labelled_at") == "4").cast("double").alias("truth"))
    return corrected_shares(score_feed(model, first_deliveries(read_feed(spark, tables_dir))).join(truth, "tweet_id", "left"))


def labelling_queue(spark: SparkSession, tables_dir: str, k: int = 1000) -> DataFrame:
    """The feed tweets that people should label next: those the model is least sure of."""
    model = fit_raw_text_lr(prepare_corpus(spark, tables_dir))
    labels = spark.read.parquet(table_path(tables_dir, "feed_labels"))
    scored = score_feed(model, unlabelled_texts(first_deliveries(read_feed(spark, tables_dir)), labels))
    closest = [F.abs(F.col("probability") - 0.5), F.col("tweet_id")]
    queue = scored.where(F.size(F.unwrap_udt("tf")["indices"]) > 0).select("tweet_id", "text", "probability").orderBy(*closest).limit(k)
    return queue.select(F.row_number().over(Window.orderBy(*closest)).alias("rank"), "tweet_id", "text", "probability")


def feed_mood_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that moved the feed's average score most from one day to the next."""
    corpus = prepare_corpus(spark, tables_dir)
    weights = lr_linear_weights(corpus.features, fit_lr(corpus).model)
    return mood_changes(first_deliveries(read_feed(spark, tables_dir)), weights)
