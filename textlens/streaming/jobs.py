"""Structured Streaming jobs over the incoming tweet feed.

Each ``start_*`` function wires a stream from a feed source to its sink and
returns the running queries, for use in a long-running service. Each function
of ``(spark, tables_dir)`` runs the same job over the feed table as it stands
(``availableNow``), waits for it, and returns the final result read back from
the sink. Checkpoints live below the session's shared folder, so a stopped job
restarts where it left off without losing or repeating rows.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from textlens.functions.text import clean_tokens
from textlens.operators.explain import LinearWeights, explain, predict_from_score
from textlens.plans.corpus import CORPUS_CTES_SQL, DUCKDB_CLEAN_TOKENS, job_dir, prepare_corpus
from textlens.plans.models import fit_raw_text_lr, score_feed
from textlens.sources.tables import FEED_SCHEMA, path_exists, read_or_empty, table_path
from textlens.streaming.operators import (
    LATE_ROWS_SCHEMA,
    distinct_per_window,
    hourly_window,
    route_late_rows,
    start_first_deliveries,
    utc_day,
)
from textlens.streaming.sinks import (
    await_all,
    read_feed_stream,
    read_update_log,
    run_append,
    run_update_log,
    write_batch,
)


def _paths(spark: SparkSession, job: str, work_dir: str | None) -> tuple[str, str]:
    base = job_dir(spark, job, work_dir)
    return os.path.join(base, "output"), os.path.join(base, "checkpoint")


def _feed_path(tables_dir: str) -> str:
    return table_path(tables_dir, "tweet_feed")


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed_stream(spark, _feed_path(tables_dir))


# -- deduplication and late data ---------------------------------------------
def start_feed_dedup(feed: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Append each tweet's first delivery to the table at ``out``, once per tweet."""
    return start_first_deliveries(
        feed, checkpoint, lambda rows, batch_id: write_batch(rows, out, batch_id), available_now
    )


def read_first_deliveries(spark: SparkSession, out: str) -> DataFrame:
    """The deduplicated feed: one row per tweet_id, its first delivery."""
    return read_or_empty(spark, out, FEED_SCHEMA)


def feed_dedup_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Each tweet's first delivery, appended to an output table as the feed streams in."""
    out, ck = _paths(spark, "feed_dedup_stream", work_dir)
    await_all(start_feed_dedup(_feed(spark, tables_dir), out, ck))
    return read_first_deliveries(spark, out)


def start_feed_late_rows(
    spark: SparkSession, feed: DataFrame, out: str, checkpoint: str, allowance: str = "1 hour", available_now: bool = True
):
    """Route each batch's deliveries that are behind the running event-time
    watermark to ``out``; the running maximum is kept beside the checkpoint."""
    state = os.path.join(os.path.dirname(checkpoint), "late_state")
    writer = feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: route_late_rows(spark, batch, batch_id, out, state, allowance)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def feed_late_rows(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Deliveries more than an hour behind the feed's event-time progress, routed to a side table."""
    out, ck = _paths(spark, "feed_late_rows", work_dir)
    await_all(start_feed_late_rows(spark, _feed(spark, tables_dir), out, ck))
    return read_or_empty(spark, out, LATE_ROWS_SCHEMA)


# -- windowed counts ----------------------------------------------------------
def feed_window_volume(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Deliveries and distinct tweets per hour of posting time; no row is dropped for lateness.

    Two streams share the source: one counts deliveries per window, the other
    counts rows left after dropping repeats of (window, tweet_id).
    """
    base_out, ck = _paths(spark, "feed_window_volume", work_dir)
    feed = _feed(spark, tables_dir).where(F.col("created_at").isNotNull())
    feed = feed.withColumn("window_start", hourly_window("created_at"))
    deliveries = feed.groupBy("window_start").agg(F.count(F.lit(1)).alias("deliveries"))
    tweets = distinct_per_window(feed, "window_start").groupBy("window_start").agg(F.count(F.lit(1)).alias("tweets"))
    d_out, t_out = os.path.join(base_out, "deliveries"), os.path.join(base_out, "tweets")
    await_all(
        run_update_log(deliveries, d_out, os.path.join(ck, "deliveries")),
        run_update_log(tweets, t_out, os.path.join(ck, "tweets")),
    )
    d = read_update_log(spark, d_out, ["window_start"], "window_start timestamp, deliveries bigint")
    t = read_update_log(spark, t_out, ["window_start"], "window_start timestamp, tweets bigint")
    return d.join(t, "window_start", "full_outer").select(
        "window_start", F.coalesce("deliveries", F.lit(0)).alias("deliveries"), F.coalesce("tweets", F.lit(0)).alias("tweets")
    )


def feed_window_user_activity(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, late_allowance: str | None = None
) -> DataFrame:
    """Deliveries per author in ten-minute windows of arrival time.

    With ``late_allowance`` (for example ``"1 hour"``) a watermark on arrival
    time lets Spark drop the state of closed windows; when deliveries are
    appended in arrival order nothing is lost. Without it every window stays
    open, which is exact whatever the order.
    """
    out, ck = _paths(spark, "feed_window_user_activity", work_dir)
    feed = _feed(spark, tables_dir)
    if late_allowance:
        feed = feed.withWatermark("arrived_at", late_allowance)
    counts = feed.groupBy(F.window("arrived_at", "10 minutes")["start"].alias("window_start"), "user").agg(
        F.count(F.lit(1)).alias("deliveries")
    )
    await_all(run_update_log(counts, out, ck))
    return read_update_log(spark, out, ["window_start", "user"], "window_start timestamp, user string, deliveries bigint")


def feed_approx_distinct_users(spark: SparkSession, tables_dir: str, work_dir: str | None = None, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per UTC day of arrival."""
    out, ck = _paths(spark, "feed_approx_distinct_users", work_dir)
    counts = _feed(spark, tables_dir).groupBy(utc_day("arrived_at").alias("day")).agg(
        F.approx_count_distinct("user", rsd).cast("long").alias("distinct_users")
    )
    await_all(run_update_log(counts, out, ck))
    return read_update_log(spark, out, ["day"], "day date, distinct_users bigint")


def window_token_increments(first: DataFrame) -> DataFrame:
    """Per hour of posting time and clean token: occurrences among these tweets."""
    return (
        first.where(F.col("created_at").isNotNull())
        .select(hourly_window("created_at").alias("window_start"), F.explode(clean_tokens("text")).alias("token"))
        .groupBy("window_start", "token")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def feed_window_top_tokens(spark: SparkSession, tables_dir: str, work_dir: str | None = None, k: int = 10) -> DataFrame:
    """The k most frequent clean tokens per hour of posting time, each tweet counted once
    through its first delivery.

    Each micro-batch appends the counts of the tweets it sees first; the final
    counts are the sums of those increments.
    """
    out, ck = _paths(spark, "feed_window_top_tokens", work_dir)
    await_all(
        start_first_deliveries(
            _feed(spark, tables_dir),
            ck,
            lambda rows, batch_id: write_batch(window_token_increments(rows), out, batch_id),
        )
    )
    increments = read_or_empty(spark, out, "window_start timestamp, token string, occurrences bigint")
    totals = increments.groupBy("window_start", "token").agg(F.sum("occurrences").cast("long").alias("occurrences"))
    # A window partition holds one row per distinct token of that hour, not per tweet.
    ranked = totals.withColumn(
        "rank", F.row_number().over(Window.partitionBy("window_start").orderBy(F.desc("occurrences"), F.asc("token")))
    )
    return ranked.where(F.col("rank") <= k).select("window_start", F.col("rank").cast("int"), "token", "occurrences")


# -- scoring ------------------------------------------------------------------
def stand_in_feed_scores(feed: DataFrame, model: LinearWeights) -> DataFrame:
    """Feed rows scored and explained by a linear model over the corpus vocabulary."""
    features = model.features
    vec = features.transform(feed.withColumn(features.tokens_col, clean_tokens("text")))
    return explain(vec, model).withColumn("prediction", predict_from_score("score"))


def window_polarity_increments(first: DataFrame, model: LinearWeights) -> DataFrame:
    """Per hour of posting time: predicted positive and negative tweets among these."""
    scored = stand_in_feed_scores(first.where(F.col("created_at").isNotNull()), model)
    return scored.groupBy(hourly_window("created_at").alias("window_start")).agg(
        F.sum(F.when(F.col("prediction") == 1.0, 1).otherwise(0)).cast("long").alias("positives"),
        F.sum(F.when(F.col("prediction") == 0.0, 1).otherwise(0)).cast("long").alias("negatives"),
    )


def feed_window_polarity_counts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Predicted positive and negative tweets per hour of posting time (stand-in
    weights), each tweet counted once through its first delivery."""
    out, ck = _paths(spark, "feed_window_polarity_counts", work_dir)
    model = prepare_corpus(spark, tables_dir).stand_in_model()
    await_all(
        start_first_deliveries(
            _feed(spark, tables_dir),
            ck,
            lambda rows, batch_id: write_batch(window_polarity_increments(rows, model), out, batch_id),
        )
    )
    increments = read_or_empty(spark, out, "window_start timestamp, positives bigint, negatives bigint")
    return increments.groupBy("window_start").agg(
        F.sum("positives").cast("long").alias("positives"), F.sum("negatives").cast("long").alias("negatives")
    )


def feed_explanation_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every delivery's prediction and top token contributions, appended as the feed streams in."""
    out, ck = _paths(spark, "feed_explanation_stream", work_dir)
    model = prepare_corpus(spark, tables_dir).stand_in_model()
    scored = stand_in_feed_scores(_feed(spark, tables_dir), model).select(
        "feed_seq", "tweet_id", "prediction", "top_pos_tokens", "top_neg_tokens", "explanations"
    )
    await_all(run_append(scored, out, ck))
    return spark.read.parquet(out)


SCORED_FEED_SCHEMA = "tweet_id bigint, created_at timestamp, user string, probability double, prediction double"


def start_feed_scoring(
    feed: DataFrame, model: PipelineModel, out: str, checkpoint: str, available_now: bool = True
):
    """Score each tweet's first delivery and append it to the table at ``out``, once per tweet."""

    def score_batch(first: DataFrame, batch_id: int) -> None:
        scored = score_feed(model, first).select("tweet_id", "created_at", "user", "probability", "prediction")
        write_batch(scored, out, batch_id)

    return start_first_deliveries(feed, checkpoint, score_batch, available_now)


def feed_scoring_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Score each distinct feed tweet with the corpus-trained LR, trained once before the stream starts.

    The fitted model is saved next to the checkpoint, so a restarted stream
    scores with the same model.
    """
    out, ck = _paths(spark, "feed_scoring_stream", work_dir)
    model_path = os.path.join(os.path.dirname(ck), "model")
    if path_exists(spark, model_path):
        model = PipelineModel.load(model_path)
    else:
        model = fit_raw_text_lr(prepare_corpus(spark, tables_dir))
        model.write().overwrite().save(model_path)
    await_all(start_feed_scoring(_feed(spark, tables_dir), model, out, ck))
    return read_or_empty(spark, out, SCORED_FEED_SCHEMA)


# -- keyed prediction table -----------------------------------------------------
PREDICTION_TABLE_SCHEMA = (
    "tweet_id bigint, deliveries bigint, first_arrived_at timestamp, last_arrived_at timestamp, prediction double"
)


def merge_prediction_batch(batch: DataFrame, batch_id: int, table: str, model: LinearWeights) -> None:
    """Merge one feed batch into the keyed prediction table.

    The batch is reduced to one row per tweet and written as the table's
    change set for ``batch_id``; writing the same batch again replaces its
    change set, so re-merging changes nothing.
    """
    scored = stand_in_feed_scores(batch, model)
    delta = scored.groupBy("tweet_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
        F.max("prediction").alias("prediction"),
    )
    delta.write.mode("overwrite").parquet(os.path.join(table, "changes", f"batch_id={batch_id}"))


def read_prediction_table(spark: SparkSession, table: str) -> DataFrame:
    """The keyed prediction table: one row per tweet_id over all merged change sets."""
    changes = read_or_empty(spark, os.path.join(table, "changes"), PREDICTION_TABLE_SCHEMA)
    return changes.groupBy("tweet_id").agg(
        F.sum("deliveries").cast("long").alias("deliveries"),
        F.min("first_arrived_at").alias("first_arrived_at"),
        F.max("last_arrived_at").alias("last_arrived_at"),
        F.max("prediction").alias("prediction"),
    )


def compact_prediction_table(spark: SparkSession, table: str, new_table: str) -> DataFrame:
    """Write the current prediction table as a new table holding one change
    set, so later reads scan one row per tweet; the old table is left as it is.
    Later feed batches can be merged into ``new_table`` with batch ids above 0."""
    read_prediction_table(spark, table).write.mode("overwrite").parquet(os.path.join(new_table, "changes", "batch_id=-1"))
    return read_prediction_table(spark, new_table)


def prediction_table_upsert(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Merge each feed batch into a predictions table keyed by tweet_id."""
    table, ck = _paths(spark, "prediction_table_upsert", work_dir)
    model = prepare_corpus(spark, tables_dir).stand_in_model()
    writer = _feed(spark, tables_dir).writeStream.option("checkpointLocation", ck).foreachBatch(
        lambda batch, batch_id: merge_prediction_batch(batch, batch_id, table, model)
    )
    await_all(writer.trigger(availableNow=True).start())
    return read_prediction_table(spark, table)


# Reference SQL (DuckDB dialect) of the final results of the exact jobs above,
# over ``tweets`` and ``tweet_feed`` views.
_FIRST_DELIVERIES_SQL = "SELECT * FROM tweet_feed QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY feed_seq) = 1"
FEED_DEDUP_SQL = (
    'SELECT feed_seq, arrived_at, tweet_id, created_at, "user", lang, text FROM (' + _FIRST_DELIVERIES_SQL + ")"
)
FEED_LATE_ROWS_SQL = """
SELECT feed_seq, tweet_id, created_at, arrived_at, watermark FROM (
  SELECT *, max(created_at) OVER (ORDER BY feed_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 HOUR
    AS watermark
  FROM tweet_feed)
WHERE created_at IS NOT NULL AND created_at < watermark
"""
FEED_WINDOW_VOLUME_SQL = """
SELECT date_trunc('hour', created_at) AS window_start, count(*) AS deliveries, count(DISTINCT tweet_id) AS tweets
FROM tweet_feed WHERE created_at IS NOT NULL GROUP BY 1
"""
FEED_WINDOW_USER_ACTIVITY_SQL = """
SELECT time_bucket(INTERVAL 10 MINUTE, arrived_at) AS window_start, "user", count(*) AS deliveries
FROM tweet_feed GROUP BY 1, 2
"""
FEED_WINDOW_TOP_TOKENS_SQL = f"""
WITH toks AS (
  SELECT date_trunc('hour', created_at) AS window_start, unnest({DUCKDB_CLEAN_TOKENS}) AS token
  FROM ({_FIRST_DELIVERIES_SQL}) WHERE created_at IS NOT NULL),
counts AS (SELECT window_start, token, count(*) AS occurrences FROM toks GROUP BY window_start, token)
SELECT window_start, rank::INTEGER AS rank, token, occurrences FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY occurrences DESC, token) AS rank FROM counts)
WHERE rank <= 10
"""
_FEED_SCORES_CTES_SQL = (
    CORPUS_CTES_SQL
    + f""",
feed AS (SELECT *, {DUCKDB_CLEAN_TOKENS} AS ftoks FROM tweet_feed),
feed_occ AS (SELECT feed_seq, unnest(ftoks) AS token FROM feed),
feed_tf AS (
  SELECT o.feed_seq, v.term_index, v.token, count(*) AS tf
  FROM feed_occ o JOIN vocab v ON o.token = v.token GROUP BY o.feed_seq, v.term_index, v.token),
feed_contrib AS (
  SELECT t.feed_seq, t.term_index, t.token, (t.tf * i.idf) * w.weight AS contribution
  FROM feed_tf t JOIN idf i ON t.term_index = i.term_index JOIN weights w ON t.term_index = w.term_index),
feed_expl AS (
  SELECT feed_seq, sum(contribution) AS score,
    list_slice(list(struct_pack(token := token, contribution := contribution)
      ORDER BY abs(contribution) DESC, term_index), 1, 10) AS explanations
  FROM feed_contrib GROUP BY feed_seq),
feed_scored AS (
  SELECT f.feed_seq, f.tweet_id, f.created_at, f.arrived_at,
    CASE WHEN coalesce(e.score, 0.0) > 0 THEN 1.0 ELSE 0.0 END AS prediction,
    coalesce(e.explanations, []) AS explanations
  FROM feed f LEFT JOIN feed_expl e ON f.feed_seq = e.feed_seq)
"""
)
FEED_EXPLANATION_STREAM_SQL = (
    "WITH "
    + _FEED_SCORES_CTES_SQL
    + """SELECT feed_seq, tweet_id, prediction,
  list_slice(list_transform(list_filter(explanations, lambda x: x.contribution > 0), lambda x: x.token), 1, 5) AS top_pos_tokens,
  list_slice(list_transform(list_filter(explanations, lambda x: x.contribution < 0), lambda x: x.token), 1, 5) AS top_neg_tokens,
  explanations
FROM feed_scored"""
)
FEED_WINDOW_POLARITY_COUNTS_SQL = (
    "WITH "
    + _FEED_SCORES_CTES_SQL
    + """SELECT date_trunc('hour', created_at) AS window_start,
  count(*) FILTER (WHERE prediction = 1.0) AS positives, count(*) FILTER (WHERE prediction = 0.0) AS negatives
FROM (SELECT * FROM feed_scored QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY feed_seq) = 1)
WHERE created_at IS NOT NULL
GROUP BY 1"""
)
PREDICTION_TABLE_UPSERT_SQL = (
    "WITH "
    + _FEED_SCORES_CTES_SQL
    + """SELECT tweet_id, count(*) AS deliveries, min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
  max(prediction) AS prediction
FROM feed_scored GROUP BY tweet_id"""
)
