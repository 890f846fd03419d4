"""Stateful operators over the feed stream.

Every operator here gives the same final result as the batch query over the
whole feed, whatever the micro-batch boundaries are, and survives restarts
through Spark's checkpointed state.
"""

from __future__ import annotations

import math
import os
from urllib.parse import unquote

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from textlens.sources.tables import FEED_SCHEMA


def first_seen_updates(feed: DataFrame) -> DataFrame:
    """Per tweet_id: its smallest feed_seq so far with the file it lies in, and the
    micro-batch times at which it was first and last seen.

    Run it as a streaming aggregate in update mode. The state per tweet is a
    few values, not the tweet's row. ``current_timestamp()`` is the
    micro-batch's time, which Spark records in its offset log, so a replayed
    batch sees the same value. ``min``/``max`` are JVM aggregates with map-side
    partial aggregation: no Python runs per key.
    """
    return (
        feed.select("tweet_id", F.struct("feed_seq", "_metadata.file_path").alias("_place"), F.current_timestamp().alias("_batch_time"))
        .groupBy("tweet_id")
        .agg(
            F.min("_place").alias("_first"),
            F.min("_batch_time").alias("_first_seen"),
            F.max("_batch_time").alias("_last_seen"),
        )
    )


def newly_seen_keys(updates: DataFrame) -> DataFrame:
    """From one batch of :func:`first_seen_updates`, ``tweet_id, feed_seq, file_path``
    of the first delivery of each tweet seen for the first time in that batch.

    Within the batch the smallest feed_seq wins; a redelivery of a tweet seen in
    an earlier batch updates its key but is dropped here, so across all batches
    every tweet_id appears exactly once.
    """
    return updates.where(F.col("_first_seen") == F.col("_last_seen")).select("tweet_id", "_first.*")


def rows_for_keys(spark: SparkSession, keys: DataFrame) -> DataFrame:
    """The feed rows with these ``(tweet_id, feed_seq)`` keys, read from the files
    that hold them. No other file of the feed is listed or opened."""
    files = [unquote(row.file_path) for row in keys.select("file_path").distinct().collect()]
    if not files:
        return spark.createDataFrame([], FEED_SCHEMA)
    rows = spark.read.schema(FEED_SCHEMA).parquet(*files)
    return rows.join(keys, ["tweet_id", "feed_seq"], "left_semi").select(*FEED_SCHEMA.names)


def start_first_deliveries(feed: DataFrame, checkpoint: str, handle_batch, available_now: bool = True):
    """Run ``handle_batch(first_deliveries, batch_id)`` for each micro-batch of
    the feed, a stream of files.

    The stream's state holds a few values per tweet; the full rows of the
    tweets first seen in a batch are fetched from that batch's files.
    """
    spark = feed.sparkSession

    def on_batch(updates: DataFrame, batch_id: int) -> None:
        # Persist so the stateful batch plan is evaluated once.
        keys = newly_seen_keys(updates).persist()
        try:
            handle_batch(rows_for_keys(spark, keys), batch_id)
        finally:
            keys.unpersist()

    writer = (
        first_seen_updates(feed)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(on_batch)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def distinct_per_window(feed: DataFrame, window_col: str) -> DataFrame:
    """One row per (window, tweet_id): counting these gives distinct tweets per window."""
    return feed.dropDuplicates([window_col, "tweet_id"])


# Schema of the running-maximum state carried between micro-batches.
LATE_STATE_SCHEMA = "max_created_at timestamp"
LATE_ROWS_SCHEMA = "feed_seq bigint, tweet_id bigint, created_at timestamp, arrived_at timestamp, watermark timestamp"


# Upper bound on prefix-scan blocks per batch: the block table is broadcast and
# scanned in one task, so its size must not grow with the data.
MAX_BLOCKS = 100_000
ROWS_PER_BLOCK = 1_000_000


def late_rows_in_batch(
    batch: DataFrame, previous_max, allowance: str = "1 hour", rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Deliveries of one batch whose created_at is behind their watermark.

    A delivery's watermark is the latest created_at among deliveries with a
    smaller feed_seq, minus ``allowance``. The running maximum is a two-level
    prefix scan: the batch is cut by approximate quantiles of feed_seq into blocks
    of about ``rows_per_block`` rows, however its numbers are spread (and never
    more than ``MAX_BLOCKS`` blocks); a window partitioned by block gives the running
    maximum inside each block, and the small table of block maxima gives the
    maximum of all earlier blocks. No step funnels the batch through one task,
    and the broadcast block table is bounded by ``MAX_BLOCKS`` rows.
    ``previous_max`` carries the maximum over earlier batches.
    """
    n = batch.count()
    if not n:
        return batch.select("feed_seq", "tweet_id", "created_at", "arrived_at", F.lit(None).cast("timestamp").alias("watermark")).limit(0)
    n_blocks = min(MAX_BLOCKS, -(-n // rows_per_block))
    cuts = batch.approxQuantile("feed_seq", [at / n_blocks for at in range(1, n_blocks)], 0.1 / n_blocks) if n_blocks > 1 else []
    splits = [-math.inf, *sorted(set(cuts)), math.inf]
    rows = Bucketizer(splits=splits, inputCol="feed_seq", outputCol="_block").transform(batch) if cuts else batch.withColumn("_block", F.lit(0.0))
    in_block = Window.partitionBy("_block").orderBy("feed_seq").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_in_block_max", F.max("created_at").over(in_block))
    blocks = rows.groupBy("_block").agg(F.max("created_at").alias("_block_max"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = blocks.withColumn("_before_max", F.max("_block_max").over(before)).select("_block", "_before_max")
    joined = rows.join(F.broadcast(prefix), "_block")
    prev = F.lit(previous_max).cast("timestamp") if previous_max is not None else F.lit(None).cast("timestamp")
    running = F.greatest(prev, F.col("_before_max"), F.col("_in_block_max"))
    watermark = running - F.expr(f"INTERVAL {allowance}")
    return (
        joined.withColumn("watermark", watermark)
        .where(F.col("created_at").isNotNull() & (F.col("created_at") < F.col("watermark")))
        .select("feed_seq", "tweet_id", "created_at", "arrived_at", "watermark")
    )


def route_late_rows(
    spark: SparkSession, batch: DataFrame, batch_id: int, out_path: str, state_path: str, allowance: str = "1 hour"
) -> None:
    """foreachBatch body: write this batch's late deliveries and the new running maximum.

    Both writes go to ``batch_id=N`` folders and the state read is that of
    batch N-1, so replaying a batch after a failure rewrites the same output.
    """
    previous_max = None
    if batch_id > 0:
        prev = spark.read.schema(LATE_STATE_SCHEMA).parquet(os.path.join(state_path, f"batch_id={batch_id - 1}"))
        row = prev.first()
        previous_max = row["max_created_at"] if row else None
    batch = batch.persist()
    try:
        late_rows_in_batch(batch, previous_max, allowance).write.mode("overwrite").parquet(
            os.path.join(out_path, f"batch_id={batch_id}")
        )
        batch_max = batch.agg(F.max("created_at").alias("m")).first()["m"]
        candidates = [v for v in (previous_max, batch_max) if v is not None]
        new_max = max(candidates) if candidates else None
        spark.createDataFrame([(new_max,)], LATE_STATE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(state_path, f"batch_id={batch_id}")
        )
    finally:
        batch.unpersist()


def hourly_window(col: str) -> F.Column:
    """Start of the UTC hour holding ``col`` (tumbling windows are epoch-aligned)."""
    return F.window(col, "1 hour")["start"]


MICROS_PER_DAY = 86_400_000_000


def utc_day(col: str) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(col)) / F.lit(MICROS_PER_DAY)).cast("int"))
