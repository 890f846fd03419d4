"""Feed streams: final results match reference SQL, across batches and restarts."""

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import tables_dir
from textlens.sources.tables import FEED_SCHEMA, read_feed
from textlens.streaming import jobs as streams
from textlens.streaming.operators import late_rows_in_batch
from textlens.streaming.sinks import await_all, read_feed_stream

CASES = {
    "feed_dedup_stream": (streams.feed_dedup_stream, streams.FEED_DEDUP_SQL),
    "feed_late_rows": (streams.feed_late_rows, streams.FEED_LATE_ROWS_SQL),
    "feed_window_volume": (streams.feed_window_volume, streams.FEED_WINDOW_VOLUME_SQL),
    "feed_window_user_activity": (streams.feed_window_user_activity, streams.FEED_WINDOW_USER_ACTIVITY_SQL),
    "feed_window_top_tokens": (streams.feed_window_top_tokens, streams.FEED_WINDOW_TOP_TOKENS_SQL),
    "feed_window_polarity_counts": (streams.feed_window_polarity_counts, streams.FEED_WINDOW_POLARITY_COUNTS_SQL),
    "feed_explanation_stream": (streams.feed_explanation_stream, streams.FEED_EXPLANATION_STREAM_SQL),
    "prediction_table_upsert": (streams.prediction_table_upsert, streams.PREDICTION_TABLE_UPSERT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_reference_sql(spark, name):
    folder = tables_dir("odd")
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder), sql, folder)


def _landing(spark, folder, n_files):
    """Split the feed into ``n_files`` arrival files in feed_seq order, each
    with a later modification time, as a landing folder would receive them."""
    land = tempfile.mkdtemp(prefix="run-land-")
    feed = read_feed(spark, folder)
    bounds = feed.agg(F.min("feed_seq"), F.max("feed_seq")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // n_files + 1
    for i in range(n_files):
        part = feed.where((F.col("feed_seq") >= lo + i * step) & (F.col("feed_seq") < lo + (i + 1) * step))
        tmp = os.path.join(land, f"_tmp{i}")
        part.coalesce(1).write.parquet(tmp)
        [name] = [f for f in os.listdir(tmp) if f.endswith(".parquet")]
        target = os.path.join(land, f"feed_{i:04d}.parquet")
        os.rename(os.path.join(tmp, name), target)
        os.utime(target, (1_000_000 + i, 1_000_000 + i))
    return land


def test_first_delivery_survives_batches_and_restart(spark):
    folder = tables_dir("odd")
    land = _landing(spark, folder, 6)
    work = tempfile.mkdtemp(prefix="run-dedup-")
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    # First run stops after two files; the restart picks up the rest.
    q = streams.start_feed_dedup(read_feed_stream(spark, land, 1), out, ck, available_now=False)
    deadline = time.time() + 180
    while time.time() < deadline and not (q.lastProgress and q.lastProgress["batchId"] >= 1):
        time.sleep(0.2)
    q.stop()
    partial = streams.read_first_deliveries(spark, out).count()
    assert partial < spark.read.parquet(land).dropDuplicates(["tweet_id"]).count()
    await_all(streams.start_feed_dedup(read_feed_stream(spark, land, 1), out, ck))
    assert_same_rows(streams.read_first_deliveries(spark, out), streams.FEED_DEDUP_SQL, folder)


def test_late_rows_across_batches(spark):
    folder = tables_dir("odd")
    land = _landing(spark, folder, 5)
    work = tempfile.mkdtemp(prefix="run-late-")
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    await_all(streams.start_feed_late_rows(spark, read_feed_stream(spark, land, 1), out, ck))
    got = spark.read.parquet(out).drop("batch_id")
    assert_same_rows(got, streams.FEED_LATE_ROWS_SQL, folder)


def test_first_delivery_prefers_smallest_feed_seq_within_a_batch(spark):
    # Made-up feed rows: tweet 7 is delivered three times in one batch, tweet 8
    # once with NULL text; a second batch redelivers tweet 7.
    batch0 = [
        (5, None, 7, None, "u", None, "late copy"),
        (2, None, 7, None, "u", None, "first"),
        (9, None, 7, None, "u", None, "later copy"),
        (3, None, 8, None, "v", "en", None),
    ]
    batch1 = [(12, None, 7, None, "u", None, "redelivered")]
    land = tempfile.mkdtemp(prefix="run-small-")
    for i, rows in enumerate((batch0, batch1)):
        tmp = os.path.join(land, f"_b{i}")
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(tmp)
        [name] = [f for f in os.listdir(tmp) if f.endswith(".parquet")]
        target = os.path.join(land, f"b{i}.parquet")
        os.rename(os.path.join(tmp, name), target)
        os.utime(target, (1_000_000 + i, 1_000_000 + i))
    work = tempfile.mkdtemp(prefix="run-first-")
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    await_all(streams.start_feed_dedup(read_feed_stream(spark, land, 1), out, ck))
    got = sorted((r["tweet_id"], r["feed_seq"], r["text"]) for r in streams.read_first_deliveries(spark, out).collect())
    assert got == [(7, 2, "first"), (8, 3, None)]


def test_later_batches_do_not_open_earlier_files(spark):
    land, work = _landing(spark, tables_dir("odd"), 4), tempfile.mkdtemp(prefix="run-files-")
    later = [os.path.join(land, f"feed_{i:04d}.parquet") for i in (2, 3)]
    for path in later:
        os.rename(path, path + ".waiting")
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    await_all(streams.start_feed_dedup(read_feed_stream(spark, land, 1), out, ck))
    for i in (0, 1):  # made unreadable: opening one of them again would fail
        with open(os.path.join(land, f"feed_{i:04d}.parquet"), "wb") as file:
            file.write(b"no longer a table")
        os.utime(file.name, (1_000_000 + i, 1_000_000 + i))
    for path in later:
        os.rename(path + ".waiting", path)
    await_all(streams.start_feed_dedup(read_feed_stream(spark, land, 1), out, ck))
    assert_same_rows(streams.read_first_deliveries(spark, out), streams.FEED_DEDUP_SQL, tables_dir("odd"))


def test_late_rows_blocks_follow_gaps_in_the_numbers(spark):
    """Made-up deliveries, the last of which has a far higher number."""
    rows = [(k if k < 99 else 10**15, k, dt.datetime(2026, 7, 6, 12 if k % 3 else 1, k % 60)) for k in range(100)]
    feed = spark.createDataFrame(rows, "feed_seq long, tweet_id long, created_at timestamp").withColumn("arrived_at", F.col("created_at"))
    late = [late_rows_in_batch(feed, None, rows_per_block=size).orderBy("feed_seq").collect() for size in (10**9, 10)]
    assert late[0] == late[1] and len(late[0]) == 33


def test_late_rows_match_with_small_blocks(spark):
    """Many small blocks give the same answer as one block (made-up block size)."""
    folder = tables_dir("odd")
    feed = read_feed(spark, folder)
    one = late_rows_in_batch(feed, None, rows_per_block=10**9)
    many = late_rows_in_batch(feed, None, rows_per_block=7)
    assert sorted(one.collect()) == sorted(many.collect())
    assert_same_rows(many, streams.FEED_LATE_ROWS_SQL, folder)


def test_utc_day_ignores_session_time_zone(spark):
    from textlens.streaming.operators import utc_day

    df = spark.createDataFrame([("2026-07-06 23:30:00",)], "s string").selectExpr("to_timestamp(s) AS ts")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        # 2026-07-07 05:30 UTC is still July 6 in Los Angeles.
        shifted = spark.createDataFrame([(1,)], "x int").selectExpr("timestamp_micros(1783402200000000) AS ts")
        assert str(shifted.select(utc_day("ts")).first()[0]) == "2026-07-07"
        assert str(shifted.selectExpr("to_date(ts)").first()[0]) == "2026-07-06"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert str(df.select(utc_day("ts")).first()[0]) == "2026-07-06"


def test_prediction_table_compaction(spark):
    folder = tables_dir("odd")
    work = tempfile.mkdtemp(prefix="run-pred-")
    table = streams.prediction_table_upsert(spark, folder, work_dir=work)
    before = sorted(tuple(r) for r in table.collect())
    compacted = streams.compact_prediction_table(spark, os.path.join(work, "output"), os.path.join(work, "compacted"))
    assert sorted(tuple(r) for r in compacted.collect()) == before


def test_remerging_a_batch_changes_nothing(spark):
    from textlens.plans.corpus import prepare_corpus

    folder = tables_dir("odd")
    model = prepare_corpus(spark, folder).stand_in_model()
    table = os.path.join(tempfile.mkdtemp(prefix="run-merge-"), "predictions")
    feed = read_feed(spark, folder)
    first, second = feed.where("feed_seq % 2 = 0"), feed.where("feed_seq % 2 = 1")
    streams.merge_prediction_batch(first, 0, table, model)
    streams.merge_prediction_batch(second, 1, table, model)
    once = sorted(tuple(r) for r in streams.read_prediction_table(spark, table).collect())
    streams.merge_prediction_batch(second, 1, table, model)
    assert sorted(tuple(r) for r in streams.read_prediction_table(spark, table).collect()) == once
    assert_same_rows(streams.read_prediction_table(spark, table), streams.PREDICTION_TABLE_UPSERT_SQL, folder)


def test_restarted_scoring_stream_reuses_model_and_rows(spark):
    folder = tables_dir("odd")
    work = tempfile.mkdtemp(prefix="run-score-")
    first = sorted(tuple(r) for r in streams.feed_scoring_stream(spark, folder, work_dir=work).collect())
    assert os.path.isdir(os.path.join(work, "model"))
    again = sorted(tuple(r) for r in streams.feed_scoring_stream(spark, folder, work_dir=work).collect())
    assert again == first
    assert len({r[0] for r in first}) == len(first)


def test_user_activity_with_an_arrival_watermark(spark):
    """A watermark on arrival time drops no delivery from a feed read in one batch."""
    folder = tables_dir("odd")
    work = tempfile.mkdtemp(prefix="run-activity-")
    got = streams.feed_window_user_activity(spark, folder, work_dir=work, late_allowance="1 hour")
    assert_same_rows(got, streams.FEED_WINDOW_USER_ACTIVITY_SQL, folder)
