"""Stream sources and restart-safe sinks for the incoming tweet feed.

* Append results go to a Parquet file sink; its commit log and the query's
  checkpoint make the output exactly-once across stops and restarts.
* Updating aggregates go to an *update log*: each micro-batch writes the rows
  it changed into its own ``batch_id=N`` folder, overwriting that folder if the
  batch is replayed after a failure. The current table is the newest row per
  key, so a replayed batch never duplicates anything.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.sources.tables import FEED_SCHEMA, unless_missing


def _watchable(path: str) -> str:
    """A path a file stream source can watch: folders as they are, a single
    local file through a glob that matches only that file."""
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The tweet feed as a stream of Parquet files, oldest files first."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_watchable(path))


def run_append(df: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Append a stream to a Parquet table; returns the started query."""
    writer = df.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
    writer = writer.outputMode("append")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def write_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    """Idempotently write one micro-batch's rows to ``path/batch_id=N``."""
    batch.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))


def run_update_log(df: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Run an aggregating stream in update mode into an update log at ``out_path``."""
    writer = (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: write_batch(batch, out_path, batch_id))
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_update_log(spark: SparkSession, path: str, keys: list[str], schema=None) -> DataFrame:
    """The current table of an update log: for each key, its row from the newest batch."""
    log = spark.read.parquet(path) if schema is None else unless_missing(lambda: spark.read.parquet(path))
    if log is None:
        return spark.createDataFrame([], schema)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    # max_by is partially aggregated: after a sort by key, each task hands on one row per key.
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def await_all(*queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
