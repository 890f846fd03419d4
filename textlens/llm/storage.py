"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``; its warehouse where none is set."""
    return (spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


# Whether Spark deletes a query's shuffle files when the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(frame: DataFrame) -> DataFrame:
    """The rows written as a table in the shared folder and read back.

    This cuts the lineage: an executor lost later costs a re-read, not a
    recomputation. The shuffle files behind the rows are not needed after that and go
    at once. Tables stay until whoever owns the folder clears it.
    """
    settings = frame.sparkSession.conf
    path = f"{shared_folder(frame.sparkSession)}/textlens-{uuid4().hex}"
    before = settings.get(SHUFFLE_CLEANUP, "false")
    settings.set(SHUFFLE_CLEANUP, "true")
    try:
        frame.write.parquet(path)
    finally:
        settings.set(SHUFFLE_CLEANUP, before)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
