"""Readers for the corpus, feed and export tables stored as Parquet.

Each reader takes the folder holding the tables and selects columns by name,
so Spark prunes unused columns at the Parquet scan and pushes filters down.
"""

from __future__ import annotations

import os

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Column layout of the six-field headerless tweet export, in file order.
RAW_COLUMNS = ("target", "id", "date", "flag", "user", "text")

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_seq", T.LongType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
        T.StructField("tweet_id", T.LongType(), True),
        T.StructField("created_at", T.TimestampType(), True),
        T.StructField("user", T.StringType(), True),
        T.StructField("lang", T.StringType(), True),
        T.StructField("text", T.StringType(), True),
    ]
)

EXPORTS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("exported_at", T.TimestampType(), True),
        T.StructField("content", T.BinaryType(), True),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_raw_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled corpus in export layout: six nullable string columns."""
    return spark.read.parquet(table_path(tables_dir, "tweets")).select(*RAW_COLUMNS)


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed of unlabelled tweet deliveries, as a batch table."""
    return spark.read.parquet(table_path(tables_dir, "tweet_feed")).select(*FEED_SCHEMA.names)


def read_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw export files, one row per file with its bytes."""
    return spark.read.parquet(table_path(tables_dir, "tweet_exports")).select(*EXPORTS_SCHEMA.names)


def unless_missing(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns; None if its path does not exist. Every other error,
    such as denied access or a damaged file, is raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A Parquet table with the columns of ``schema``; no rows if it does not exist yet."""
    empty = spark.createDataFrame([], schema)
    found = unless_missing(lambda: spark.read.parquet(path))
    return empty if found is None else found.select(*empty.columns)


def path_exists(spark: SparkSession, path: str) -> bool:
    return unless_missing(lambda: spark.read.format("binaryFile").load(path)) is not None
