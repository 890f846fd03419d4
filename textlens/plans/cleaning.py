"""Queries over the raw corpus: projections, filters, labelling and the split.

Each function takes the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from textlens.operators import prepare
from textlens.plans.corpus import job_dir
from textlens.sources.tables import read_raw_tweets


def drop_metadata_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus without id, date and flag."""
    return prepare.drop_metadata_columns(read_raw_tweets(spark, tables_dir))


def filter_null_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus rows whose text is present (empty and blank text stay)."""
    return prepare.filter_null_text(read_raw_tweets(spark, tables_dir))


def filter_empty_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus rows with at least one character of text (blank text stays)."""
    return prepare.filter_empty_text(read_raw_tweets(spark, tables_dir))


def filter_polarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus rows whose polarity code is exactly '0' or '4'."""
    return prepare.filter_polarity(read_raw_tweets(spark, tables_dir))


def binarize_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every corpus row with a numeric label: 1.0 for '4', else 0.0."""
    return prepare.binarize_label(read_raw_tweets(spark, tables_dir))


def clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean labelled rows: ``doc_id, target, user, text, label``."""
    return prepare.clean_corpus(read_raw_tweets(spark, tables_dir))


def train_test_split(spark: SparkSession, tables_dir: str, seed: int = 42, train_percent: int = 70) -> DataFrame:
    """Clean rows with their side of the seeded, partitioning-independent split."""
    rows = prepare.with_split(clean_rows(spark, tables_dir), "doc_id", seed, train_percent)
    return rows.select("doc_id", "user", "text", "label", "split")


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of clean labelled rows, repeats counted."""
    return prepare.row_count(clean_rows(spark, tables_dir))


def bounded_sample(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """A preview of at most ``n`` clean rows, in no defined order."""
    return prepare.bounded_sample(clean_rows(spark, tables_dir), n)


def clean_corpus_table(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the labelled table the models train on and return it, read back.

    The kept row count is reported in the write's ``_rows`` side file.
    """
    out = job_dir(spark, "clean_corpus_table", output_dir)
    table = os.path.join(out, "labelled")
    clean_rows(spark, tables_dir).write.mode("overwrite").parquet(table)
    written = spark.read.parquet(table)
    n = written.count()
    spark.createDataFrame([(n,)], "rows bigint").coalesce(1).write.mode("overwrite").json(os.path.join(out, "_rows"))
    return written


def quarantine_bad_rows(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write clean rows to the labelled table and rejected rows, with why, to a
    quarantine table; return the quarantine table, read back.

    Clean plus quarantined rows always add up to the input rows.
    """
    out = job_dir(spark, "quarantine_bad_rows", output_dir)
    raw = read_raw_tweets(spark, tables_dir)
    prepare.clean_corpus(raw).write.mode("overwrite").parquet(os.path.join(out, "labelled"))
    prepare.quarantine_rows(raw).write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    return spark.read.parquet(os.path.join(out, "quarantine"))


# Reference SQL (DuckDB dialect) of the queries above, over a ``tweets`` view.
DROP_METADATA_COLUMNS_SQL = 'SELECT target, "user", text FROM tweets'
FILTER_NULL_TEXT_SQL = 'SELECT target, id, date, flag, "user", text FROM tweets WHERE text IS NOT NULL'
FILTER_EMPTY_TEXT_SQL = 'SELECT target, id, date, flag, "user", text FROM tweets WHERE length(text) > 0'
FILTER_POLARITY_SQL = "SELECT target, id, date, flag, \"user\", text FROM tweets WHERE target IN ('0', '4')"
BINARIZE_LABEL_SQL = (
    "SELECT target, id, date, flag, \"user\", text, CASE WHEN target = '4' THEN 1.0 ELSE 0.0 END::DOUBLE AS label FROM tweets"
)
CLEAN_ROWS_SQL = (
    "SELECT id AS doc_id, target, \"user\", text, CASE WHEN target = '4' THEN 1.0 ELSE 0.0 END::DOUBLE AS label "
    "FROM tweets WHERE text IS NOT NULL AND length(text) > 0 AND target IN ('0', '4')"
)
TRAIN_TEST_SPLIT_SQL = (
    "SELECT doc_id, \"user\", text, label, "
    "CASE WHEN ('0x' || substr(md5('42:' || doc_id), 1, 8))::BIGINT % 100 < 70 THEN 'train' ELSE 'test' END AS split "
    f"FROM ({CLEAN_ROWS_SQL})"
)
ROW_COUNT_SQL = f"SELECT count(*) AS n FROM ({CLEAN_ROWS_SQL})"
QUARANTINE_ROWS_SQL = (
    "SELECT target, id, date, flag, \"user\", text, "
    "CASE WHEN text IS NULL THEN 'null_text' WHEN length(text) = 0 THEN 'empty_text' ELSE 'bad_target' END AS reason "
    "FROM tweets WHERE NOT (text IS NOT NULL AND length(text) > 0 AND target IN ('0', '4'))"
)
