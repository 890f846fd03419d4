"""Queries over raw export files: validation, ingest and keyed merging."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.functions.text import clean_tokens
from textlens.operators.prepare import is_clean
from textlens.plans.corpus import job_dir, prepare_corpus
from textlens.sources.exports import (
    EXPORT_HEADER,
    file_inventory,
    ingest_exports,
    next_increment,
    parse_exports,
    read_corpus_table,
    scan_labeled_csv,
    with_numeric_id,
    write_increment,
)
from textlens.sources.tables import read_exports


def export_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, encoding, line ends and header line of every raw export file, before parsing."""
    return file_inventory(read_exports(spark, tables_dir))


def scan_tweet_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of the export files in six text columns, with its file and export time."""
    return scan_labeled_csv(read_exports(spark, tables_dir))


def ingest_tweet_exports(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean and label every export record and write the labelled corpus table."""
    return ingest_exports(read_exports(spark, tables_dir), job_dir(spark, "ingest_tweet_exports", output_dir))


def merge_exports(files: DataFrame, table: str) -> DataFrame:
    """Merge export files into the corpus table at ``table``, keyed by tweet id.

    All files go in as one increment; the table read back holds, for every id,
    the record of the newest file that has it. Records without a numeric id go
    to ``<table>_rejected``.
    """
    spark = files.sparkSession
    keyed, rejected = with_numeric_id(parse_exports(files).drop("width"))
    increment = next_increment(spark, table)
    write_increment(rejected, f"{table}_rejected", increment, keyed=False)
    write_increment(keyed, table, increment)
    return read_corpus_table(spark, table)


def incremental_corpus_upsert(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """The corpus table after merging every export file, the newest file's record winning."""
    return merge_exports(read_exports(spark, tables_dir), table or os.path.join(job_dir(spark, "incremental_corpus_upsert"), "corpus"))


def corpus_vs_export_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label balance and vocabulary of every export file beside the corpus's, to tell
    when new exports no longer look like what the models were trained on."""
    corpus = prepare_corpus(spark, tables_dir)
    vocabulary = corpus.features.vocabulary_frame(spark).select("token", F.lit(1).alias("known"))
    share_positive = corpus.rows.agg(F.avg("label")).first()[0]
    held_out = corpus.side("test").select(F.explode("tokens_clean").alias("token")).groupBy("token").agg(F.count("*").alias("n"))
    known_share = held_out.join(vocabulary, "token", "left").agg(F.coalesce(F.sum(F.col("n") * F.coalesce("known", F.lit(0))), F.lit(0)) / F.sum("n")).first()[0]

    files = read_exports(spark, tables_dir)
    clean = parse_exports(files).where(is_clean()).select("file_name", (F.col("target") == "4").cast("double").alias("label"), clean_tokens("text").alias("tokens"))
    labels = clean.groupBy("file_name").agg(F.count("*").alias("rows"), F.avg("label").alias("share_positive"))
    counts = clean.select("file_name", F.explode("tokens").alias("token")).groupBy("file_name", "token").agg(F.count("*").alias("n"))
    seen = corpus.rows.select(F.explode("tokens_clean").alias("token")).distinct().withColumn("seen", F.lit(1))
    tokens = counts.join(vocabulary, "token", "left").join(seen, "token", "left").groupBy("file_name").agg(
        F.sum("n").alias("tokens"),
        (F.sum(F.col("n") * F.coalesce("known", F.lit(0))) / F.sum("n")).alias("known_share"),
        F.sum(F.when(F.col("seen").isNull(), 1).otherwise(0)).alias("new_terms"),
    )
    none = F.lit(0).cast("long")
    return files.select("file_name").join(labels, "file_name", "left").join(tokens, "file_name", "left").select(
        "file_name",
        F.coalesce("rows", none).alias("rows"),
        "share_positive",
        F.lit(share_positive).cast("double").alias("corpus_share_positive"),
        F.coalesce("tokens", none).alias("tokens"),
        "known_share",
        F.lit(known_share).cast("double").alias("corpus_known_share"),
        F.coalesce("new_terms", none).alias("new_terms"),
    )


# Reference SQL (DuckDB dialect) of export_file_inventory over a ``tweet_exports``
# view, computed on the hex form of the bytes (two hex digits per byte).
_HEADER_HEX = EXPORT_HEADER.encode().hex().upper()
EXPORT_FILE_INVENTORY_SQL = f"""
SELECT file_name, octet_length(content) AS bytes,
  try(decode(content)) IS NOT NULL AS valid_utf8,
  len(list_filter(regexp_extract_all(hex(content), '..'), lambda x: x = '0A')) AS line_feeds,
  regexp_matches(hex(content), '^(..)*0D0A') AS crlf,
  (hex(content) = '{_HEADER_HEX}' OR hex(content) = '{_HEADER_HEX}0D'
    OR starts_with(hex(content), '{_HEADER_HEX}0A') OR starts_with(hex(content), '{_HEADER_HEX}0D0A')) AS header_first
FROM tweet_exports
"""
