"""The operators over a folder of corpus tables, with production settings.

Each function takes ``(spark, tables_dir)``; the folder holds the Parquet tables
``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality),
``embeddings`` (vec_id, embedding, label) and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.llm import classifier, leaks, licenses, line_dedup, mixing, outliers, packing, pivots, repeats, search, simhash, surrogates


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def ranks_file() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def source_tree() -> dict:
    """Domain, language and source; the domain is a source's name up to its first digit."""
    return {"domain": F.regexp_extract("source", r"^[^0-9]*", 0), "lang": F.col("lang"), "source": F.col("source")}


# What each part of the tree should weigh in training; parts that are not named weigh 1.
TARGET_WEIGHTS = {("src", "en"): 4.0, ("src", "de"): 2.0, ("src", "fr"): 2.0, ("src", "es"): 2.0}


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return licenses.license_scan(read_table(spark, tables_dir, "documents"), licenses.known_licenses(spark))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    found = pivots.linked_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", "label", threshold=0.98)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_dedup.without_repeated_lines(read_table(spark, tables_dir, "documents"))


def documents_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set ``SURROGATE_KEY`` to get the same surrogates in every run; else each run draws a key."""
    return surrogates.with_surrogates(read_table(spark, tables_dir, "documents"), key=os.environ.get("SURROGATE_KEY") or secrets.token_hex())


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return simhash.simhash_groups(read_table(spark, tables_dir, "documents"), shingle_words=3, max_distance=2)


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outliers.quality_verdicts(read_table(spark, tables_dir, "documents"))


def training_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    documents = read_table(spark, tables_dir, "documents")
    return mixing.mix(documents, source_tree(), mixing.word_count(F.col("text")), budget_share=1.0, weights=TARGET_WEIGHTS, epochs=4)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return packing.packing_digest(read_table(spark, tables_dir, "documents"), ranks_file(), capacity=2048)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return classifier.site_quality(*tables, host=F.col("source"), path=F.col("lang"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeats.repeats_digest(read_table(spark, tables_dir, "documents"), length=400)


def documents_like_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.top_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), k=10)


def documents_with_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaks.leak_digest(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), window=10)
