"""Queries over text features: tokens, vocabulary, term frequencies, IDF, TF-IDF."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.functions.text import ENGLISH_STOP_WORDS, TOKEN_PATTERN, clean_tokens, tokens
from textlens.operators.features import term_entries, token_statistics, vocabulary_coverage, with_term_names
from textlens.plans.corpus import (
    DUCKDB_CLEAN_TOKENS,
    duckdb_string_list,
    labelled_rows,
    prepare_corpus,
    with_corpus_ctes,
)
from textlens.sources.tables import read_feed, read_raw_tweets


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case word tokens of every corpus row."""
    raw = read_raw_tweets(spark, tables_dir)
    return raw.select(F.col("id").alias("doc_id"), tokens("text").alias("tokens"))


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every corpus row without English stop words."""
    raw = read_raw_tweets(spark, tables_dir)
    return raw.select(F.col("id").alias("doc_id"), clean_tokens("text").alias("tokens_clean"))


def build_vocabulary(spark: SparkSession, tables_dir: str, vocab_size: int = 50_000, min_df: int = 5) -> DataFrame:
    """The fitted vocabulary: ``term_index, token, term_count, doc_freq``."""
    return prepare_corpus(spark, tables_dir, vocab_size, min_df).features.vocabulary_frame(spark)


def idf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverse document frequency of every vocabulary term over the training rows."""
    return prepare_corpus(spark, tables_dir).features.idf_frame(spark)


def term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clean row and vocabulary term present: the term's count in the row."""
    corpus = prepare_corpus(spark, tables_dir)
    tf = corpus.features.count_stage("tf").transform(corpus.rows).select("doc_id", "split", "tf")
    long = term_entries(tf, "tf", "tf")
    return with_term_names(long, corpus.features).select(
        "doc_id", "split", F.col("term_index").cast("int"), "token", F.col("tf").cast("long")
    )


def tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clean row and vocabulary term present: count times IDF (0 for IDF-0 terms)."""
    corpus = prepare_corpus(spark, tables_dir)
    vec = corpus.vectors().select("doc_id", "split", "tfidf")
    return term_entries(vec, "tfidf", "tfidf").select("doc_id", "split", F.col("term_index").cast("int"), "tfidf")


def vocabulary_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clean row: clean tokens, tokens in the vocabulary, and whether none is."""
    corpus = prepare_corpus(spark, tables_dir)
    cov = vocabulary_coverage(corpus.rows, corpus.features)
    return cov.select("doc_id", "split", "n_tokens", "n_in_vocab", "empty_features")


def token_doc_freq(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows holding and total occurrences of every clean token, all clean rows."""
    return token_statistics(labelled_rows(spark, tables_dir))


def term_polarity_log_odds(spark: SparkSession, tables_dir: str, min_docs: int = 5) -> DataFrame:
    """Per clean token with at least ``min_docs`` rows: positive and negative row
    counts and ``ln((pos+1)/(neg+1))``."""
    rows = labelled_rows(spark, tables_dir)
    pos = (F.col("label") == 1.0).cast("int")
    tagged = rows.select(
        F.explode(F.array_distinct("tokens_clean")).alias("token"), pos.alias("p"), (1 - pos).alias("n")
    )
    counts = tagged.groupBy("token").agg(F.sum("p").cast("long").alias("pos_docs"), F.sum("n").cast("long").alias("neg_docs"))
    return counts.where(F.col("pos_docs") + F.col("neg_docs") >= min_docs).withColumn(
        "log_odds", F.log((F.col("pos_docs") + 1.0) / (F.col("neg_docs") + 1.0))
    )



def feed_vocabulary_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of posting time: feed tokens, tokens that are corpus vocabulary
    terms, and their share.

    A falling share means the feed has drifted away from the vocabulary the
    models were trained on, and the features should be refitted. Each delivery
    counts; rows without a posting time are left out.
    """
    features = prepare_corpus(spark, tables_dir).features
    feed = read_feed(spark, tables_dir).where(F.col("created_at").isNotNull())
    rows = feed.select(F.window("created_at", "1 hour")["start"].alias("window_start"), clean_tokens("text").alias("tokens_clean"))
    cov = vocabulary_coverage(rows, features)
    return (
        cov.groupBy("window_start")
        .agg(F.sum("n_tokens").cast("long").alias("tokens"), F.sum("n_in_vocab").cast("long").alias("in_vocab_tokens"))
        .withColumn("coverage", F.coalesce(F.try_divide(F.col("in_vocab_tokens").cast("double"), F.col("tokens")), F.lit(0.0)))
    )

# Reference SQL (DuckDB dialect) of the queries above, over a ``tweets`` view.
TOKENS_SQL = (
    "SELECT id AS doc_id, list_filter(regexp_split_to_array(lower(replace(coalesce(text, ''), 'İ', 'i' || chr(775))), "
    f"'{TOKEN_PATTERN}'), lambda t: t <> '') AS tokens FROM tweets"
)
CLEAN_TOKENS_SQL = (
    f"SELECT doc_id, list_filter(tokens, lambda t: NOT list_contains({duckdb_string_list(ENGLISH_STOP_WORDS)}, t)) "
    f"AS tokens_clean FROM ({TOKENS_SQL})"
)
VOCABULARY_SQL = with_corpus_ctes("SELECT term_index, token, term_count, doc_freq FROM vocab")
IDF_WEIGHTS_SQL = with_corpus_ctes("SELECT term_index, token, doc_freq, idf FROM idf")
TERM_FREQUENCY_SQL = with_corpus_ctes(
    "SELECT l.doc_id, l.split, t.term_index, t.token, t.tf FROM tf t JOIN labelled l ON t.rid = l.rid"
)
TFIDF_SQL = with_corpus_ctes(
    "SELECT l.doc_id, l.split, f.term_index, f.tfidf FROM tfidf f JOIN labelled l ON f.rid = l.rid"
)
VOCABULARY_COVERAGE_SQL = with_corpus_ctes(
    """SELECT l.doc_id, l.split, len(l.toks)::INTEGER AS n_tokens,
  coalesce(c.n, 0)::INTEGER AS n_in_vocab, coalesce(c.n, 0) = 0 AS empty_features
FROM labelled l LEFT JOIN (SELECT rid, sum(tf) AS n FROM tf GROUP BY rid) c ON l.rid = c.rid"""
)
TOKEN_DOC_FREQ_SQL = with_corpus_ctes(
    "SELECT token, count(DISTINCT rid) AS docs, count(*) AS occurrences FROM occ GROUP BY token"
)
TERM_POLARITY_LOG_ODDS_SQL = with_corpus_ctes(
    """SELECT token, pos_docs, neg_docs, ln((pos_docs + 1)::DOUBLE / (neg_docs + 1)::DOUBLE) AS log_odds FROM (
  SELECT o.token, count(DISTINCT o.rid) FILTER (WHERE l.label = 1.0) AS pos_docs,
    count(DISTINCT o.rid) FILTER (WHERE l.label = 0.0) AS neg_docs
  FROM occ o JOIN labelled l ON o.rid = l.rid GROUP BY o.token)
WHERE pos_docs + neg_docs >= 5"""
)
FEED_VOCABULARY_COVERAGE_SQL = with_corpus_ctes(
    f""", feed_rows AS (
  SELECT row_number() OVER () AS fid, date_trunc('hour', created_at) AS window_start, {DUCKDB_CLEAN_TOKENS} AS ft
  FROM tweet_feed WHERE created_at IS NOT NULL),
feed_tok AS (SELECT fid, unnest(ft) AS token FROM feed_rows),
feed_in AS (SELECT t.fid, count(*) AS n_in FROM feed_tok t JOIN vocab v ON t.token = v.token GROUP BY t.fid)
SELECT r.window_start, sum(len(r.ft)) AS tokens, sum(coalesce(i.n_in, 0)) AS in_vocab_tokens,
  CASE WHEN sum(len(r.ft)) = 0 THEN 0.0 ELSE sum(coalesce(i.n_in, 0))::DOUBLE / sum(len(r.ft)) END AS coverage
FROM feed_rows r LEFT JOIN feed_in i ON r.fid = i.fid
GROUP BY r.window_start"""
)
