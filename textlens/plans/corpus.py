"""The shared front half of every sentiment job: clean, split, tokenise, fit features.

``prepare_corpus`` returns lazily defined DataFrames plus the fitted
vocabulary. Only the vocabulary fit runs eagerly (one aggregation over the
training rows); everything else stays a plan that Catalyst can prune and push
down into the Parquet scan.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.functions.text import ENGLISH_STOP_WORDS, TOKEN_PATTERN
from textlens.operators.explain import LinearWeights
from textlens.operators.features import (
    DEFAULT_MIN_DF,
    DEFAULT_VOCAB_SIZE,
    TextFeatures,
    fit_text_features,
    stand_in_weights,
    with_clean_tokens,
)
from textlens.operators.prepare import clean_corpus, with_split
from textlens.sources.tables import read_raw_tweets


@dataclass
class PreparedCorpus:
    """Clean labelled rows with their split and clean tokens, and fitted features."""

    spark: SparkSession
    rows: DataFrame  # doc_id, target, user, text, label, split, tokens_clean
    features: TextFeatures

    def side(self, split: str) -> DataFrame:
        return self.rows.where(F.col("split") == split)

    def vectors(self, split: str | None = None) -> DataFrame:
        """Rows (optionally one side) with the ``tfidf`` vector added."""
        rows = self.rows if split is None else self.side(split)
        return self.features.transform(rows)

    def stand_in_model(self) -> LinearWeights:
        """Token-derived stand-in weights (see ``stand_in_weight``), no intercept."""
        return LinearWeights(self.features, tuple(stand_in_weights(self.features, self.spark)), 0.0)


def spread(rows: DataFrame) -> DataFrame:
    """The rows dealt out to all cores if their scan has fewer tasks than that.

    For small tables that are one or two row groups. The scan of a large table
    has more tasks and stays as it is.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if rows.rdd.getNumPartitions() < cores else rows


def labelled_rows(spark: SparkSession, tables_dir: str, seed: int = 42, train_percent: int = 70) -> DataFrame:
    """Clean rows of the corpus with ``split`` and ``tokens_clean``."""
    return with_clean_tokens(with_split(spread(clean_corpus(read_raw_tweets(spark, tables_dir))), "doc_id", seed, train_percent))


def prepare_corpus(
    spark: SparkSession,
    tables_dir: str,
    vocab_size: int = DEFAULT_VOCAB_SIZE,
    min_df: int = DEFAULT_MIN_DF,
    seed: int = 42,
    train_percent: int = 70,
    partitions: int | None = None,
) -> PreparedCorpus:
    """Clean, split and tokenise the corpus, and fit the vocabulary and IDF on
    the training rows (the one eager step of the front half).

    To use the fit again, pass the result on. The rows are dealt out to
    ``partitions`` before tokenising, by default to all cores if they are fewer.
    """
    return prepare_rows(clean_corpus(read_raw_tweets(spark, tables_dir)), vocab_size, min_df, seed, train_percent, partitions)


def prepare_rows(
    clean: DataFrame,
    vocab_size: int = DEFAULT_VOCAB_SIZE,
    min_df: int = DEFAULT_MIN_DF,
    seed: int = 42,
    train_percent: int = 70,
    partitions: int | None = None,
) -> PreparedCorpus:
    """:func:`prepare_corpus` from any clean labelled rows (``text``, ``label``).

    Rows without a ``doc_id``, or with a null one, are split by their text, so
    equal texts share a side.
    """
    for name in ("doc_id", "target", "user"):
        if name not in clean.columns:
            clean = clean.withColumn(name, F.lit(None).cast("string"))
    clean = clean.repartition(partitions) if partitions else spread(clean)
    keyed = clean.withColumn("_key", F.coalesce(F.col("doc_id").cast("string"), F.md5("text")))
    rows = with_clean_tokens(with_split(keyed, "_key", seed, train_percent).drop("_key"))
    features = fit_text_features(rows.where(F.col("split") == "train"), "tokens_clean", vocab_size, min_df)
    return PreparedCorpus(clean.sparkSession, rows, features)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir``, or the warehouse where
    none is set. Jobs without an output folder write below it."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")


def job_dir(spark: SparkSession, job: str, output_dir: str | None = None) -> str:
    """Output folder of a job: ``output_dir`` if given, else a new one below the shared folder."""
    return output_dir or os.path.join(shared_dir(spark), "textlens", job, uuid.uuid4().hex)


def duckdb_string_list(values) -> str:
    """A DuckDB list literal of strings."""
    return "[" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + "]"


# DuckDB expression of the clean tokens of ``text``. DuckDB lower-cases U+0130
# to a bare 'i', so it is first mapped the Unicode (and Spark) way, to 'i'
# followed by U+0307.
DUCKDB_CLEAN_TOKENS = (
    "list_filter(list_filter(regexp_split_to_array(lower(replace(coalesce(text, ''), 'İ', 'i' || chr(775))), "
    f"'{TOKEN_PATTERN}'), lambda t: t <> ''), "
    f"lambda t: NOT list_contains({duckdb_string_list(ENGLISH_STOP_WORDS)}, t))"
)

# Reference SQL (DuckDB dialect) of the shared corpus steps, used by tests that
# compare queries with an independent engine. ``clean``: clean labelled rows;
# ``labelled``: plus a row id, split and clean tokens; ``vocab``, ``idf``,
# ``tf``, ``tfidf``: the fitted features; ``weights``, ``contrib``, ``scored``,
# ``explained``: stand-in weights, contributions, test-row scores and top-ten
# explanations.
CORPUS_CTES_SQL = f"""
clean AS (
  SELECT id AS doc_id, target, "user", text, CASE WHEN target = '4' THEN 1.0 ELSE 0.0 END AS label
  FROM tweets
  WHERE text IS NOT NULL AND length(text) > 0 AND target IN ('0', '4')
),
labelled AS (
  SELECT row_number() OVER () AS rid, *,
    CASE WHEN ('0x' || substr(md5('42:' || doc_id), 1, 8))::BIGINT % 100 < 70 THEN 'train' ELSE 'test' END AS split,
    {DUCKDB_CLEAN_TOKENS} AS toks
  FROM clean
),
occ AS (SELECT rid, split, unnest(toks) AS token FROM labelled),
n_train AS (SELECT count(*) AS n FROM labelled WHERE split = 'train'),
stats AS (
  SELECT token, count(*) AS term_count, count(DISTINCT rid) AS doc_freq
  FROM occ WHERE split = 'train' GROUP BY token
),
vocab AS (
  SELECT * FROM (
    SELECT (row_number() OVER (ORDER BY term_count DESC, token) - 1)::INTEGER AS term_index, token, term_count, doc_freq
    FROM stats WHERE doc_freq >= 5)
  WHERE term_index < 50000
),
idf AS (
  SELECT v.term_index, v.token, v.doc_freq, ln((n_train.n + 1)::DOUBLE / (v.doc_freq + 1)::DOUBLE) AS idf
  FROM vocab v, n_train
),
tf AS (
  SELECT o.rid, v.term_index, v.token, count(*) AS tf
  FROM occ o JOIN vocab v ON o.token = v.token GROUP BY o.rid, v.term_index, v.token
),
tfidf AS (SELECT t.rid, t.term_index, t.token, t.tf * i.idf AS tfidf FROM tf t JOIN idf i ON t.term_index = i.term_index),
weights AS (
  SELECT term_index, token,
    ((('0x' || substr(md5(token), 1, 8))::BIGINT % 2001) - 1000)::DOUBLE / 1000.0::DOUBLE AS weight
  FROM vocab
),
contrib AS (
  SELECT f.rid, f.term_index, f.token, f.tfidf * w.weight AS contribution
  FROM tfidf f JOIN weights w ON f.term_index = w.term_index
),
row_scores AS (SELECT rid, sum(contribution) AS score FROM contrib GROUP BY rid),
row_explanations AS (
  SELECT rid,
    list(struct_pack(token := token, contribution := contribution) ORDER BY term_index) AS contributions,
    list_slice(list(struct_pack(token := token, contribution := contribution)
      ORDER BY abs(contribution) DESC, term_index), 1, 10) AS explanations
  FROM contrib GROUP BY rid
),
scored AS (
  SELECT l.rid, l.doc_id, l."user", l.text, l.label, coalesce(s.score, 0.0) AS score,
    CASE WHEN coalesce(s.score, 0.0) > 0 THEN 1.0 ELSE 0.0 END AS prediction
  FROM labelled l LEFT JOIN row_scores s ON l.rid = s.rid
  WHERE l.split = 'test'
),
explained AS (
  SELECT s.*,
    coalesce(e.contributions, []) AS contributions,
    coalesce(e.explanations, []) AS explanations,
    list_slice(list_transform(list_filter(coalesce(e.explanations, []), lambda x: x.contribution > 0), lambda x: x.token), 1, 5)
      AS top_pos_tokens,
    list_slice(list_transform(list_filter(coalesce(e.explanations, []), lambda x: x.contribution < 0), lambda x: x.token), 1, 5)
      AS top_neg_tokens
  FROM scored s LEFT JOIN row_explanations e ON s.rid = e.rid
)
"""


def with_corpus_ctes(select_sql: str) -> str:
    """Prefix a DuckDB SELECT with the shared corpus CTEs."""
    return "WITH " + CORPUS_CTES_SQL + "\n" + select_sql
