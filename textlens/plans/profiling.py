"""Data-quality and corpus-profile queries over the raw and cleaned corpus.

These reports look at the corpus before any model sees it: what is missing or
malformed per polarity code, which ids repeat and whether copies agree, how
labels spread over authors and days, and sketches of the token distribution.
Every grouping uses map-side partial aggregation, so a hot key (one account
writes about a tenth of all tweets) costs one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.functions.dates import EXPORT_DATE_REGEX, export_posting_day
from textlens.functions.text import is_blank
from textlens.plans.cleaning import CLEAN_ROWS_SQL, TRAIN_TEST_SPLIT_SQL, clean_rows
from textlens.plans.corpus import labelled_rows
from textlens.sources.tables import RAW_COLUMNS, read_raw_tweets


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def corpus_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct polarity code: rows, missing, empty and blank text, distinct ids."""
    raw = read_raw_tweets(spark, tables_dir)
    return raw.groupBy("target").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.col("text").isNull()).alias("null_text"),
        _count_if(F.length("text") == 0).alias("empty_text"),
        _count_if(is_blank("text")).alias("blank_text"),
        F.count_distinct("id").alias("distinct_ids"),
    )


def duplicate_tweet_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids held by two or more rows: copies, distinct whole-row versions, distinct codes.

    Whole rows are compared through a SHA-256 digest of their JSON form (NULL
    fields are left out of the JSON, so NULL and the text "null" differ), which
    keeps long texts out of the shuffle. Copies collapse in the first,
    partially aggregated grouping by (id, digest); the second groups versions by id.
    """
    raw = read_raw_tweets(spark, tables_dir)
    digest = F.sha2(F.to_json(F.struct(*RAW_COLUMNS)), 256)
    versions = raw.select("id", "target", digest.alias("digest")).groupBy("id", "digest", "target").agg(
        F.count(F.lit(1)).alias("copies")
    )
    return (
        versions.groupBy("id")
        .agg(
            F.sum("copies").cast("long").alias("copies"),
            F.count(F.lit(1)).alias("distinct_versions"),
            # Polarity codes per id are few, so this set stays small even for a hot id.
            F.size(F.collect_set("target")).cast("long").alias("distinct_targets"),
        )
        .where(F.col("copies") >= 2)
    )


def conflicting_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids whose clean rows carry both labels, with the count of each."""
    clean = clean_rows(spark, tables_dir)
    return (
        clean.groupBy(F.col("doc_id").alias("id"))
        .agg(_count_if(F.col("label") == 0.0).alias("negatives"), _count_if(F.col("label") == 1.0).alias("positives"))
        .where((F.col("negatives") > 0) & (F.col("positives") > 0))
    )


def user_polarity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive and negative clean tweets per author, with the positive share."""
    clean = clean_rows(spark, tables_dir)
    return (
        clean.groupBy("user")
        .agg(_count_if(F.col("label") == 1.0).alias("positives"), _count_if(F.col("label") == 0.0).alias("negatives"))
        .withColumn("total", F.col("positives") + F.col("negatives"))
        .withColumn("share_positive", F.col("positives") / F.col("total"))
    )


def daily_polarity_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive and negative clean tweets per posting day (unparsable dates: NULL day)."""
    raw = read_raw_tweets(spark, tables_dir)
    clean = raw.where(F.col("text").isNotNull() & (F.length("text") > 0) & F.col("target").isin("0", "4"))
    return clean.groupBy(export_posting_day("date").alias("day")).agg(
        _count_if(F.col("target") == "4").alias("positives"), _count_if(F.col("target") == "0").alias("negatives")
    )


def split_balance(spark: SparkSession, tables_dir: str, seed: int = 42, train_percent: int = 70) -> DataFrame:
    """Rows and label share on each side of the train/test split (always four rows)."""
    rows = labelled_rows(spark, tables_dir, seed, train_percent)
    cells = [(s, lab) for s in ("train", "test") for lab in (0.0, 1.0)]
    counts = rows.agg(
        *[_count_if((F.col("split") == s) & (F.col("label") == lab)).alias(f"{s}_{int(lab)}") for s, lab in cells]
    )
    side_total = {s: F.col(f"{s}_0") + F.col(f"{s}_1") for s in ("train", "test")}
    structs = [
        F.struct(
            F.lit(s).alias("split"),
            F.lit(lab).alias("label"),
            F.col(f"{s}_{int(lab)}").alias("rows"),
            F.coalesce(F.try_divide(F.col(f"{s}_{int(lab)}").cast("double"), side_total[s]), F.lit(0.0)).alias("share"),
        )
        for s, lab in cells
    ]
    return counts.select(F.inline(F.array(*structs)))


def _clean_token_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labelled_rows(spark, tables_dir).select(F.explode("tokens_clean").alias("token"))


def approx_distinct_tokens(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct clean tokens over all clean rows."""
    return _clean_token_occurrences(spark, tables_dir).agg(
        F.approx_count_distinct("token", rsd).cast("long").alias("distinct_tokens")
    )


def approx_heavy_tokens(spark: SparkSession, tables_dir: str, support: float = 0.01) -> DataFrame:
    """Clean tokens making up at least ``support`` of all token occurrences.

    Counts come from a partially aggregated group-by (shuffle volume bounded by
    distinct tokens per partition), so they are exact, which satisfies any error
    bound; the total T is a map-only sum computed first.
    """
    rows = labelled_rows(spark, tables_dir)
    total = rows.agg(F.sum(F.size("tokens_clean")).alias("t")).first()["t"] or 0
    counts = rows.select(F.explode("tokens_clean").alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("est_count")
    )
    return counts.where(F.col("est_count") >= F.lit(support * total))


def approx_text_length_quantiles(
    spark: SparkSession, tables_dir: str, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate text-length quantiles (code points) of clean rows, rank error 1/accuracy."""
    clean = clean_rows(spark, tables_dir)
    q = clean.agg(F.percentile_approx(F.length("text"), list(quantiles), accuracy).alias("v"))
    return q.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(x) for x in quantiles]).alias("q"), F.col("v").alias("length_q")))
    ).select(F.col("q").cast("double"), F.col("length_q").cast("long"))


# Reference SQL (DuckDB dialect) of the exact queries above, over a ``tweets`` view.
CORPUS_QUALITY_PROFILE_SQL = """
SELECT target, count(*) AS rows,
  count(*) FILTER (WHERE text IS NULL) AS null_text,
  count(*) FILTER (WHERE length(text) = 0) AS empty_text,
  count(*) FILTER (WHERE length(text) > 0 AND length(translate(text, ' ' || chr(9) || chr(10) || chr(13), '')) = 0)
    AS blank_text,
  count(DISTINCT id) AS distinct_ids
FROM tweets GROUP BY target
"""
DUPLICATE_TWEET_REPORT_SQL = """
SELECT id, count(*) AS copies,
  count(DISTINCT (target, id, date, flag, "user", text)) AS distinct_versions,
  count(DISTINCT target) AS distinct_targets
FROM tweets GROUP BY id HAVING count(*) >= 2
"""
CONFLICTING_LABELS_SQL = f"""
SELECT doc_id AS id, count(*) FILTER (WHERE label = 0.0) AS negatives, count(*) FILTER (WHERE label = 1.0) AS positives
FROM ({CLEAN_ROWS_SQL}) GROUP BY doc_id
HAVING count(*) FILTER (WHERE label = 0.0) > 0 AND count(*) FILTER (WHERE label = 1.0) > 0
"""
USER_POLARITY_COUNTS_SQL = f"""
SELECT "user", count(*) FILTER (WHERE label = 1.0) AS positives, count(*) FILTER (WHERE label = 0.0) AS negatives,
  count(*) AS total, (count(*) FILTER (WHERE label = 1.0))::DOUBLE / count(*) AS share_positive
FROM ({CLEAN_ROWS_SQL}) GROUP BY "user"
"""
DAILY_POLARITY_TREND_SQL = f"""
SELECT CASE WHEN regexp_full_match(date, '{EXPORT_DATE_REGEX.strip("^$")}')
         THEN try_strptime(substr(date, 5, 6) || ' ' || substr(date, 25, 4), '%b %d %Y')::DATE END AS day,
  count(*) FILTER (WHERE target = '4') AS positives, count(*) FILTER (WHERE target = '0') AS negatives
FROM tweets WHERE text IS NOT NULL AND length(text) > 0 AND target IN ('0', '4')
GROUP BY 1
"""
SPLIT_BALANCE_SQL = f"""
WITH s AS ({TRAIN_TEST_SPLIT_SQL}),
grid AS (SELECT * FROM (VALUES ('train', 0.0::DOUBLE), ('train', 1.0::DOUBLE), ('test', 0.0::DOUBLE), ('test', 1.0::DOUBLE))
  g(split, label)),
cells AS (SELECT split, label, count(*) AS rows FROM s GROUP BY split, label),
sides AS (SELECT split, count(*) AS n FROM s GROUP BY split)
SELECT g.split, g.label, coalesce(c.rows, 0) AS rows,
  CASE WHEN coalesce(d.n, 0) = 0 THEN 0.0 ELSE coalesce(c.rows, 0)::DOUBLE / d.n END AS share
FROM grid g LEFT JOIN cells c ON g.split = c.split AND g.label = c.label LEFT JOIN sides d ON g.split = d.split
"""
