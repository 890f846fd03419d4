"""Cleaning, labelling and splitting of the raw corpus.

The raw corpus arrives in the six-column export layout with every field as
text. Cleaning keeps rows whose text is present and non-empty (blank text
stays) and whose polarity code is exactly ``"0"`` or ``"4"``, then adds a
numeric label. Repeated rows and ids are kept: deciding which copy is right is
a separate report (see :mod:`textlens.operators.profile`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlens.functions.hashing import split_bucket

NEGATIVE_CODE = "0"
POSITIVE_CODE = "4"
POLARITY_CODES = (NEGATIVE_CODE, POSITIVE_CODE)
METADATA_COLUMNS = ("id", "date", "flag")


def drop_metadata_columns(raw: DataFrame, columns: tuple[str, ...] = METADATA_COLUMNS) -> DataFrame:
    """Remove the id, date and flag columns, keeping target, user and text."""
    return raw.drop(*columns)


def has_text(text: str = "text") -> Column:
    return F.col(text).isNotNull()


def has_nonempty_text(text: str = "text") -> Column:
    """Text with at least one character; blank text is not trimmed and stays."""
    return F.length(F.col(text)) > 0


def has_polarity(target: str = "target", codes: tuple[str, ...] = POLARITY_CODES) -> Column:
    """Polarity code exactly equal to one of ``codes``, compared as text."""
    return F.col(target).isin(list(codes))


def filter_null_text(raw: DataFrame, text: str = "text") -> DataFrame:
    return raw.where(has_text(text))


def filter_empty_text(raw: DataFrame, text: str = "text") -> DataFrame:
    return raw.where(has_nonempty_text(text))


def filter_polarity(raw: DataFrame, target: str = "target", codes: tuple[str, ...] = POLARITY_CODES) -> DataFrame:
    return raw.where(has_polarity(target, codes))


def label_column(target: str = "target", positive: str = POSITIVE_CODE) -> Column:
    """1.0 when the polarity code equals ``positive`` exactly, else 0.0."""
    return F.when(F.col(target) == F.lit(positive), F.lit(1.0)).otherwise(F.lit(0.0))


def binarize_label(raw: DataFrame, target: str = "target", positive: str = POSITIVE_CODE) -> DataFrame:
    return raw.withColumn("label", label_column(target, positive))


def is_clean(text: str = "text", target: str = "target") -> Column:
    return has_text(text) & has_nonempty_text(text) & has_polarity(target)


def clean_corpus(raw: DataFrame) -> DataFrame:
    """Clean, labelled rows: ``doc_id, target, user, text, label``.

    ``doc_id`` carries the tweet id so that later steps (the split, reports,
    explanations) can refer to a row; id, date and flag are otherwise dropped.
    """
    return (
        raw.where(is_clean())
        .select(F.col("id").alias("doc_id"), "target", "user", "text")
        .withColumn("label", label_column())
    )


def rejection_reason(text: str = "text") -> Column:
    return (
        F.when(F.col(text).isNull(), F.lit("null_text"))
        .when(F.length(F.col(text)) == 0, F.lit("empty_text"))
        .otherwise(F.lit("bad_target"))
    )


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Rows that cleaning rejects, unchanged, plus the ``reason`` they were rejected."""
    return raw.where(~F.coalesce(is_clean(), F.lit(False))).withColumn("reason", rejection_reason())


def with_split(clean: DataFrame, key: str = "doc_id", seed: int = 42, train_percent: int = 70) -> DataFrame:
    """Add ``split`` ('train' or 'test') from a seeded hash bucket of the key.

    Copies of a key always share a side, and the split is the same under any
    partitioning or row order.
    """
    return clean.withColumn(
        "split",
        F.when(split_bucket(key, seed) < F.lit(train_percent), F.lit("train")).otherwise(F.lit("test")),
    )


def train_test_split(
    clean: DataFrame, key: str | None = "doc_id", seed: int = 42, train_percent: int = 70
) -> tuple[DataFrame, DataFrame]:
    """Return ``(train, test)``.

    With a key, two filters over one hash-bucket split column (stable under
    any partitioning). Without one (``key=None``, for keyless data), Spark's
    seeded ``randomSplit``, whose sample depends on the input partitioning.
    """
    if key is None:
        train, test = clean.randomSplit([train_percent / 100.0, 1.0 - train_percent / 100.0], seed=seed)
        return train, test
    s = with_split(clean, key, seed, train_percent)
    return s.where(F.col("split") == "train"), s.where(F.col("split") == "test")


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``n``: the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def bounded_sample(df: DataFrame, n: int = 5) -> DataFrame:
    """At most ``n`` rows of ``df``, in no defined order."""
    return df.limit(n)
