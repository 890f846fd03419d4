"""Ranked term lists: the terms a model leans on most.

Inputs are per-term weight tables (one row per vocabulary term), whose size is
bounded by the vocabulary, so ``orderBy(...).limit(k)`` runs as Spark's
top-k (``TakeOrderedAndProject``) without a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def top_terms(weights: DataFrame, value: str, k: int, descending: bool = True, out: str | None = None) -> DataFrame:
    """The ``k`` terms with the largest (or smallest) ``value``: ``rank, token, value``.

    Ties are broken by token ascending. ``k = 0`` gives no rows; a smaller
    vocabulary gives fewer rows. Not filtered by sign.
    """
    out = out or value
    if k <= 0:
        return weights.select(F.lit(1).alias("rank"), "token", F.col(value).alias(out)).limit(0)
    order = [F.desc(value) if descending else F.asc(value), F.asc("token")]
    top = weights.orderBy(*order).limit(k)
    # ``top`` holds at most k rows, so this window runs on a bounded input.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "token", F.col(value).alias(out))


def top_positive_terms(weights: DataFrame, value: str = "coefficient", k: int = 30) -> DataFrame:
    return top_terms(weights, value, k, descending=True, out="coefficient")


def top_negative_terms(weights: DataFrame, value: str = "coefficient", k: int = 30) -> DataFrame:
    return top_terms(weights, value, k, descending=False, out="coefficient")


def top_importance_terms(weights: DataFrame, value: str = "importance", k: int = 50) -> DataFrame:
    return top_terms(weights, value, k, descending=True, out="importance")


def two_sided_terms(weights: DataFrame, value: str, k: int, out: str) -> DataFrame:
    """``side`` 'positive' (largest first) and 'negative' (smallest first), ``k`` each."""
    pos = top_terms(weights, value, k, True, out).withColumn("side", F.lit("positive"))
    neg = top_terms(weights, value, k, False, out).withColumn("side", F.lit("negative"))
    return pos.unionByName(neg).select("side", "rank", "token", out)


def normalised_abs(weights: DataFrame, value: str, out: str = "importance") -> DataFrame:
    """``|value| / sum |value|`` over all terms (0 when every weight is 0)."""
    total = weights.agg(F.sum(F.abs(value)).alias("t")).first()["t"] or 0.0
    return weights.withColumn(out, F.coalesce(F.try_divide(F.abs(F.col(value)), F.lit(float(total))), F.lit(0.0)))
