"""Deterministic hash-derived columns: split buckets and stand-in weights."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_prefix_int(text: Column) -> Column:
    """The first eight hex digits of ``md5(text)`` read as a non-negative integer."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def split_bucket(key: Column | str, seed: int = 42, buckets: int = 100) -> Column:
    """Bucket in ``[0, buckets)`` from ``md5(seed || ':' || key)``.

    The bucket depends only on the key, so every copy of a key lands on the same
    side of a split and the result does not change with row order or
    partitioning (unlike ``randomSplit``, whose sample depends on both).
    """
    k = F.col(key) if isinstance(key, str) else key
    return md5_prefix_int(F.concat(F.lit(f"{seed}:"), k)) % F.lit(buckets)


def stand_in_weight(token: Column | str) -> Column:
    """A fixed pseudo-weight in [-1, 1] derived from a term's md5.

    ``((first 8 hex digits of md5(token)) mod 2001 - 1000) / 1000``. These
    weights carry no meaning; they let every step downstream of model training
    (scoring, ranking, metrics, explanations) be checked exactly, because any
    engine can recompute them.
    """
    t = F.col(token) if isinstance(token, str) else token
    return ((md5_prefix_int(t) % F.lit(2001)) - F.lit(1000)).cast("double") / F.lit(1000.0)
