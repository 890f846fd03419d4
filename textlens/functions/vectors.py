"""Open MLlib vectors into plain arrays without leaving the JVM.

``unwrap_udt`` exposes a vector column as ``struct<type, size, indices,
values>`` (``indices`` is NULL for dense vectors). Working on those arrays keeps
sparse vectors sparse, unlike ``vector_to_array``, which densifies every row to
the vocabulary width.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vector_indices(vec: Column | str) -> Column:
    """Stored indices of a vector (all positions for a dense one); ``[]`` for NULL."""
    u = F.unwrap_udt(_col(vec))
    dense_idx = F.sequence(F.lit(0), F.size(u["values"]) - 1)
    idx = F.when(u["type"] == 1, F.when(F.size(u["values"]) > 0, dense_idx).otherwise(F.array().cast("array<int>")))
    return F.coalesce(idx.otherwise(u["indices"]), F.array().cast("array<int>"))


def vector_values(vec: Column | str) -> Column:
    """Stored values of a vector, aligned with :func:`vector_indices`; ``[]`` for NULL."""
    u = F.unwrap_udt(_col(vec))
    return F.coalesce(u["values"], F.array().cast("array<double>"))


def vector_entries(vec: Column | str) -> Column:
    """``array<struct<index:int, value:double>>`` of a vector's entries.

    A sparse vector gives its stored entries (explicit zeros included); a dense
    vector gives its non-zero entries.
    """
    zipped = F.arrays_zip(vector_indices(vec).alias("index"), vector_values(vec).alias("value"))
    dense = F.unwrap_udt(_col(vec))["type"] == 1
    return F.when(dense, F.filter(zipped, lambda e: e["value"] != 0.0)).otherwise(zipped)


def vector_sum(vec: Column | str) -> Column:
    """Sum of a vector's stored values (0.0 for an empty or NULL vector)."""
    return F.aggregate(vector_values(vec), F.lit(0.0), lambda acc, v: acc + v)


def vector_nnz(vec: Column | str) -> Column:
    """Number of stored entries of a vector."""
    return F.size(vector_values(vec))


def string_array_literal(values: list[str]) -> Column:
    """A constant ``array<string>`` column holding ``values``.

    Built from a single JSON literal that Catalyst folds to one constant, which
    keeps analysis fast for vocabularies of tens of thousands of terms.
    """
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def double_array_literal(values: list[float]) -> Column:
    """A constant ``array<double>`` column holding ``values`` (see above)."""
    return F.from_json(F.lit(json.dumps([float(v) for v in values])), "array<double>")
