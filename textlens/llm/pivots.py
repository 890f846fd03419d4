"""Near-duplicate vectors by an index of pivot permutations."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlens.llm.components import connected_components
from textlens.llm.storage import stored


def sample_pivots(vectors: DataFrame, limit: int = 4096) -> dict[int, np.ndarray]:
    """Reference points by vector length: a fixed pseudo-random sample of the
    vectors, as many as the square root of their number, 64 to ``limit``."""
    wanted = max(64, min(limit, int(vectors.count() ** 0.5)))
    by_size: dict[int, list] = {}
    for row in vectors.orderBy(F.xxhash64("id"), "id").limit(wanted).select("unit").collect():
        by_size.setdefault(len(row.unit), []).append(row.unit)
    return {size: np.array(rows) for size, rows in by_size.items()}


def nearest_pivots(units: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """Numbers of each vector's nearest pivots, nearest first."""
    return np.argsort(-(units @ pivots.T), axis=1, kind="stable")[:, :prefix]


def shard_links(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links that each inverted list in a shard reports: per vector the number of
    vectors linked (copies counted) and the smallest id it hangs together with.

    A shard holds many short lists, or one pair of blocks of a long list.
    """
    lists = rows.groupby(["label", "size", "first", "second"], sort=False, dropna=False).ngroup().to_numpy()
    order = np.argsort(lists, kind="stable")
    across = rows["left"].iloc[0] != rows["right"].iloc[0]
    ids, copies, blocks, seconds, units, pivots = (rows[name].to_numpy()[order] for name in ("id", "copies", "block", "second", "unit", "pivots"))
    edges = np.flatnonzero(np.diff(lists[order], prepend=-1, append=-1))
    found = [np.empty((3, 0), dtype=np.int64)]
    for start, end in zip(edges[:-1], edges[1:]):
        at = slice(start, end)
        linked = list_links(np.stack(units[at]), np.stack(pivots[at]), seconds[start], threshold)
        if across:  # each block reports the links within it by itself
            linked &= blocks[at][:, None] != blocks[at][None, :]
        if len(some := np.flatnonzero(linked.any(axis=1))):
            linked = linked[some][:, some]
            found.append(np.stack([ids[at][some], linked @ copies[at][some], lowest_linked(ids[at][some], linked)]))
    return pd.DataFrame(np.concatenate(found, axis=1).T, columns=["id", "links", "lowest"])


def list_links(units: np.ndarray, pivots: np.ndarray, second: int, threshold: float) -> np.ndarray:
    """Which vectors of one inverted list are linked, as a square of booleans.

    Two vectors meet in the list of each pair of pivots they share. Only the
    list of their two lowest shared pivots reports them: there the number of
    shared pivots up to the pair's ``second`` one is exactly two. Vectors without
    pivots (``second`` below zero) are all in one list, which reports all.
    """
    linked = units @ units.T >= threshold
    np.fill_diagonal(linked, False)
    if second < 0 or not linked.any():
        return linked
    described = np.zeros((len(units), second + 1), dtype=np.float32)
    at, column = np.nonzero((pivots >= 0) & (pivots <= second))
    described[at, pivots[at, column]] = 1
    return linked & (described @ described.T == 2)


def lowest_linked(ids: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """The smallest id that each vector reaches over links."""
    lowest = ids
    while True:
        lower = np.minimum(lowest, np.where(linked, lowest[None, :], lowest.max()).min(axis=1))
        if (lower == lowest).all():
            return lowest
        lowest = lower


def linked_vectors(
    vectors: DataFrame, id_column: str, vector_column: str, group_column: str, threshold: float = 0.98, prefix: int = 5, block_rows: int = 1000
) -> DataFrame:
    """Every vector's links to others of its group with a cosine of at least ``threshold``.

    Returns the id column, ``n_links`` and ``component_id``, the smallest id
    reachable over links. Vectors that are null, zero or hold a null or
    non-finite component, and those without a group, link with nothing.

    Equal vectors are pre-aggregated. A vector is described by its ``prefix``
    nearest pivots and enters the inverted list of every pair of them, so that
    vectors with at least two shared pivots meet; cosines are then verified in
    double precision. Short lists are handled many at a time. Long lists are cut
    into blocks that meet in pairs of blocks. A list hands on counts and one link
    per vector, not pairs.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), F.col(group_column).alias("label"))
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    scale = F.array_max(F.transform("vector", F.abs))
    usable = rows.where(F.col("label").isNotNull() & F.col("vector").isNotNull()).where(finite & (scale > 0))
    scaled = F.transform("vector", lambda x: x / scale)  # keeps the squares of tiny and huge components finite
    distinct = usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    distinct = distinct.withColumn("scaled", scaled).withColumn("norm", F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda s, x: s + x * x)))
    distinct = stored(distinct.select("id", "label", "vector", "copies", F.transform("scaled", lambda x: x / F.col("norm")).alias("unit")))

    pivots = sample_pivots(distinct)

    @F.pandas_udf("array<int>")
    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for units in batches:
            out = pd.Series([np.array([-2, -1])] * len(units), index=units.index)  # no pivot of this length: one list for all
            for size, at in units.groupby(units.map(len)).groups.items():
                if len(pivots.get(size, ())) > 1:
                    out[at] = list(nearest_pivots(np.stack(units[at].to_numpy()), pivots[size], prefix))
            yield out

    described = distinct.withColumn("pivots", describe("unit")).withColumn("size", F.size("unit"))
    slots = range(min(prefix, max(map(len, pivots.values()), default=2)))
    pairs = F.array_compact(F.array(*[_pair(i, j) for i, j in combinations(slots, 2)]))
    postings = stored(described.select("label", "size", F.inline(pairs), "id", "copies", "unit", F.array_sort("pivots").alias("pivots")))
    key = ["label", "size", "first", "second"]
    lengths = postings.groupBy(key).agg(F.count("*").alias("length")).where("length > 1")
    blocks = F.ceil(F.col("length") / block_rows).cast("int")
    shards = postings.count() // block_rows + 1
    shard = F.when(blocks > 1, F.xxhash64(*key)).otherwise(F.pmod(F.xxhash64(*key), F.lit(shards)))
    dealt = postings.join(lengths, key).withColumns({"shard": shard, "block": F.pmod(F.xxhash64("id"), blocks).cast("int"), "other": F.explode(F.sequence(F.lit(0), blocks - 1))})
    dealt = dealt.withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")}).drop("length", "other")
    found = dealt.groupBy("shard", "left", "right").applyInPandas(lambda rows: shard_links(rows, threshold), "id long, links long, lowest long")
    found = stored(found)

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("id", "lowest")).withColumnRenamed("node", "id")
    known = distinct.join(links, "id", "left").join(groups, "id", "left")
    known = known.select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    return (
        rows.join(known, ["label", "vector"], "left")
        .select("id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
        .withColumnRenamed("id", id_column)
    )


def _pair(i: int, j: int):
    a, b = F.get("pivots", F.lit(i)), F.get("pivots", F.lit(j))
    return F.when(a.isNotNull() & b.isNotNull(), F.struct(F.least(a, b).alias("first"), F.greatest(a, b).alias("second")))
