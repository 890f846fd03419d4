"""Distributed union-find over a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlens.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node that has a link to another.

    ``links`` holds two columns of ids; direction, repeats, self-links and rows
    with a null do not matter. ``component`` is the smallest id reachable.

    Alternates the large-star and small-star steps until every node hangs
    directly below its component's smallest id, which takes a number of passes
    that grows with the logarithm of the longest chain. A node with very many
    links is pre-aggregated to its minimum and then only probed in joins, which
    adaptive execution splits.
    """
    a, b = (F.col(f"`{name}`") for name in links.columns)
    below = stored(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    state = None
    while state != (state := _state(below)):
        below = stored(_small_star(_large_star(below)))
    return below.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _state(below: DataFrame) -> tuple:
    return tuple(below.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def _large_star(below: DataFrame) -> DataFrame:
    """Every larger neighbour of a node moves below the node's smallest neighbour."""
    both = below.union(below.select("low", "high")).toDF("node", "other")
    roots = both.groupBy("node").agg(F.min("other").alias("other")).select("node", F.least("node", "other").alias("root"))
    return below.join(roots, F.col("low") == F.col("node")).select("high", F.col("root").alias("low"))


def _small_star(below: DataFrame) -> DataFrame:
    """Every smaller neighbour of a node, and the node, moves below the smallest of them."""
    roots = below.groupBy("high").agg(F.min("low").alias("root"))
    moved = below.join(roots, "high").where(F.col("low") != F.col("root")).select(F.col("low").alias("high"), F.col("root").alias("low"))
    return moved.union(roots.select("high", F.col("root").alias("low"))).distinct()
