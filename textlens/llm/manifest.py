"""A hash-tree manifest of a dataset: proves that a row is one of the published ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from textlens.llm.storage import stored

PATH = "array<struct<before: string, after: string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of some values, each with its length so that none runs into the next.

    A value is written as its UTF-8 byte count, ``:`` and itself; null is ``-``.
    """
    written = [F.coalesce(F.concat(F.octet_length(value.cast("string")).cast("string"), F.lit(":"), value.cast("string")), F.lit("-")) for value in values]
    return F.sha2(F.concat(*written), 256)


def with_ranks(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """The rows, stored, with the ``rank`` of each in its group, from 0.

    Rows are dealt out by ranges of the order, so a group of any size spreads
    over many tasks. A rank is the place in the task's run of the group plus the
    lengths of the runs before it.
    """
    dealt = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    placed = stored(dealt.withColumn("_place", F.monotonically_increasing_id())).withColumn("_task", F.shiftright("_place", 33))
    runs = placed.groupBy(group, "_task").agg(F.count("*").alias("_length"), F.min("_place").alias("_first"))
    earlier = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_length").over(earlier), F.lit(0))).drop("_length")
    ranked = placed.join(runs, [group, "_task"]).withColumn("rank", F.col("_place") - F.col("_first") + F.col("_before"))
    return ranked.select(*rows.columns, "rank")


def _levels(digests: Column, height: Column) -> Column:
    """The nodes above some neighbouring ones, level by level, these first.

    Every two consecutive nodes are hashed into one; a last single one is hashed alone.
    """
    pair = lambda level: lambda at: F.sha2(F.concat(F.get(level, 2 * at), F.coalesce(F.get(level, 2 * at + 1), F.lit(""))), 256)
    up = lambda level: F.transform(F.sequence(F.lit(0), F.floor((F.size(level) - 1) / 2).cast("int")), pair(level))
    return F.aggregate(F.array_repeat(F.lit(0), height), F.array(digests), lambda levels, _: F.concat(levels, F.array(up(F.element_at(levels, -1)))))


def _siblings(levels: Column, at: Column) -> Column:
    """The path from a node to the top of its block: at each level, what its parent covers besides it.

    A node at ``level`` covers the interval of 2**level places from ``low``, and
    its parent twice as many. What the parent's interval has besides the node's
    own is the sibling's, which lies before or after it.
    """

    def beside(nodes: Column, level: Column) -> Column:
        width = F.pow(F.lit(2), level).cast("long")
        low, parent = at - at % width, at - at % (2 * width)
        sibling = F.coalesce(F.get(nodes, ((2 * parent + width - low) / width).cast("int")), F.lit(""))
        return F.struct(F.when(low > parent, sibling).otherwise("").alias("before"), F.when(low > parent, "").otherwise(sibling).alias("after"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), beside)


def with_proofs(leaves: DataFrame, tree: str, order: str, block_levels: int = 10) -> DataFrame:
    """The rows with ``subroot``, ``root`` and ``path``: their place in a hash tree of all.

    Needs ``leaf``, a hexadecimal digest; all other columns are carried along.
    The rows of each value of ``tree`` form a tree in the order of ``order`` (then
    of ``leaf``); its top is their ``subroot``. The subroots, in the order of
    ``tree`` with null first, form the tree whose top is ``root``. ``path`` has
    the digests beside a row's ancestors from the leaf up (see :func:`fold`). An
    empty table has no rows and no root.

    Every node is known by the interval of leaf ranks that it covers. Nodes are
    built in blocks of ``block_levels`` levels. A block finds the one above by a
    join on the level and the interval that contains its own, so a row takes part
    in one join for each block above it instead of one for each ancestor.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(f"`{tree}`").cast("string")), F.lit(""))  # null first, and equal to itself
    carried = F.struct(*[F.col(f"`{name}`") for name in leaves.columns if name not in ("subroot", "root", "path")]).alias("row")
    rows = leaves.select(key.alias("tree"), F.col(f"`{order}`").alias("by"), F.col("leaf").alias("digest"), carried)
    proven, tops = _climb(with_ranks(rows, "tree", "by", "digest"), block_levels)
    trees = tops.select(F.lit("").alias("tree"), F.col("tree").alias("by"), "digest", F.struct("tree").alias("row"))
    upper, top = _climb(with_ranks(trees, "tree", "by"), block_levels)
    root = top.first()
    joined = proven.join(upper.select("row.tree", F.col("path").alias("upper")).join(tops, "tree"), "tree")
    return joined.select("row.*", F.col("digest").alias("subroot"), F.lit(root and root.digest).cast("string").alias("root"), F.concat("path", "upper").alias("path"))


def _climb(nodes: DataFrame, block_levels: int) -> tuple[DataFrame, DataFrame]:
    """``tree, row, path`` of every leaf, and ``tree, digest`` of every tree's top."""
    width, floors = 1 << block_levels, []
    nodes = nodes.select("tree", F.col("rank").alias("low"), "digest", "row")
    while True:
        # At this floor, a node's interval starts at low and is counted in nodes of the floor.
        sizes = nodes.groupBy("tree").agg((F.max("low") + 1).alias("size"))
        members = F.array_sort(F.collect_list(F.struct("low", *[name for name in ("digest", "row") if name in nodes.columns])), lambda a, b: (a["low"] - b["low"]).cast("int"))
        blocks = nodes.groupBy("tree", F.floor(F.col("low") / width).alias("block")).agg(members.alias("nodes")).join(sizes, "tree")
        height = F.least(F.lit(block_levels), F.ceil(F.log2("size"))).cast("int")
        blocks = stored(blocks.withColumn("levels", _levels(F.col("nodes")["digest"], height)))
        floors.append(blocks)
        nodes = blocks.select("tree", F.col("block").alias("low"), F.element_at(F.element_at("levels", -1), 1).alias("digest"))
        if blocks.where("block > 0").isEmpty():
            break
    tops, above = nodes.select("tree", "digest"), None
    for blocks in reversed(floors):
        if above is None:
            blocks = blocks.withColumn("above", F.array().cast(PATH))
        else:
            blocks = blocks.join(above, ["tree", "block"])
        inner = F.transform("nodes", lambda node: F.struct(node.alias("node"), F.concat(_siblings(F.col("levels"), node["low"] % width), F.col("above")).alias("path")))
        found = blocks.select("tree", F.inline(inner))
        above = found.select("tree", F.col("node.low").alias("block"), F.col("path").alias("above"))
    return found.select("tree", "node.row", "path"), tops


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the digests on its path lead to."""
    return F.aggregate(path, leaf, lambda digest, beside: F.sha2(F.concat(beside["before"], digest, beside["after"]), 256))


def path_digest(path: Column) -> Column:
    """A checksum of the digests on a path."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["before"], beside["after"])), ""), 256)


def manifest(rows: DataFrame, values: list[str], tree: str, order: str) -> DataFrame:
    """``leaf, subroot, root, path`` of every row of a dataset, with ``tree`` and ``order``.

    ``values`` are the columns that the manifest vouches for.
    """
    leaf = row_digest(*[F.col(f"`{name}`") for name in values]).alias("leaf")
    return with_proofs(rows.select(F.col(f"`{order}`"), F.col(f"`{tree}`"), leaf), tree, order)
