"""Mixing sources to target weights under a token budget."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from textlens.llm.storage import stored

NO_NAME = "(none)"
SLICE_BITS = 12


def word_count(text: Column) -> Column:
    """Words of a text; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], budget: float, weights: Mapping[tuple[str, ...], float]) -> DataFrame:
    """``leaves`` (the levels and a ``capacity`` each) with the ``budget`` of each.

    From the root down, a node shares its budget among its children in
    proportion to their weights, and none gets more than its subtree's capacity.
    What a short child leaves goes to its siblings; only when all of them are
    full does it show in their parent's own capacity, and so go to the parent's
    siblings. ``weights`` names nodes by their path; others weigh 1.
    """
    spark = leaves.sparkSession
    nodes = leaves.groupBy().agg(F.sum("capacity").alias("capacity")).select(F.least(F.lit(float(budget)), "capacity").alias("budget"))
    for depth in range(1, len(levels) + 1):
        path, parent = list(levels[:depth]), list(levels[: depth - 1])
        named = [(*names, float(weight)) for names, weight in weights.items() if len(names) == depth]
        fields = ", ".join([*(f"`{name}` string" for name in path), "weight double"])
        children = leaves.groupBy(path).agg(F.sum("capacity").alias("capacity")).join(F.broadcast(spark.createDataFrame(named, fields)), path, "left")
        children = children.withColumn("weight", F.coalesce("weight", F.lit(1.0)))
        children = children.join(nodes, parent) if parent else children.crossJoin(nodes)
        # Children fill up in the order of capacity by weight. With those before
        # one full, the level is what is left by the weight that is left; the
        # level at which the shares add up to the budget is the highest of these.
        order = Window.partitionBy(parent).orderBy(F.try_divide("capacity", "weight").asc_nulls_last(), *path)
        full = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        children = children.withColumn("level", F.try_divide(F.col("budget") - full, open_weight))
        level = F.coalesce(F.max("level").over(Window.partitionBy(parent)), F.lit(0.0))
        nodes = children.select(*path, F.least("capacity", F.col("weight") * level).alias("budget"))
    return nodes


def mix(
    documents: DataFrame,
    levels: Mapping[str, Column],
    tokens: Column,
    budget_share: float,
    weights: Mapping[tuple[str, ...], float] | None = None,
    epochs: int = 1,
    seed: int = 42,
) -> DataFrame:
    """The documents chosen for training: a row per document and epoch.

    ``levels`` names the columns of the tree from the root down, such as domain,
    language and source. The budget is ``budget_share`` of all tokens, and no
    document is used in more than ``epochs`` epochs. Each epoch has its own
    seeded order. A leaf's budget takes whole epochs first and then the first
    documents of the next one's order, as many as come closest to it. Needs a
    unique ``doc_id``. A null name is ``(none)``; documents without tokens
    come with the epochs that reach them.

    Returns ``doc_id``, the levels, ``n_tokens`` and ``epoch`` (from 0).
    """
    names = list(levels)
    sizes = documents.select(
        "doc_id",
        *[F.coalesce(column.cast("string"), F.lit(NO_NAME)).alias(name) for name, column in levels.items()],
        tokens.cast("long").alias("n_tokens"),
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
    )
    sizes = stored(sizes.withColumn("slice", F.shiftrightunsigned("draw", 64 - SLICE_BITS)))
    slices = stored(sizes.groupBy(*names, "slice").agg(F.sum("n_tokens").cast("double").alias("tokens")))
    leaves = slices.groupBy(names).agg(F.sum("tokens").alias("tokens"))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0.0
    budgets = leaf_budgets(leaves.select(*names, (F.col("tokens") * epochs).alias("capacity")), names, total * budget_share, weights or {})

    # An epoch's order is that of the draws with the epoch's own bits flipped, so
    # the sums of the slices serve every epoch.
    whole = F.least(F.floor(F.coalesce(F.try_divide("budget", "tokens"), F.lit(float(epochs))) + 1e-9), F.lit(epochs)).cast("int")
    plan = leaves.join(budgets, names).withColumn("whole", whole).withColumn("rest", F.greatest(F.col("budget") - F.col("whole") * F.col("tokens"), F.lit(0.0)))
    plan = plan.withColumn("flip", F.xxhash64(F.lit(seed), F.lit("epoch"), "whole")).select(*names, "whole", "rest", "flip")
    place = F.col("slice").bitwiseXOR(F.shiftrightunsigned("flip", 64 - SLICE_BITS))
    before = F.sum("tokens").over(Window.partitionBy(names).orderBy(place).rowsBetween(Window.unboundedPreceding, -1))
    plan = slices.join(plan, names).withColumn("before", F.coalesce(before, F.lit(0.0)))

    rows = sizes.join(plan, [*names, "slice"])
    turn = Window.partitionBy(*names, "slice").orderBy(F.col("draw").bitwiseXOR(F.col("flip")), "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.col("before") + F.coalesce(F.sum("n_tokens").over(turn), F.lit(0))
    used = rows.withColumn("used", F.col("whole") + (reached + F.col("n_tokens") / 2 < F.col("rest")).cast("int")).where("used > 0")
    return used.select("doc_id", *names, "n_tokens", F.explode(F.sequence(F.lit(0), F.col("used") - 1)).alias("epoch"))
