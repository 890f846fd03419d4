"""The hash-tree manifest against a plain tree of lists."""

import hashlib

import pytest
from pyspark.sql import functions as F

from textlens.llm import manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The top, and for each leaf the digests beside its ancestors."""
    paths, at, nodes = [[] for _ in leaves], list(range(len(leaves))), list(leaves)
    while len(nodes) > 1:
        for path, k in zip(paths, at):
            path += [nodes[k ^ 1]] if k ^ 1 < len(nodes) else []
        nodes, at = [sha(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)], [k // 2 for k in at]
    return nodes[0], paths


def plain_manifest(rows):
    written = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    leaves = {row[0]: sha(*map(written, row)) for row in rows}
    trees = {lang: sorted(row[0] for row in rows if row[1] == lang) for lang in {row[1] for row in rows}}
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    tops = {lang: plain_tree([leaves[doc_id] for doc_id in ids]) for lang, ids in trees.items()}
    root, upper = plain_tree([tops[lang][0] for lang in order])
    found = {}
    for lang, above in zip(order, upper):
        for doc_id, path in zip(trees[lang], tops[lang][1]):
            found[doc_id] = (leaves[doc_id], tops[lang][0], root, sha(*path, *above))
    return found


@pytest.fixture(scope="module")
def rows():
    """Made-up rows: trees of 1 to 150 leaves, null and empty names, texts of several scripts."""
    sizes = {None: 5, "": 3, "en": 150, "de": 64, "é": 17, "fr": 1, "E": 2}
    rows = [(lang, k) for lang, size in sizes.items() for k in range(size)]
    return [(7 * k % 1009, lang, None if k % 5 == 0 else f"河 {k}" * (k % 3)) for k, (lang, _) in enumerate(rows)]


@pytest.mark.parametrize("block_levels", [3, 10])
def test_manifest(spark, rows, block_levels):
    frame = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(3)
    leaves = frame.select("*", F.lit("x").alias("rank"), F.create_map("doc_id", "text").alias("tree"), manifest.row_digest(*map(F.col, frame.columns)).alias("leaf"))
    found = manifest.with_proofs(leaves, "lang", "doc_id", block_levels)
    assert found.columns == [*leaves.columns, "subroot", "root", "path"]
    found = found.select("doc_id", "leaf", "subroot", "root", manifest.path_digest(F.col("path")), manifest.fold(F.col("leaf"), F.col("path")).alias("folded")).collect()
    assert {row.doc_id: tuple(row)[1:5] for row in found} == plain_manifest(rows) and len(found) == len(rows)
    assert all(row.folded == row.root for row in found)


def test_a_changed_row_does_not_lead_to_the_root(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    proven = manifest.manifest(frame, frame.columns, "lang", "doc_id").join(frame.drop("lang"), "doc_id")
    changed = manifest.row_digest(F.col("doc_id"), F.col("lang"), F.concat(F.coalesce("text", F.lit("")), F.lit(" ")))
    assert proven.where(manifest.fold(changed, F.col("path")) == F.col("root")).count() == 0


def test_repeated_rows_and_an_empty_table(spark):
    leaves = spark.createDataFrame([(1, "a" * 64)] * 6, "doc_id long, leaf string").withColumn("lang", F.lit(None).cast("string"))
    found = manifest.with_proofs(leaves, "lang", "doc_id")
    assert found.count() == 6 and found.where(manifest.fold(F.col("leaf"), F.col("path")) == F.col("root")).count() == 6
    assert manifest.with_proofs(leaves.limit(0), "lang", "doc_id").count() == 0
