"""The random forest for text vectors: its splits, counts and limits."""

import math
import tempfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.linalg import Vectors

from textlens.operators import forest
from textlens.operators.forest import Candidates, SparseForest, Trees, candidate_counts
from textlens.operators.models import random_forest


def fitted(rows, **settings):
    return SparseForest(random_forest(**settings), tempfile.mkdtemp(prefix="run-forest-")).fit(rows)


def vectors(spark, entries):
    return spark.createDataFrame([(Vectors.sparse(3, found), float(label)) for found, label in entries], ["tfidf", "label"])


def test_splits_lie_between_the_values_of_a_term(spark):
    # Positive are rows that hold term 1 twice; term 2 is noise.
    rows = vectors(spark, [({1: 2.0 * (at % 3), 2: 1.0 + at % 2} if at % 3 else {2: 1.0}, at % 3 == 2) for at in range(300)])
    model = fitted(rows, num_trees=1, max_depth=3)
    assert all(row.prediction == row.label for row in model.transform(rows).collect())
    assert "feature 1 <= 3.0" in model.toDebugString
    assert model.featureImportances.toArray().tolist() == [0, 1, 0]


def test_the_model_keeps_its_settings_when_saved(spark):
    rows = vectors(spark, [({at % 3: 1.0}, at % 3 == 0) for at in range(90)])
    model = fitted(rows, num_trees=7, max_depth=2)
    path = tempfile.mkdtemp(prefix="run-forest-") + "/model"
    model.save(path)
    loaded = RandomForestClassificationModel.load(path)
    assert (loaded.getNumTrees, loaded.getMaxDepth(), loaded.numFeatures, loaded.numClasses) == (7, 2, 3, 2)
    assert [row.probability for row in loaded.transform(rows).collect()] == [row.probability for row in model.transform(rows).collect()]


def test_rows_of_one_class_or_without_terms_give_leaves(spark):
    for entries in ([({0: 1.0}, 1)] * 20, [({}, at % 2) for at in range(20)]):
        rows = vectors(spark, entries)
        model = fitted(rows, num_trees=3, max_depth=2)
        assert model.totalNumNodes == 3 and sum(model.featureImportances.toArray()) == 0
        assert all(math.isclose(sum(row.probability), 1) for row in model.transform(rows).collect())


def test_negative_values_are_refused(spark):
    with pytest.raises(ValueError, match="negative"):
        fitted(vectors(spark, [({0: -1.0}, 1), ({1: 1.0}, 0)]), num_trees=1)


def test_work_follows_the_terms_of_a_row_not_the_vocabulary():
    # 1,000 rows with two terms each, out of a million: a number for every term of every row would take 4 GB.
    n_terms, n_rows = 1_000_000, 1000
    terms = np.arange(2 * n_rows, dtype=np.int32) * 499
    packed = np.full(n_rows, 2, np.int32), terms, np.ones(2 * n_rows, np.uint8), np.arange(n_rows).astype(np.uint8) % 2
    block = pa.RecordBatch.from_arrays([pa.array([[0, 0]]), *(pa.array([a.tobytes()], pa.binary()) for a in packed)], ["place", "lengths", "terms", "bins", "labels"])
    trees, rng = Trees(2, 1), np.random.default_rng(1)
    candidates = Candidates.drawn(rng.integers(0, 2**32, n_terms, np.uint32), 1.0, np.array([0, 1]), 2, rng)
    (counts,) = candidate_counts(iter([block]), trees, np.array([0, trees.size]), 0, candidates, 1)
    found = counts.to_pandas()
    in_all, by_term = found[found.term == -1], found[found.term >= 0]
    assert set(by_term.term) <= set(terms.tolist())
    assert (by_term.groupby("node").n.sum() == 2 * in_all.set_index("node").n).all()
    assert (by_term.groupby("node").positives.sum() == 2 * in_all.set_index("node").positives).all()


def packed(rows, labels):
    """Rows, each a dict of bins by term, as one block."""
    arrays = np.array([len(row) for row in rows], np.int32), np.array([term for row in rows for term in row], np.int32), np.array([bin_ for row in rows for bin_ in row.values()], np.uint8), np.array(labels, np.uint8)
    return pa.RecordBatch.from_arrays([pa.array([[0, 0]]), *(pa.array([a.tobytes()], pa.binary()) for a in arrays)], ["place", "lengths", "terms", "bins", "labels"])


def counted(block, trees, level, n_terms, share=1.0):
    rng = np.random.default_rng(7)
    nodes = (np.arange(trees.count)[:, None] * trees.size + np.arange(2**level - 1, 2 ** (level + 1) - 1)).ravel()
    candidates = Candidates.drawn(rng.integers(0, 2**32, n_terms, np.uint32), share, nodes // trees.size, trees.count, rng)
    (counts,) = candidate_counts(iter([block]), trees, nodes, level, candidates, 1)
    return {(int(nodes[node]), term, bin_): (n, positives) for node, term, bin_, n, positives in zip(*counts.to_pydict().values()) if term >= 0}


def test_every_row_is_counted_at_the_node_that_it_comes_to(monkeypatch):
    monkeypatch.setattr(forest, "DRAWS", np.array([0], np.uint16))  # each row once for each tree
    rng, n_terms, trees = np.random.default_rng(3), 12, Trees(5, 4)
    rows = [{int(term): int(rng.integers(1, 4)) for term in rng.permutation(n_terms)[: rng.integers(0, 7)]} for _ in range(2500)]
    labels = rng.integers(0, 2, len(rows))
    split = np.flatnonzero((np.arange(len(trees.term)) % trees.size < 15) & (rng.random(len(trees.term)) < 0.9))
    trees.term[split], trees.bin[split] = rng.integers(0, n_terms, len(split)), rng.integers(1, 4, len(split))
    expected = {}
    for tree in range(trees.count):
        for row, label in zip(rows, labels):
            at = 0
            for _ in range(3):
                node = tree * trees.size + at
                at = 2 * at + 1 + int(trees.term[node] >= 0 and row.get(int(trees.term[node]), 0) >= trees.bin[node])
            for term, bin_ in row.items():
                n, positives = expected.get((tree * trees.size + at, term, bin_), (0, 0))
                expected[tree * trees.size + at, term, bin_] = n + 1, positives + int(label)
    assert counted(packed(rows, labels), trees, 3, n_terms) == expected
    some = counted(packed(rows, labels), trees, 3, n_terms, share=0.25)
    assert 0 < len(some) < len(expected) / 2 and all(expected[key] == found for key, found in some.items())


def test_rows_are_drawn_for_the_same_trees_on_every_level():
    # Term 0 is in every row; the trees split by 9,000 other terms.
    rows, n_terms, trees = [{0: 1, 1 + at % 9000: 1} for at in range(2000)], 9001, Trees(20, 9)
    block = packed(rows, np.arange(len(rows)) % 2)
    of_tree = lambda found: np.bincount([node // trees.size for node, term, _ in found if term == 0], [n for (_, term, _), (n, _) in found.items() if term == 0])
    at_root = of_tree(counted(block, trees, 0, n_terms))
    inner = np.flatnonzero(np.arange(len(trees.term)) % trees.size < 511)
    trees.term[inner], trees.bin[inner] = 1 + np.arange(len(inner)) % 9000, 1
    assert of_tree(counted(block, trees, 1, n_terms)).tolist() == at_root.tolist()
