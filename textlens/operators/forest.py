"""A random forest for text vectors, which hold few of many terms.

MLlib's own fit keeps a number for every vocabulary term of every row, and looks at
all candidate terms of a node for each of its rows. Here a row costs only the terms
that it holds. The fitted trees become a regular MLlib model, which scores and saves.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textlens.functions.vectors import vector_entries, vector_indices, vector_values

BLOCK_SCHEMA = "place array<int>, lengths binary, terms binary, bins binary, labels binary"
COUNT_SCHEMA = "node int, term int, bin int, n long, positives long"
# A row is drawn for a tree once for each of these that a random 16-bit number reaches: Poisson with mean 1.
DRAWS = (65536 * np.cumsum([math.exp(-1) / math.factorial(k) for k in range(7)])).astype(np.uint16)
ROWS_AT_ONCE = 500
# Marks rows that have not left a tree's outer left path at any depth.
OUTER = 255
COUNTS_AT_ONCE = 2_000_000


@dataclass
class Trees:
    """Complete binary trees, one after the other: node ``i`` of a tree has the children
    ``2i + 1`` and ``2i + 2``. Rows whose bin of ``term`` is at least ``bin`` go right."""

    count: int
    depth: int
    term: np.ndarray = field(init=False)
    bin: np.ndarray = field(init=False)
    gain: np.ndarray = field(init=False)
    rows: np.ndarray = field(init=False)
    positives: np.ndarray = field(init=False)

    def __post_init__(self):
        nodes = self.count * self.size
        self.term, self.bin = np.full(nodes, -1, np.int32), np.full(nodes, 255, np.uint8)
        self.gain, self.rows, self.positives = np.full(nodes, -1.0), np.zeros(nodes, np.int64), np.zeros(nodes, np.int64)

    @property
    def size(self) -> int:
        return 2 ** (self.depth + 1) - 1

    def children(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        left = 2 * nodes - nodes // self.size * self.size + 1
        return left, left + 1

    def prune(self) -> None:
        """Drop splits between two leaves that predict the same, as MLlib does."""
        says = 2 * self.positives > self.rows
        for level in reversed(range(self.depth)):
            nodes = (np.arange(self.count)[:, None] * self.size + np.arange(2**level - 1, 2 ** (level + 1) - 1)).ravel()
            nodes = nodes[self.term[nodes] >= 0]
            left, right = self.children(nodes)
            idle = nodes[(self.term[left] < 0) & (self.term[right] < 0) & (says[left] == says[right])]
            self.term[idle], self.gain[idle] = -1, -1.0


def blocks_of_rows(batches: Iterator[pa.RecordBatch], cuts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each batch of ``terms, values, label`` as one row of packed arrays, values as bins."""
    for at, batch in enumerate(batches):
        lists = batch.column(0)
        terms = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int32)
        values = batch.column(1).flatten().to_numpy(zero_copy_only=False)
        bins = np.zeros(len(terms), np.uint8)
        for cut in cuts:
            bins += values > cut[terms]
        row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))[bins > 0]
        packed = np.bincount(row, minlength=len(lists)).astype(np.int32), terms[bins > 0], bins[bins > 0], batch.column(2).to_numpy().astype(np.uint8)
        place = pa.array([[TaskContext.get().partitionId(), at]], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([place, *(pa.array([a.tobytes()], pa.binary()) for a in packed)], ["place", "lengths", "terms", "bins", "labels"])


def summed(keys: list, rows: list, positives: list) -> tuple[list, list, list]:
    """The counts of equal keys added up."""
    unique, at = np.unique(np.concatenate(keys), return_inverse=True)
    return [unique], [np.bincount(at, np.concatenate(rows))], [np.bincount(at, np.concatenate(positives))]


def runs(ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """As many numbers as ``lengths[0]`` up to and without ``ends[0]``, then the next run."""
    last = np.cumsum(lengths)
    return np.arange(last[-1] if len(last) else 0) + np.repeat(ends - last, lengths)


@dataclass
class ByTerm:
    """Entries sorted by term: those of term ``i`` end before ``ends[i]``."""

    ends: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of(terms: np.ndarray, n_terms: int) -> ByTerm:
        counts = np.bincount(terms, minlength=n_terms)
        return ByTerm(np.cumsum(counts), counts)

    def matches(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``terms`` and the entries of the term there, one by one."""
        held = np.flatnonzero(self.counts.take(terms))
        found = terms.take(held)
        counts = self.counts.take(found)
        return np.repeat(held, counts), runs(self.ends.take(found), counts)


@dataclass
class Candidates:
    """The terms among which each of some nodes chooses: those whose code times the
    node's factor is small enough. ``trees`` lists, term by term, the trees whose first
    node here may choose the term."""

    codes: np.ndarray
    factors: np.ndarray
    limit: np.uint32
    trees: np.ndarray
    by_term: ByTerm

    @staticmethod
    def drawn(codes: np.ndarray, share: float, tree_of_node: np.ndarray, trees: int, rng: np.random.Generator) -> Candidates:
        factors = rng.integers(0, 2**31, len(tree_of_node), np.uint32) * np.uint32(2) + np.uint32(1)
        limit, wanted = np.uint32(min(share * 2**32, 2**32 - 1)), np.zeros((len(codes), trees), bool)
        for tree, first in zip(*np.unique(tree_of_node, return_index=True)):
            wanted[:, tree] = codes * factors[first] <= limit
        terms, tree = np.nonzero(wanted)
        return Candidates(codes, factors, limit, tree, ByTerm.of(terms, len(codes)))


class Level:
    """One level of all trees, to which some rows at a time pass down.

    A row holds few terms, so at most splits it goes left. Most rows never leave the
    outer left path of a tree. The others are found by the terms that split this path,
    and only they are followed from node to node.
    """

    def __init__(self, trees: Trees, nodes: np.ndarray, level: int, candidates: Candidates):
        self.trees, self.level, self.candidates, n_terms = trees, level, candidates, len(candidates.codes)
        self.rank = np.full(len(trees.term), -1)
        self.rank[nodes] = np.arange(len(nodes))
        roots = np.arange(trees.count) * trees.size
        self.outer = self.rank[roots + 2**level - 1]
        path = roots[:, None] + 2 ** np.arange(level) - 1
        tree, depth = np.nonzero(trees.term[path] >= 0)
        terms = trees.term[path[tree, depth]]
        order = np.argsort(terms, kind="stable")
        self.path_tree, self.path_depth, self.path_bin = tree[order], depth[order].astype(np.uint8), trees.bin[path[tree, depth]][order]
        self.path = ByTerm.of(terms, n_terms)
        used = np.unique(trees.term[trees.term >= 0])
        self.column = np.full(n_terms + 1, len(used))
        self.column[used] = np.arange(len(used))
        self.node_column, self.width = self.column[trees.term], len(used) + 1
        self.cells = np.zeros(ROWS_AT_ONCE * self.width, np.uint8)

    def left_path(self, draws: np.ndarray, n_rows: int, term: np.ndarray, bin_: np.ndarray, holder: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where ``draws`` (by tree, then row) are off the outer left path; the places of
        these and the nodes that they come to. ``holder`` is the row of a ``term``."""
        off = np.full(len(draws), OUTER, np.uint8)
        entry, split = self.path.matches(term)
        at = self.path_tree.take(split) * n_rows + holder.take(entry)
        right = np.flatnonzero((bin_.take(entry) >= self.path_bin.take(split)) & (draws.take(at) > 0))
        at, depth = at.take(right), self.path_depth.take(split.take(right))
        np.minimum.at(off, at, depth)
        first = np.flatnonzero(off.take(at) == depth)
        at, depth = at.take(first), depth.take(first).astype(np.int64) + 1
        tree = at // n_rows
        row, root = at - tree * n_rows, tree * self.trees.size
        node = root + 2**depth
        column = self.column.take(term)
        known = np.flatnonzero(column < self.width - 1)
        filled = holder.take(known) * self.width + column.take(known)
        self.cells[filled] = bin_.take(known)
        base, left = row * self.width, 1 - root
        for above in range(1, self.level):
            moving = np.flatnonzero(depth <= above)
            now = node.take(moving)
            right = self.cells.take(base.take(moving) + self.node_column.take(now)) >= self.trees.bin.take(now)
            node[moving] = 2 * now + left.take(moving) + right
        self.cells[filled] = 0
        return off, at, node

    def candidates_held(self, rank: np.ndarray, row: np.ndarray, term: np.ndarray, holder: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``rank`` and in ``term``, for every candidate of a node that its row holds."""
        lengths = np.bincount(holder, minlength=ROWS_AT_ONCE)
        held = lengths.take(row)
        place, entry = np.repeat(np.arange(len(row)), held), runs(np.cumsum(lengths).take(row), held)
        code, factor = self.candidates.codes.take(term), self.candidates.factors.take(rank)
        hits = np.flatnonzero(code.take(entry) * factor.take(place) <= self.candidates.limit)
        return place.take(hits), entry.take(hits)

    def found(self, draws: np.ndarray, n_rows: int, term: np.ndarray, bin_: np.ndarray, holder: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ranks of nodes, places in ``draws`` and places in ``term``, for every candidate that a drawn row holds."""
        entry, own = self.candidates.by_term.matches(term)
        tree = self.candidates.trees.take(own)
        at = tree * n_rows + holder.take(entry)
        there = (draws.take(at) > 0) & (self.outer.take(tree) >= 0)
        if not self.level:
            there = np.flatnonzero(there)
            return self.outer.take(tree.take(there)), at.take(there), entry.take(there)
        off, places, node = self.left_path(draws, n_rows, term, bin_, holder)
        there = np.flatnonzero(there & (off.take(at) == OUTER))
        rank = self.rank.take(node)
        searching = np.flatnonzero(rank >= 0)
        rank, places = rank.take(searching), places.take(searching)
        place, held = self.candidates_held(rank, places % n_rows, term, holder)
        ranks = np.concatenate([self.outer.take(tree.take(there)), rank.take(place)])
        return ranks, np.concatenate([at.take(there), places.take(place)]), np.concatenate([entry.take(there), held])


def candidate_counts(batches: Iterator[pa.RecordBatch], trees: Trees, nodes: np.ndarray, level: int, candidates: Candidates, seed: int) -> Iterator[pa.RecordBatch]:
    """Drawn rows and positives of each of ``nodes``, all on one level, by bin of each candidate
    term that a row holds; of the roots also in all (term -1)."""
    n_terms, here = len(candidates.codes), Level(trees, nodes, level, candidates)
    in_all = np.zeros((2, len(nodes)))
    keys, rows, positives, waiting = [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0)], 0
    for batch in batches:
        for block in batch.to_pylist():
            lengths, terms, bins, labels = (np.frombuffer(block[name], kind) for name, kind in (("lengths", np.int32), ("terms", np.int32), ("bins", np.uint8), ("labels", np.uint8)))
            starts, rng = np.concatenate([[0], np.cumsum(lengths)]), np.random.default_rng([seed, *block["place"]])
            for first in range(0, len(lengths), ROWS_AT_ONCE):
                length, label = lengths[first : first + ROWS_AT_ONCE], labels[first : first + ROWS_AT_ONCE]
                part = slice(starts[first], starts[first + len(length)])
                term, bin_, holder = terms[part].astype(np.int64), bins[part], np.repeat(np.arange(len(length)), length)
                numbers = rng.integers(0, 65536, trees.count * len(length), np.uint16)
                draws = sum((numbers >= least).view(np.uint8) for least in DRAWS)
                if not level:
                    by_tree = draws.reshape(trees.count, -1)
                    in_all += [by_tree.sum(1), by_tree[:, label > 0].sum(1)]
                rank, at, entry = here.found(draws, len(length), term, bin_, holder)
                weight = draws.take(at).astype(float)
                keys.append((rank * n_terms + term.take(entry)) * 256 + bin_.take(entry))
                rows.append(weight)
                positives.append(weight * label.take(at % len(length)))
                waiting += len(at)
                if waiting > COUNTS_AT_ONCE:
                    (keys, rows, positives), waiting = summed(keys, rows, positives), 0
    (keys,), (rows,), (positives,) = summed(keys, rows, positives)
    found = np.flatnonzero(in_all[0])
    columns = (
        np.concatenate([found, keys // 256 // n_terms]).astype(np.int32),
        np.concatenate([np.full(len(found), -1), keys // 256 % n_terms]).astype(np.int32),
        np.concatenate([np.zeros(len(found)), keys % 256]).astype(np.int32),
        np.concatenate([in_all[0][found], rows]).astype(np.int64),
        np.concatenate([in_all[1][found], positives]).astype(np.int64),
    )
    yield pa.RecordBatch.from_arrays([pa.array(values) for values in columns], ["node", "term", "bin", "n", "positives"])


def gini(n, positives):
    return 2 * positives / n * (1 - positives / n)


def best_splits(counts: DataFrame) -> DataFrame:
    """Each node's rows and positives, and its ``split`` with the largest gain, if any has one."""
    node, upwards = Window.partitionBy("node"), Window.partitionBy("node", "term").orderBy(F.desc("bin"))
    sums = counts.repartition("node").groupBy("node", "term", "bin").agg(F.sum("n").alias("n"), F.sum("positives").alias("positives"))
    in_all = [F.max(F.when(F.col("term") == -1, F.col(name))).over(node).alias(f"all_{name}") for name in ("n", "positives")]
    sides = sums.select("node", "term", "bin", *in_all, F.sum("n").over(upwards).alias("n"), F.sum("positives").over(upwards).alias("positives"))
    n, positives, all_n, all_positives = (F.col(name) for name in ("n", "positives", "all_n", "all_positives"))
    left = all_n - n
    gain = gini(all_n, all_positives) - (n * gini(n, positives) + left * gini(left, all_positives - positives)) / all_n
    split = F.when((F.col("term") >= 0) & (left > 0), F.struct(gain.alias("gain"), "term", "bin", "n", "positives"))
    return sides.groupBy("node").agg(F.max("all_n").alias("n"), F.max("all_positives").alias("positives"), F.max(split).alias("split"))


@dataclass
class SparseForest:
    """Fits the forest that ``classifier`` describes to non-negative vectors with labels 0 and 1.

    Uses its columns, trees, depth, bins and seed, with Gini impurity. Each node chooses
    among about the square root of all terms. ``folder`` is a new one that all executors
    reach; the model's files are written there.
    """

    classifier: RandomForestClassifier
    folder: str

    def fit(self, train: DataFrame) -> RandomForestClassificationModel:
        vector, label = self.classifier.getFeaturesCol(), self.classifier.getLabelCol()
        n_terms = train.select(vector).first()[0].size
        cuts = self.cuts(train.select(F.inline(vector_entries(vector))), n_terms)
        rows = train.select(vector_indices(vector).alias("terms"), vector_values(vector).alias("values"), F.col(label).cast("double").alias("label"))
        blocks = rows.mapInArrow(partial(blocks_of_rows, cuts=cuts), BLOCK_SCHEMA).persist(StorageLevel.DISK_ONLY)
        try:
            trees = self.grown(blocks, n_terms)
        finally:
            blocks.unpersist()
        trees.prune()
        return self.model(train.sparkSession, trees, cuts)

    def cuts(self, entries: DataFrame, n_terms: int) -> np.ndarray:
        """Values that part the bins of each term: halfway between those that occur, zero
        included, or between quantiles of them if they are more than the bins."""
        most = min(self.classifier.getMaxBins(), 255) - 1
        quantiles = F.percentile_approx("value", [at / max(most - 1, 1) for at in range(most)], 1000)
        found = entries.where("value != 0").distinct().groupBy("index").agg(F.array_distinct(quantiles).alias("values")).collect()
        cuts = np.full((max((len(row["values"]) for row in found), default=0), n_terms), np.inf)
        for row in found:
            values = np.array([0.0, *row["values"]])
            if values[1] < 0:
                raise ValueError("the forest needs vectors without negative values")
            cuts[: len(values) - 1, row["index"]] = (values[1:] + values[:-1]) / 2
        return cuts

    def grown(self, blocks: DataFrame, n_terms: int) -> Trees:
        """The trees, grown level by level with one pass over the rows for each."""
        trees, seed = Trees(self.classifier.getNumTrees(), self.classifier.getMaxDepth()), self.classifier.getSeed() % 2**63
        codes = np.random.default_rng(seed).integers(0, 2**32, n_terms, np.uint32)
        share = 1.0 if trees.count == 1 else math.ceil(math.sqrt(n_terms)) / n_terms
        nodes = np.arange(trees.count) * trees.size
        for level in range(max(trees.depth, 1)):
            candidates = Candidates.drawn(codes, share, nodes // trees.size, trees.count, np.random.default_rng([seed, level]))
            count = partial(candidate_counts, trees=trees, nodes=nodes, level=level, candidates=candidates, seed=seed)
            counts = blocks.mapInArrow(count, COUNT_SCHEMA)
            if level:
                # What a node holds in all is known from the split above it.
                in_all = {"node": np.arange(len(nodes), dtype=np.int32), "term": np.full(len(nodes), -1, np.int32), "bin": np.zeros(len(nodes), np.int32), "n": trees.rows[nodes], "positives": trees.positives[nodes]}
                counts = counts.union(blocks.sparkSession.createDataFrame(pa.table(in_all)))
            found = best_splits(counts).collect()
            at = nodes[[row["node"] for row in found]]
            trees.rows[at], trees.positives[at] = [row["n"] for row in found], [row["positives"] for row in found]
            splits = [(node, *row["split"]) for node, row in zip(at, found) if row["split"] and row["split"]["gain"] > 0]
            if not splits or not trees.depth:
                break
            at, gain, term, bin_, n, positives = (np.array(values) for values in zip(*splits))
            trees.gain[at], trees.term[at], trees.bin[at] = gain, term, bin_
            left, right = trees.children(at)
            trees.rows[right], trees.positives[right] = n, positives
            trees.rows[left], trees.positives[left] = trees.rows[at] - n, trees.positives[at] - positives
            nodes = np.sort(np.concatenate([left, right]))
            nodes = nodes[(trees.positives[nodes] > 0) & (trees.positives[nodes] < trees.rows[nodes])]
            if not len(nodes):
                break
        return trees

    def model(self, spark: SparkSession, trees: Trees, cuts: np.ndarray) -> RandomForestClassificationModel:
        """The trees as MLlib's model: one of two rows is saved, gets these nodes, and is loaded."""
        vector, label = self.classifier.getFeaturesCol(), self.classifier.getLabelCol()
        value = F.col("id").cast("double")
        two = spark.range(0, 2, 1, 1).select(array_to_vector(F.array_repeat(value, cuts.shape[1])).alias(vector), value.alias(label))
        path = os.path.join(self.folder, "forest")
        self.classifier.fit(two).save(path)
        nodes = []
        for tree in range(trees.count):
            # Breadth first; a node's number is its place in this list.
            kept = [tree * trees.size]
            for number, node in enumerate(kept):
                n, positives = int(trees.rows[node]), int(trees.positives[node])
                left, split = -1, (-1, [], -1)
                if trees.term[node] >= 0:
                    left, term = len(kept), int(trees.term[node])
                    kept.extend(int(child) for child in trees.children(node))
                    split = (term, [float(cuts[trees.bin[node] - 1, term])], -1)
                stats = [float(n - positives), float(positives)]
                impurity = float(gini(n, positives)) if n else 0.0
                right = left + 1 if left > 0 else -1
                nodes.append((tree, (number, float(2 * positives > n), impurity, stats, n, float(trees.gain[node]), left, right, split)))
        data = os.path.join(path, "data")
        spark.createDataFrame(nodes, spark.read.parquet(data).schema).coalesce(1).write.mode("overwrite").parquet(data)
        return RandomForestClassificationModel.load(path)
