"""Ranked search: the documents that answer each of many queries best."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from textlens.llm.storage import stored
from textlens.llm.words import text_blocks, words

# A term's part of a score rises with its count in the document up to FULL_SCORE times its weight.
# The longer the document, the slower: LENGTH_PERCENT of the length counts, relative to the mean.
FULL_SCORE = 1_000_000
LENGTH_PERCENT = 75

POSTINGS = "doc_id long, n_terms long, terms array<int>, counts array<int>"


def top_documents(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest score for each query: ``item_id, rank, doc_id, score``.

    Needs ``doc_id`` and ``text`` of the documents, ``item_id`` and ``text`` of the
    queries; other columns are ignored. A score sums over the query's terms,
    repeats included, what :func:`gains` gives. Documents that score zero are left
    out, equal scores go by ``doc_id``. Null and empty texts have no terms. Each
    row of ``queries`` has its own ranking, also where ids repeat.

    Queries are taken in blocks that fit in memory. For a block, the postings of
    its terms are written once, and each task searches its share of them.
    """
    found = None
    for rows in text_blocks(queries.select("item_id", F.col("text").cast("binary").alias("text")), "text"):
        ranked = _search(documents, [words(row.text) for row in rows], k)
        names = documents.sparkSession.createDataFrame([(number, row.item_id) for number, row in enumerate(rows)], f"item int, item_id {queries.schema['item_id'].dataType.simpleString()}")
        ranked = ranked.join(names, "item").select("item_id", "rank", "doc_id", "score")
        found = ranked if found is None else found.union(ranked)
    if found is None:
        found = queries.limit(0).select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    return found


def _search(documents: DataFrame, queries: list[list[bytes]], k: int) -> DataFrame:
    context = documents.sparkSession.sparkContext
    numbers = {word: number for number, word in enumerate(sorted({word for query in queries for word in query}))}
    postings = stored(term_counts(documents, context.broadcast(numbers)))
    n_documents, n_terms = postings.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()

    holders = np.zeros(len(numbers), dtype=np.int64)
    for term, count in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1))) for df in holders.tolist()], dtype=np.int64)
    searched = []
    for query in queries:
        terms, times = np.unique(np.array([numbers[word] for word in query], dtype=np.int64), return_counts=True)
        rarest_first = np.argsort(holders[terms], kind="stable")
        searched.append((terms[rarest_first], times[rarest_first]))
    plan = context.broadcast((searched, weights, n_documents, n_terms))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searched, weights, n_documents, n_terms = plan.value
        best = [(np.empty(0, dtype=np.int64),) * 2 for _ in searched]
        for batch in batches:
            shard = Shard(batch, weights, n_documents, n_terms)
            best = [shard.search(*query, k, *found) for query, found in zip(searched, best)]
        sizes = [len(scores) for _, scores in best]
        columns = np.repeat(np.arange(len(best), dtype=np.int32), sizes), *(np.concatenate(part) for part in zip(*best))
        yield pa.record_batch([pa.array(column) for column in columns], names=["item", "doc_id", "score"])

    ranked = postings.where("size(terms) > 0").mapInArrow(search, "item int, doc_id long, score long")
    best_first = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return ranked.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def term_counts(documents: DataFrame, numbers: Broadcast) -> DataFrame:
    """Each document's number of terms, and how often it has each of the numbered ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number_of = numbers.value.get
        for batch in batches:
            lengths, terms, counts = [], [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
            for text in batch.column(1):
                found = words(text.as_py())
                known = np.fromiter(map(number_of, found, repeat(-1)), dtype=np.int64, count=len(found))
                term, times = np.unique(known[known >= 0], return_counts=True)
                lengths.append(len(found))
                terms.append(term)
                counts.append(times)
            ends = np.cumsum([len(part) for part in terms], dtype=np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts).astype(np.int32))) for parts in (terms, counts)]
            yield pa.record_batch([batch.column(0), pa.array(lengths, pa.int64()), *lists], names=["doc_id", "n_terms", "terms", "counts"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(count, POSTINGS)


def gains(counts: np.ndarray, lengths: np.ndarray, weights: np.ndarray, n_documents: int, n_terms: int) -> np.ndarray:
    """What terms add to the scores of documents that hold them ``counts`` times.

    ``lengths`` are the documents' numbers of terms. All in whole numbers, so
    that sums do not depend on their order.
    """
    long = 100 - LENGTH_PERCENT + LENGTH_PERCENT * lengths * n_documents // max(n_terms, 1)
    return weights * (1000 * FULL_SCORE * counts // (1000 * counts + 8 * long))


class Shard:
    """Some documents' postings by term, searched a term at a time."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, n_documents: int, n_terms: int) -> None:
        self.doc_ids, lengths = (batch.column(name).to_numpy() for name in ("doc_id", "n_terms"))
        terms, counts = (batch.column(name).flatten().to_numpy() for name in ("terms", "counts"))
        rows = np.repeat(np.arange(len(lengths)), batch.column("terms").value_lengths().to_numpy())
        by_term = np.argsort(terms, kind="stable")
        terms, self.rows = terms[by_term], rows[by_term]
        self.gains = gains(counts[by_term].astype(np.int64), lengths[self.rows], weights[terms], n_documents, n_terms)
        self.ends = np.searchsorted(terms, np.arange(len(weights) + 1))
        self.most = np.zeros(len(weights), dtype=np.int64)
        np.maximum.at(self.most, terms, self.gains)

    def search(self, terms: np.ndarray, times: np.ndarray, k: int, doc_ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best ``k`` of these documents and those found before (``doc_ids, scores``).

        ``terms`` come rarest first. Every document with the term at hand gets an
        accumulator, until all terms left together cannot lift a new one to the
        k-th best partial score. From then on only existing accumulators are
        updated, with every term, so their scores are exact.
        """
        least = scores[-1] if len(scores) == k else 1  # a lower score is no use
        left = np.cumsum((self.most[terms] * times)[::-1])[::-1].tolist()
        partial = np.zeros(len(self.doc_ids), dtype=np.int64)
        is_open = True
        for term, count, bound in zip(terms.tolist(), times.tolist(), left):
            if is_open and bound < partial.max(initial=0) and len(partial) >= k:
                least = max(least, np.partition(partial, -k)[-k])
            is_open = is_open and bound >= least
            start, end = self.ends[term], self.ends[term + 1]
            rows, gained = self.rows[start:end], self.gains[start:end]
            if not is_open:
                started = partial[rows] > 0
                rows, gained = rows[started], gained[started]
            partial[rows] += gained * count
        reached = np.flatnonzero(partial >= least)
        doc_ids, scores = np.append(doc_ids, self.doc_ids[reached]), np.append(scores, partial[reached])
        best = np.lexsort((doc_ids, -scores))[:k]
        return doc_ids[best], scores[best]
