"""Ranked search against a plain version that scores every document."""

import math
import random
import re
from collections import Counter

import pytest

from textlens.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))


def plain_ranking(documents, queries, k):
    counts = {doc_id: Counter(terms(text)) for doc_id, text in documents}
    with_terms = [count for count in counts.values() if count]
    n, total = len(with_terms), sum(map(Counter.total, with_terms))
    holders = Counter(term for count in with_terms for term in count)
    found = set()
    for item_id, query in queries:
        scores = {}
        for doc_id, count in counts.items():
            m = 25 + (75 * count.total() * n) // max(total, 1)
            score = 0
            for term in terms(query):
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holders[term] + 1)))
                score += weight * (1_000_000_000 * count[term] // (1000 * count[term] + 8 * m))
            scores[doc_id] = score
        best = sorted((-score, doc_id) for doc_id, score in scores.items() if score > 0)[:k]
        found |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(best, 1)}
    return found


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with frequent and rare words, copies, and odd ones."""
    draw = random.Random(3)
    vocabulary = [f"w{k}" for k in range(300)]
    texts = [" ".join(draw.choice(vocabulary[: draw.choice((5, 40, 300))]) for _ in range(draw.randrange(1, 80))) for _ in range(400)]
    texts += [texts[7]] * 15 + [None, "", " .,! ", "W1 w1-W1", "Élan élan ÉLAN", "w2 " * 20_000, "a\0b"]
    queries = [" ".join(draw.choice(vocabulary) for _ in range(draw.randrange(1, 30))) for _ in range(30)] + [texts[7], "w1 w1 w2", "élan", "", None, "nowhere", "A b"]
    return list(enumerate(texts)), list(enumerate(queries))


@pytest.mark.parametrize("k", [1, 10])
def test_top_documents(spark, rows, k):
    documents, queries = rows
    frame = spark.createDataFrame([(*row, "x") for row in documents], "doc_id long, text string, score string").repartition(3)
    found = search.top_documents(frame, spark.createDataFrame(queries, "item_id long, text string"), k)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    found = [tuple(row) for row in found.collect()]
    assert len(found) == len(set(found)) and set(found) == plain_ranking(documents, queries, k)


def test_blocks_of_queries_and_batches_do_not_change_the_result(spark, rows, monkeypatch):
    documents, queries = rows
    frame, items = spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(queries, "item_id long, text string")
    monkeypatch.setattr(search.text_blocks, "__defaults__", (700,))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        assert {tuple(row) for row in search.top_documents(frame, items).collect()} == plain_ranking(documents, queries, 10)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_empty_tables(spark, rows):
    documents, queries = (spark.createDataFrame(part, f"{name} long, text string") for part, name in zip(rows, ("doc_id", "item_id")))
    assert search.top_documents(documents.limit(0), queries).count() == 0
    assert search.top_documents(documents, queries.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
    assert search.top_documents(documents, queries.limit(0)).count() == 0
