"""Benchmark passages in documents against a plain search for every window."""

import hashlib
import random
import re

import pytest

from textlens.llm import leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))


def plain_digest(documents, items, window=10):
    found = {}
    for doc_id, text in documents:
        own, hit, holders = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            size = min(window, len(item))
            wanted = {tuple(item[k : k + size]) for k in range(len(item) - size + 1)} if size else ()
            for at in range(len(own) - size + 1):
                if tuple(own[at : at + size]) in wanted:
                    hit |= set(range(at, at + size))
                    holders.add(item_id)
        names = ",".join(sorted(str(item_id) for item_id in holders - {None}))
        found[doc_id] = (len(own), len(hit), len(holders - {None}), hashlib.sha256(names.encode()).hexdigest(), bool(hit))
    return found


@pytest.fixture(scope="module")
def rows():
    """Made-up items, and documents that hold whole ones, parts, near misses and none."""
    draw = random.Random(4)
    prose = lambda n: " ".join(draw.choice("river stone window garden été signal 12 paper".split()) for _ in range(n))
    items = [(k, prose(draw.randrange(8, 40))) for k in range(40)] + [(100, "Short, but Unique"), (101, ""), (102, None), (103, " - "), (None, "no id at all")]
    items.append((104, items[3][1]))
    texts = [None, "", "...", "all SHORT but-unique things", "no id at all"]
    for k in range(60):
        item = items[k % 40][1].split()
        start = draw.randrange(0, 12)
        part = item[start : start + draw.randrange(7, 25)]
        texts.append(f"{prose(draw.randrange(0, 300))}.\n{draw.choice((' ', ', ', chr(10))).join(part).upper()}! {prose(draw.randrange(0, 30))}")
    texts.append(" ".join(items[5][1] for _ in range(3000)))
    return list(enumerate(texts)), items


def frames(spark, rows):
    documents, items = rows
    return spark.createDataFrame([(*row, "x") for row in documents], "doc_id long, text string, leaks string"), spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("block_bytes", [1 << 21, 2000])
def test_leak_digest(spark, rows, monkeypatch, block_bytes):
    monkeypatch.setattr(leaks.text_blocks, "__defaults__", (block_bytes,))
    found = leaks.leak_digest(*frames(spark, rows)).collect()
    assert {row.doc_id: tuple(row)[1:] for row in found} == plain_digest(*rows) and len(found) == len(rows[0])


def test_leaks_are_removed(spark, rows):
    documents, items = frames(spark, rows)
    found = plain_digest(*rows)
    left = {row.doc_id: row for row in leaks.without_leaks(documents, items).collect()}
    assert set(left) == {doc_id for doc_id, (n_words, n_hit, *_) in found.items() if 2 * n_hit <= n_words}
    for doc_id, text in rows[0]:
        if doc_id in left:
            n_words, n_hit, *_ = found[doc_id]
            assert len(words(left[doc_id].text)) == n_words - n_hit and (n_hit or left[doc_id].text == text)
    assert left[0].leaks == "x" and leaks.without_leaks(documents, items).columns == documents.columns


def test_empty_tables(spark, rows):
    documents, items = frames(spark, rows)
    assert leaks.leak_digest(documents.limit(0), items).count() == 0
    assert leaks.leak_digest(documents, items.limit(0)).where("n_hit > 0 OR n_items > 0 OR contaminated").count() == 0
    assert {row.doc_id: row.n_words for row in leaks.leak_digest(documents, items.limit(0)).collect()} == {doc_id: len(words(text)) for doc_id, text in rows[0]}
