"""Finding and removing passages of evaluation benchmarks in training documents."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlens.llm.storage import stored
from textlens.llm.words import WORD_BYTES, text_blocks, words

SPANS = "array<struct<first: long, last: long, start: long, end: long>>"
FOUND = f"struct<n_words: long, spans: {SPANS}, items: array<string>>"
SPAN_TYPE = pa.struct([(name, pa.int64()) for name in ("first", "last", "start", "end")])
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def hashes(numbers: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive word numbers; its high bits are the best mixed."""
    count = len(numbers) - size + 1
    total = np.zeros(max(count, 0), dtype=np.uint64)
    for at in range(size if count > 0 else 0):
        total = total * FACTOR + numbers[at : at + count]
    return total * FACTOR


class Windows:
    """The hash set of all windows of some items' words.

    ``by_size`` has, for each window length, a bit table of the windows' hashes
    and the windows themselves with the items that hold them.
    """

    def __init__(self, items: list[tuple[str | None, bytes]], size: int) -> None:
        self.numbers: dict[bytes, int] = {}
        by_size: dict[int, dict[bytes, set[str]]] = {}
        for item_id, text in items:
            numbers = np.array([self.numbers.setdefault(word, len(self.numbers) + 1) for word in words(text)], dtype=np.uint64)
            length = min(size, len(numbers))
            for at in range(len(numbers) - length + 1 if length else 0):
                by_size.setdefault(length, {}).setdefault(numbers[at : at + length].tobytes(), set()).add(item_id)
        self.by_size = {length: (self._bits(windows, length), windows) for length, windows in by_size.items()}

    @staticmethod
    def _bits(windows: dict[bytes, set[str]], length: int) -> np.ndarray:
        bits = np.zeros(1 << (64 * len(windows)).bit_length(), dtype=bool)
        found = hashes(np.frombuffer(b"".join(windows), dtype=np.uint64), length)[::length]
        bits[found >> np.uint64(65 - len(bits).bit_length())] = True
        return bits

    def search(self, text: bytes) -> tuple[int, list[tuple[int, int]], set[str]]:
        """The number of words, each window's first word and the one after its last, and the items."""
        found = words(text)
        numbers = np.fromiter(map(self.numbers.get, found, repeat(0)), dtype=np.uint64, count=len(found))
        hits, items = [], set()
        for length, (bits, windows) in self.by_size.items():
            likely = np.flatnonzero(bits[hashes(numbers, length) >> np.uint64(65 - len(bits).bit_length())])
            for at in likely.tolist():
                if (holders := windows.get(numbers[at : at + length].tobytes())) is not None:
                    hits.append((at, at + length))
                    items |= holders
        return len(found), hits, items


def _spans(text: bytes, hits: list[tuple[int, int]]) -> list[dict]:
    """The runs of hit words, by word number and by byte."""
    is_word = np.frombuffer(text.translate(WORD_BYTES), dtype=np.uint8) != 32
    edges = np.flatnonzero(np.diff(is_word, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    hit = np.zeros(len(starts) + 1, dtype=np.int8)
    for first, after in hits:
        hit[first:after] = 1
    edges = np.flatnonzero(np.diff(hit, prepend=0))
    return [{"first": first, "last": after - 1, "start": int(starts[first]), "end": int(ends[after - 1])} for first, after in edges.reshape(-1, 2).tolist()]


def _scan(text: Column, before: Column, windows: Broadcast) -> Column:
    """What is found in a text, together with what was found ``before``."""

    @F.arrow_udf(FOUND)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        search = windows.value.search
        for texts, earlier in batches:
            counts, spans, items = [], [], []
            for text, known in zip(texts, earlier.to_pylist()):
                text, known = text.as_py() or b"", known or {"spans": [], "items": []}
                n_words, hits, found = search(text)
                hits += [(span["first"], span["last"] + 1) for span in known["spans"]]
                counts.append(n_words)
                spans.append(_spans(text, hits) if hits else [])
                items.append(sorted(({*known["items"]} | found) - {None}))
            yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(spans, pa.list_(SPAN_TYPE)), pa.array(items, pa.list_(pa.string()))], names=["n_words", "spans", "items"])

    return scan(text.cast("binary"), before)


def with_leaks(documents: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The documents with the benchmark passages that each holds, in the column ``leaks``.

    Needs ``text`` of the documents, ``item_id`` and ``text`` of the items; other
    columns stay, but for an older ``leaks``. A document word is hit if it lies in
    ``window`` consecutive words that are also in an item, or in a shorter item's
    whole text. Capitals and what stands between words do not matter. ``leaks``
    has ``n_words``, the ``spans`` of hit words (``first`` and ``last`` word from 0,
    ``start`` and ``end`` in UTF-8 bytes) and the ids of the ``items`` as sorted
    strings. A null text has no words. Items without words are never found, and
    ones without an id are found but not named.

    Items are taken in blocks whose hash sets fit in memory. There is one pass
    over the documents for each; the usual benchmark is one block.
    """
    found = documents.drop("leaks").withColumn("leaks", F.lit(None).cast(FOUND))
    scanned = False
    for rows in text_blocks(items.select(F.col("item_id").cast("string"), F.col("text").cast("binary").alias("text")), "text"):
        windows = documents.sparkSession.sparkContext.broadcast(Windows([tuple(row) for row in rows], window))
        found = (stored(found) if scanned else found).withColumn("leaks", _scan(F.col("text"), F.col("leaks"), windows))
        scanned = True
    if not scanned:
        found = found.withColumn("leaks", _scan(F.col("text"), F.col("leaks"), documents.sparkSession.sparkContext.broadcast(Windows([], window))))
    return found


def hit_words(leaks: Column) -> Column:
    """How many of a document's words are hit."""
    return F.aggregate(leaks["spans"], F.lit(0).cast("long"), lambda total, span: total + span["last"] - span["first"] + 1)


def without_leaks(documents: DataFrame, items: DataFrame, window: int = 10, most: float = 0.5) -> DataFrame:
    """The documents without benchmark passages, columns unchanged.

    Where more than the share ``most`` of the words is hit, the document goes;
    elsewhere the hit spans are cut out of ``text``.
    """
    found = with_leaks(documents.select("text", F.struct("*").alias("row")), items, window)
    leaks, data = F.col("leaks"), F.col("text").cast("binary")
    starts = F.concat(F.array(F.lit(0).cast("long")), leaks["spans"]["end"])
    ends = F.concat(leaks["spans"]["start"], F.array(F.octet_length("text").cast("long")))
    kept = F.zip_with(starts, ends, lambda start, end: F.substring(data, (start + 1).cast("int"), (end - start).cast("int")).cast("string"))
    text = F.when(F.size(leaks["spans"]) > 0, F.array_join(kept, "")).otherwise(F.col("text"))
    found = found.where(hit_words(leaks) <= most * leaks["n_words"])
    return found.select(*[text.alias("text") if name == "text" else F.col(f"row.`{name}`") for name in documents.columns])


def leak_digest(documents: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """How much of every document is hit, and a checksum of the items it holds."""
    found = with_leaks(documents.select("doc_id", "text"), items, window)
    n_hit = hit_words(F.col("leaks"))
    return found.select(
        "doc_id", "leaks.n_words", n_hit.alias("n_hit"), F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaks.items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
