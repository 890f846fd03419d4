"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlens.llm.components import connected_components
from textlens.llm.storage import stored

BITS = 64


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """A text's fingerprint as a signed 64-bit number.

    Letters A-Z are lower-cased, words end at ASCII white space, and every run
    of ``shingle_words`` words counts as often as it occurs; a shorter text is
    one shingle. A bit is set if more than half of the shingles' XXH64 values
    (seed 42) have it. No words (or null): zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[s:e], 42) for s, e in zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())]
    counts = np.zeros(BITS, dtype=np.int64)
    for k in range(0, len(hashes), 1 << 16):  # bounds the unpacked bits of a very long text
        block = np.array(hashes[k : k + (1 << 16)], dtype=">u8")
        counts += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes)).view(">i8")[0])


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    """:func:`simhash` of a column, in Arrow batches."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(text, shingle_words) for text in texts], dtype="int64")

    return of(text)


def near_fingerprints(distinct: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs ``a, b`` of distinct fingerprints that differ in 1 to ``max_distance`` bits.

    ``distinct`` has one column of fingerprints without repeats. They are cut
    into ``max_distance // 2 + 1`` segments with a table for each. Two
    fingerprints within the distance differ by at most one bit in one of the
    first segments or agree in one of the others, so a fingerprint looks up its
    own segment value and, for the first segments, the values one bit away; the
    complete distance of each match is then verified inside the join. Of two
    values one bit apart one has the bit unset, so only unset bits are flipped.
    """
    value = F.col(f"`{distinct.columns[0]}`")
    count = max_distance // 2 + 1
    with_ball = max_distance - count + 1
    cuts = [BITS * k // count for k in range(count + 1)]
    own, near = [], []
    for k, (low, high) in enumerate(zip(cuts, cuts[1:])):
        part = F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << (high - low)) - 1 if high - low < BITS else -1))
        own.append(F.struct(F.lit(k).alias("segment"), part.alias("value")))
        if k < with_ball:
            near.append(_one_bit_away(k, part, high - low))
    table = distinct.select(value.alias("b"), F.inline(F.array(*own)))
    probe = distinct.select(value.alias("a"), F.lit(False).alias("flipped"), F.inline(F.array(*own)))
    if near:
        probe = probe.union(distinct.select(value.alias("a"), F.lit(True).alias("flipped"), F.inline(F.concat(*near))))
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    found = probe.join(table, ["segment", "value"]).where((distance <= max_distance) & (F.col("flipped") | (F.col("a") < F.col("b"))))
    return found.select("a", "b")


def _one_bit_away(segment: int, part: Column, width: int) -> Column:
    bits = F.array(*[F.lit(1 << bit if bit < BITS - 1 else -(1 << bit)) for bit in range(width)])
    unset = F.filter(bits, lambda bit: part.bitwiseAND(bit) == 0)
    return F.transform(unset, lambda bit: F.struct(F.lit(segment).alias("segment"), part.bitwiseOR(bit).alias("value")))


def simhash_groups(documents: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Every document's group of near copies.

    Needs ``doc_id`` (unique) and ``text``; other columns are ignored. Returns
    ``doc_id, fingerprint`` (16 lower-case hex digits) and ``component_id``, the
    smallest ``doc_id`` reachable over fingerprints that differ in at most
    ``max_distance`` bits. Null, empty and blank texts share fingerprint zero.

    Equal fingerprints are pre-aggregated to one node, so copies never meet in
    pairs.
    """
    prints = stored(documents.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("print")))
    nodes = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    first = lambda side: nodes.select(F.col("print").alias(side), F.col("first_id").alias(f"{side}_id"))
    links = near_fingerprints(nodes.select("print"), max_distance).join(first("a"), "a").join(first("b"), "b").select("a_id", "b_id")
    groups = nodes.join(connected_components(links), F.col("first_id") == F.col("node"), "left")
    groups = groups.select("print", F.coalesce("component", "first_id").alias("component_id"))
    return prints.join(groups, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_copies(documents: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """The documents with only the smallest ``doc_id`` of each group, columns unchanged."""
    kept = simhash_groups(documents, shingle_words, max_distance).where("doc_id = component_id").select("doc_id")
    return documents.join(kept, "doc_id", "left_semi")
