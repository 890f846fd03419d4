"""Removing passages that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlens.llm.storage import stored
from textlens.llm.suffixes import common_prefixes, suffix_array

ANCHOR = 128
SHARD_BYTES = 1 << 19
SECTIONS = "doc_id long, start long, length long, anchor long, anchors long, content long"
REPEATS = "anchor long, content long, `from` long, `to` long"


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def sections(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Cuts the strings of ``length`` bytes by the anchor each contains.

    Returns for each run of neighbouring strings with the same anchor its first
    start, the end of its last string, the anchor (the least hash of a short
    string within) and how often the anchor occurs. Equal strings have equal
    anchors wherever they occur.
    """
    if len(data) < length:
        return (np.empty(0, dtype=np.int64),) * 4
    width = min(ANCHOR, length)
    hashes, reach, factor = np.frombuffer(data, dtype=np.uint8).astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
    while reach < width:  # the hash of a string follows from those of two parts that cover it
        step = min(reach, width - reach)
        hashes = (hashes[:-step] * np.uint64(factor)) ^ (hashes[step:] + (hashes[step:] >> np.uint64(29)))
        factor, reach = factor * factor % (1 << 64) | 1, reach + step
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    anchors = _least(hashes, length - width + 1)
    starts = np.append(0, np.flatnonzero(anchors[1:] != anchors[:-1]) + 1)
    ends = np.append(starts[1:], len(anchors)) + length - 1
    times = [np.count_nonzero(hashes[s : e - width + 1] == anchor) for s, e, anchor in zip(starts.tolist(), ends.tolist(), anchors[starts])]
    return starts, ends, anchors[starts].view(np.int64), np.array(times, dtype=np.int64)


def repeated_starts(passages: list[bytes], length: int) -> list[np.ndarray]:
    """Where in each passage a string of ``length`` bytes starts that also starts
    elsewhere in the passages."""
    sizes = np.array([len(text) + 1 for text in passages])
    ends = np.cumsum(sizes)
    joined = np.frombuffer(b"\0".join(passages) + b"\0\0", dtype=np.uint8).astype(np.int64) + 2
    joined[ends - 1] = 1
    joined[-1] = 0
    room = np.append(np.repeat(ends - 1, sizes) - np.arange(ends[-1]), 0)
    order = suffix_array(joined)
    long = common_prefixes(joined, order, room) >= length
    after = np.flatnonzero(long[order])
    long[order[after - 1]] = True  # the one before in the order has the other copy
    return [np.flatnonzero(long[end - size : end]) for end, size in zip(ends, sizes)]


def repeated_passages(documents: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id, from, to``: runs of starts of ``length``-byte strings that occur more than once.

    Needs ``doc_id`` (unique) and ``text``, read as UTF-8. The corpus is cut into
    sections whose strings share an anchor, so equal strings always fall into the
    same shard. Equal sections are pre-aggregated to one, all of whose strings
    repeat. Each shard is then sorted by induction to find what single sections
    repeat of themselves and of others; those whose anchor occurs nowhere else
    are left out.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[np.empty(0, dtype=np.int64)] for _ in range(6)]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = text.as_py() or b""
                starts, ends, anchors, times = sections(data, length)
                contents = np.array([xxhash.xxh64_intdigest(data[s:e]) for s, e in zip(starts.tolist(), ends.tolist())], dtype=np.uint64)
                for column, values in zip(rows, (np.full(len(starts), doc_id), starts, ends - starts, anchors, times, contents.view(np.int64))):
                    column.append(values)
            yield pa.record_batch([pa.array(np.concatenate(column)) for column in rows], names=["doc_id", "start", "length", "anchor", "anchors", "content"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if rows := [row for batch in batches for row in batch.to_pylist()]:
            yield _repeats(rows, length)

    texts = documents.select(F.col("doc_id").cast("long"), F.encode("text", "UTF-8").alias("bytes"))
    found = stored(texts.mapInArrow(cut, SECTIONS))
    distinct = found.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.sum("anchors").alias("anchors"), F.min(F.struct("doc_id", "start", "length")).alias("at"))
    distinct = stored(distinct)
    shared = distinct.groupBy("anchor").agg(F.sum("anchors").alias("anchors"), F.min("copies").alias("fewest")).where("anchors > 1 AND fewest = 1").select("anchor")
    wanted = stored(distinct.join(shared, "anchor").select("at.*", "anchor", "content"))
    shards = (wanted.agg(F.sum("length")).first()[0] or 0) // SHARD_BYTES + 1
    wanted = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length", "anchor", "content")).alias("sections"))
    passage = lambda at: F.struct(at["anchor"].alias("anchor"), at["content"].alias("content"), F.substring("bytes", at["start"].cast("int") + 1, at["length"].cast("int")).alias("passage"))
    passages = texts.join(wanted, "doc_id").select(F.inline(F.transform("sections", passage)))
    repeats = stored(passages.repartition(shards, "anchor").mapInArrow(sort, REPEATS))
    whole = distinct.where("copies > 1").select("anchor", "content", F.lit(0).cast("long").alias("from"), (F.col("at.length") - length).alias("to"))
    return found.drop("anchors").join(repeats.union(whole), ["anchor", "content"]).select("doc_id", (F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to")).alias("to"))


def _repeats(rows: list[dict], length: int) -> pa.RecordBatch:
    """One shard's repeated starts as runs."""
    out: list[tuple] = []
    for row, starts in zip(rows, repeated_starts([row["passage"] for row in rows], length)):
        if len(starts):
            breaks = np.flatnonzero(np.diff(starts) > 1)
            out += [(row["anchor"], row["content"], a, b) for a, b in zip(starts[np.append(0, breaks + 1)].tolist(), starts[np.append(breaks, -1)].tolist())]
    columns = zip(*out) if out else [()] * 4
    return pa.record_batch([pa.array(column, pa.int64()) for column in columns], names=["anchor", "content", "from", "to"])


def without_repeats(documents: DataFrame, length: int = 400) -> DataFrame:
    """Every document without the bytes that repeated strings cover.

    A byte goes if any string of ``length`` bytes that covers it also starts
    elsewhere in the corpus, in the same document or another; all is judged on
    the input. Returns ``doc_id, n_bytes, spans`` (the maximal removed runs:
    ``start``, ``end``) and ``kept``, the remaining bytes. Null text is empty.
    """

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for data, runs in zip(batch.column("bytes"), batch.column("runs").to_pylist()):
                data, merged, parts, at = data.as_py(), [], [], 0
                for run in sorted((run["from"], run["to"] + length) for run in runs or ()):
                    if merged and run[0] <= merged[-1][1]:
                        merged[-1] = (merged[-1][0], max(merged[-1][1], run[1]))
                    else:
                        merged.append(run)
                for start, end in merged:
                    parts.append(data[at:start])
                    at = end
                spans.append([{"start": start, "end": end} for start, end in merged])
                kept.append(b"".join([*parts, data[at:]]))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            sizes = pa.array([len(data.as_py()) for data in batch.column("bytes")], pa.int64())
            yield pa.record_batch([batch.column("doc_id"), sizes, pa.array(spans, kind), pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "spans", "kept"])

    runs = repeated_passages(documents, length).groupBy("doc_id").agg(F.collect_list(F.struct("from", "to")).alias("runs"))
    texts = documents.select(F.col("doc_id").cast("long"), F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("bytes"))
    return texts.join(runs, "doc_id", "left").mapInArrow(remove, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")


def repeats_digest(documents: DataFrame, length: int = 400) -> DataFrame:
    """How much of every document goes, and a checksum of what stays."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return without_repeats(documents, length).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
