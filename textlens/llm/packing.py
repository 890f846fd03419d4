"""Packing tokenized documents into fixed-length training sequences."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlens.llm.storage import stored

# Split pattern of the byte-level vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

PIECES = "doc_id long, piece int, start long, length long, ids binary"


@lru_cache(maxsize=1)
def byte_level_encoding(ranks_file: str) -> tiktoken.Encoding:
    """The encoding of a file of base64 tokens and ranks, once per Python worker."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


def token_pieces(documents: DataFrame, ranks_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Each document's token ids in pieces of at most ``capacity``.

    Needs ``doc_id`` and ``text``; a null text is an empty one. A document is its
    ids and then ``end_id``, so every document has a piece. Longer ones are cut
    so that all pieces but the first are full. ``ids`` holds little-endian
    unsigned 32-bit numbers. ``ranks_file`` must be readable on every executor.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level_encoding(ranks_file)
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*encoding.encode(text.as_py() or "", allowed_special="all"), end_id], dtype="<u4")
                end = len(ids) % capacity or capacity
                for piece, (start, stop) in enumerate(zip([0, *range(end, len(ids), capacity)], range(end, len(ids) + 1, capacity))):
                    rows.append((doc_id, piece, start, stop - start, ids[start:stop].tobytes()))
                held += len(ids)
                if held > 1 << 21:
                    yield _batch(rows)
                    rows, held = [], 0
            yield _batch(rows)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(tokenize, PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, kinds.values())], names=list(kinds))


class OpenBins:
    """Online best-fit over a fixed number of open bins.

    Open bins are kept by free space, and a bitset has a bit for each free
    space that some open bin has: the tightest fit is the lowest set bit at or
    above a piece's length. When one bin too many is open, the fullest closes.
    """

    def __init__(self, capacity: int, limit: int) -> None:
        self.capacity, self.limit = capacity, limit
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.free_spaces = self.open = self.made = 0

    def place(self, length: int) -> tuple[int, int]:
        """The bin and the offset in it for a piece of 1 to ``capacity`` tokens."""
        fitting = self.free_spaces >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            free, number = self.capacity, self.made
            self.made += 1
        if left := free - length:
            self.by_free[left].append(number)
            self.free_spaces |= 1 << left
            self.open += 1
            if self.open > self.limit:
                self._take((self.free_spaces & -self.free_spaces).bit_length() - 1)
        return number, self.capacity - free

    def _take(self, free: int) -> int:
        number = self.by_free[free].pop()
        self.open -= 1
        if not self.by_free[free]:
            self.free_spaces ^= 1 << free
        return number


def pack(pieces: DataFrame, capacity: int = 2048, open_bins: int = 16384, pieces_per_task: int = 50_000) -> DataFrame:
    """The pieces with the ``sequence_id`` and ``offset`` each is placed at.

    Needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``); every other
    column is carried along. Sequences are gapless from offset 0. Pieces are
    dealt out at random to tasks of about ``pieces_per_task``; each packs its
    own sequences, longest pieces first, so that short ones fill what is left.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(capacity, open_bins)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = np.array([bins.place(length) for length in batch.column("length").to_pylist()], dtype=np.int64).reshape(-1, 2)
            columns = [*batch.columns, pa.array(placed[:, 0] + first), pa.array(placed[:, 1])]
            yield pa.record_batch(columns, names=[*batch.schema.names, "sequence_id", "offset"])

    pieces = pieces.drop("sequence_id", "offset")
    tasks = pieces.count() // pieces_per_task + 1
    dealt = pieces.repartition(tasks, F.xxhash64("doc_id", "piece")).sortWithinPartitions(F.desc("length"), "doc_id", "piece")
    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in dealt.schema)
    return dealt.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def packed_pieces(documents: DataFrame, ranks_file: str, capacity: int = 2048) -> DataFrame:
    """Documents as packed pieces with their token ids: ``doc_id, piece, start,
    length, ids, sequence_id, offset``. A sequence is its pieces' ids in the
    order of ``offset``."""
    return pack(stored(token_pieces(documents, ranks_file, capacity)), capacity)


def packing_digest(documents: DataFrame, ranks_file: str, capacity: int = 2048) -> DataFrame:
    """Where every piece lies, with a checksum of its ids in their place."""
    digests = token_pieces(documents, ranks_file, capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(stored(digests), capacity)
