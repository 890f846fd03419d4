"""Words of UTF-8 texts, and tables of texts to look for in a corpus, a block at a time."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

# Bytes of a word: digits, letters (A-Z become a-z) and all bytes of other characters. The rest part words.
WORD_BYTES = bytes(c if c in b"0123456789abcdefghijklmnopqrstuvwxyz" or c > 127 else 32 for c in bytes(range(256)).lower())
BLOCK_BYTES = 1 << 21


def words(text: bytes | None) -> list[bytes]:
    """The words of a text in their order; none for null."""
    return text.translate(WORD_BYTES).split() if text else []


def text_blocks(texts: DataFrame, text: str, block_bytes: int = BLOCK_BYTES) -> Iterator[list[Row]]:
    """All rows of ``texts`` in lists with about ``block_bytes`` of text each.

    For tables that every document is compared with: one list at a time is small
    enough for the memory of the driver and every task, however many there are.
    Rows with a null text are left out.
    """
    texts = texts.where(F.col(text).isNotNull())
    blocks = (texts.agg(F.sum(F.octet_length(text))).first()[0] or 0) // block_bytes + 1
    for block in range(blocks):
        if rows := texts.where(F.pmod(F.xxhash64(text), F.lit(blocks)) == block).collect():
            yield rows
