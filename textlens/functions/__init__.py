"""Reusable column expressions: text, hashing, dates and vector access."""

from textlens.functions.dates import export_posting_day
from textlens.functions.hashing import md5_prefix_int, split_bucket, stand_in_weight
from textlens.functions.text import (
    ENGLISH_STOP_WORDS,
    TOKEN_PATTERN,
    clean_tokens,
    is_blank,
    one_line_snippet,
    remove_stop_words,
    tokens,
)
from textlens.functions.vectors import (
    double_array_literal,
    string_array_literal,
    vector_entries,
    vector_indices,
    vector_nnz,
    vector_sum,
    vector_values,
)

__all__ = [
    "ENGLISH_STOP_WORDS",
    "TOKEN_PATTERN",
    "clean_tokens",
    "double_array_literal",
    "export_posting_day",
    "is_blank",
    "md5_prefix_int",
    "one_line_snippet",
    "remove_stop_words",
    "split_bucket",
    "stand_in_weight",
    "string_array_literal",
    "tokens",
    "vector_entries",
    "vector_indices",
    "vector_nnz",
    "vector_sum",
    "vector_values",
]
