"""Column expressions for cleaning and tokenising tweet text.

Everything here returns a ``Column`` built from Spark's built-in functions, so
tokenisation runs inside the JVM next to the scan and never round-trips through
Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that belong to a token: ASCII letters, ASCII digits, underscore and
# the Arabic letters U+0621..U+064A. Everything else (accented Latin letters,
# Arabic-Indic digits, emoji, punctuation, whitespace) separates tokens. The two
# Arabic range ends are written as literal characters so that the same pattern
# string works in Spark and in DuckDB.
TOKEN_PATTERN = "[^A-Za-zء-ي0-9_]+"

# The tokens between those separators. Finding them takes about a fifth of the time
# that splitting at the separators does, with the same result. In Spark, ``\w`` is
# ``[A-Za-z0-9_]``, looked up at once and not range by range.
FOUND_TOKEN_PATTERN = r"[\wء-ي]+"

# Spark MLlib's default English stop-word list (StopWordsRemover, "english"),
# 181 words in the order Spark ships them. Tokens are compared after
# lower-casing, so matching is case-insensitive.
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your",
    "yours", "yourself", "yourselves", "he", "him", "his", "himself", "she", "her",
    "hers", "herself", "it", "its", "itself", "they", "them", "their", "theirs",
    "themselves", "what", "which", "who", "whom", "this", "that", "these", "those",
    "am", "is", "are", "was", "were", "be", "been", "being", "have", "has", "had",
    "having", "do", "does", "did", "doing", "a", "an", "the", "and", "but", "if",
    "or", "because", "as", "until", "while", "of", "at", "by", "for", "with",
    "about", "against", "between", "into", "through", "during", "before", "after",
    "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where",
    "why", "how", "all", "any", "both", "each", "few", "more", "most", "other",
    "some", "such", "no", "nor", "not", "only", "own", "same", "so", "than", "too",
    "very", "s", "t", "can", "will", "just", "don", "should", "now", "i'll",
    "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd", "he'd",
    "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's", "it's", "we're",
    "they're", "i've", "we've", "you've", "they've", "isn't", "aren't", "wasn't",
    "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't",
    "won't", "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't",
    "cannot", "could", "here's", "how's", "let's", "ought", "that's", "there's",
    "what's", "when's", "where's", "who's", "why's", "would",
)

# Whitespace characters that make a non-empty text "blank".
BLANK_CHARACTERS = " \t\n\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str, pattern: str = TOKEN_PATTERN) -> Column:
    """Lower-case ``text`` and split it on runs of non-token characters.

    Empty pieces are dropped, order and repeats are kept, and NULL text gives
    an empty array. ``lower`` is Spark's locale-free Unicode mapping, so for
    example U+0130 becomes ``i`` followed by U+0307, which then separates.
    """
    lowered = F.lower(F.coalesce(_col(text), F.lit("")))
    if pattern == TOKEN_PATTERN:
        return F.regexp_extract_all(lowered, F.lit(FOUND_TOKEN_PATTERN), F.lit(0))
    return F.array_remove(F.split(lowered, pattern, -1), F.lit(""))


def remove_stop_words(
    token_array: Column | str,
    stop_words: tuple[str, ...] | list[str] = ENGLISH_STOP_WORDS,
    tokens_are_lower_case: bool = False,
) -> Column:
    """Drop stop words from a token array, keeping order and repeats.

    Matching ignores case; pass ``tokens_are_lower_case`` for tokens from
    :func:`tokens` to skip lower-casing each one again. The literal ``IN`` list
    is turned into a hash-set lookup by Catalyst, so the cost per token does
    not grow with the list.
    """
    lowered = sorted({w.lower() for w in stop_words})
    if not lowered:
        return _col(token_array)
    if tokens_are_lower_case:
        return F.filter(_col(token_array), lambda t: ~t.isin(lowered))
    return F.filter(_col(token_array), lambda t: ~F.lower(t).isin(lowered))


def clean_tokens(text: Column | str) -> Column:
    """Tokens of ``text`` without English stop words."""
    return remove_stop_words(tokens(text), tokens_are_lower_case=True)


def is_blank(text: Column | str) -> Column:
    """True for non-empty text made only of spaces, tabs, line feeds and CRs."""
    c = _col(text)
    return (F.length(c) > 0) & (F.length(F.translate(c, BLANK_CHARACTERS, "")) == 0)


def one_line_snippet(text: Column | str, width: int = 120) -> Column:
    """First ``width`` code points of ``text`` with each line feed made a space."""
    return F.translate(F.substring(_col(text), 1, width), "\n", " ")


def tokens_sql(text_sql: str, pattern: str = TOKEN_PATTERN) -> str:
    """The Spark SQL text of :func:`clean_tokens`, for ``SQLTransformer`` stages."""
    words = ", ".join("'" + w.replace("'", "\\'") + "'" for w in sorted(set(ENGLISH_STOP_WORDS)))
    lowered = f"lower(coalesce({text_sql}, ''))"
    escaped = FOUND_TOKEN_PATTERN.replace("\\", "\\\\")
    found = f"regexp_extract_all({lowered}, '{escaped}', 0)" if pattern == TOKEN_PATTERN else f"array_remove(split({lowered}, '{pattern}', -1), '')"
    return f"filter({found}, t -> NOT t IN ({words}))"
