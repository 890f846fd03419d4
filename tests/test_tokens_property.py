"""Tokenising in Spark agrees with a plain-Python version on random text."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from textlens.functions.text import ENGLISH_STOP_WORDS, TOKEN_PATTERN, clean_tokens, tokens

# Characters mixed into the random texts: ASCII, accented Latin, Arabic letters
# and Arabic-Indic digits, U+0130, the Kelvin sign, apostrophes and spacing.
ALPHABET = "abcXYZ019_ éÜñ'’.,!?@#&;:\t\n\r" + "مرحبا" + "١٢٣" + "İ" + "K" + "😀"

STOP = {w.lower() for w in ENGLISH_STOP_WORDS}


def python_tokens(text):
    pieces = re.split(TOKEN_PATTERN, (text or "").lower())
    return [p for p in pieces if p != ""]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=60)), min_size=1, max_size=60))
def test_tokens_match_python(spark, texts):
    words = ["I", "dont", "the", "NOT", "good", "Café"]
    texts = [t if t is None else t + " " + words[i % len(words)] for i, t in enumerate(texts)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = {r["i"]: (r["t"], r["c"]) for r in df.select("i", tokens("text").alias("t"), clean_tokens("text").alias("c")).collect()}
    for i, t in enumerate(texts):
        want = python_tokens(t)
        assert got[i][0] == want, t
        assert got[i][1] == [w for w in want if w not in STOP], t
