"""Quality rules with robust multivariate outlier detection."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlens.llm.storage import stored

SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
SALTS = 64


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also inside lambda functions."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Words in a run of ``WINDOW`` words that occurs twice or more in the list."""

    def covered(keys: Column) -> Column:
        at = let(
            F.array_sort(F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("i")))),
            lambda runs: F.array_sort(F.transform(
                F.filter(runs, lambda run, k: (run["key"] == F.get(runs, k - 1)["key"]) | (run["key"] == F.get(runs, k + 1)["key"])),
                lambda run: run["i"],
            )),
        )
        return let(at, lambda at: F.aggregate(
            F.transform(at, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW)))), F.lit(0), lambda total, x: total + x,
        ))

    def count(words: Column) -> Column:
        keys = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
        repeats = let(keys, lambda keys: F.when(F.size(F.array_distinct(keys)) < F.size(keys), covered(keys)).otherwise(0))
        return F.when(F.size(words) > WINDOW, repeats).otherwise(0)

    return let(words, count)


def text_statistics(text: Column) -> list[Column]:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of a whole text."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACES, "") != "")
    columns = {
        "n_words": let(words, F.size),
        "word_chars": F.length(F.translate(text, SPACES, "")),
        "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
        "n_dup_lines": let(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))),
        "n_repeat_words": repeated_words(words),
    }
    return [column.cast("long").alias(name) for name, column in columns.items()]


def chi_squared(limit: float, degrees: int) -> float:
    """The share of a chi-squared distribution below the limit."""
    half, x = degrees / 2, limit / 2
    term = total = x**half * math.exp(-x) / math.gamma(half + 1)
    while term > 1e-15 * total:
        half += 1
        term *= x / half
        total += term
    return total


def consistency_factor(share: float, columns: int) -> float:
    """How much smaller the covariance of the nearest ``share`` of normal rows is than that of all."""
    low, high = 0.0, 100.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_squared(middle, columns) < share else (low, middle)
    return share / chi_squared(high, columns + 2)


def moments(values: Sequence[str], factor: float) -> list[Column]:
    """Aggregates for the mean vector and the covariance matrix, times ``factor``, of the columns."""
    means = [F.avg(name).alias(f"m{i}") for i, name in enumerate(values)]
    return means + [(factor * F.covar_pop(values[i], values[j])).alias(f"c{i}{j}") for i in range(len(values)) for j in range(i + 1)]


def with_squared_distance(rows: DataFrame, values: Sequence[str], floor: float) -> DataFrame:
    """Adds ``distance``, the squared Mahalanobis distance of the columns from
    the row's own ``m*`` and ``c**`` estimates, by forward substitution in the
    covariance's Cholesky factor. ``floor`` is added to each variance, so that a
    statistic that never varies in a group does not divide by zero."""
    for i in range(len(values)):
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") + (floor if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            rows = rows.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(floor / 2))) if i == j else rest / F.col(f"l{j}{j}"))
        part = F.col(values[i]) - F.col(f"m{i}")
        for k in range(i):
            part = part - F.col(f"l{i}{k}") * F.col(f"z{k}")
        rows = rows.withColumn(f"z{i}", part / F.col(f"l{i}{i}"))
    return rows.withColumn("distance", sum((F.col(f"z{i}") ** 2 for i in range(1, len(values))), F.col("z0") ** 2))


def robust_estimates(rows: DataFrame, group: Sequence[str], values: Sequence[str], share: float = 0.5, floor: float = 0.04, steps: int = 5) -> DataFrame:
    """Minimum-covariance-determinant estimates of each group, salted for joins.

    Starts at the medians, and in each step re-estimates mean and covariance
    from the ``share`` of the group nearest by the last estimates, which never
    raises the determinant. With half of the group, up to nearly half of it may
    be outliers; the covariance is scaled to that of all rows. ``rows`` have a ``salt``; so do the estimates, once
    for every salt, so that a join spreads a group with very many rows.
    """
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    key = [*group, "salt"]
    middle = rows.groupBy(group).agg(*[F.percentile_approx(name, 0.5).alias(f"m{i}") for i, name in enumerate(values)])
    spread = [F.lit(1.0 if i == j else 0.0).alias(f"c{i}{j}") for i in range(len(values)) for j in range(i + 1)]
    estimates = stored(middle.select("*", *spread))
    for _ in range(steps):
        measured = with_squared_distance(rows.join(estimates.select("*", salts), key), values, floor).select(*key, *values, "distance")
        cuts = stored(measured.groupBy(group).agg(F.percentile_approx("distance", share).alias("cut")))
        near = measured.join(cuts.select("*", salts), key).where("distance <= cut")
        estimates = stored(near.groupBy(group).agg(*moments(values, consistency_factor(share, len(values)))))
    return estimates.select("*", salts)


def quality_verdicts(documents: DataFrame, max_distance: float = 60.0, min_group: int = 100) -> DataFrame:
    """Every document's statistics and whether it stays.

    Needs ``doc_id, text, lang, source``. ``base_failed``: fewer than 10 words,
    or more than a fifth of the words in repeated runs. Of the others, those are
    rejected whose transformed statistics (word length and the rates of symbols,
    repeated lines and repeated words) lie further than ``max_distance`` (a
    squared Mahalanobis distance) from the robust centre of their language and
    source. A language's sources with fewer than ``min_group`` documents are
    judged together, with its next larger source if they are still too few, and
    languages with fewer documents than that are judged together. A null language or source is one of its own.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rate = lambda name: F.log1p(100 * F.col(name) / F.greatest("n_words", F.lit(1)))
    values = ["x0", "x1", "x2", "x3"]
    rows = documents.select("doc_id", *[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source")], *text_statistics(F.col("text")))
    rows = rows.withColumn("base_failed", failed).withColumns({
        "x0": 5 * F.log1p(F.col("word_chars") / F.greatest("n_words", F.lit(1))), "x1": rate("n_symbols"), "x2": rate("n_dup_lines"),
        "x3": 5 * F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
    }).withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    rows = stored(rows)

    judged = rows.where(~F.col("base_failed"))
    sizes = judged.groupBy("lang", "source").count()
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    small = F.col("count") < min_group
    languages = sizes.groupBy("lang").agg(F.sum("count").alias("total"), F.sum(F.when(small, F.col("count"))).alias("few"), F.min(F.when(~small, F.struct("count", "source"))).alias("next"))
    together = small | ((F.col("few") < min_group) & (F.col("source") == F.col("next.source")))
    pooled = F.when(F.col("total") < min_group, "[]").when(together, F.to_json(F.array("lang"))).otherwise(F.to_json(F.array("lang", "source"))).alias("site")
    judged = stored(judged.join(sizes.join(languages, "lang").select("lang", "source", pooled, salts), ["lang", "source", "salt"]).select("doc_id", "site", "salt", *values))
    measured = with_squared_distance(judged.join(robust_estimates(judged, ["site"], values), ["site", "salt"]), values, 0.04)
    verdicts = rows.join(measured.select("doc_id", "distance"), "doc_id", "left")
    kept = F.coalesce(F.col("distance") <= max_distance, F.lit(False))
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "distance")
