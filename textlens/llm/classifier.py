"""Document quality from text evidence and the record of the site it comes from."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlens.llm.storage import stored

FEATURES = (
    "log_chars", "letters", "upper", "digits", "marks", "symbols", "word_length", "distinct_words", "distinct_lines", "line_length",
)


def text_shape(text: Column) -> list[Column]:
    """The classifier's features of a text (null counts as empty): its length,
    shares of kinds of characters, and how much of it repeats."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / chars
    words = F.split(F.trim(text), r"\s+")
    lines = F.split(text, "\n")
    columns = (
        F.log1p(F.length(text)),
        share(r"\p{L}"),
        share(r"\p{Lu}"),
        share(r"\p{Nd}"),
        share(r"[!?|]"),
        share(r"[^\p{L}\p{Nd}\s.,;:'\"!?|()-]"),
        F.log1p(chars / F.size(words)),
        F.size(F.array_distinct(words)) / F.sqrt(F.size(words)),
        F.size(F.array_distinct(lines)) / F.size(lines),
        F.log1p(chars / F.size(lines)),
    )
    return [column.cast("double").alias(name) for name, column in zip(FEATURES, columns)]


def site_quality(
    documents: DataFrame, labels: DataFrame, host: Column, path: Column, max_labelled: int = 200_000, threshold: float = 0.5
) -> DataFrame:
    """Every document's probability of being good: ``doc_id, text_score, quality, kept``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null is no label).
    ``text_score`` comes from two logistic regressions on the text's shape, each
    fitted on half of at most ``max_labelled`` labelled documents (those with the
    smallest hash). No document is scored by the one that saw its label.

    ``host`` and ``path`` (a part of the host) name the document's site. The share
    of good labels of a path is shrunk towards its host's, and the host's towards
    that of all, the more the fewer labels it has; how strongly follows from how
    much sites differ. The path's record, without the document's own label, is
    the prior that the text evidence then updates.

    Null hosts and paths form sites of their own. Without labels of both kinds
    in both halves every document scores 0.5 and is kept. ``kept`` is
    ``quality >= threshold``.
    """
    sites = [F.coalesce(host.cast("string"), F.lit("")).alias("host"), F.coalesce(path.cast("string"), F.lit("")).alias("path")]
    half = F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2)).alias("half")
    shaped = documents.select("doc_id", half, *sites, *text_shape(F.col("text")))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep")
    features = stored(assembler.transform(shaped).select("doc_id", "half", "host", "path", "features"))

    known = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    known = stored(features.join(known, "doc_id"))
    fitted = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled).select("half", "features", "label").persist()
    try:
        if fitted.select("half", "label").distinct().count() < 4:
            return features.select("doc_id", F.lit(0.5).alias("text_score"), F.lit(0.5).alias("quality"), F.lit(True).alias("kept"))
        models = [LogisticRegression(regParam=1e-4, maxIter=100).fit(fitted.where(F.col("half") != unseen)) for unseen in (0, 1)]
        base = fitted.agg(F.avg("label")).first()[0]
    finally:
        fitted.unpersist()

    scored = features
    for unseen, model in enumerate(models):
        scored = model.setProbabilityCol(f"by{unseen}").setRawPredictionCol("").setPredictionCol("").transform(scored)
    probability = F.when(F.col("half") == 0, vector_to_array("by0")[1]).otherwise(vector_to_array("by1")[1])
    scored = scored.select("doc_id", "host", "path", _inside(probability).alias("text_score"))

    counts = lambda level: [F.count("*").alias(f"{level}_n"), F.sum("label").alias(f"{level}_good")]
    paths = stored(known.groupBy("host", "path").agg(*counts("path")))
    hosts = paths.groupBy("host").agg(F.sum("path_n").alias("host_n"), F.sum("path_good").alias("host_good"))
    host_strength, path_strength = _prior_labels(hosts, "host"), _prior_labels(paths, "path")

    records = scored.join(known.select("doc_id", "label"), "doc_id", "left").join(hosts, "host", "left").join(paths, ["host", "path"], "left")
    own, good = F.col("label").isNotNull().cast("int"), F.coalesce("label", F.lit(0.0))
    without_own = lambda level: (F.coalesce(f"{level}_good", F.lit(0.0)) - good, F.coalesce(f"{level}_n", F.lit(0)) - own)
    prior = F.lit(base)
    for level, strength in (("host", host_strength), ("path", path_strength)):
        total, n = without_own(level)
        prior = (total + strength * prior) / (n + strength)
    odds = lambda p: F.ln(p / (1 - p))
    quality = 1 / (1 + F.exp(-(odds(F.col("text_score")) - odds(F.lit(base)) + odds(_inside(prior)))))
    judged = records.select("doc_id", "text_score", quality.alias("quality"))
    return judged.withColumn("kept", F.col("quality") >= threshold)


def _inside(probability: Column) -> Column:
    return F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), probability))


def _prior_labels(sites: DataFrame, level: str) -> float:
    """How many labels the parent's share counts for in a site's: the variance
    within sites over the variance between them, by moments."""
    n, good = (F.col(f"{level}_{what}") for what in ("n", "good"))
    row = sites.agg(
        F.sum(n).alias("n"), F.count("*").alias("k"), F.sum(good).alias("total"), F.sum(good - good * good / n).alias("within"),
        F.sum(good * good / n).alias("between"), F.sum(n * n).alias("nn"),
    ).first()
    if row.k < 2 or row.n <= row.k:
        return 1.0
    within = max(row.within, 0.0) / (row.n - row.k)
    spread = (row.between - row.total**2 / row.n - (row.k - 1) * within) / (row.n - row.nn / row.n)
    return min(1e6, max(1.0, within / spread)) if spread > 0 else 1e6
