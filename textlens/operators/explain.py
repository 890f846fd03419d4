"""Per-row explanations of linear text models.

The contribution of a term to a row's decision score is ``tfidf[i] * w[i]``.
Contributions are computed with MLlib's ``ElementwiseProduct`` (so a sparse
row stays sparse), opened with ``unwrap_udt`` and ranked with ``array_sort`` on
``(-|c|, term_index)``. Terms are named through a constant vocabulary array.
No Python worker is involved and nothing is shuffled: explaining is a map-only
projection whose cost grows with the number of stored entries per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlens.functions.text import one_line_snippet
from textlens.functions.vectors import vector_entries, vector_sum
from textlens.operators.features import TextFeatures

EXPLANATION_TYPE = "array<struct<token:string,contribution:double>>"


@dataclass(frozen=True)
class LinearWeights:
    """Weights of a linear model over a vocabulary (one per feature index)."""

    features: TextFeatures
    weights: tuple[float, ...]
    intercept: float = 0.0

    def __post_init__(self):
        if len(self.weights) != self.features.size:
            raise ValueError(
                f"weight vector has {len(self.weights)} entries but the vocabulary has {self.features.size} terms"
            )

    def product_stage(self, inp: str = "tfidf", out: str = "contrib") -> ElementwiseProduct:
        return ElementwiseProduct(scalingVec=Vectors.dense(list(self.weights)), inputCol=inp, outputCol=out)

    def negated(self) -> "LinearWeights":
        return LinearWeights(self.features, tuple(-w for w in self.weights), -self.intercept)


def with_contributions(df: DataFrame, model: LinearWeights, vector_col: str = "tfidf", out: str = "contrib") -> DataFrame:
    """Add the contribution vector ``tfidf * weights``. A NULL vector gives NULL."""
    return model.product_stage(vector_col, out).transform(df)


def contribution_list(contrib_col: str, features: TextFeatures) -> Column:
    """Every stored contribution as ``(token, contribution)``, in feature-index order."""
    terms = features.terms_literal()
    return F.transform(
        vector_entries(contrib_col),
        lambda e: F.struct(F.get(terms, e["index"]).alias("token"), e["value"].alias("contribution")),
    ).cast(EXPLANATION_TYPE)


def top_contributions(contrib_col: str, features: TextFeatures, k: int = 10) -> Column:
    """The ``k`` largest contributions by absolute value, descending; ties by feature index."""
    terms = features.terms_literal()
    keyed = F.transform(
        vector_entries(contrib_col),
        lambda e: F.struct((-F.abs(e["value"])).alias("key"), e["index"].alias("index"), e["value"].alias("value")),
    )
    top = F.slice(F.array_sort(keyed), 1, k) if k > 0 else F.slice(keyed, 1, 0)
    return F.transform(
        top, lambda e: F.struct(F.get(terms, e["index"]).alias("token"), e["value"].alias("contribution"))
    ).cast(EXPLANATION_TYPE)


def signed_tokens(explanations: Column | str, positive: bool, n: int = 5) -> Column:
    """First ``n`` tokens of an explanation list with contribution > 0 (or < 0)."""
    e = F.col(explanations) if isinstance(explanations, str) else explanations
    keep = (lambda x: x["contribution"] > 0) if positive else (lambda x: x["contribution"] < 0)
    return F.slice(F.transform(F.filter(e, keep), lambda x: x["token"]), 1, n)


def explain(
    df: DataFrame,
    model: LinearWeights,
    vector_col: str = "tfidf",
    k: int = 10,
    n_signed: int = 5,
    keep_all_contributions: bool = False,
) -> DataFrame:
    """Add ``score``, ``explanations``, ``top_pos_tokens`` and ``top_neg_tokens``.

    ``score`` is the intercept plus the sum of every contribution (not only the
    top ``k``). A NULL vector explains as empty lists and the intercept alone.
    """
    c = with_contributions(df, model, vector_col, "contrib")
    out = c.withColumn("score", F.lit(model.intercept) + vector_sum("contrib")).withColumn(
        "explanations", top_contributions("contrib", model.features, k)
    )
    if keep_all_contributions:
        out = out.withColumn("contributions", contribution_list("contrib", model.features))
    return (
        out.withColumn("top_pos_tokens", signed_tokens("explanations", True, n_signed))
        .withColumn("top_neg_tokens", signed_tokens("explanations", False, n_signed))
        .drop("contrib")
    )


def predict_from_score(score: Column | str = "score") -> Column:
    """1.0 when the decision score is above 0, else 0.0."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s > 0, F.lit(1.0)).otherwise(F.lit(0.0))


def explanation_preview(explanations: DataFrame, n: int = 5, width: int = 120) -> DataFrame:
    """A few readable rows: one-line text snippet, integer prediction, signed lists."""
    return explanations.limit(n).select(
        one_line_snippet("text", width).alias("snippet"),
        F.col("prediction").cast("int").alias("prediction"),
        "top_pos_tokens",
        "top_neg_tokens",
    )


def explanation_token_frequency(explanations: DataFrame) -> DataFrame:
    """How many rows list each token among their positive or negative top tokens."""
    tagged = F.concat(
        F.transform(F.array_distinct("top_pos_tokens"), lambda t: F.struct(t.alias("token"), F.lit(1).alias("p"), F.lit(0).alias("n"))),
        F.transform(F.array_distinct("top_neg_tokens"), lambda t: F.struct(t.alias("token"), F.lit(0).alias("p"), F.lit(1).alias("n"))),
    )
    return (
        explanations.select(F.inline(tagged))
        .groupBy("token")
        .agg(F.sum("p").cast("long").alias("pos_rows"), F.sum("n").cast("long").alias("neg_rows"))
    )
