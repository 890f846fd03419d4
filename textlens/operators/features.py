"""Text features: tokens, vocabulary, term frequencies and TF-IDF.

Design:

* Tokens are built with SQL expressions (:mod:`textlens.functions.text`), so
  tokenising stays in whole-stage JVM code next to the scan.
* The vocabulary is one aggregation over the training rows with map-side
  partial aggregation: each row contributes one entry per token occurrence,
  one per distinct token and one row counter, so term counts, document
  frequencies and the training row count come out of a single shuffle whose
  size is bounded by the distinct tokens per partition, however skewed the
  token frequencies are.
* Ties in the count ranking are broken by token, so term indices do not depend
  on partitioning (MLlib's ``CountVectorizer.fit`` does not promise that).
* The fitted vocabulary (at most ``vocab_size`` terms, 50,000 by default) is the
  only thing brought to the driver. Vectorising is MLlib's
  ``CountVectorizerModel`` and an ``ElementwiseProduct`` by the IDF vector: both
  are map-only JVM transforms.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Transformer
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, SQLTransformer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textlens.functions.hashing import stand_in_weight
from textlens.functions.text import clean_tokens, tokens, tokens_sql
from textlens.functions.vectors import string_array_literal, vector_entries

DEFAULT_VOCAB_SIZE = 50_000
DEFAULT_MIN_DF = 5

VOCABULARY_SCHEMA = T.StructType(
    [
        T.StructField("term_index", T.IntegerType(), False),
        T.StructField("token", T.StringType(), False),
        T.StructField("term_count", T.LongType(), False),
        T.StructField("doc_freq", T.LongType(), False),
    ]
)


class EmptyVocabularyError(ValueError):
    """No token reached the minimum document frequency in the training rows."""


def with_tokens(df: DataFrame, text: str = "text", out: str = "tokens") -> DataFrame:
    """Add lower-cased word tokens of ``text`` (NULL text gives ``[]``)."""
    return df.withColumn(out, tokens(text))


def with_clean_tokens(df: DataFrame, text: str = "text", out: str = "tokens_clean") -> DataFrame:
    """Add tokens of ``text`` without English stop words."""
    return df.withColumn(out, clean_tokens(text))


def token_statistics(df: DataFrame, tokens_col: str = "tokens_clean") -> DataFrame:
    """Per distinct token: ``docs`` (rows holding it) and ``occurrences``.

    A single pass with partial aggregation; a row holding a token many times
    counts once in ``docs``. Repeated rows count each time.
    """
    toks = F.col(tokens_col)
    entries = F.concat(
        F.transform(toks, lambda t: F.struct(t.alias("token"), F.lit(1).alias("occ"), F.lit(0).alias("doc"))),
        F.transform(F.array_distinct(toks), lambda t: F.struct(t.alias("token"), F.lit(0).alias("occ"), F.lit(1).alias("doc"))),
    )
    return (
        df.select(F.inline(entries))
        .groupBy("token")
        .agg(F.sum("doc").cast("long").alias("docs"), F.sum("occ").cast("long").alias("occurrences"))
    )


@dataclass(frozen=True)
class TextFeatures:
    """A fitted vocabulary with its IDF weights.

    ``terms[i]`` is the token of feature index ``i``. Everything held here is
    bounded by the vocabulary size, which is why it may live on the driver.
    """

    terms: tuple[str, ...]
    term_counts: tuple[int, ...]
    doc_freqs: tuple[int, ...]
    n_train: int
    tokens_col: str = "tokens_clean"

    @property
    def size(self) -> int:
        return len(self.terms)

    @property
    def idf(self) -> list[float]:
        """``ln((N + 1) / (df + 1))`` per term; a term in every row gets 0."""
        n = float(self.n_train)
        return [math.log((n + 1.0) / (df + 1.0)) for df in self.doc_freqs]

    # -- DataFrames ----------------------------------------------------------
    def vocabulary_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(i, t, c, d) for i, (t, c, d) in enumerate(zip(self.terms, self.term_counts, self.doc_freqs))]
        return spark.createDataFrame(rows, VOCABULARY_SCHEMA)

    def idf_frame(self, spark: SparkSession) -> DataFrame:
        schema = "term_index int, token string, doc_freq bigint, idf double"
        rows = [(i, t, d, w) for i, (t, d, w) in enumerate(zip(self.terms, self.doc_freqs, self.idf))]
        return spark.createDataFrame(rows, schema)

    def terms_literal(self):
        """The vocabulary as a constant array column, for index-to-token lookups."""
        return string_array_literal(list(self.terms))

    # -- Transformers --------------------------------------------------------
    def tokens_stage(self, text: str = "text") -> SQLTransformer:
        return SQLTransformer(statement=f"SELECT *, {tokens_sql(text)} AS {self.tokens_col} FROM __THIS__")

    def count_stage(self, out: str = "tf") -> CountVectorizerModel:
        return CountVectorizerModel.from_vocabulary(list(self.terms), inputCol=self.tokens_col, outputCol=out)

    def idf_stage(self, inp: str = "tf", out: str = "tfidf") -> ElementwiseProduct:
        return ElementwiseProduct(scalingVec=Vectors.dense(self.idf), inputCol=inp, outputCol=out)

    def stages(self, text: str = "text") -> list[Transformer]:
        """Raw text to ``tfidf`` as pipeline stages (for saveable models)."""
        return [self.tokens_stage(text), self.count_stage(), self.idf_stage()]

    def transform(self, df: DataFrame, keep_tf: bool = False) -> DataFrame:
        """Add ``tf`` and ``tfidf`` vectors for a frame that has ``tokens_clean``."""
        out = self.idf_stage().transform(self.count_stage().transform(df))
        return out if keep_tf else out.drop("tf")


def training_counts(rows: DataFrame, tokens_col: str = "tokens_clean", by: tuple[str, ...] = ()) -> DataFrame:
    """``token, term_count, doc_freq`` of some rows, or of each value of ``by``: what
    features are fitted from. The null token's ``doc_freq`` is the number of rows."""
    rows = rows.select(*by, F.col(tokens_col).alias("_all"), F.array_distinct(tokens_col).alias("_different"))
    repeats = F.size("_all") > F.size("_different")
    # A NULL token that counts the row, its different tokens, and all of them only where some repeat.
    entries = F.concat(F.array(F.lit(None).cast("string")), "_different", F.when(repeats, F.col("_all")).otherwise(F.array().cast("array<string>")))
    listed = rows.select(*by, F.size("_different").alias("_last"), repeats.alias("_repeats"), F.posexplode(entries).alias("_at", "token"))
    occurs = F.when(F.col("_repeats"), F.col("_at") > F.col("_last")).otherwise(F.col("_at") > 0)
    return listed.groupBy(*by, "token").agg(F.count_if(occurs).alias("term_count"), F.count_if(F.col("_at") <= F.col("_last")).alias("doc_freq"))


def merged_counts(counts: DataFrame) -> DataFrame:
    """:func:`training_counts` of several values together."""
    return counts.groupBy("token").agg(F.sum("term_count").alias("term_count"), F.sum("doc_freq").alias("doc_freq"))


def fit_text_features(
    train: DataFrame,
    tokens_col: str = "tokens_clean",
    vocab_size: int = DEFAULT_VOCAB_SIZE,
    min_df: int = DEFAULT_MIN_DF,
) -> TextFeatures:
    """Fit the vocabulary and IDF on training rows.

    Keeps tokens found in at least ``min_df`` rows, ranks them by total count
    (descending, then token ascending) and keeps the first ``vocab_size``.
    Raises :class:`EmptyVocabularyError` when nothing qualifies.
    """
    return features_from_counts(training_counts(train, tokens_col), tokens_col, vocab_size, min_df)


def features_from_counts(
    stats: DataFrame,
    tokens_col: str = "tokens_clean",
    vocab_size: int = DEFAULT_VOCAB_SIZE,
    min_df: int = DEFAULT_MIN_DF,
) -> TextFeatures:
    """:func:`fit_text_features` from the rows' :func:`training_counts`."""
    stats.persist(StorageLevel.DISK_ONLY)
    try:
        n_train = stats.where("token IS NULL").agg(F.sum("doc_freq")).first()[0] or 0
        frequent = stats.where(F.col("token").isNotNull() & (F.col("doc_freq") >= min_df))
        # A histogram over powers of the count tells which terms cannot rank high enough.
        power = F.floor(F.log2("term_count") * 8)
        wanted, lowest = vocab_size, 0
        for row in sorted(frequent.groupBy(power.alias("power")).count().collect(), reverse=True):
            lowest = row["power"]
            wanted -= row["count"]
            if wanted <= 0:
                break
        ranked = frequent.where(power >= lowest).orderBy(F.desc("term_count"), F.asc("token")).limit(vocab_size)
        # The tasks' own top terms meet in one task; the driver gets the final ones alone.
        rows = ranked.repartition(1).collect()
    finally:
        stats.unpersist()
    terms = sorted(rows, key=lambda r: (-r["term_count"], r["token"]))
    if not terms:
        raise EmptyVocabularyError(
            f"no token occurs in at least {min_df} of the {n_train} training rows; lower min_df or add data"
        )
    return TextFeatures(
        terms=tuple(r["token"] for r in terms),
        term_counts=tuple(int(r["term_count"]) for r in terms),
        doc_freqs=tuple(int(r["doc_freq"]) for r in terms),
        n_train=int(n_train),
        tokens_col=tokens_col,
    )


def term_entries(df: DataFrame, vector_col: str, value_name: str) -> DataFrame:
    """Explode a vector column to one row per stored entry: ``term_index``, value."""
    others = [c for c in df.columns if c != vector_col]
    return df.select(*others, F.inline(vector_entries(vector_col))).withColumnRenamed("index", "term_index").withColumnRenamed(
        "value", value_name
    )


def with_term_names(df: DataFrame, features: TextFeatures, index_col: str = "term_index", out: str = "token") -> DataFrame:
    """Name feature indices by a constant-array lookup (no join, no shuffle)."""
    return df.withColumn(out, F.get(features.terms_literal(), F.col(index_col)))


def vocabulary_coverage(df: DataFrame, features: TextFeatures, tokens_col: str = "tokens_clean") -> DataFrame:
    """Per row: clean tokens, tokens in the vocabulary (repeats counted), and
    whether the row has no vocabulary term and is scored from the intercept alone.
    """
    tf = features.count_stage("tf_cov").transform(df)
    in_vocab = F.aggregate(F.unwrap_udt("tf_cov")["values"], F.lit(0.0), lambda a, v: a + v).cast("int")
    return (
        tf.withColumn("n_tokens", F.size(tokens_col).cast("int"))
        .withColumn("n_in_vocab", F.coalesce(in_vocab, F.lit(0)))
        .withColumn("empty_features", F.col("n_in_vocab") == 0)
        .drop("tf_cov")
    )


def stand_in_weights(features: TextFeatures, spark: SparkSession) -> list[float]:
    """Stand-in weight of every vocabulary term, computed by Spark, in index order."""
    vocab = features.vocabulary_frame(spark).select("term_index", stand_in_weight("token").alias("w"))
    by_index = {r["term_index"]: r["w"] for r in vocab.collect()}
    return [by_index[i] for i in range(features.size)]
