"""Evaluation of binary predictions: confusion counts and class-weighted metrics.

All metrics come from one global aggregation of four conditional counts (map-
side partial sums, a single tiny final merge), never from collecting rows.
Per class ``c``: ``P = TP/predicted``, ``R = TP/actual``, ``F = 2PR/(P+R)`` and
weight ``actual/N``; a zero denominator gives 0. Precision, recall and F1 are
weighted sums over the classes, as MLlib's ``MulticlassClassificationEvaluator``
reports ``weightedPrecision``, ``weightedRecall`` and ``f1``; recall therefore
always equals accuracy.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Display names of the metrics, in chart order.
METRIC_LABELS = {"accuracy": "Accuracy", "precision": "Precision", "recall": "Recall", "f1": "F1"}


def prediction_pairs(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``label`` and ``prediction`` as integers 0 or 1."""
    return predictions.select(F.col(label).cast("int").alias("label"), F.col(prediction).cast("int").alias("prediction"))


def confusion_counts(predictions: DataFrame, label: str = "label", prediction: str = "prediction", by: tuple[str, ...] = ()) -> DataFrame:
    """``tn, fp, fn, tp`` (0 when a cell is empty): one row, or one for each value of ``by``."""
    lab, pre = F.col(label).cast("int"), F.col(prediction).cast("int")

    def cell(lv: int, pv: int, name: str) -> Column:
        return F.coalesce(F.sum(F.when((lab == lv) & (pre == pv), 1).otherwise(0)), F.lit(0)).cast("long").alias(name)

    return predictions.groupBy(*by).agg(cell(0, 0, "tn"), cell(0, 1, "fp"), cell(1, 0, "fn"), cell(1, 1, "tp"))


def confusion_matrix(predictions: DataFrame, label: str = "label", prediction: str = "prediction", by: tuple[str, ...] = ()) -> DataFrame:
    """Always four rows (for each value of ``by``), ``label, prediction, n``, in (0,0), (0,1), (1,0), (1,1) order."""
    counts = confusion_counts(predictions, label, prediction, by)
    return counts.select(
        *by,
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(lv).alias("label"), F.lit(pv).alias("prediction"), F.col(name).alias("n"))
                    for lv, pv, name in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))
                ]
            )
        ),
    )


def confusion_matrix_wide(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """The 2x2 grid as a table: one row per true class (0, 1), columns
    ``predicted_0`` and ``predicted_1`` (the layout of a confusion heat map)."""
    c = confusion_counts(predictions, label, prediction)
    return c.select(
        F.inline(
            F.array(
                F.struct(F.lit(0).alias("label"), F.col("tn").alias("predicted_0"), F.col("fp").alias("predicted_1")),
                F.struct(F.lit(1).alias("label"), F.col("fn").alias("predicted_0"), F.col("tp").alias("predicted_1")),
            )
        )
    )


def _safe_div(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def metrics_from_counts(counts: DataFrame) -> DataFrame:
    """Accuracy and weighted precision, recall and F1 from ``tn, fp, fn, tp``; other columns stay."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    p0, r0 = _safe_div(tn, tn + fn), _safe_div(tn, tn + fp)
    p1, r1 = _safe_div(tp, tp + fp), _safe_div(tp, tp + fn)
    f0 = _safe_div(F.lit(2.0) * p0 * r0, p0 + r0)
    f1 = _safe_div(F.lit(2.0) * p1 * r1, p1 + r1)
    w0, w1 = _safe_div(tn + fp, n), _safe_div(tp + fn, n)
    return counts.select(
        *[name for name in counts.columns if name not in ("tn", "fp", "fn", "tp")],
        _safe_div(tn + tp, n).alias("accuracy"),
        (w0 * p0 + w1 * p1).alias("precision"),
        (w0 * r0 + w1 * r1).alias("recall"),
        (w0 * f0 + w1 * f1).alias("f1"),
    )


def classification_metrics(predictions: DataFrame, label: str = "label", prediction: str = "prediction", by: tuple[str, ...] = ()) -> DataFrame:
    """``accuracy, precision, recall, f1``: one row, or one for each value of ``by``."""
    return metrics_from_counts(confusion_counts(predictions, label, prediction, by))


def per_user_accuracy(predictions: DataFrame, user: str = "user") -> DataFrame:
    """Per author: test rows, correct rows and accuracy (NULL user is one group)."""
    correct = F.when(F.col("prediction") == F.col("label"), 1).otherwise(0)
    return (
        predictions.groupBy(user)
        .agg(F.count(F.lit(1)).alias("n"), F.sum(correct).cast("long").alias("correct"))
        .withColumn("accuracy", F.col("correct") / F.col("n"))
    )


@dataclass
class ModelRun:
    """A scored model: its name, predictions and measured seconds."""

    name: str
    predictions: DataFrame
    training_seconds: float
    prediction_seconds: float


def score_and_time(predictions: DataFrame, columns: tuple[str, ...] = ("label", "prediction")) -> tuple[DataFrame, float]:
    """Score every row once, timing it, and keep the scored columns cached.

    The timed action writes the prediction columns to the ``noop`` sink, so
    Spark computes the model for each row (a bare ``count()`` would let
    Catalyst prune the scoring away) while filling the cache that metrics are
    then computed from. Release it with ``unpersist()``.
    """
    scored = predictions.select(*columns).persist()
    t0 = time.perf_counter()
    scored.write.format("noop").mode("overwrite").save()
    return scored, max(time.perf_counter() - t0, 1e-9)


def time_scoring(predictions: DataFrame, columns: tuple[str, ...] = ("label", "prediction")) -> float:
    """Wall-clock seconds to score every row (no cache kept)."""
    scored, seconds = score_and_time(predictions, columns)
    scored.unpersist()
    return seconds


def scored_run(name: str, predictions: DataFrame, training_seconds: float, vector_seconds: float = 0.0) -> ModelRun:
    """A :class:`ModelRun` whose predictions are scored once, timed and cached.

    ``vector_seconds`` is what computing the rows' vectors took beforehand.
    """
    scored, seconds = score_and_time(predictions)
    return ModelRun(name, scored, training_seconds, vector_seconds + seconds)


def model_comparison(spark: SparkSession, runs: list[ModelRun]) -> DataFrame:
    """One row per model: the four metrics plus training and prediction seconds.

    Releases any cache held by the runs' predictions once their metrics are in.
    """
    rows = []
    for run in runs:
        m = classification_metrics(run.predictions).first()
        run.predictions.unpersist()
        rows.append(
            (run.name, m["accuracy"], m["precision"], m["recall"], m["f1"], float(run.training_seconds), float(run.prediction_seconds))
        )
    schema = (
        "model string, accuracy double, precision double, recall double, f1 double, "
        "training_seconds double, prediction_seconds double"
    )
    return spark.createDataFrame(rows, schema)


def comparison_long(comparison: DataFrame, measures: dict[str, str] | None = None) -> DataFrame:
    """One row per model and measure (``Accuracy``, ``Precision``, ``Recall``, ``F1``)."""
    measures = measures or METRIC_LABELS
    renamed = comparison.select("model", *[F.col(c).alias(label) for c, label in measures.items()])
    return renamed.unpivot("model", list(measures.values()), "measure", "value")
