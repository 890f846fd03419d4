"""Saved model versions in a folder, one of which is live."""

from __future__ import annotations

import os
import time
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from textlens.sources.tables import unless_missing

PUBLISHED = "version string, published_at double"


def publish_model(spark: SparkSession, model: PipelineModel, models_dir: str) -> str:
    """Save ``model`` as a new version and make it the live one.

    The version is complete before one added row makes it live, so readers get
    either the old model or the new one. Older versions stay.
    """
    version = uuid.uuid4().hex
    model.write().save(os.path.join(models_dir, "versions", version))
    row = spark.createDataFrame([(version, time.time())], PUBLISHED)
    row.coalesce(1).write.mode("append").parquet(os.path.join(models_dir, "published"))
    return version


def live_model(spark: SparkSession, models_dir: str) -> PipelineModel | None:
    """The model published last; None if there is none yet."""
    published = unless_missing(lambda: spark.read.schema(PUBLISHED).parquet(os.path.join(models_dir, "published")))
    last = published and published.orderBy("published_at", "version", ascending=False).first()
    return PipelineModel.load(os.path.join(models_dir, "versions", last.version)) if last else None
