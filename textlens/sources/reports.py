"""Report sinks and sources: headed CSV term reports and JSON lines exports.

Report tables are bounded (one row per model or at most one per vocabulary
term), so writing them as a single part file is safe. The JSON export is cut to
a fixed row count *before* it is funnelled into one task.
"""

from __future__ import annotations

import warnings

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def write_report_csv(report: DataFrame, path: str) -> None:
    """Write a bounded report as one headed CSV part file, replacing older output."""
    report.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: str, warn_missing: bool = True) -> DataFrame:
    """Read a headed CSV report with a declared schema.

    Text such as ``null``, ``nan`` or the empty string stays text, because
    nothing is inferred and empty text is told apart from NULL. A
    report that does not exist reads as an empty table (with a warning) rather
    than failing the job that wanted to display it.
    """
    try:
        return (
            spark.read.schema(schema)
            .option("header", True)
            .option("mode", "FAILFAST")
            # The writer quotes empty text ("") and leaves NULL unquoted; a NUL
            # null marker keeps the two apart on the way back.
            .option("nullValue", "\u0000")
            .csv(path)
        )
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        if warn_missing:
            warnings.warn(f"report not found, reading it as empty: {path}", stacklevel=2)
        return spark.createDataFrame([], schema)


def write_json_lines(rows: DataFrame, path: str, limit: int | None = 2000) -> None:
    """Write rows as JSON lines, replacing older output.

    With a ``limit`` the export holds exactly ``min(limit, rows)`` rows in one
    file; without one it is written in parallel, one file per partition.
    """
    out = rows.limit(limit).coalesce(1) if limit is not None else rows
    out.write.mode("overwrite").json(path)
