"""Raw CSV export files: validation, scanning, ingest and keyed merging.

Exports are headerless six-field CSV files (``target, id, date, flag, user,
text``) whose quoted text may span lines. Files differ in encoding (UTF-8 or
Latin-1), quote escaping (doubled or backslash) and line ends, and a few start
with a header line. Records are parsed from the files' bytes inside Spark, by their
quotes alone.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.operators.prepare import clean_corpus, quarantine_rows
from textlens.sources.tables import RAW_COLUMNS, unless_missing

# The header line some exports start with.
EXPORT_HEADER = "target,id,date,flag,user,text"


class ExportWidthError(ValueError):
    """An export's records are not six fields wide."""


def _as_text(content: Column) -> Column:
    # Reinterpret the bytes as a string without decoding; the functions used on
    # it below compare bytes.
    return content.cast("string")


def file_inventory(files: DataFrame, name_col: str = "file_name", content_col: str = "content") -> DataFrame:
    """Per file: size in bytes, whether it is valid UTF-8, line feeds, CR LF, header line.

    Runs on the raw bytes before any parsing, so files that need another
    encoding or that start with a header can be routed before they are read.
    """
    content = F.coalesce(F.col(content_col), F.lit(b"").cast("binary"))
    text = _as_text(content)
    header = F.lit(EXPORT_HEADER)
    return files.select(
        F.col(name_col).alias("file_name"),
        F.octet_length(content).cast("long").alias("bytes"),
        F.coalesce(F.is_valid_utf8(text), F.lit(True)).alias("valid_utf8"),
        (F.octet_length(content) - F.octet_length(F.replace(text, F.lit("\n"), F.lit("")))).cast("long").alias("line_feeds"),
        F.contains(text, F.lit("\r\n")).alias("crlf"),
        (
            (text == header)
            | (text == F.concat(header, F.lit("\r")))
            | F.startswith(text, F.concat(header, F.lit("\n")))
            | F.startswith(text, F.concat(header, F.lit("\r\n")))
        ).alias("header_first"),
    )


def export_files(spark: SparkSession, source: str | list[str]) -> DataFrame:
    """Export files in a folder (or a list of paths) as ``file_name, exported_at, content``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(source)
    return files.select(F.element_at(F.split("path", "/"), -1).alias("file_name"), F.col("modificationTime").alias("exported_at"), "content")


# A field in quotes ends only at a quote directly before a comma or line end, so its
# text may span lines and hold commas and quotes of any style. A plain one ends at
# the first comma or line end. Neither is tried at another length afterwards.
FIELD = r'(?>"(?s:.*?)"(?=[,\n]|\z)|[^,\n]*)'
RECORD = rf"(?<![^\n])(?:{FIELD},)*+{FIELD}(?=\n|\z)"
FIELD_OF_RECORD = rf"(?<![^,]){FIELD}(?=,|\z)"


def _unquoted(field: Column) -> Column:
    """A field without its quotes. Quotes inside are doubled, escaped by a backslash
    or written as they are; the first style that accounts for all of them counts."""
    inner = F.regexp_replace(field, r'(?s)^"(.*)"$', "$1")
    doubled, escaped = (F.replace(inner, F.lit(mark), F.lit("")) for mark in ('""', '\\"'))
    return (
        F.when(~F.startswith(field, F.lit('"')), field)
        .when(~F.contains(doubled, F.lit('"')), F.replace(inner, F.lit('""'), F.lit('"')))
        .when(~F.contains(escaped, F.lit('"')), F.replace(inner, F.lit('\\"'), F.lit('"')))
        .otherwise(inner)
    )


def parse_exports(files: DataFrame) -> DataFrame:
    """Every record of the export files: the six text columns, ``file_name``,
    ``exported_at``, its ``position`` in the file and ``width``, the number of
    fields it had.

    Parsed from the bytes where they lie. Files that are not UTF-8 are read as
    Latin-1, CR LF counts as a line feed, and a header line is no record. Fields a
    record lacks are null; fields after the text are dropped.
    """
    raw = F.col("content").cast("string")
    text = F.when(F.is_valid_utf8(raw), raw).otherwise(F.decode("content", "ISO-8859-1"))
    text = F.regexp_replace(F.replace(text, F.lit("\r\n"), F.lit("\n")), r"^\x{FEFF}", "")
    records = files.select("file_name", "exported_at", F.posexplode(F.regexp_extract_all(text, F.lit(RECORD), F.lit(0))).alias("position", "record")).where("record <> ''")
    fields = F.transform(F.regexp_extract_all("record", F.lit(FIELD_OF_RECORD), F.lit(0)), _unquoted)
    records = records.select("file_name", "exported_at", "position", fields.alias("fields")).where(F.col("fields") != F.array(*map(F.lit, RAW_COLUMNS)))
    return records.select(*[F.get("fields", F.lit(i)).alias(name) for i, name in enumerate(RAW_COLUMNS)], "file_name", "exported_at", "position", F.size("fields").alias("width"))


def scan_labeled_csv(files: DataFrame) -> DataFrame:
    """The records of headerless six-field export files; other files are an error.

    A file's width is that of most of its records, since some are cut short.
    """
    records = parse_exports(files)
    widths = records.groupBy("file_name").agg(F.mode("width").alias("width")).where(F.col("width") != len(RAW_COLUMNS))
    if wrong := widths.orderBy("file_name").take(10):
        found = ", ".join(f"{row.file_name} has {row.width}" for row in wrong)
        raise ExportWidthError(f"expected {len(RAW_COLUMNS)} fields per record: {found}")
    return records.drop("width")


def ingest_exports(files: DataFrame, table_dir: str) -> DataFrame:
    """Read export files, clean and label them, and write the labelled corpus
    table. Rejected rows go to a quarantine table beside it, and a ``files``
    table gives per export file its records, clean rows and rejections by
    reason, so a damaged file stands out."""
    raw = parse_exports(files).select(*RAW_COLUMNS, "file_name").persist()
    try:
        clean_corpus(raw.select(*RAW_COLUMNS)).write.mode("overwrite").parquet(os.path.join(table_dir, "labelled"))
        rejected = quarantine_rows(raw.select(*RAW_COLUMNS, "file_name"))
        rejected.drop("file_name").write.mode("overwrite").parquet(os.path.join(table_dir, "quarantine"))
        per_file = raw.groupBy("file_name").agg(F.count(F.lit(1)).alias("records"))
        reasons = rejected.groupBy("file_name").pivot("reason", ["null_text", "empty_text", "bad_target"]).count()
        (
            per_file.join(reasons, "file_name", "left")
            .na.fill(0, ["null_text", "empty_text", "bad_target"])
            .withColumn("clean", F.col("records") - F.col("null_text") - F.col("empty_text") - F.col("bad_target"))
            .write.mode("overwrite")
            .parquet(os.path.join(table_dir, "files"))
        )
    finally:
        raw.unpersist()
    return files.sparkSession.read.parquet(os.path.join(table_dir, "labelled"))


def newest_per_id(records: DataFrame, order_cols: tuple[str, ...] = ("exported_at", "file_name", "position")) -> DataFrame:
    """Keep, for every id, the last record of the newest export that has it.

    ``max_by`` sorts each task's records by id and hands on one per id, so an id
    repeated across many files costs one partial row per map task.
    """
    rec = F.struct(*[F.col(c) for c in records.columns])
    key = F.struct(*[F.col(c) for c in order_cols])
    return records.groupBy("id").agg(F.max_by(rec, key).alias("r")).select("r.*")


def upsert_corpus(current: DataFrame | None, increment: DataFrame) -> DataFrame:
    """Merge an increment of export records into a corpus keyed by id; the newest file wins."""
    merged = increment if current is None else current.unionByName(increment)
    return newest_per_id(merged)


def write_increment(records: DataFrame, table: str, increment: int, keyed: bool = True) -> None:
    """Add one increment of export records to a keyed corpus table.

    Only the increment is written (if ``keyed``, reduced to its newest record per id), to
    ``table/increment=N``; writing the same increment again replaces it, so a
    retried merge changes nothing. Merging costs the size of the increment, not
    of the table.
    """
    rows = newest_per_id(records) if keyed else records
    rows.write.mode("overwrite").parquet(os.path.join(table, f"increment={increment}"))


def with_numeric_id(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The records that a keyed table can hold, and those without a numeric id."""
    numeric = F.coalesce(F.col("id").rlike(r"^[0-9]+\z"), F.lit(False))
    return records.where(numeric), records.where(~numeric)


def read_corpus_table(spark: SparkSession, table: str) -> DataFrame | None:
    """The keyed corpus: for every id, the record of the newest export over all
    increments. None if there is no table yet."""
    increments = unless_missing(lambda: spark.read.parquet(table))
    return None if increments is None else newest_per_id(increments.drop("increment"))


def next_increment(spark: SparkSession, table: str) -> int:
    increments = unless_missing(lambda: spark.read.parquet(table))
    last = None if increments is None else increments.agg(F.max("increment")).first()[0]
    return 0 if last is None else int(last) + 1


def compact_corpus_table(spark: SparkSession, table: str, new_table: str) -> DataFrame:
    """Write the current view of a keyed corpus table as a new table with one
    increment, so later reads scan one record per id; the old table is left as
    it is. Further increments can be merged into ``new_table``."""
    current = read_corpus_table(spark, table)
    if current is None:
        raise FileNotFoundError(f"no corpus table at {table}")
    write_increment(current, new_table, 0)
    return read_corpus_table(spark, new_table)
