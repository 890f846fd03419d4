"""Every corpus query and the pipeline with their production settings, also on empty tables."""

import os
import tempfile

import pytest
from tests.conftest import tables_dir
from textlens.llm import queries

TABLES = ("documents", "labels", "embeddings", "benchmark")

# Queries with a row for every document or vector.
PER_ROW = {
    queries.document_licenses: "documents",
    queries.near_duplicate_vectors: "embeddings",
    queries.documents_without_repeated_lines: "documents",
    queries.documents_with_surrogates: "documents",
    queries.near_duplicate_documents: "documents",
    queries.document_quality_rules: "documents",
    queries.document_quality: "documents",
    queries.documents_without_repeated_passages: "documents",
    queries.documents_with_benchmark_passages: "documents",
}
OTHERS = (queries.training_mixture, queries.packed_documents, queries.documents_like_benchmark_items)


@pytest.fixture(scope="module")
def empty_dir(spark):
    folder = tempfile.mkdtemp(prefix="run-empty-")
    for name in TABLES:
        queries.read_table(spark, tables_dir("sf0.001"), name).limit(0).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("query", [*PER_ROW, *OTHERS], ids=lambda query: query.__name__)
def test_query(spark, small_dir, empty_dir, query):
    found = query(spark, small_dir)
    n = found.count()
    assert n == queries.read_table(spark, small_dir, PER_ROW[query]).count() if query in PER_ROW else n > 0
    nothing = query(spark, empty_dir)
    assert nothing.count() == 0 and nothing.dtypes == found.dtypes
