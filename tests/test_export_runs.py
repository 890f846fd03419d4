"""Jobs that start from raw export files."""

import os
import tempfile

from textlens.plans.exports import corpus_vs_export_drift
from textlens.plans.jobs import export_sentiment_run
from textlens.operators.prepare import clean_corpus
from textlens.sources.exports import parse_exports
from textlens.sources.tables import RAW_COLUMNS, read_exports
from tests.conftest import tables_dir


def test_models_are_trained_from_export_files(spark):
    folder, out = tables_dir("sf0.01"), tempfile.mkdtemp(prefix="run-exports-")
    rows = export_sentiment_run(spark, folder, out).collect()
    n = clean_corpus(parse_exports(read_exports(spark, folder)).select(*RAW_COLUMNS)).count()
    assert len(rows) == 2
    for row in rows:
        assert row.train_rows + row.test_rows == n and abs(row.train_rows - 0.7 * n) <= 2 * n**0.5
        assert abs(row.recall - row.accuracy) < 1e-9 and row.training_seconds > 0
    assert {"evaluation_results.csv", "lr_top_positive_terms.csv", "rf_top_features.csv", "tweet_level_explanations"} <= set(os.listdir(out))


def test_drift_has_a_row_for_every_file(spark):
    folder = tables_dir("sf0.01")
    rows = corpus_vs_export_drift(spark, folder).collect()
    assert len(rows) == read_exports(spark, folder).count()
    for row in rows:
        assert 0 <= row.share_positive <= 1 and 0 < row.known_share <= 1 and 0 < row.corpus_known_share <= 1
        assert row.rows > 0 and 0 <= row.new_terms <= row.tokens
