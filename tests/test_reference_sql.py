"""Every query with a deterministic result matches its reference SQL in DuckDB."""

import pytest

from tests.compare import assert_same_rows
from tests.conftest import tables_dir
from textlens.plans import cleaning, features, profiling, stand_in

CASES = {
    "drop_metadata_columns": (cleaning.drop_metadata_columns, cleaning.DROP_METADATA_COLUMNS_SQL),
    "filter_null_text": (cleaning.filter_null_text, cleaning.FILTER_NULL_TEXT_SQL),
    "filter_empty_text": (cleaning.filter_empty_text, cleaning.FILTER_EMPTY_TEXT_SQL),
    "filter_polarity": (cleaning.filter_polarity, cleaning.FILTER_POLARITY_SQL),
    "binarize_label": (cleaning.binarize_label, cleaning.BINARIZE_LABEL_SQL),
    "clean_rows": (cleaning.clean_rows, cleaning.CLEAN_ROWS_SQL),
    "train_test_split": (cleaning.train_test_split, cleaning.TRAIN_TEST_SPLIT_SQL),
    "row_count": (cleaning.row_count, cleaning.ROW_COUNT_SQL),
    "quarantine_bad_rows": (cleaning.quarantine_bad_rows, cleaning.QUARANTINE_ROWS_SQL),
    "corpus_quality_profile": (profiling.corpus_quality_profile, profiling.CORPUS_QUALITY_PROFILE_SQL),
    "duplicate_tweet_report": (profiling.duplicate_tweet_report, profiling.DUPLICATE_TWEET_REPORT_SQL),
    "conflicting_labels": (profiling.conflicting_labels, profiling.CONFLICTING_LABELS_SQL),
    "user_polarity_counts": (profiling.user_polarity_counts, profiling.USER_POLARITY_COUNTS_SQL),
    "daily_polarity_trend": (profiling.daily_polarity_trend, profiling.DAILY_POLARITY_TREND_SQL),
    "split_balance": (profiling.split_balance, profiling.SPLIT_BALANCE_SQL),
    "tokenize": (features.tokenize, features.TOKENS_SQL),
    "remove_stopwords": (features.remove_stopwords, features.CLEAN_TOKENS_SQL),
    "build_vocabulary": (features.build_vocabulary, features.VOCABULARY_SQL),
    "idf_weights": (features.idf_weights, features.IDF_WEIGHTS_SQL),
    "term_frequency": (features.term_frequency, features.TERM_FREQUENCY_SQL),
    "tfidf": (features.tfidf, features.TFIDF_SQL),
    "vocabulary_coverage": (features.vocabulary_coverage_report, features.VOCABULARY_COVERAGE_SQL),
    "token_doc_freq": (features.token_doc_freq, features.TOKEN_DOC_FREQ_SQL),
    "term_polarity_log_odds": (features.term_polarity_log_odds, features.TERM_POLARITY_LOG_ODDS_SQL),
    "feed_vocabulary_coverage": (features.feed_vocabulary_coverage, features.FEED_VOCABULARY_COVERAGE_SQL),
    "fixed_weight_predictions": (stand_in.fixed_weight_predictions, stand_in.FIXED_WEIGHT_PREDICTIONS_SQL),
    "prediction_pairs": (stand_in.prediction_pairs, stand_in.PREDICTION_PAIRS_SQL),
    "classification_metrics": (stand_in.classification_metrics, stand_in.CLASSIFICATION_METRICS_SQL),
    "confusion_matrix": (stand_in.confusion_matrix, stand_in.CONFUSION_MATRIX_SQL),
    "comparison_long": (stand_in.comparison_long, stand_in.COMPARISON_LONG_SQL),
    "per_user_accuracy": (stand_in.per_user_accuracy, stand_in.PER_USER_ACCURACY_SQL),
    "misclassified_examples": (stand_in.misclassified_examples, stand_in.MISCLASSIFIED_EXAMPLES_SQL),
    "explanation_token_frequency": (stand_in.explanation_token_frequency, stand_in.EXPLANATION_TOKEN_FREQUENCY_SQL),
    "fixed_weight_top_terms": (stand_in.fixed_weight_top_terms, stand_in.FIXED_WEIGHT_TOP_TERMS_SQL),
    "fixed_weight_importance_terms": (stand_in.fixed_weight_importance_terms, stand_in.FIXED_WEIGHT_IMPORTANCE_TERMS_SQL),
    "token_contributions": (stand_in.token_contributions, stand_in.TOKEN_CONTRIBUTIONS_SQL),
    "top_contributions": (stand_in.top_contributions, stand_in.TOP_CONTRIBUTIONS_SQL),
    "signed_top_tokens": (stand_in.signed_top_tokens, stand_in.SIGNED_TOP_TOKENS_SQL),
    "report_csv_round_trip": (stand_in.report_csv_round_trip, stand_in.REPORT_CSV_ROUND_TRIP_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, scale, name):
    query, sql = CASES[name]
    folder = tables_dir(scale)
    assert_same_rows(query(spark, folder), sql, folder)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_export_inventory_matches_reference_sql(spark, scale):
    from textlens.plans import exports

    folder = tables_dir(scale)
    assert_same_rows(exports.export_file_inventory(spark, folder), exports.EXPORT_FILE_INVENTORY_SQL, folder)
