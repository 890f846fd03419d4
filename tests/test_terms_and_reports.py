"""Ranked term lists and report files, on rows built here."""

import os
import tempfile
import warnings

from textlens.operators.terms import normalised_abs, top_importance_terms, top_negative_terms, top_positive_terms, two_sided_terms
from textlens.sources.reports import read_report_csv, write_json_lines, write_report_csv


def _weights(spark):
    rows = [(0, "b", 1.0), (1, "a", 1.0), (2, "c", -2.0), (3, "d", 0.0)]
    return spark.createDataFrame(rows, "term_index int, token string, coefficient double")


def test_top_terms_rank_ties_and_k_zero(spark):
    w = _weights(spark)
    assert [(r["rank"], r["token"]) for r in top_positive_terms(w, k=2).collect()] == [(1, "a"), (2, "b")]
    assert [r["token"] for r in top_negative_terms(w, k=10).collect()] == ["c", "d", "a", "b"]  # fewer than k, no sign filter
    assert top_positive_terms(w, k=0).count() == 0
    sides = two_sided_terms(w, "coefficient", 1, "coefficient").collect()
    assert sorted((r["side"], r["token"]) for r in sides) == [("negative", "c"), ("positive", "a")]
    imp = normalised_abs(w, "coefficient", "importance")
    assert [r["token"] for r in top_importance_terms(imp, k=1).collect()] == ["c"]
    zero = normalised_abs(w.selectExpr("term_index", "token", "0.0 AS coefficient"), "coefficient", "importance")
    assert {r["importance"] for r in zero.collect()} == {0.0}


def test_report_round_trip_keeps_text_tokens(spark):
    rows = [("null", 0.1), ("nan", -1.0 / 3.0), ("", 2.5e-17), ("NaN", 123456789.123456789)]
    report = spark.createDataFrame(rows, "token string, coefficient double")
    path = os.path.join(tempfile.mkdtemp(prefix="run-report-"), "terms.csv")
    write_report_csv(report, path)
    write_report_csv(report, path)  # a second run replaces the first
    back = read_report_csv(spark, path, "token string, coefficient double").collect()
    assert sorted((r["token"], r["coefficient"]) for r in back) == sorted(rows)


def test_missing_report_reads_empty_with_a_warning(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-missing-"), "absent.csv")
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        df = read_report_csv(spark, path, "token string, coefficient double")
    assert df.count() == 0 and any("not found" in str(w.message) for w in caught)


def test_json_export_is_one_bounded_file(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-json-"), "export")
    rows = spark.range(5000).selectExpr("id", "array(struct('t' AS token, id * 1.0 AS contribution)) AS explanations")
    write_json_lines(rows, out, limit=2000)
    files = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(files) == 1
    back = spark.read.schema(rows.schema).json(out)
    assert back.count() == 2000
    assert back.where("explanations[0].contribution = id * 1.0 AND explanations[0].token = 't'").count() == 2000
