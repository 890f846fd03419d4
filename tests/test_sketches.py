"""Approximate queries stay within their stated error against exact answers."""

import pytest

from tests.compare import duckdb_rows
from tests.conftest import tables_dir
from textlens.plans import profiling
from textlens.plans.corpus import DUCKDB_CLEAN_TOKENS
from textlens.plans.cleaning import CLEAN_ROWS_SQL
from textlens.streaming import jobs as streams

CLEAN_TOKENS_SQL = f"SELECT unnest({DUCKDB_CLEAN_TOKENS}) AS token FROM ({CLEAN_ROWS_SQL})"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_tokens_within_five_percent(spark, scale):
    folder = tables_dir(scale)
    got = profiling.approx_distinct_tokens(spark, folder).first()["distinct_tokens"]
    _, [(exact,)] = duckdb_rows(f"SELECT count(DISTINCT token) FROM ({CLEAN_TOKENS_SQL})", folder)
    assert abs(got - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_tokens_bounds(spark, scale):
    folder = tables_dir(scale)
    _, counts = duckdb_rows(f"SELECT token, count(*) FROM ({CLEAN_TOKENS_SQL}) GROUP BY token", folder)
    exact = dict(counts)
    total = sum(exact.values())
    got = {r["token"]: r["est_count"] for r in profiling.approx_heavy_tokens(spark, folder).collect()}
    assert {t for t, c in exact.items() if c >= 0.01 * total} <= set(got)
    assert all(exact[t] >= 0.005 * total for t in got)
    assert all(abs(got[t] - exact[t]) <= 0.001 * total for t in got)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_length_quantiles_rank_error(spark, scale):
    folder = tables_dir(scale)
    _, lengths = duckdb_rows(f"SELECT length(text) FROM ({CLEAN_ROWS_SQL}) ORDER BY 1", folder)
    values = [v for (v,) in lengths]
    n = len(values)
    for r in profiling.approx_text_length_quantiles(spark, folder).collect():
        lo = values[max(0, int((r["q"] - 0.01) * n) - 1)]
        hi = values[min(n - 1, int((r["q"] + 0.01) * n))]
        assert lo <= r["length_q"] <= hi, (r["q"], r["length_q"], lo, hi)


def test_distinct_users_per_day_within_five_percent(spark):
    folder = tables_dir("odd")
    got = {str(r["day"]): r["distinct_users"] for r in streams.feed_approx_distinct_users(spark, folder).collect()}
    _, rows = duckdb_rows(
        "SELECT CAST(arrived_at AT TIME ZONE 'UTC' AS DATE)::VARCHAR, count(DISTINCT \"user\") FROM tweet_feed GROUP BY 1",
        folder,
    )
    exact = dict(rows)
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
