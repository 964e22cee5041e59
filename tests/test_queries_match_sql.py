"""Tests that compare each query with its DuckDB reference SQL."""

from __future__ import annotations

import pytest

from lossbook.plans import (
    features,
    features_sql,
    loading,
    loading_sql,
    provisions_sql,
    streams,
    streams_sql,
    stress,
    stress_sql,
)
from tests.support import (
    assert_surrogate_keys_valid,
    assert_frames_equal,
    collect_records,
    run_sql,
)

STREAMING_CASES = {
    streams.stream_loan_load: streams_sql.STREAMED_LOANS_SQL,
    streams.stream_loan_borrower_match: streams_sql.BORROWER_MATCHES_SQL,
    streams.stream_score_monitor: streams_sql.SCORE_WINDOWS_SQL,
    streams.stream_provision_refresh: streams_sql.LIVE_PROVISIONS_SQL,
    streams.stream_default_alerts: streams_sql.DEFAULT_ALERTS_SQL,
    streams.stream_daily_arrears: streams_sql.DAILY_ARREARS_SQL,
}

# Queries that generate surrogate keys: (SQL for all other columns, existing table, ID column, natural key).
_PREDICTIONS_CASE = (
    loading_sql.MERGED_PREDICTIONS_SQL,
    "pd_model_predictions",
    "pred_id",
    "borrower_code",
)
SURROGATE_KEY_CASES = {
    loading.load_borrowers: (
        loading_sql.LOADED_BORROWERS_SQL,
        "dim_borrowers",
        "borrower_id",
        "borrower_code",
    ),
    loading.load_portfolio: (
        loading_sql.LOADED_LOANS_SQL,
        "fact_loans",
        "loan_id",
        "loan_code",
    ),
    loading.upsert_predictions: _PREDICTIONS_CASE,
    streams.stream_prediction_upsert: _PREDICTIONS_CASE,
    features.iv_ranking: (
        features_sql.FEATURE_RANKING_SQL,
        "feature_information_values",
        "iv_id",
        "feature_name",
    ),
}


@pytest.mark.parametrize("query", STREAMING_CASES)
def test_streaming_query_matches_sql(spark, small, query):
    assert_frames_equal(query(spark, small), run_sql(small, STREAMING_CASES[query]))


@pytest.mark.parametrize("query", SURROGATE_KEY_CASES)
def test_query_matches_sql_and_assigns_valid_surrogate_keys(spark, folder, query):
    reference_sql, table, id_column, natural_key = SURROGATE_KEY_CASES[query]
    actual = query(spark, folder).toArrow()
    expected = run_sql(folder, reference_sql)
    assert_frames_equal(
        actual.select(expected.column_names),
        expected,
        ordered=query is features.iv_ranking,
    )
    assert_surrogate_keys_valid(
        collect_records(actual),
        collect_records(run_sql(folder, f"FROM {table}")),
        id_column,
        natural_key,
    )


def test_breakeven_haircut_matches_exhaustive_search(spark, awkward, large_data_plans):
    assert_frames_equal(
        stress.breakeven_haircut(spark, awkward),
        run_sql(awkward, stress_sql.BREAKEVEN_HAIRCUT_SQL),
    )
