"""Tests that sketch and bootstrap estimates stay within their stated error bounds."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from lossbook.operators.bootstrap import gini_interval
from lossbook.operators.sketches import estimate_distinct_borrowers
from lossbook.plans import (
    backtests,
    backtests_sql,
    book,
    book_sql,
    dashboard,
    dashboard_sql,
    features,
)
from lossbook.policy import MODEL_FEATURES
from lossbook.sources.inputs import create_local_dataframe
from tests import brute_force
from tests.support import assert_frames_equal, collect_records, run_sql


def assert_quantiles(estimates, levels, values, tolerance: float) -> None:
    sorted_values = np.sort(np.asarray(values, float))
    max_rank_error = tolerance * len(sorted_values) + 1
    assert list(estimates) == sorted(estimates)
    assert set(estimates) <= set(values)
    for estimate, level in zip(map(float, estimates), map(float, levels), strict=True):
        assert (
            sorted_values.searchsorted(estimate, "left")
            <= level * len(sorted_values) + max_rank_error
        )
        assert (
            sorted_values.searchsorted(estimate, "right")
            >= level * len(sorted_values) - max_rank_error
        )


def test_approx_feature_quantiles(spark, medium):
    loans = brute_force.load_modelling_loans(medium)
    result = features.approx_feature_quantiles(spark, medium).toPandas()
    assert set(result.loan_count) == {len(loans)}
    for name in MODEL_FEATURES.numeric:
        quantiles = result[result.feature_name == name].sort_values("percent_point")
        assert list(quantiles.percent_point) == list(range(2, 100, 2))
        assert_quantiles(
            quantiles.cut_value, quantiles.percent_point / 100, loans[name], 0.001
        )


def test_approx_discrimination(spark, folder):
    estimates = {
        row.model_type: row
        for row in backtests.approx_discrimination(spark, folder).collect()
    }
    expected_rows = collect_records(
        run_sql(folder, backtests_sql.STORED_MODEL_DISCRIMINATION_SQL)
    )
    assert len(estimates) == len(expected_rows)
    for expected in expected_rows:
        row = estimates[expected["model_type"]]
        assert (row.loan_count, row.bad_count) == (
            expected["loan_count"],
            expected["bad_count"],
        )
        assert (row.auc, row.ks) == pytest.approx(
            (expected["auc"], expected["ks"]), abs=0.0014
        )
        assert row.gini == (None if row.auc is None else 2 * row.auc - 1)


def test_approx_distinct_borrowers(spark, medium):
    estimates = {
        row.quarter_start: row
        for row in dashboard.approx_distinct_borrowers(spark, medium).collect()
    }
    expected_rows = collect_records(
        run_sql(medium, dashboard_sql.DISTINCT_BORROWERS_SQL)
    )
    assert len(estimates) == len(expected_rows)
    for expected in expected_rows:
        row = estimates[expected["quarter_start"]]
        assert row.loan_count == expected["loan_count"]
        for name in ("borrower_count", "arrears_borrower_count", "borrowers_to_date"):
            assert row[name] == pytest.approx(expected[name], rel=0.05)


def test_distinct_counts_handle_zero_arrears_and_returning_borrowers(spark):
    rows = [
        (1, date(2024, 3, 31), 29),
        (1, date(2024, 4, 1), 30),
        (2, date(2024, 4, 1), 0),
        (None, date.min, 99),
    ]
    loans_df = create_local_dataframe(
        spark, rows, "borrower_id bigint, origination_date date, days_past_due int"
    )
    assert [
        row[1:] for row in sorted(estimate_distinct_borrowers(loans_df).collect())
    ] == [(1, 1, 0, 1), (2, 2, 1, 2)]


def test_bootstrap_matches_analytic_standard_error(spark, folder):
    loans = brute_force.table(folder, book_sql.SCORED_LOANS_SQL)
    bad_placements, good_placements = brute_force.delong_placements(
        loans.pd_12m, loans.bad
    )
    gini = 2 * bad_placements.mean() - 1
    std_error = 2 * math.sqrt(
        bad_placements.var(ddof=1) / len(bad_placements)
        + good_placements.var(ddof=1) / len(good_placements)
    )
    (row,) = backtests.bootstrap_gini(spark, folder).collect()
    assert (row.loan_count, row.bad_count, row.gini) == (
        len(loans),
        len(bad_placements),
        pytest.approx(gini),
    )
    assert row.std_error == pytest.approx(std_error, rel=0.25)
    assert (row.gini_low, row.gini_high) == pytest.approx(
        (gini - 1.96 * std_error, gini + 1.96 * std_error), abs=std_error
    )


def test_bootstrap_is_independent_of_partitioning(spark, small):
    outcomes_df = book.load_scored_outcomes(spark, small)
    assert_frames_equal(
        gini_interval(outcomes_df.repartition(7)), gini_interval(outcomes_df)
    )


@pytest.mark.parametrize(("rows", "loans"), [([], 0), ([(Decimal("0.1"), 4, 0)], 4)])
def test_bootstrap_metrics_are_null_when_a_class_is_missing(spark, rows, loans):
    outcomes_df = create_local_dataframe(
        spark, rows, "pd_12m decimal(8,6), good_count bigint, bad_count bigint"
    )
    assert [tuple(row) for row in gini_interval(outcomes_df).collect()] == [
        (loans, 0, None, None, None, None)
    ]
