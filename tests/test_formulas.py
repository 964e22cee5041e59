"""Boundary-value tests for the staging, loss and scoring rules."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lossbook.functions import evidence, impairment, scoring
from lossbook.functions.numeric import step_function
from lossbook.operators.provisioning import compute_provisions
from lossbook.operators.views import ECL_SUMMARY
from lossbook.policy import ProvisionPolicy, ScoreScale
from lossbook.sources.inputs import create_local_dataframe
from lossbook.sources.schemas import ECL_SNAPSHOT
from tests.support import make_table_df

LOAN_SCHEMA = (
    "current_balance decimal(12,2), collateral_value decimal(12,2), days_past_due int, is_defaulted int, "
    "pd_12m decimal(8,6), pd_lifetime decimal(8,6)"
)

# Format: balance, collateral, days past due, default flag, 12-month PD, lifetime PD -> stage, LGD, provision.
PROVISION_CASES = {
    "performing": "10000 5000 0 0 0.02 0.058808 -> 1 0.6 120",
    "just under both triggers": "10000 5000 29 0 0.099999 0.270998 -> 1 0.6 599.99",
    "arrears trigger": "10000 5000 30 0 0.02 0.058808 -> 2 0.6 352.85",
    "PD trigger": "10000 5000 0 0 0.1 0.271 -> 2 0.6 1626",
    "just under default": "10000 5000 89 0 0.02 0.058808 -> 2 0.6 352.85",
    "default by arrears": "10000 5000 90 0 0.02 0.058808 -> 3 0.6 6000",
    "default by flag": "10000 5000 0 1 0.02 0.058808 -> 3 0.6 6000",
    "LGD floor": "10000 20000 0 0 0.02 0.058808 -> 1 0.05 10",
    "LGD cap": "10000 0 120 1 0.02 0.058808 -> 3 0.9 9000",
    "loss uses the unrounded LGD": "30000 25000 95 1 0.02 0.058808 -> 3 0.3333 10000",
    "nothing owed": "0 5000 0 0 0.02 0.058808 -> 1 0.05 0",
    "half a cent": "2.50 100 95 1 0.02 0.058808 -> 3 0.05 0.13",
    "half a cent in credit": "-2.50 100 95 1 0.02 0.058808 -> 3 0.05 -0.13",
    "largest balance": "9999999999.99 0 30 0 0.5 0.999999 -> 2 0.9 8999990999.99",
}


def evaluate_column(spark, column, values, data_type="double") -> list:
    return [
        row[0]
        for row in create_local_dataframe(spark, zip(values), f"x {data_type}")
        .select(column)
        .collect()
    ]


def compute_provision(spark, inputs: str, policy: ProvisionPolicy) -> tuple:
    balance, collateral, days_past_due, is_defaulted, *pds = map(
        Decimal, inputs.split()
    )
    loan_df = create_local_dataframe(
        spark,
        [(balance, collateral, int(days_past_due), int(is_defaulted), *pds)],
        LOAN_SCHEMA,
    )
    return tuple(
        compute_provisions(loan_df, policy)
        .select("ifrs9_stage", "lgd", "ecl_amount")
        .first()
    )


@pytest.mark.parametrize("case", PROVISION_CASES)
def test_stage_and_loss(spark, case):
    inputs, expected = PROVISION_CASES[case].split("->")
    assert compute_provision(spark, inputs, ProvisionPolicy()) == tuple(
        map(Decimal, expected.split())
    )


def test_policy_changes_stage_and_loss(spark):
    policy = ProvisionPolicy(haircut=0.5, arrears_days=10)
    assert compute_provision(spark, "10000 5000 10 0 0.02 0.1", policy) == (
        2,
        Decimal("0.75"),
        750,
    )


@pytest.mark.parametrize(
    "setting", [dict(haircut=20), dict(haircut=-0.1), dict(lgd_floor=0.95)]
)
def test_rejects_invalid_policies(setting):
    with pytest.raises(ValueError):
        ProvisionPolicy(**setting)


def test_scorecard_points(spark):
    expected = {
        0.0: 752,
        0.0001: 752,
        0.001: 686,
        0.02: 599,
        0.1: 550,
        0.5: 487,
        0.9999: 300,
        1.0: 300,
        None: None,
    }
    assert evaluate_column(
        spark, scoring.scorecard_points(F.col("x")), expected
    ) == list(expected.values())
    custom_scale = ScoreScale(anchor_points=500, anchor_odds=1, points_per_doubling=50)
    assert evaluate_column(
        spark, scoring.scorecard_points(F.col("x"), custom_scale), [0.5, 0.2, 0.0]
    ) == [500, 600, 850]


def test_score_band_bounds_are_inclusive(spark):
    bands = evaluate_column(
        spark,
        F.substring(scoring.score_band("x"), 1, 1),
        [499, 500, 599, 600, 699, 700, None],
        "int",
    )
    assert bands == [*"122334", None]


def test_iv_strength_labels(spark):
    expected = {
        0.019999: "Not Predictive",
        0.02: "Weak",
        0.10: "Medium",
        0.30: "Strong",
        0.50: "Strong",
        0.500001: "Suspiciously High",
        None: None,
    }
    assert evaluate_column(spark, evidence.iv_strength(F.col("x")), expected) == list(
        expected.values()
    )


def test_arrears_classes(spark):
    expected = {
        -1: "current",
        0: "current",
        1: "1-29",
        29: "1-29",
        30: "30-89",
        89: "30-89",
        90: "90+",
    }
    assert evaluate_column(
        spark, impairment.arrears_class(F.col("x")), expected, "int"
    ) == list(expected.values())


def test_step_function_assigns_cut_point_to_upper_interval(spark):
    step_column = step_function(
        "x", [Decimal("-1"), Decimal("2.5")], [-0.5, None, 1e-20]
    )
    assert evaluate_column(spark, step_column, [-2.0, -1.0, 2.4, 2.5, None]) == [
        -0.5,
        None,
        None,
        1e-20,
        None,
    ]


def test_summary_rounds_half_away_from_zero_and_has_null_coverage_for_zero_exposure(
    spark,
):
    rows = [
        (1, "0.000001", "-0.0001", "10000", "-0.01"),
        (1, "0", "0", "10000", "0"),
        (2, "0", "0", "0", "5"),
    ]
    columns = ("pd_12m", "lgd", "ead", "ecl_amount")
    snapshot_df = make_table_df(
        spark,
        ECL_SNAPSHOT,
        [
            dict(zip(columns, map(Decimal, row)), ifrs9_stage=stage)
            for stage, *row in rows
        ],
    )
    summary = (
        ECL_SUMMARY.over(snapshot_df)
        .select("avg_pd_12m", "avg_lgd", "coverage_ratio_pct")
        .collect()
    )
    assert list(map(tuple, summary)) == [
        (Decimal("0.000001"), Decimal("-0.0001"), Decimal("-0.0001")),
        (0, 0, None),
    ]
