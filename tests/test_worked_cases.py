"""Tests for risk analytics on small synthetic portfolios, against hand-calculated or month-by-month results."""

from __future__ import annotations

import itertools
import math
from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from lossbook.models.economy import NoFiniteEstimateError, fit_default_rate
from lossbook.operators import calibration, default_history, stress
from lossbook.operators.macro import INDICATORS
from lossbook.plans import backtests, backtests_sql
from lossbook.plans.book import RUN_DATE
from lossbook.sources.inputs import create_local_dataframe
from lossbook.sources.schemas import (
    LOAN_DEFAULTS,
    LOANS,
    PREDICTIONS,
    ECL_SNAPSHOT,
    Table,
)
from tests import brute_force
from tests.support import make_table_df

SCORED_LOANS = Table(
    "scored_loans", {**LOANS.columns, **PREDICTIONS.columns}, key=("loan_id",)
)


def to_decimals(**values: float) -> dict[str, Decimal]:
    return {name: Decimal(str(value)) for name, value in values.items()}


def make_loan(
    loan_id: int, balance: float, collateral: float = 0, pd: float = 0.02, **overrides
) -> dict:
    decimal_fields = to_decimals(
        current_balance=balance, collateral_value=collateral, pd_12m=pd, pd_lifetime=0.1
    )
    return (
        dict(loan_id=loan_id, days_past_due=0, is_defaulted=0, scorecard_points=650)
        | decimal_fields
        | overrides
    )


def test_default_contagion_applies_only_above_20_percent_of_exposure(spark):
    loans = [
        make_loan(1, 200, borrower_code="exactly a fifth", is_defaulted=1),
        make_loan(2, 800, borrower_code="exactly a fifth"),
        make_loan(3, -500, borrower_code="exactly a fifth"),
        make_loan(4, 300, borrower_code="more", days_past_due=90),
        make_loan(5, 1000, 500, borrower_code="more"),
        make_loan(6, 100, borrower_code="nothing left to pull", is_defaulted=1),
    ]
    (row,) = stress.compute_default_contagion(
        make_table_df(spark, SCORED_LOANS, loans)
    ).collect()
    assert tuple(row) == ("more", 1300, 300, 1, 12, 600)


def test_traffic_light_status_reflects_excess_defaults(spark):
    # For 100 loans with a PD of 0.1, the expected default count is 10 with a standard deviation of 3.
    rows = [
        (points, Decimal("0.1"), 100 - bad_count, bad_count)
        for points, bad_count in ((450, 20), (550, 16), (650, 13))
    ]
    schema = (
        "scorecard_points int, pd_12m decimal(8,6), good_count bigint, bad_count bigint"
    )
    traffic_lights_df = calibration.traffic_lights(
        create_local_dataframe(spark, [*rows, (750, Decimal(0), 100, 0)], schema)
    )
    assert [row[3:] for row in traffic_lights_df.orderBy("score_band").collect()] == [
        (10, pytest.approx(10 / 3), "red"),
        (10, 2, "amber"),
        (10, 1, "green"),
        (0, None, None),
    ]


def compute_monthly_discounted_losses(
    balance: float, collateral: float, pd: float, rate: float, months: int
) -> list[float]:
    rate = max(rate, 0) / 12
    survival = 1 - min(max(pd, 0), 1)
    losses = []
    instalment = (
        balance * rate / (1 - (1 + rate) ** -months) if rate else balance / months
    )
    for month in range(1, months + 1):
        lgd = (
            min(max(1 - 0.8 * collateral / balance, 0.05), 0.9) if balance > 0 else 0.05
        )
        losses.append(
            (survival ** ((month - 1) / 12) - survival ** (month / 12))
            * lgd
            * balance
            / (1 + rate) ** month
        )
        balance = balance * (1 + rate) - instalment
    return losses


def test_closed_form_discounted_ecl_matches_amortization_schedule(spark):
    balances = (-50, 0, 10_000)
    collaterals = (-70, 0, 900, 1250, 6000, 11_875, 10**6)
    pds = (-1, 0.000001, 0.08, 1, 3)
    cases = list(
        itertools.product(
            balances, collaterals, pds, (-0.02, 0.0001, 0.07, 0.3), (1, 2, 13, 360)
        )
    )
    loan_terms = (
        dict(to_decimals(interest_rate_pct=rate), term_months=months)
        for *_, rate, months in cases
    )
    loans = [
        make_loan(loan_id, *case[:3], origination_date=RUN_DATE, **terms)
        for loan_id, (case, terms) in enumerate(zip(cases, loan_terms))
    ]
    rows = stress.discounted_ecl(
        make_table_df(spark, SCORED_LOANS, loans), RUN_DATE
    ).collect()
    for row, case in zip(rows, cases, strict=True):
        losses = compute_monthly_discounted_losses(*case)
        assert (row.ecl_12m, row.lifetime_ecl) == pytest.approx(
            (sum(losses[:12]), sum(losses)), rel=1e-7, abs=1e-10
        )


def test_max_term_loan_is_discounted_as_perpetuity(spark):
    max_term_loan = make_loan(
        1,
        1000,
        pd=0.5,
        origination_date=RUN_DATE,
        term_months=2**31 - 1,
        interest_rate_pct=Decimal("0.12"),
    )
    (row,) = stress.discounted_ecl(
        make_table_df(spark, SCORED_LOANS, [max_term_loan]), RUN_DATE
    ).collect()
    hazard = 1 - 0.5 ** (1 / 12)
    assert row.discounted_ecl == pytest.approx(900 * hazard / (hazard + 0.01))


def test_time_at_risk_ends_at_first_default(spark):
    origination_dates = {
        1: date(2024, 1, 31),
        2: date(2024, 5, 1),
        3: date(2024, 6, 30),
        4: date(2024, 7, 1),
    }
    loans_df = make_table_df(
        spark,
        SCORED_LOANS,
        [
            make_loan(loan_id, 1, pd=0.5, origination_date=day)
            for loan_id, day in origination_dates.items()
        ],
    )
    default_events = [
        (1, date(2024, 1, 30)),
        (1, date(2024, 2, 1)),
        (1, date(2024, 4, 1)),
        (2, None),
        (3, date(2024, 7, 1)),
    ]
    defaults_df = make_table_df(
        spark,
        LOAN_DEFAULTS,
        [dict(loan_id=loan_id, default_date=day) for loan_id, day in default_events],
    )
    at_risk_df = default_history.with_time_at_risk(
        loans_df, defaults_df, date(2024, 6, 30)
    )
    monthly_counts = sorted(
        (row.month_start.month, *row[1:])
        for row in default_history.monthly_defaults(at_risk_df).collect()
    )
    assert monthly_counts == [(1, 1, 0), (2, 1, 1), (5, 1, 0), (6, 2, 0)]
    curve = sorted(
        row[1:] for row in default_history.default_curves(at_risk_df).collect()
    )
    assert curve == [
        (0, 3, 0, 0, 0),
        (1, 2, 1, 0.5, pytest.approx(1 - 0.5 ** (1 / 12))),
    ]


def test_default_model_is_maximum_likelihood_estimate(spark, folder):
    actual = (
        backtests.macro_default_model(spark, folder)
        .toPandas()
        .sort_values("month_start", ignore_index=True)
    )
    monthly_defaults = brute_force.table(
        folder, f"FROM ({backtests_sql.MONTHLY_DEFAULTS_SQL}) ORDER BY month_start"
    )
    assert actual.iloc[:, :3].equals(monthly_defaults.iloc[:, :3])
    design_matrix = np.column_stack(
        [
            np.ones(len(monthly_defaults)),
            monthly_defaults[list(INDICATORS)].astype(float),
        ]
    )
    rates = 1 / (1 + np.exp(-design_matrix @ actual.iloc[0, 4:].to_numpy(float)))
    has_macro = monthly_defaults.gdp_growth_pct.notna()
    assert (
        actual.fitted_rate.to_numpy() == pytest.approx(rates, nan_ok=True)
        and not has_macro.all()
    )
    residuals = (actual.default_count - actual.at_risk_count * rates)[has_macro]
    assert residuals.to_numpy() @ design_matrix[has_macro] == pytest.approx(0, abs=1e-7)


@pytest.mark.parametrize(
    ("policy_rate", "defaults"),
    [
        pytest.param(
            lambda month: 0.02,
            lambda month: 1 + month % 3,
            id="an indicator never moves",
        ),
        pytest.param(
            lambda month: month % 2 / 50,
            lambda month: month % 2 * 5,
            id="an indicator separates",
        ),
        pytest.param(lambda month: month % 2 / 50, lambda month: 0, id="no defaults"),
    ],
)
def test_fit_raises_without_unique_finite_estimate(spark, policy_rate, defaults):
    rows = [
        (100, defaults(month), month / 500, math.cos(month) / 50, policy_rate(month))
        for month in range(12)
    ]
    schema = f"at_risk_count bigint, default_count bigint, {' double, '.join(INDICATORS)} double"
    with pytest.raises(NoFiniteEstimateError):
        fit_default_rate(create_local_dataframe(spark, rows, schema))
