"""Tests for the reverse stress test and macroeconomic scenarios, using hand-calculated cases."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal

import pytest

from lossbook.models.economy import build_planner_outlook
from lossbook.models.logistic import LogisticModel
from lossbook.operators import macro
from lossbook.operators.breakeven import breakeven_haircut
from lossbook.plans import book_sql, stress
from lossbook.sources.inputs import create_local_dataframe
from lossbook.sources.schemas import MACRO, MACRO_SCENARIOS
from tests.support import make_table_df, collect_records, run_sql


def make_defaulted_loans_df(spark, *balance_and_collateral: tuple[str, str]):
    rows = [tuple(map(Decimal, loan)) for loan in balance_and_collateral]
    return create_local_dataframe(
        spark, rows, "current_balance decimal(12,2), collateral_value decimal(12,2)"
    ).selectExpr(
        "*",
        "1 AS is_defaulted",
        "0 AS days_past_due",
        "0.1 AS pd_12m",
        "0.2 AS pd_lifetime",
    )


def make_macro_df(spark, *rows: tuple[int, date, str, str]):
    columns = ("macro_id", "record_date", "gdp_growth_pct", "unemployment_rate_pct")
    return make_table_df(
        spark,
        MACRO,
        [
            dict(zip(columns, (macro_id, day, *map(Decimal, rates))))
            for macro_id, day, *rates in rows
        ],
    )


@pytest.mark.parametrize(
    ("loans", "expected"),
    [
        pytest.param([("1000", "1000")], ("200", "0.22", "220"), id="reached exactly"),
        pytest.param([("1000", "0")], ("900", None, None), id="already at the cap"),
        pytest.param(
            [("-1000", "0")],
            ("-50", "0.2", "-50"),
            id="a negative total starts above its target",
        ),
        pytest.param(
            [("0.20", "0.20")],
            ("0.04", "0.225", "0.05"),
            id="rounding to cents decides",
        ),
        pytest.param(
            [("1000", "9999999")], ("50", "1", "900"), id="only the last step"
        ),
    ],
)
def test_breakeven_haircut(spark, loans, expected):
    (row,) = breakeven_haircut(make_defaulted_loans_df(spark, *loans)).collect()
    assert tuple(row) == (3, *(value and Decimal(value) for value in expected))


def test_breakeven_returns_first_threshold_crossing(spark):
    """Total ECL reaches the target at a 0.21 haircut, then drops below it once the second loan's LGD exceeds the floor."""
    rising_ecl_df = make_defaulted_loans_df(spark, ("100000", "100000")).selectExpr(
        "*", "0.05 AS own_pd"
    )
    falling_ecl_df = make_defaulted_loans_df(spark, ("200000", "400000")).selectExpr(
        "*", "-0.05 AS own_pd"
    )
    loans_df = rising_ecl_df.union(falling_ecl_df).selectExpr(
        "* EXCEPT (is_defaulted, pd_12m)", "0 AS is_defaulted", "own_pd AS pd_12m"
    )
    assert [tuple(row) for row in breakeven_haircut(loans_df).collect()] == [
        (1, 500, Decimal("0.21"), 550)
    ]


def test_macro_lookup_uses_latest_record_as_of_origination_date(spark):
    january = date(2024, 1, 31)
    march = date(2024, 3, 31)
    history_df = make_macro_df(
        spark,
        (2, january, "0.01", "0"),
        (1, march, "0.02", "0"),
        (3, january, "0.03", "0"),
    )
    expected = {
        date(2024, 1, 30): None,
        january: "0.03",
        date(2024, 3, 30): "0.03",
        march: "0.02",
        date.max: "0.02",
    }
    loans_df = create_local_dataframe(spark, zip(expected), "origination_date date")
    growth_by_date = dict(
        macro.with_macro(loans_df, history_df)
        .select("origination_date", "gdp_growth_pct")
        .collect()
    )
    assert growth_by_date == {
        day: value and Decimal(value) for day, value in expected.items()
    }
    assert macro.with_macro(loans_df, make_macro_df(spark)).filter(
        "record_date IS NULL"
    ).count() == len(expected)


def test_scenarios_start_from_latest_record_as_of_run_date(spark):
    history_df = make_macro_df(
        spark,
        (1, date(2024, 1, 31), "0.01", "0.07"),
        (2, date(2024, 2, 29), "0.03", "0.05"),
        (3, date(2025, 1, 31), "0.50", "0.50"),
    )
    outlook = {
        row[0]: row[2:]
        for row in macro.scenario_outlook(history_df, date(2024, 12, 31)).collect()
    }
    assert outlook["baseline"] == (0.03, 0.05, 1)
    assert outlook["downside"] == (0.02, 0.06, 1.2337)
    with pytest.raises(ValueError, match="no macro record"):
        macro.scenario_outlook(history_df, date(2020, 1, 1))
    with pytest.raises(ValueError, match="add up to 1"):
        macro.scenario_outlook(history_df, date(2024, 12, 31), macro.SCENARIOS[1:])


def test_planned_scenarios_use_run_date_baseline_and_normalized_weights(spark):
    history_df = make_macro_df(
        spark, (1, date(2024, 1, 31), "0", "0.05"), (2, date(2025, 1, 31), "0", "0.50")
    )
    scenarios = [
        ("flat", "3", "0.05"),
        ("worse", "1", "0.06"),
        ("withdrawn", "0", "0.90"),
    ]
    rows = [
        dict(
            scenario_name=name,
            weight=Decimal(weight),
            unemployment_rate_pct=Decimal(rate),
        )
        for name, weight, rate in scenarios
    ]
    # One more percentage point of unemployment raises monthly default odds from 1 to 3, so survival falls from 1/2 to 1/4.
    model = LogisticModel(
        -5 * math.log(3), {"unemployment_rate_pct": 100 * math.log(3)}
    )
    outlook_df = build_planner_outlook(
        make_table_df(spark, MACRO_SCENARIOS, rows),
        history_df,
        model,
        date(2024, 12, 31),
    )
    assert sorted((*row[:2], row[-1]) for row in outlook_df.collect()) == [
        ("flat", 0.75, 1),
        ("worse", 0.25, 2),
    ]


@pytest.mark.parametrize(
    ("query", "scenarios"),
    [
        (stress.macro_scenario_ecl, "FROM range(4)"),
        (stress.planned_scenario_ecl, "FROM macro_scenarios WHERE weight > 0"),
    ],
    ids=["assumed", "planned"],
)
def test_scenario_provisions(spark, folder, query, scenarios):
    rows_by_scenario = {row.scenario: row for row in query(spark, folder).collect()}
    weighted_row = rows_by_scenario.pop("weighted")
    for row in rows_by_scenario.values():
        stressed_pds_sql = ", ".join(
            f"IF({pd} BETWEEN 0 AND 1, (1 - pow(1 - {pd}, {row.intensity_factor}))::DECIMAL(8,6), {pd}) AS {pd}"
            for pd in ("pd_12m", "pd_lifetime")
        )
        provisions_sql = book_sql.provisions_sql(
            f"SELECT * REPLACE ({stressed_pds_sql}) FROM ({book_sql.SCORED_LOANS_SQL})"
        )
        totals_sql = f"SELECT {book_sql.PROVISION_TOTALS_SQL}, count(*) FILTER (ifrs9_stage = 2) AS loans_stage2"
        (expected,) = collect_records(
            run_sql(folder, f"{totals_sql} FROM ({provisions_sql})")
        )
        assert {name: row[name] for name in expected} == expected
    assert len(rows_by_scenario) == len(run_sql(folder, scenarios))
    assert abs(
        weighted_row.total_ecl
        - sum(row.weight * row.total_ecl for row in rows_by_scenario.values())
    ) <= Decimal("0.02")
