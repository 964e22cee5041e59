"""Macroeconomic inputs: indicators at origination and scenario-weighted provisions."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossbook.functions import scoring
from lossbook.functions.impairment import STAGE_NAMES
from lossbook.functions.numeric import money_sum
from lossbook.operators.merging import last_per_key
from lossbook.operators.provisioning import (
    provision_aggregates,
    with_stage_and_ecl,
    with_loss_columns,
)
from lossbook.policy import STANDARD_POLICY, ProvisionPolicy
from lossbook.sources.inputs import create_local_dataframe
from lossbook.sources.scratch import materialize_summary
from lossbook.sources.sizes import should_broadcast_keys, repartition_if_small

INDICATORS = ("gdp_growth_pct", "unemployment_rate_pct", "ecb_refi_rate_pct")

# Change in log default intensity per unit of each indicator: one percentage point more unemployment
# raises the intensity by about 16%, and one point more growth lowers it by about 6%. These are planning
# assumptions; lenders should pass their own estimates.
SENSITIVITIES = {"gdp_growth_pct": -6.0, "unemployment_rate_pct": 15.0}


@dataclass(frozen=True)
class Scenario:
    """A macro scenario and its probability. ``severity`` is the adverse shock in standard deviations from today."""

    name: str
    weight: Decimal
    severity: float


SCENARIOS = (
    Scenario("upside", Decimal("0.20"), -1.0),
    Scenario("baseline", Decimal("0.50"), 0.0),
    Scenario("downside", Decimal("0.25"), 1.0),
    Scenario("severe", Decimal("0.05"), 2.5),
)


def with_macro(
    df: DataFrame, macro: DataFrame, date_column: str = "origination_date"
) -> DataFrame:
    """Add the latest macro record as of each row's ``date_column``, or nulls if there is none.

    Records are exploded over the months in which they apply, which turns the as-of join into an equi-join.
    That adds at most one row per calendar month, so a normal-sized macro table is broadcast and ``df`` is not
    shuffled. The last record also covers all later months.
    """
    last_record_date = F.lit(macro.agg(F.max("record_date")).first()[0]).cast("date")
    months = F.sequence(
        F.trunc("record_date", "month"),
        F.coalesce("_next", "record_date"),
        F.expr("INTERVAL 1 MONTH"),
    )
    monthly_macro = (
        _deduplicate_by_date(macro)
        .withColumn("_next", F.lead("record_date").over(Window.orderBy("record_date")))
        .select(F.explode(months).alias("_month"), "_next", "record_date", *INDICATORS)
    )
    join_conditions = [
        F.trunc(F.least(date_column, last_record_date), "month") == F.col("_month"),
        F.col("record_date") <= F.col(date_column),
        F.col("_next").isNull() | (F.col(date_column) < F.col("_next")),
    ]
    return df.join(
        F.broadcast(monthly_macro) if should_broadcast_keys(macro) else monthly_macro,
        join_conditions,
        "left",
    ).drop("_month", "_next")


def scenario_outlook(
    macro: DataFrame,
    run_date: date,
    scenarios: Sequence[Scenario] = SCENARIOS,
    sensitivities: Mapping[str, float] = SENSITIVITIES,
) -> DataFrame:
    """Compute each scenario's indicator levels and the resulting default intensity multiplier.

    Shocks are applied to the latest record as of the run date, scaled by the standard deviation up to that date.
    """
    if sum(scenario.weight for scenario in scenarios) != 1:
        raise ValueError("Scenario weights must add up to 1")
    history = _deduplicate_by_date(macro.filter(F.col("record_date") <= run_date))
    latest_values, stddevs = history.agg(
        F.array(
            *(F.max_by(name, "record_date").cast("double") for name in sensitivities)
        ),
        F.array(*(F.stddev_pop(name) for name in sensitivities)),
    ).first()
    if None in latest_values:
        raise ValueError(f"There is no macro record up to {run_date}")

    rows = []
    for scenario in scenarios:
        shocks = [
            scenario.severity * math.copysign(sd, beta)
            for sd, beta in zip(stddevs, sensitivities.values())
        ]
        factor = math.exp(
            sum(beta * shock for beta, shock in zip(sensitivities.values(), shocks))
        )
        levels = [
            round(value + shock, 4) for value, shock in zip(latest_values, shocks)
        ]
        rows.append((scenario.name, scenario.weight, *levels, round(factor, 4)))
    indicators_ddl = ", ".join(f"{name} double" for name in sensitivities)
    schema = f"scenario string, weight decimal(5,4), {indicators_ddl}, intensity_factor double"
    return create_local_dataframe(macro.sparkSession, rows, schema)


def scenario_ecl(
    scored_loans: DataFrame,
    outlook: DataFrame,
    policy: ProvisionPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Compute the portfolio ECL for each scenario, plus a 'weighted' row with the probability-weighted total.

    Loans are restaged in every scenario. Losses rise faster in a downturn than they fall in an upturn,
    which is why IFRS 9 requires the weighted figure instead of the most likely one.
    """
    factors = F.lit(sorted({row.intensity_factor for row in outlook.collect()}))
    shocked_loans = (
        with_loss_columns(repartition_if_small(scored_loans), policy)
        .withColumn("intensity_factor", F.explode(factors))
        .withColumns(
            {
                name: _scale_default_intensity(F.col(name), F.col("intensity_factor"))
                for name in ("pd_12m", "pd_lifetime")
            }
        )
    )
    stage_counts = [
        F.count_if(F.col("ifrs9_stage") == stage).alias(f"loans_stage{stage}")
        for stage in STAGE_NAMES
    ]
    totals = materialize_summary(
        with_stage_and_ecl(shocked_loans, policy)
        .groupBy("intensity_factor")
        .agg(*stage_counts, *provision_aggregates())
    )
    scenario_totals = outlook.join(totals, "intensity_factor").selectExpr(
        *outlook.columns,
        *totals.columns[1:],
        "CAST(weight * total_ecl AS decimal(22,2)) AS weighted_ecl",
    )
    weighted_total = scenario_totals.groupBy(
        F.lit("weighted").alias("scenario"), "loan_count", "total_ead"
    ).agg(
        F.sum("weight").cast("decimal(5,4)").alias("weight"),
        money_sum("weighted_ecl").alias("total_ecl"),
    )
    return scenario_totals.unionByName(
        weighted_total, allowMissingColumns=True
    ).orderBy(F.asc_nulls_last("intensity_factor"))


def _scale_default_intensity(pd: Column, factor: Column) -> Column:
    """Scale a PD's default intensity. This is equivalent to scaling the horizon, so it works for both PDs."""
    should_scale = scoring.is_probability(pd) & (factor != 1)
    return F.when(
        should_scale, scoring.to_stored_pd(scoring.lifetime_pd(pd, factor))
    ).otherwise(pd)


def _deduplicate_by_date(macro: DataFrame) -> DataFrame:
    """Keep the record with the highest ``macro_id`` for each date."""
    return last_per_key(macro, ["record_date"], ["macro_id"])
