"""Reverse stress test: the smallest collateral haircut at which a stage's provision reaches a target.

Bisection is unsafe because the total is not monotonic: a negative PD or collateral value makes a loan's provision
fall as the haircut rises, so the target may be crossed more than once. Exhaustive search needs thousands of passes.

Before rounding, however, a loan's provision is piecewise linear in the haircut (flat, linear, then flat). One pass
aggregates the breakpoints into each stage's full curve. With a rounding tolerance of one cent per loan, the curve
prunes nearly all steps below the solution, and the remaining candidates are evaluated exactly.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from decimal import Decimal

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lossbook.functions import impairment
from lossbook.functions.numeric import money_sum
from lossbook.operators.provisioning import compute_provisions
from lossbook.policy import STANDARD_POLICY, ProvisionPolicy
from lossbook.sources.inputs import create_local_dataframe
from lossbook.sources.scratch import materialize
from lossbook.sources.sizes import repartition_if_small

# Haircuts are searched in increments of 1 / HAIRCUT_STEPS.
HAIRCUT_STEPS = 10_000

# Initial and maximum number of candidate steps per stage to evaluate exactly in one pass.
_FIRST_TRIALS, _MOST_TRIALS = 3, 256

_RESULT_SCHEMA = "ifrs9_stage int, base_ecl decimal(22,2), haircut decimal(5,4), stressed_ecl decimal(22,2)"


def breakeven_haircut(
    scored_loans: DataFrame,
    growth_factor: Decimal = Decimal("1.1"),
    policy: ProvisionPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Find the smallest haircut per stage that multiplies its provision by at least ``growth_factor``.

    Searches from the policy haircut up to 1. ``haircut`` and ``stressed_ecl`` are null if the target is never reached.
    """
    weight = impairment.default_weight(
        F.col("ifrs9_stage"), F.col("pd_12m"), F.col("pd_lifetime")
    )
    loans = materialize(
        compute_provisions(repartition_if_small(scored_loans), policy).select(
            "ifrs9_stage",
            "ead",
            "collateral_value",
            "ecl_amount",
            weight.alias("weight"),
        )
    )
    base_ecl = dict(loans.groupBy("ifrs9_stage").agg(money_sum("ecl_amount")).collect())
    breakpoints = dict(_compute_breakpoints(loans, policy).collect())
    min_step = math.ceil(policy.haircut * HAIRCUT_STEPS)
    candidates = {
        stage: _find_candidate_steps(
            breakpoints.get(stage, []), float(total * (growth_factor - 1)), min_step
        )
        for stage, total in base_ecl.items()
    }

    solutions: dict[int, tuple[Decimal, Decimal]] = {}
    batch_size = _FIRST_TRIALS
    while candidates := {
        stage: steps
        for stage, steps in candidates.items()
        if steps and stage not in solutions
    }:
        totals = _compute_exact_totals(
            loans,
            {stage: steps[:batch_size] for stage, steps in candidates.items()},
            policy,
        )
        for stage, haircut, total in sorted(totals):
            if total >= growth_factor * base_ecl[stage]:
                solutions.setdefault(stage, (haircut, total))
        candidates = {stage: steps[batch_size:] for stage, steps in candidates.items()}
        batch_size = min(4 * batch_size, _MOST_TRIALS)

    rows = [
        (stage, total, *solutions.get(stage, (None, None)))
        for stage, total in sorted(base_ecl.items())
    ]
    return create_local_dataframe(scored_loans.sparkSession, rows, _RESULT_SCHEMA)


def _compute_breakpoints(loans: DataFrame, policy: ProvisionPolicy) -> DataFrame:
    """List the slope and offset changes in each stage's unrounded provision curve, with at most one entry per step."""
    ead = F.col("ead").cast("double")
    collateral = F.col("collateral_value").cast("double")
    haircut_at_floor = 1 - F.try_divide(ead * float(1 - policy.lgd_floor), collateral)
    haircut_at_cap = 1 - F.try_divide(ead * float(1 - policy.lgd_cap), collateral)
    slope = F.col("weight").cast("double") * collateral
    base_haircut = F.lit(float(policy.haircut))
    breakpoints = F.array(
        F.struct(
            F.greatest(F.least(haircut_at_floor, haircut_at_cap), base_haircut).alias(
                "at"
            ),
            slope.alias("slope"),
        ),
        F.struct(
            F.greatest(haircut_at_floor, haircut_at_cap).alias("at"),
            (-slope).alias("slope"),
        ),
    )
    return (
        loans.filter(
            (ead > 0) & (F.greatest(haircut_at_floor, haircut_at_cap) >= base_haircut)
        )
        .select("ifrs9_stage", F.posexplode(breakpoints).alias("end", "bend"))
        .filter("bend.at <= 1")
        .groupBy("ifrs9_stage", F.expr(f"ceil(bend.at * {HAIRCUT_STEPS}) AS step"))
        .agg(
            F.expr("sum(bend.slope) AS slope"),
            F.expr("-sum(bend.slope * bend.at) AS offset"),
            # Allow for two roundings to cents per loan entering its linear segment, plus floating-point error.
            F.expr("0.01 * count_if(`end` = 0) + 1e-9 * sum(abs(bend.slope)) AS slack"),
        )
        .groupBy("ifrs9_stage")
        .agg(F.expr("collect_list(struct(step, slope, offset + slack AS offset))"))
    )


def _find_candidate_steps(
    breakpoints: Sequence[Row], required_increase: float, min_step: int
) -> list[int]:
    """Return the steps, ascending, where an upper bound on the provision increase reaches ``required_increase``."""
    slope = np.zeros(HAIRCUT_STEPS + 1)
    offset = np.zeros(HAIRCUT_STEPS + 1)
    for step, slope_change, offset_change in breakpoints:
        slope[step], offset[step] = slope_change, offset_change
    steps = np.arange(HAIRCUT_STEPS + 1)
    max_increase = slope.cumsum() * steps / HAIRCUT_STEPS + offset.cumsum()
    return steps[(steps >= min_step) & (max_increase >= required_increase)].tolist()


def _compute_exact_totals(
    loans: DataFrame,
    steps_by_stage: Mapping[int, Sequence[int]],
    policy: ProvisionPolicy,
) -> list[Row]:
    """Return a (stage, haircut, total provision) row for each of the given steps in each stage."""
    haircut_rows = [
        (stage, Decimal(step) / HAIRCUT_STEPS)
        for stage, steps in steps_by_stage.items()
        for step in steps
    ]
    haircuts = create_local_dataframe(
        loans.sparkSession, haircut_rows, "ifrs9_stage int, haircut decimal(5,4)"
    )
    loss = impairment.loss_if_default(
        F.col("ead"), F.col("collateral_value"), policy, F.col("haircut")
    )
    return (
        loans.join(F.broadcast(haircuts), "ifrs9_stage")
        .groupBy("ifrs9_stage", "haircut")
        .agg(money_sum(impairment.expected_credit_loss(F.col("weight"), loss)))
        .collect()
    )
