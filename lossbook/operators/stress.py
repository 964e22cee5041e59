"""Stress tests that recompute provisions under alternative haircuts, PDs, horizons, models or default rules."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossbook.functions import impairment, scoring
from lossbook.functions.amortisation import (
    Annuity,
    monthly_log_discount,
    monthly_log_survival,
)
from lossbook.functions.numeric import clamp, money_sum
from lossbook.operators.portfolio import (
    join_loans_with_borrowers,
    join_borrowers_with_predictions,
)
from lossbook.operators.provisioning import (
    compute_provisions,
    provision_aggregates,
    with_stage_and_ecl,
    with_loss_columns,
)
from lossbook.operators.scores import as_predictions
from lossbook.policy import STANDARD_POLICY, ProvisionPolicy
from lossbook.sources.sizes import repartition_if_small

HAIRCUTS = tuple(map(Decimal, ("0.00", "0.10", "0.20", "0.30", "0.40", "0.50")))
PD_FACTORS = tuple(map(Decimal, ("1.00", "1.25", "1.50", "2.00", "3.00")))

# A borrower is commonly treated as defaulted once the defaulted share of their debt exceeds this threshold.
CONTAGION_THRESHOLD = Decimal("0.20")


def ecl_at_haircut(
    haircut: Decimal, policy: ProvisionPolicy = STANDARD_POLICY
) -> Column:
    """Return the ECL of an already staged loan at the given haircut. Haircuts do not affect staging."""
    weight = impairment.default_weight(
        F.col("ifrs9_stage"), F.col("pd_12m"), F.col("pd_lifetime")
    )
    loss = impairment.loss_if_default(
        F.col("ead"), F.col("collateral_value"), policy, haircut
    )
    return impairment.expected_credit_loss(weight, loss)


def compute_haircut_sensitivity(
    scored_loans: DataFrame,
    haircuts: Sequence[Decimal] = HAIRCUTS,
    policy: ProvisionPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Compute totals per haircut and stage in a single pass, with the ECL change relative to the policy haircut."""
    scenarios = [
        F.struct(
            F.lit(haircut).alias("haircut"),
            money_sum(ecl_at_haircut(haircut, policy)).alias("ecl"),
        )
        for haircut in haircuts
    ]
    return (
        compute_provisions(repartition_if_small(scored_loans), policy)
        .groupBy("ifrs9_stage")
        .agg(*provision_aggregates(), F.array(*scenarios).alias("cases"))
        .select("*", F.inline("cases"))
        .selectExpr(
            "CAST(haircut AS decimal(3,2)) AS haircut",
            "ifrs9_stage",
            "loan_count",
            "total_ead",
            "ecl AS total_ecl",
            "CAST(ecl - total_ecl AS decimal(22,2)) AS ecl_change",
        )
    )


def run_pd_stress(
    scored_loans: DataFrame,
    factors: Sequence[Decimal] = PD_FACTORS,
    policy: ProvisionPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Scale the 12-month PDs by each stress factor, restage the loans and return totals per factor and stage."""
    stressed_loans = (
        with_loss_columns(repartition_if_small(scored_loans), policy)
        .withColumn("pd_factor", F.explode(F.lit(list(factors))))
        .withColumn(
            "pd_12m",
            scoring.to_stored_pd(clamp(F.col("pd_12m") * F.col("pd_factor"), 0, 1)),
        )
        .withColumn("pd_lifetime", scoring.stored_lifetime_pd(F.col("pd_12m")))
    )
    return (
        with_stage_and_ecl(stressed_loans, policy)
        .groupBy("pd_factor", "ifrs9_stage")
        .agg(*provision_aggregates())
    )


def remaining_months(run_date: date) -> Column:
    """Return a loan's remaining term in calendar months, floored at one."""
    elapsed_months = 12 * (run_date.year - F.year("origination_date")) + (
        run_date.month - F.month("origination_date")
    )
    return F.greatest(
        F.col("term_months").cast("long") - elapsed_months, F.lit(1)
    ).cast("int")


def compute_remaining_term_ecl(
    scored_loans: DataFrame, run_date: date, policy: ProvisionPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute each loan's ECL using its remaining term (at least one month) as the lifetime horizon."""
    remaining_term = remaining_months(run_date)
    term_pd = scoring.to_stored_pd(
        scoring.lifetime_pd(clamp(F.col("pd_12m"), 0, 1), remaining_term / 12)
    )
    loans_with_term_pd = (
        compute_provisions(scored_loans, policy)
        .withColumnRenamed("ecl_amount", "base_ecl")
        .withColumns({"remaining_months": remaining_term, "pd_lifetime": term_pd})
    )
    return with_stage_and_ecl(loans_with_term_pd, policy).selectExpr(
        "loan_id",
        "ifrs9_stage",
        "remaining_months",
        "pd_lifetime AS term_pd",
        "base_ecl",
        "ecl_amount AS term_ecl",
    )


def discounted_ecl(
    scored_loans: DataFrame, run_date: date, policy: ProvisionPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute each loan's ECL over its amortising balance, discounted at its interest rate, alongside its base ECL.

    ``discounted_ecl`` is the 12-month ECL in stage 1, the lifetime ECL in stage 2 and the full current loss in stage 3.
    """
    annuity = Annuity(
        *map(
            F.col,
            ("balance", "cover", "remaining_months", "log_survival", "log_discount"),
        )
    )
    lgd_breakpoints = (F.col("at_cap"), F.col("above_floor"))
    return (
        compute_provisions(scored_loans, policy)
        .withColumns(
            {
                "balance": F.col("ead").cast("double"),
                "cover": (F.col("collateral_value") * (1 - policy.haircut)).cast(
                    "double"
                ),
                "remaining_months": remaining_months(run_date),
                "log_survival": monthly_log_survival(F.col("pd_12m")),
                "log_discount": monthly_log_discount(F.col("interest_rate_pct")),
            }
        )
        .withColumn("at_cap", annuity.months_with_lgd_above(policy.lgd_cap))
        .withColumn("above_floor", annuity.months_with_lgd_above(policy.lgd_floor))
        .withColumn(
            "ecl_12m",
            annuity.expected_loss(
                F.least(annuity.months, F.lit(12)), *lgd_breakpoints, policy
            ),
        )
        .withColumn(
            "lifetime_ecl",
            annuity.expected_loss(annuity.months, *lgd_breakpoints, policy),
        )
        .selectExpr(
            *(
                "loan_id",
                "ifrs9_stage",
                "remaining_months",
                "ecl_amount AS base_ecl",
                "ecl_12m",
                "lifetime_ecl",
            ),
            "array(ecl_12m, lifetime_ecl, double(loss_if_default))[ifrs9_stage - 1] AS discounted_ecl",
        )
    )


def compare_challenger_provisions(
    loans: DataFrame,
    borrowers: DataFrame,
    predictions: DataFrame,
    model_scores: DataFrame,
    policy: ProvisionPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Compare ECL under stored and challenger PDs for the loans covered by each external model."""
    challengers = as_predictions(model_scores).selectExpr(
        "borrower_code",
        "model_type",
        "pd_12m AS challenger_12m",
        "pd_lifetime AS challenger_lifetime",
    )
    covered_borrowers = join_borrowers_with_predictions(
        borrowers, predictions.drop("model_type")
    ).join(challengers, "borrower_code")
    loans_with_challenger_pd = (
        compute_provisions(join_loans_with_borrowers(loans, covered_borrowers), policy)
        .withColumnsRenamed(
            {"ifrs9_stage": "current_stage", "ecl_amount": "current_ecl"}
        )
        .withColumns(
            {
                "pd_12m": F.col("challenger_12m"),
                "pd_lifetime": F.col("challenger_lifetime"),
            }
        )
    )
    return (
        with_stage_and_ecl(loans_with_challenger_pd, policy)
        .groupBy("model_type")
        .agg(
            F.count("*").alias("loan_count"),
            F.expr("count_if(ifrs9_stage != current_stage) AS restaged_count"),
            money_sum("ead").alias("total_ead"),
            money_sum("current_ecl").alias("current_ecl"),
            money_sum("ecl_amount").alias("challenger_ecl"),
        )
    )


def compute_default_contagion(
    scored_loans: DataFrame,
    threshold: Decimal = CONTAGION_THRESHOLD,
    policy: ProvisionPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return borrowers whose non-defaulted loans would move to stage 3 under a borrower-level default definition.

    Contagion applies when the defaulted share of a borrower's debt exceeds ``threshold``. Each row reports the
    number of affected loans, their current ECL and their stage 3 ECL.
    """
    exposure = F.greatest("ead", F.lit(0))
    not_defaulted = F.col("ifrs9_stage") < 3
    stage_3_ecl = F.col("loss_if_default").cast("decimal(12,2)")
    return (
        compute_provisions(scored_loans, policy)
        .groupBy("borrower_code")
        .agg(
            money_sum(exposure).alias("total_owed"),
            money_sum(F.when(~not_defaulted, exposure)).alias("owed_in_default"),
            F.count_if(not_defaulted).alias("pulled_count"),
            money_sum(F.when(not_defaulted, F.col("ecl_amount"))).alias("current_ecl"),
            money_sum(F.when(not_defaulted, stage_3_ecl)).alias("pulled_ecl"),
        )
        .filter(
            (F.col("pulled_count") > 0)
            & (F.col("owed_in_default") > F.col("total_owed") * threshold)
        )
    )
