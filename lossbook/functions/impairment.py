"""IFRS 9 staging and expected credit loss.

Monetary amounts use decimal arithmetic without division, so a provision is exact until it is rounded to cents.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from lossbook.policy import STANDARD_POLICY, ProvisionPolicy

# Stage display names for dashboards. SICR is a significant increase in credit risk.
STAGE_NAMES = {1: "Stage 1 (Performing)", 2: "Stage 2 (SICR)", 3: "Stage 3 (Defaulted)"}


def default_flag(
    days_past_due: Column, policy: ProvisionPolicy = STANDARD_POLICY
) -> Column:
    """Return 1 if days past due is at or above the policy's threshold for default, else 0."""
    return (days_past_due >= policy.default_days).cast("int")


def arrears_class(
    days_past_due: Column, policy: ProvisionPolicy = STANDARD_POLICY
) -> Column:
    """Bucket days past due by the staging thresholds: 'current', '1-29', '30-89' or '90+' in the standard policy."""
    arrears_days = policy.arrears_days
    default_days = policy.default_days
    return (
        F.when(days_past_due >= default_days, f"{default_days}+")
        .when(days_past_due >= arrears_days, f"{arrears_days}-{default_days - 1}")
        .when(days_past_due > 0, f"1-{arrears_days - 1}")
        .when(days_past_due <= 0, "current")
    )


def loan_stage(
    is_defaulted: Column,
    days_past_due: Column,
    pd_12m: Column,
    policy: ProvisionPolicy = STANDARD_POLICY,
) -> Column:
    """Return the IFRS 9 stage: 3 for a defaulted loan, 2 for one in arrears or with a high PD, otherwise 1."""
    return (
        F.when(in_default(is_defaulted, days_past_due, policy), 3)
        .when((days_past_due >= policy.arrears_days) | (pd_12m >= policy.high_pd), 2)
        .otherwise(1)
    )


def in_default(
    is_defaulted: Column,
    days_past_due: Column,
    policy: ProvisionPolicy = STANDARD_POLICY,
) -> Column:
    """Return true if either the flag or days past due indicates default; the two can disagree."""
    return (is_defaulted == 1) | (days_past_due >= policy.default_days)


def is_impaired(stage: Column) -> Column:
    """Return true for stages 2 and 3."""
    return stage > 1


def loss_if_default(
    ead: Column,
    collateral: Column,
    policy: ProvisionPolicy = STANDARD_POLICY,
    haircut: Column | Decimal | None = None,
) -> Column:
    """Return LGD times EAD: the unsecured exposure, bounded by the LGD floor and cap.

    Collateral is reduced by ``haircut`` if given, otherwise by the policy's haircut. The floor is applied
    last, so it takes precedence when the exposure is zero or negative.
    """
    unsecured_exposure = ead - collateral * (
        1 - (policy.haircut if haircut is None else haircut)
    )
    return F.greatest(
        F.least(unsecured_exposure, ead * policy.lgd_cap), ead * policy.lgd_floor
    )


def loss_given_default(
    loss: Column, ead: Column, policy: ProvisionPolicy = STANDARD_POLICY
) -> Column:
    """Return :func:`loss_if_default` as a fraction of EAD, or the LGD floor if EAD is not positive."""
    return F.when(ead > 0, F.try_divide(loss, ead)).otherwise(policy.lgd_floor)


def default_weight(stage: Column, pd_12m: Column, pd_lifetime: Column) -> Column:
    """Return the applicable PD: 12-month for stage 1, lifetime for stage 2, otherwise 1."""
    return (
        F.when(stage == 1, pd_12m)
        .when(stage == 2, pd_lifetime)
        .otherwise(F.lit(1).cast("decimal(1,0)"))
    )


def expected_credit_loss(stage_pd: Column, loss: Column) -> Column:
    """Return :func:`default_weight` times :func:`loss_if_default`, rounded to cents with ties away from zero."""
    return (stage_pd * loss).cast("decimal(12,2)")


def stage_label(stage: Column) -> Column:
    """Return the audit report label: 'Stage 1', 'Stage 2' or 'Stage 3'."""
    return F.concat(F.lit("Stage "), stage.cast("string"))


def stage_name_sql(stage_col: str) -> str:
    """Build SQL that maps ``stage_col`` to its dashboard name, or to null for an unknown stage."""
    when_clauses = " ".join(
        f"WHEN {stage} THEN '{name}'" for stage, name in STAGE_NAMES.items()
    )
    return f"CASE {stage_col} {when_clauses} END"
