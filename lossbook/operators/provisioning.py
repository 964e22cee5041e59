"""Per-loan staging and expected credit loss (ECL), plus the staging and top-exposure audit reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossbook.functions import impairment
from lossbook.functions.numeric import money_sum, safe_divide
from lossbook.policy import STANDARD_POLICY, ProvisionPolicy
from lossbook.sources.inputs import create_local_dataframe

# Default number of rows in rankings of the largest provisions.
TOP_EXPOSURES_LIMIT = 50


def compute_provisions(
    scored_loans: DataFrame, policy: ProvisionPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add exposure, LGD, stage and ECL to loans that have 12-month and lifetime PDs."""
    return with_stage_and_ecl(with_loss_columns(scored_loans, policy), policy)


def with_loss_columns(
    loans: DataFrame, policy: ProvisionPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the PD-independent columns: ``ead``, ``loss_if_default``, ``lgd`` and ``unrounded_lgd``."""
    ead = F.col("current_balance")
    loss = impairment.loss_if_default(ead, F.col("collateral_value"), policy)
    exposures = loans.withColumns({"ead": ead, "loss_if_default": loss})
    lgd = impairment.loss_given_default(exposures.loss_if_default, ead, policy)
    unrounded_lgd = impairment.loss_given_default(
        exposures.loss_if_default.cast("double"), ead, policy
    )
    return exposures.withColumns(
        {"lgd": lgd.cast("decimal(6,4)"), "unrounded_lgd": unrounded_lgd}
    )


def with_stage_and_ecl(
    loans: DataFrame, policy: ProvisionPolicy = STANDARD_POLICY
) -> DataFrame:
    """Set ``ifrs9_stage`` and ``ecl_amount`` from ``loss_if_default`` and the PDs, which are used as is.

    The ECL is based on the unrounded LGD, so it cannot be recomputed from ``lgd``.
    """
    pd_12m = F.col("pd_12m")
    stage = impairment.loan_stage(
        F.col("is_defaulted"), F.col("days_past_due"), pd_12m, policy
    )
    weight = impairment.default_weight(
        F.col("ifrs9_stage"), pd_12m, F.col("pd_lifetime")
    )
    ecl = impairment.expected_credit_loss(weight, F.col("loss_if_default"))
    return loans.withColumn("ifrs9_stage", stage).withColumn("ecl_amount", ecl)


def provision_aggregates() -> list[Column]:
    """Return the aggregates shared by most provision summaries: loan count, total EAD and total ECL."""
    return [
        F.count("*").alias("loan_count"),
        money_sum("ead").alias("total_ead"),
        money_sum("ecl_amount").alias("total_ecl"),
    ]


def coverage_ratio() -> Column:
    """Return ECL as a fraction of exposure, for rows aggregated with :func:`provision_aggregates`."""
    return safe_divide(F.col("total_ecl"), F.col("total_ead"))


def provision_sort_order() -> list[Column]:
    """Return the standard provision sort order: ECL descending, with loan code as a deterministic tiebreaker."""
    return [F.desc("ecl_amount"), F.asc("loan_code")]


def build_staging_report(provisions: DataFrame) -> DataFrame:
    """Report loan count, exposure, ECL, unweighted mean PD and LGD, and coverage per stage, in stage order."""
    return (
        provisions.groupBy("ifrs9_stage")
        .agg(
            *provision_aggregates(),
            safe_divide(F.sum("pd_12m"), F.count("*")).alias("avg_pd_12m"),
            F.avg("unrounded_lgd").alias("avg_lgd"),
        )
        .select(impairment.stage_label(F.col("ifrs9_stage")).alias("stage_label"), "*")
        .withColumn("coverage_ratio", coverage_ratio())
        .drop("ifrs9_stage")
        .coalesce(1)
        .sortWithinPartitions("stage_label")
    )


def get_top_exposure_candidates(
    provisions: DataFrame, count: int = TOP_EXPOSURES_LIMIT
) -> DataFrame:
    """Return the candidates for :func:`get_top_exposures` by ECL alone, keeping all ties at the cutoff.

    This takes one pass. A second is only needed if the row at the cutoff ties with the next one.
    """
    impaired_loans = provisions.filter(impairment.is_impaired(F.col("ifrs9_stage")))
    ecl = F.col("ecl_amount")
    top_rows = (
        impaired_loans.filter(ecl.isNotNull()).orderBy(ecl.desc()).take(count + 1)
    )
    if len(top_rows) < count:
        return impaired_loans
    cutoff_ecl = top_rows[count - 1].ecl_amount
    if top_rows[-1].ecl_amount < cutoff_ecl:
        return create_local_dataframe(
            provisions.sparkSession, top_rows[:count], provisions.schema
        )
    return impaired_loans.filter(ecl >= cutoff_ecl)


def get_top_exposures(
    provisions: DataFrame, count: int = TOP_EXPOSURES_LIMIT
) -> DataFrame:
    """Return the largest provisions in stages 2 and 3, in descending order of ECL."""
    return (
        provisions.filter(impairment.is_impaired(F.col("ifrs9_stage")))
        .orderBy(*provision_sort_order())
        .limit(count)
        .select(
            "loan_code",
            "borrower_code",
            impairment.stage_label(F.col("ifrs9_stage")).alias("stage_label"),
            "days_past_due",
            "scorecard_points",
            "ead",
            "pd_12m",
            F.col("unrounded_lgd").alias("lgd"),
            "ecl_amount",
        )
    )
