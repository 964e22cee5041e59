"""Calibration metrics comparing predicted PDs with observed defaults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossbook.functions.evidence import loan_count
from lossbook.functions.numeric import clamp, safe_divide
from lossbook.functions.scoring import score_band, to_stored_pd
from lossbook.operators.discrimination import discrimination
from lossbook.operators.evidence import with_outcome_counts

# The 95% and 99.9% quantiles of the standard normal distribution.
AMBER_Z, RED_Z = 1.645, 3.090


def expected_bads() -> Column:
    """Return an aggregate expression for the expected number of defaults (the sum of the loans' PDs)."""
    return F.sum(F.col("pd_12m") * loan_count())


def mean_pd() -> Column:
    """Return an aggregate expression for the mean PD, weighted by loan count."""
    return safe_divide(expected_bads(), F.sum(loan_count()))


def brier_score() -> Column:
    """Return an aggregate expression for the mean squared error between each loan's PD and its outcome."""
    pd = F.col("pd_12m").cast("double")
    return _mean_over_loans(if_bad=(1 - pd) * (1 - pd), if_good=pd * pd)


def log_loss() -> Column:
    """Return an aggregate expression for the mean negative log-likelihood of the loans' outcomes."""
    pd = F.col("pd_12m").cast("double")
    return _mean_over_loans(if_bad=-F.log(pd), if_good=-F.log1p(-pd))


def calibration_curve(outcomes: DataFrame, bucket_width: int = 20) -> DataFrame:
    """Compute the mean PD and observed default rate per bucket of scorecard points."""
    points = F.col("scorecard_points")
    return outcomes.groupBy(
        (points - F.pmod(points, F.lit(bucket_width))).alias("bucket_start")
    ).agg(
        F.sum(loan_count()).alias("loan_count"),
        F.sum("bad_count").alias("default_count"),
        mean_pd().alias("avg_pd_12m"),
        safe_divide(F.sum("bad_count"), F.sum(loan_count())).alias("default_rate"),
    )


def traffic_lights(outcomes: DataFrame) -> DataFrame:
    """Rate each score band 'green', 'amber' or 'red' using a one-sided z-test of observed against expected defaults.

    ``z_score`` is the excess in standard deviations, assuming independent defaults and PDs clamped to [0, 1].
    Defaults are correlated in practice, so the test is prone to false positives.
    """
    pd, z_score = F.col("pd_12m"), F.col("z_score")
    variance = F.sum(loan_count() * (pd * (1 - pd)).cast("double"))
    status = (
        F.when(z_score > RED_Z, "red")
        .when(z_score > AMBER_Z, "amber")
        .when(z_score.isNotNull(), "green")
    )
    return (
        outcomes.withColumn("pd_12m", to_stored_pd(clamp(pd, 0, 1)))
        .groupBy(score_band().alias("score_band"))
        .agg(
            F.sum(loan_count()).alias("loan_count"),
            F.sum("bad_count").alias("bad_count"),
            expected_bads().cast("decimal(20,6)").alias("expected_bads"),
            safe_divide(F.sum("bad_count") - expected_bads(), F.sqrt(variance)).alias(
                "z_score"
            ),
        )
        .withColumn("light", status)
    )


def vintage_backtest(scored_loans: DataFrame) -> DataFrame:
    """Compute expected and observed defaults, Brier score and AUC per origination quarter."""
    outcomes = with_outcome_counts(scored_loans).withColumn(
        "quarter_start", F.trunc("origination_date", "quarter")
    )
    metrics = [
        expected_bads().cast("decimal(20,6)").alias("expected_bads"),
        brier_score().alias("brier_score"),
    ]
    return discrimination(outcomes, ["quarter_start"], metrics).drop("gini", "ks")


def _mean_over_loans(if_bad: Column, if_good: Column) -> Column:
    return safe_divide(
        F.sum(F.col("bad_count") * if_bad + F.col("good_count") * if_good),
        F.sum(loan_count()),
    )
