"""Queries that backtest stored and external PDs against observed defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.models.economy import fit_default_rate
from lossbook.operators import (
    bootstrap,
    calibration,
    default_history,
    discrimination,
    portfolio,
    sketches,
)
from lossbook.operators.scores import latest_model_scores
from lossbook.plans import book
from lossbook.sources.inputs import read_table, read_tables
from lossbook.sources.schemas import BORROWERS, LOAN_DEFAULTS, LOANS, SCORE_FEED


def discrimination_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact AUC, Gini and KS for each external model on the stored loans it covers."""
    loans, borrowers, score_feed = read_tables(
        spark, folder, LOANS, BORROWERS, SCORE_FEED
    )
    outcomes = portfolio.aggregate_scored_outcomes(
        loans, borrowers, latest_model_scores(score_feed)
    )
    return discrimination.discrimination(outcomes, ["model_type"])


def approx_discrimination(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate AUC, Gini and KS for each stored model in a single pass."""
    return sketches.estimate_discrimination(book.scored_loans(spark, folder))


def bootstrap_gini(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Gini coefficient of the stored predictions with a 95% bootstrap confidence interval."""
    return bootstrap.gini_interval(book.load_scored_outcomes(spark, folder))


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the full ROC curve of the stored predictions."""
    return discrimination.roc_curve(book.load_scored_outcomes(spark, folder))


def gains_table(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate defaults and exposure by PD decile, from highest to lowest risk."""
    return discrimination.gains_table(book.load_scored_outcomes(spark, folder))


def calibration_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the mean stored PD with the observed default rate per 20-point score bucket."""
    return calibration.calibration_curve(book.load_scored_outcomes(spark, folder))


def pd_traffic_lights(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether the stored PDs underestimate observed defaults in each score band."""
    return calibration.traffic_lights(book.load_scored_outcomes(spark, folder))


def vintage_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Compute expected and observed defaults, Brier score and AUC per origination quarter."""
    return calibration.vintage_backtest(book.scored_loans(spark, folder))


def lifetime_default_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Compute observed and predicted cumulative default rates by score band and months on book."""
    loans = book.scored_loans(spark, folder)
    defaults = read_table(spark, folder, LOAN_DEFAULTS)
    return default_history.default_curves(
        default_history.with_time_at_risk(loans, defaults, book.OPENING_DATE)
    )


def macro_default_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly first defaults with the default rate fitted on GDP growth, unemployment and the policy rate."""
    monthly_defaults = book.load_monthly_defaults(spark, folder)
    model = fit_default_rate(monthly_defaults)
    names = (
        "intercept",
        "gdp_coefficient",
        "unemployment_coefficient",
        "refi_rate_coefficient",
    )
    coef_cols = (
        F.lit(value).alias(name)
        for name, value in zip(names, (model.intercept, *model.coefficients.values()))
    )
    fitted_rates = model.score(monthly_defaults, "fitted_rate")
    return fitted_rates.select(
        "month_start", "at_risk_count", "default_count", "fitted_rate", *coef_cols
    )
