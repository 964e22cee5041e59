"""Reporting dates and input loaders shared by the predefined queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lossbook.models.economy import with_lagged_macro
from lossbook.operators import portfolio
from lossbook.operators.default_history import monthly_defaults, with_time_at_risk
from lossbook.operators.evidence import CutPoints, collect_analyst_cut_points
from lossbook.operators.provisioning import compute_provisions
from lossbook.sources.inputs import read_table, read_tables
from lossbook.sources.schemas import (
    BORROWERS,
    FEATURE_CUTS,
    LOAN_DEFAULTS,
    LOANS,
    MACRO,
    PREDICTIONS,
)

# Reporting quarter dates: the previous quarter end, each month end, and the quarter-end run date.
OPENING_DATE = date(2024, 9, 30)
MONTH_ENDS = (date(2024, 10, 31), date(2024, 11, 30), date(2024, 12, 31))
RUN_DATE = MONTH_ENDS[-1]

SCORED_LOAN_TABLES = (LOANS, BORROWERS, PREDICTIONS)
MODELLING_TABLES = (LOANS, BORROWERS, FEATURE_CUTS)


def load_loans_with_borrowers(spark: SparkSession, folder: str) -> DataFrame:
    """Load loans inner-joined with their borrowers."""
    return portfolio.join_loans_with_borrowers(
        *read_tables(spark, folder, LOANS, BORROWERS)
    )


def scored_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Load the loans whose borrower has a stored prediction."""
    return portfolio.scored_loans(*read_tables(spark, folder, *SCORED_LOAN_TABLES))


def load_scored_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Load each stored prediction with its borrower's good and bad loan counts."""
    return portfolio.aggregate_scored_outcomes(
        *read_tables(spark, folder, *SCORED_LOAN_TABLES)
    )


def compute_standard_provisions(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute the stage and provision of each scored loan under the standard policy."""
    return compute_provisions(scored_loans(spark, folder))


def load_monthly_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Load monthly at-risk and first-default counts before the reporting quarter, with lagged macro indicators."""
    loans, defaults, macro = read_tables(spark, folder, LOANS, LOAN_DEFAULTS, MACRO)
    return with_lagged_macro(
        monthly_defaults(with_time_at_risk(loans, defaults, OPENING_DATE)), macro
    )


def cuts(spark: SparkSession, folder: str) -> CutPoints:
    """Load the analyst-defined cut points for feature binning."""
    return collect_analyst_cut_points(read_table(spark, folder, FEATURE_CUTS))
