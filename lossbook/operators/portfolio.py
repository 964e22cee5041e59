"""Joins of loans, borrowers and predictions used by downstream analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossbook.functions.evidence import loan_outcome_columns, outcome_sums
from lossbook.operators.joins import HotKeys, lookup
from lossbook.policy import MODEL_FEATURES
from lossbook.sources.sizes import sized_join

ID_COLUMNS = ("loan_id", "borrower_code")
LABEL_COLUMN = "is_defaulted"


def join_loans_with_borrowers(
    loans: DataFrame, borrowers: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Inner-join loans to their borrowers. ``hot_keys`` holds the skewed borrower IDs, if already known."""
    return lookup(
        loans.drop("created_at"),
        borrowers.drop("created_at"),
        "borrower_id",
        "loan_id",
        hot=hot_keys,
    )


def build_modelling_frame(
    loans: DataFrame, borrowers: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return the identifiers, model features and label for each loan that has a borrower."""
    return join_loans_with_borrowers(loans, borrowers, hot_keys).select(
        *ID_COLUMNS, *MODEL_FEATURES.names, LABEL_COLUMN
    )


def join_borrowers_with_predictions(
    borrowers: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Inner-join borrowers to their predictions, dropping unscored borrowers."""
    return sized_join(
        borrowers,
        predictions.drop("pred_id", "calc_date", "created_at"),
        "borrower_code",
    )


def scored_loans(
    loans: DataFrame,
    borrowers: DataFrame,
    predictions: DataFrame,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Inner-join loans to scored borrowers. Joining the smaller tables first shuffles the loans at most once."""
    return join_loans_with_borrowers(
        loans, join_borrowers_with_predictions(borrowers, predictions), hot_keys
    )


def aggregate_scored_outcomes(
    loans: DataFrame, borrowers: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Return the prediction, good and bad loan counts and ``total_ead`` for each scored borrower with a loan."""
    exposure = F.sum("current_balance").alias("total_ead")
    return aggregate_borrower_outcomes(
        loans, join_borrowers_with_predictions(borrowers, predictions), exposure
    )


def aggregate_borrower_outcomes(
    loans: DataFrame, borrowers: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return each borrower that has a loan, with good and bad loan counts and any ``extra_aggs`` over their loans.

    Loans are aggregated per borrower before the join, so large customers cause no skew.
    """
    borrower_totals = (
        loans.withColumns(loan_outcome_columns())
        .groupBy("borrower_id")
        .agg(*outcome_sums(), *extra_aggs)
    )
    return sized_join(borrower_totals, borrowers, "borrower_id")
