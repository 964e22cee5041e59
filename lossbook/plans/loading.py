"""Queries that ingest feeds into the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lossbook.jobs import load, maintenance
from lossbook.jobs.predictions import merge_scores
from lossbook.operators import loading, scores
from lossbook.operators.joins import lookup
from lossbook.operators.merging import union_all
from lossbook.operators.servicing import REPORTED_FIELDS, with_message_counts
from lossbook.plans.book import RUN_DATE
from lossbook.sources import schemas
from lossbook.sources.inputs import read_table, read_tables
from lossbook.sources.schemas import (
    BORROWER_FEED,
    BORROWERS,
    LOAN_FEED,
    LOANS,
    PREDICTIONS,
    SCORE_FEED,
)
from lossbook.sources.warehouse import Warehouse


def load_borrowers(spark: SparkSession, folder: str) -> DataFrame:
    """Load new borrowers from the feed and return the borrower table."""
    warehouse = Warehouse.trial_copy(spark, folder, BORROWERS)
    load.load_borrowers(warehouse, read_table(spark, folder, BORROWER_FEED))
    return warehouse.read(BORROWERS)


def load_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Load the borrower and loan feeds and return the loan table with borrower codes."""
    warehouse = Warehouse.trial_copy(spark, folder, BORROWERS, LOANS)
    load.load_portfolio(
        warehouse, *read_tables(spark, folder, BORROWER_FEED, LOAN_FEED)
    )
    borrower_codes = warehouse.read(BORROWERS).select("borrower_id", "borrower_code")
    loans = lookup(
        warehouse.read(LOANS), borrower_codes, "borrower_id", "loan_id", "left"
    )
    return loans.select(
        "loan_id", "loan_code", "borrower_id", "borrower_code", *schemas.LOAN_TERMS
    )


def loan_feed_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each loan message would be loaded, skipped or rejected, and why."""
    loan_feed, borrower_feed, borrowers, loans = read_tables(
        spark, folder, LOAN_FEED, BORROWER_FEED, BORROWERS, LOANS
    )
    known_borrowers = loading.get_borrowers_after_load(borrower_feed, borrowers).select(
        "borrower_code"
    )
    return loading.classify_loan_messages(
        loading.validate_loans(loan_feed, known_borrowers), loans
    )


def apply_loan_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the servicing updates and return each loan's balance, collateral and arrears."""
    warehouse = Warehouse.trial_copy(spark, folder, LOANS)
    updates = read_table(spark, folder, schemas.LOAN_UPDATES)
    maintenance.apply_loan_updates(warehouse, updates)
    return with_message_counts(warehouse.read(LOANS), updates).select(
        "loan_id",
        "loan_code",
        *REPORTED_FIELDS,
        "is_defaulted",
        "update_count",
        "last_event_time",
    )


def cascade_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the requested borrowers, cascading to loans and provisions, and return each table's remaining IDs."""
    tables = (BORROWERS, LOANS, schemas.ECL_SNAPSHOT, PREDICTIONS)
    warehouse = Warehouse.trial_copy(spark, folder, *tables)
    maintenance.remove_borrowers(
        warehouse, read_table(spark, folder, schemas.BORROWER_REMOVALS)
    )
    return union_all(
        [
            warehouse.read(table).selectExpr(
                f"'{table.name}' AS table_name", f"{table.id_column} AS row_id"
            )
            for table in tables
        ]
    )


def upsert_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the external scores and return the predictions table."""
    warehouse = Warehouse.trial_copy(spark, folder, PREDICTIONS)
    merge_scores(warehouse, read_table(spark, folder, SCORE_FEED), RUN_DATE)
    return warehouse.read(PREDICTIONS).drop("created_at")


def scale_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the lifetime PD, scorecard points and score band for each external score."""
    return scores.scaled_scores(read_table(spark, folder, SCORE_FEED))


def score_band_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Report how borrowers would migrate between score bands if the external scores were upserted."""
    predictions, score_feed = read_tables(spark, folder, PREDICTIONS, SCORE_FEED)
    return scores.band_migration(predictions, scores.winning_scores(score_feed))
