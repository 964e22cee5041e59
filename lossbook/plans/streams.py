"""Streaming queries that process all available feed data in a folder and return the sink table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lossbook.jobs.predictions import fit_scorecard
from lossbook.plans import book
from lossbook.sources.inputs import stream_table
from lossbook.sources.schemas import (
    BORROWER_FEED,
    BORROWERS,
    LOAN_FEED,
    LOAN_TERMS,
    LOAN_UPDATES,
    LOANS,
    PREDICTIONS,
    SCORE_FEED,
)
from lossbook.sources.warehouse import Warehouse
from lossbook.streaming import loans, scores, servicing


def stream_loan_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming load and return the inserted loans with their source message IDs."""
    warehouse = Warehouse.trial_copy(spark, folder, LOANS, BORROWERS)
    loans.start_loan_load(
        warehouse, stream_table(spark, folder, LOAN_FEED)
    ).awaitTermination()
    inserted_loans = warehouse.read(loans.LOAN_SOURCES).join(
        warehouse.read(LOANS), "loan_code"
    )
    return inserted_loans.select("loan_code", "feed_id", "borrower_id", *LOAN_TERMS)


def stream_loan_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a scorecard, then compute the PD and points for incoming loans of existing borrowers."""
    warehouse = Warehouse.trial_copy(spark, folder, *book.MODELLING_TABLES)
    fit_scorecard(warehouse)
    loans.start_loan_scoring(
        warehouse, stream_table(spark, folder, LOAN_FEED)
    ).awaitTermination()
    return warehouse.read(loans.LOAN_SCORES)


def stream_loan_borrower_match(spark: SparkSession, folder: str) -> DataFrame:
    """Join incoming loans of new borrowers to the borrower stream, keeping unmatched loans."""
    warehouse = Warehouse.trial_copy(spark, folder, BORROWERS)
    streams = (stream_table(spark, folder, feed) for feed in (LOAN_FEED, BORROWER_FEED))
    loans.start_borrower_match(warehouse, *streams).awaitTermination()
    return loans.read_borrower_matches(warehouse)


def stream_prediction_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a stream of external scores and return the predictions table."""
    warehouse = Warehouse.trial_copy(spark, folder, PREDICTIONS)
    scores.start_prediction_upsert(
        warehouse, stream_table(spark, folder, SCORE_FEED), book.RUN_DATE
    ).awaitTermination()
    return warehouse.read(PREDICTIONS).drop("created_at")


def stream_score_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate score volume, mean PD and high PDs per external model over seven-day sliding windows."""
    warehouse = Warehouse.trial_copy(spark, folder)
    scores.start_score_monitor(
        warehouse, stream_table(spark, folder, SCORE_FEED)
    ).awaitTermination()
    return warehouse.read(scores.SCORE_WINDOWS)


def stream_provision_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current stage and provision of each loan with servicing updates."""
    warehouse = Warehouse.trial_copy(spark, folder, *book.SCORED_LOAN_TABLES)
    servicing.start_provision_refresh(
        warehouse, stream_table(spark, folder, LOAN_UPDATES)
    ).awaitTermination()
    return warehouse.read(servicing.LIVE_PROVISIONS)


def stream_default_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the servicing updates in which a loan reaches 90 days past due or drops back below that threshold."""
    warehouse = Warehouse.trial_copy(spark, folder, LOANS)
    servicing.start_default_alerts(
        warehouse, stream_table(spark, folder, LOAN_UPDATES)
    ).awaitTermination()
    return warehouse.read(servicing.DEFAULT_ALERTS)


def stream_daily_arrears(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate servicing update volume, reported arrears and late arrivals by event date."""
    warehouse = Warehouse.trial_copy(spark, folder)
    servicing.start_daily_arrears(
        warehouse, stream_table(spark, folder, LOAN_UPDATES)
    ).awaitTermination()
    return warehouse.read(servicing.DAILY_ARREARS)
