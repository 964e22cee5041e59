"""Matching of loan messages to borrower messages within a time window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossbook.operators.joins import SALT_COLUMN, HotKeys, lookup

# Maximum gap between the received times of a loan message and a matching borrower message.
MATCH_WINDOW_DAYS = 7


def get_unmatched_loans(loan_feed: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Return the distinct loan messages that reference a borrower code missing from ``borrowers``."""
    messages = (
        loan_feed.filter("borrower_code IS NOT NULL")
        .selectExpr(
            "feed_id AS loan_feed_id",
            "loan_code",
            "borrower_code",
            "received_at AS loan_received_at",
        )
        .distinct()
    )
    existing_codes = borrowers.select("borrower_code")
    return lookup(
        messages,
        existing_codes,
        "borrower_code",
        "loan_feed_id",
        "left_anti",
        keys_like=loan_feed,
    )


def get_distinct_borrower_messages(borrower_feed: DataFrame) -> DataFrame:
    """Return the distinct borrower messages with a non-null borrower code."""
    return (
        borrower_feed.filter("borrower_code IS NOT NULL")
        .selectExpr(
            "feed_id AS borrower_feed_id",
            "borrower_code",
            "received_at AS borrower_received_at",
        )
        .distinct()
    )


def match_loans_to_borrowers(
    loan_messages: DataFrame,
    borrower_messages: DataFrame,
    window_days: int = MATCH_WINDOW_DAYS,
) -> DataFrame:
    """Join each loan message to every message for its borrower received within ``window_days`` of it.

    Timestamps are binned by the window length, and a loan is only compared with messages in the same or adjacent
    bins. The work per borrower then scales with the matching pairs, not the cross product of all its messages.
    Hot borrower codes on either side are salted to distribute that side's messages across tasks.
    """

    def to_time_bin(timestamp_column: str) -> Column:
        return F.floor(F.unix_date(F.to_date(timestamp_column)) / window_days)

    borrower_bin = to_time_bin("borrower_received_at")
    binned_borrowers = borrower_messages.withColumn(
        "_slot", F.explode(F.sequence(borrower_bin - 1, borrower_bin + 1))
    )
    binned_loans = loan_messages.withColumn("_slot", to_time_bin("loan_received_at"))
    salted_dfs = HotKeys.find(borrower_messages, "borrower_code").salted(
        binned_borrowers, binned_loans, "borrower_feed_id"
    )
    binned_borrowers, binned_loans = (
        df.withColumnRenamed(SALT_COLUMN, "_arrival_salt") for df in salted_dfs
    )
    binned_loans, binned_borrowers = HotKeys.find(
        loan_messages, "borrower_code"
    ).salted(binned_loans, binned_borrowers, "loan_feed_id")
    extra_join_keys = [
        name
        for name in ("_slot", "_arrival_salt", SALT_COLUMN)
        if name in binned_loans.columns
    ]
    interval_sql = f"INTERVAL {24 * window_days} HOURS"
    return (
        binned_loans.join(binned_borrowers, ["borrower_code", *extra_join_keys])
        .filter(
            f"borrower_received_at BETWEEN loan_received_at - {interval_sql} AND loan_received_at + {interval_sql}"
        )
        .drop(*extra_join_keys)
    )
