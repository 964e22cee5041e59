"""Validation and deduplication of borrower and loan messages for loading into the loan book."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.functions.impairment import default_flag
from lossbook.operators.joins import lookup
from lossbook.operators.merging import first_per_key, filter_new_keys
from lossbook.operators.validation import BORROWER_RULES, LOAN_RULES
from lossbook.policy import BORROWER_FEATURES
from lossbook.sources.scratch import materialize


def get_new_borrowers(feed: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Return the first valid message for each new borrower code, cast to the target types."""
    valid_messages = BORROWER_RULES.accepted(BORROWER_RULES.screen(feed)).drop(
        "received_at"
    )
    return filter_new_keys(
        first_per_key(valid_messages, ["borrower_code"], ["feed_id"]),
        borrowers,
        "borrower_code",
    )


def get_borrowers_after_load(feed: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Return the code and features of existing borrowers and of those a load would insert."""
    columns = ["borrower_code", *BORROWER_FEATURES]
    return borrowers.select(*columns).unionByName(
        get_new_borrowers(feed, borrowers).select(*columns)
    )


def validate_loans(feed: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Return one row per distinct loan message, with ``copy_count``, any reject reason and the borrower's columns.

    ``borrowers`` contains ``borrower_code`` and the columns to attach. A null borrower code is allowed, but an
    unknown one is rejected.
    """
    messages = LOAN_RULES.screen(
        feed.groupBy(*feed.columns).agg(F.count("*").alias("copy_count"))
    )
    known_borrowers = borrowers.withColumn("_known", F.lit(True))
    joined_df = lookup(
        messages, known_borrowers, "borrower_code", "feed_id", "left", keys_like=feed
    )
    is_unknown_borrower = F.expr(
        "reject_reason IS NULL AND borrower_code IS NOT NULL AND _known IS NULL"
    )
    return joined_df.withColumns(
        {
            "reject_reason": F.when(is_unknown_borrower, "unknown_borrower").otherwise(
                F.col("reject_reason")
            ),
            "faulty_columns": F.when(is_unknown_borrower, "borrower_code").otherwise(
                F.col("faulty_columns")
            ),
        }
    ).drop("_known")


def get_rejected_messages(validated_df: DataFrame) -> DataFrame:
    """Return the messages that failed validation and should be quarantined."""
    return validated_df.filter("reject_reason IS NOT NULL")


def get_valid_loans(validated_df: DataFrame) -> DataFrame:
    """Return valid loan messages cast to the target types, with null arrears filled with 0 and the default flag set."""
    days_past_due = F.coalesce("days_past_due", F.lit(0))
    valid_messages = LOAN_RULES.accepted(validated_df).drop("received_at", "copy_count")
    return valid_messages.withColumns(
        {"days_past_due": days_past_due, "is_defaulted": default_flag(days_past_due)}
    )


def deduplicate_valid_loans(validated_df: DataFrame) -> DataFrame:
    """Return the valid message with the lowest ``feed_id`` for each loan code."""
    return first_per_key(get_valid_loans(validated_df), ["loan_code"], ["feed_id"])


def get_new_loans(validated_df: DataFrame, loans: DataFrame) -> DataFrame:
    """Return the first valid message for each loan code not already in ``loans``."""
    return filter_new_keys(deduplicate_valid_loans(validated_df), loans, "loan_code")


def classify_loan_messages(validated_df: DataFrame, loans: DataFrame) -> DataFrame:
    """Label each message with its load outcome: 'loaded', 'repeat', 'already_stored' or a reject reason."""
    messages = materialize(
        validated_df.select("feed_id", "loan_code", "reject_reason", "copy_count")
    )
    first_valid_ids = (
        messages.filter("reject_reason IS NULL")
        .groupBy("loan_code")
        .agg(F.min("feed_id").alias("loaded_id"))
    )
    loaded_ids = filter_new_keys(first_valid_ids, loans, "loan_code")
    outcome_if_valid = (
        F.when(F.col("loaded_id").isNull(), "already_stored")
        .when(F.col("loaded_id") < F.col("feed_id"), "repeat")
        .otherwise("loaded")
    )
    return lookup(messages, loaded_ids, "loan_code", "feed_id", "left").select(
        "feed_id",
        "loan_code",
        F.coalesce("reject_reason", outcome_if_valid).alias("outcome"),
        "copy_count",
    )
