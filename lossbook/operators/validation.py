"""Validate feeds against the target schema: missing values, string length limits and numeric overflow.

Parquet does not enforce these constraints, so the load jobs do. Checks are SQL predicates derived from the schemas.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, NumericType

from lossbook.sources.schemas import (
    BORROWER_FEED,
    BORROWERS,
    LOAN_FEED,
    LOANS,
    MAX_LENGTHS,
    Table,
)

# In priority order: a message with several violations gets the first as its reject reason.
VIOLATION_TYPES = ("missing_value", "too_long", "overflow")


@dataclass(frozen=True)
class FeedRules:
    """Validation rules and type casts for loading a feed into its target table."""

    feed: Table
    target: Table
    optional: Collection[str] = ()

    @property
    def payload(self) -> list[str]:
        """The feed's column names, excluding the message ID and arrival timestamp."""
        return [
            column
            for column in self.feed.columns
            if column not in (self.feed.id_column, "received_at")
        ]

    def faults_sql(self, column: str) -> dict[str, str]:
        """Return mutually exclusive SQL predicates for a column, keyed by violation type."""
        dtype = self.feed.columns[column]
        is_missing = (
            f"({column} IS NULL OR isnan({column}))"
            if isinstance(dtype, DoubleType)
            else f"({column} IS NULL)"
        )
        conditions = {"missing_value": is_missing}
        if column in MAX_LENGTHS:
            conditions["too_long"] = f"length({column}) > {MAX_LENGTHS[column]}"
        if isinstance(dtype, NumericType):
            conditions["overflow"] = (
                f"(NOT {is_missing} AND {self._stored_sql(column)} IS NULL)"
            )
        return conditions

    def screen(self, messages: DataFrame) -> DataFrame:
        """Validate messages, adding ``reject_reason`` (null if valid) and comma-separated ``faulty_columns``."""
        checks = [
            (column, violation, condition)
            for column in self.payload
            if column in self.target.columns
            for violation, condition in self.faults_sql(column).items()
            if not (violation == "missing_value" and column in self.optional)
        ]
        when_clauses = " ".join(
            f"WHEN {condition} THEN '{violation}'"
            for _, violation, condition in sorted(
                checks, key=lambda check: VIOLATION_TYPES.index(check[1])
            )
        )
        invalid_columns_sql = ", ".join(
            f"IF({condition}, '{column}', NULL)" for column, _, condition in checks
        )
        return messages.selectExpr(
            "*",
            f"CASE {when_clauses} END AS reject_reason",
            f"concat_ws(',', {invalid_columns_sql}) AS faulty_columns",
        )

    def accepted(self, checked_df: DataFrame) -> DataFrame:
        """Return the messages that passed validation, cast to the target column types."""
        valid_df = checked_df.filter("reject_reason IS NULL").drop(
            "reject_reason", "faulty_columns"
        )
        return valid_df.selectExpr(
            *(
                (
                    f"{self._stored_sql(name)} AS {name}"
                    if name in self.target.columns
                    else name
                )
                for name in valid_df.columns
            )
        )

    def _stored_sql(self, column: str) -> str:
        """Build a SQL cast to the target type that returns null on overflow.

        Doubles are rounded half away from zero, using their shortest decimal representation.
        """
        return f"try_cast({column} AS {self.target.columns[column].simpleString()})"


BORROWER_RULES = FeedRules(BORROWER_FEED, BORROWERS)
LOAN_RULES = FeedRules(LOAN_FEED, LOANS, optional=("days_past_due",))
