"""Data quality checks for the feeds and warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.operators import quality
from lossbook.operators.merging import union_all
from lossbook.operators.validation import BORROWER_RULES, LOAN_RULES
from lossbook.sources.inputs import read_table, read_tables
from lossbook.sources.schemas import (
    BORROWER_FEED,
    BORROWERS,
    LOAN_FEED,
    LOAN_UPDATES,
    LOANS,
    PREDICTIONS,
    SCORE_FEED,
    ECL_SNAPSHOT,
    STORED_TABLES,
)

# SQL expression for each table's business key. A borrower should have at most one score per day.
BUSINESS_KEYS = {
    BORROWER_FEED: "borrower_code",
    LOAN_FEED: "loan_code",
    SCORE_FEED: "concat(borrower_code, '|', string(date(scored_at)))",
    BORROWERS: "borrower_code",
    LOANS: "loan_code",
    PREDICTIONS: "borrower_code",
}

# (child table, parent table, join key)
FOREIGN_KEYS = (
    (LOANS, BORROWERS, "borrower_id"),
    (PREDICTIONS, BORROWERS, "borrower_code"),
    (LOAN_FEED, BORROWERS, "borrower_code"),
    (ECL_SNAPSHOT, LOANS, "loan_id"),
    (LOAN_UPDATES, LOANS, "loan_code"),
)


def check_required(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values in each feed column that are missing, exceed the length limit or overflow the target type."""
    return union_all(
        [
            quality.count_violations(read_table(spark, folder, rules.feed), rules)
            for rules in (BORROWER_RULES, LOAN_RULES)
        ]
    )


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate business keys in the feeds and warehouse tables."""
    violations = []
    for table, key_expr in BUSINESS_KEYS.items():
        message_id_column = None if table in STORED_TABLES else table.id_column
        duplicates = quality.find_duplicate_keys(
            read_table(spark, folder, table), F.expr(key_expr), message_id_column
        )
        violations.append(duplicates.select(F.lit(table.name).alias("table_name"), "*"))
    return union_all(violations)


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign keys that reference a borrower or loan missing from the warehouse."""
    violations = []
    for child, parent, join_key in FOREIGN_KEYS:
        orphan_keys = quality.find_orphan_keys(
            *read_tables(spark, folder, child, parent), join_key
        )
        violations.append(
            orphan_keys.select(F.lit(child.name).alias("child_table"), "*")
        )
    return union_all(violations)


def acceptance_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Check the portfolio for a minimum loan count, non-negative balances, and in-range PDs and scorecard points."""
    return quality.run_acceptance_checks(
        *read_tables(spark, folder, LOANS, PREDICTIONS)
    )
