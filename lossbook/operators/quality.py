"""Data quality reports: database-style constraint checks and post-run acceptance checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossbook.functions.scoring import is_probability
from lossbook.operators.joins import find_unmatched_keys
from lossbook.operators.validation import FeedRules
from lossbook.policy import STANDARD_SCALE, ScoreScale

# A loan book with fewer loans than this is treated as an incomplete load.
MIN_LOANS = 2000

_VIOLATION_COUNT_COLUMNS = {
    "missing_value": "missing_count",
    "too_long": "too_long_count",
    "overflow": "overflow_count",
}


def count_violations(feed: DataFrame, rules: FeedRules) -> DataFrame:
    """Count the missing, too-long and overflowing values per feed column in one pass, including duplicate rows."""

    def column_counts_sql(name: str) -> str:
        conditions = rules.faults_sql(name)
        counts = (
            f"count_if({conditions.get(violation, 'false')}) AS {alias}"
            for violation, alias in _VIOLATION_COUNT_COLUMNS.items()
        )
        return f"struct('{name}' AS column_name, count(*) AS rows_checked, {', '.join(counts)})"

    column_counts = F.expr(
        f"array({', '.join(column_counts_sql(name) for name in rules.payload)})"
    )
    return feed.agg(column_counts.alias("columns")).select(
        F.lit(rules.feed.name).alias("table_name"), F.inline("columns")
    )


def find_duplicate_keys(
    df: DataFrame, key: Column, message_id_column: str | None = None
) -> DataFrame:
    """Return the duplicated non-null key values with their row and version counts.

    Rows with the same ``message_id_column`` value count as one version. If it is omitted, every row is a version.
    """
    version_count = (
        F.count_distinct(message_id_column) if message_id_column else F.count("*")
    )
    return (
        df.groupBy(key.alias("key_value"))
        .agg(F.count("*").alias("row_count"), version_count.alias("version_count"))
        .filter("key_value IS NOT NULL AND row_count > 1")
    )


def find_orphan_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Count the rows for each non-null foreign key with no parent. The first column of ``child_df`` must be its ID.

    Only unmatched keys are aggregated, so valid references use no aggregation memory.
    """
    unmatched_keys = find_unmatched_keys(child_df, parent_df, key, child_df.columns[0])
    orphan_counts = unmatched_keys.groupBy(key).agg(F.count("*").alias("row_count"))
    return orphan_counts.selectExpr(f"string({key}) AS missing_key", "row_count")


def run_acceptance_checks(
    loans: DataFrame,
    predictions: DataFrame,
    min_loans: int = MIN_LOANS,
    scale: ScoreScale = STANDARD_SCALE,
) -> DataFrame:
    """Return one row per check with its violation count. Failed checks are reported, not raised."""
    loan_results = _run_checks(
        loans,
        loan_count=F.greatest(min_loans - F.count("*"), F.lit(0)),
        balance_not_negative=F.count_if(F.col("current_balance") < 0),
    )
    prediction_results = _run_checks(
        predictions,
        pd_12m_range=F.count_if(~is_probability(F.col("pd_12m"))),
        pd_lifetime_range=F.count_if(~is_probability(F.col("pd_lifetime"))),
        points_range=F.count_if(
            ~F.col("scorecard_points").between(scale.lowest, scale.highest)
        ),
    )
    return loan_results.unionByName(prediction_results)


def _run_checks(df: DataFrame, **violation_counts: Column) -> DataFrame:
    checks = [
        F.struct(F.lit(name).alias("check_name"), n.alias("violations"))
        for name, n in violation_counts.items()
    ]
    return (
        df.agg(F.count("*").alias("rows_checked"), F.array(*checks).alias("checks"))
        .select("rows_checked", F.inline("checks"))
        .selectExpr(
            "check_name", "rows_checked", "violations", "violations = 0 AS passed"
        )
    )
