"""DuckDB SQL for the queries in :mod:`lossbook.plans.quality`."""

from lossbook.plans.book_sql import double_to_decimal_sql

# Maximum string length or numeric type of each feed column in its target table.
_TARGET_TYPES = {
    "borrower_feed": dict(
        borrower_code=20,
        age="INT",
        employment_status=50,
        annual_income="DECIMAL(12,2)",
        debt_to_income_ratio="DECIMAL(5,4)",
        credit_score_bureau="INT",
    ),
    "loan_feed": dict(
        loan_code=20,
        borrower_code=20,
        origination_date=None,
        loan_amount="DECIMAL(12,2)",
        interest_rate_pct="DECIMAL(6,4)",
        term_months="INT",
        collateral_value="DECIMAL(12,2)",
        current_balance="DECIMAL(12,2)",
        days_past_due="INT",
    ),
}


def _column_violations_sql(
    table: str, column: str, type_or_length: int | str | None
) -> str:
    missing = f"{column} IS NULL"
    too_long = "false"
    overflow = "false"
    if isinstance(type_or_length, int):
        too_long = f"length({column}) > {type_or_length}"
    elif type_or_length:
        missing += f" OR isnan({column})"
        overflow = f"NOT isnan({column}) AND {double_to_decimal_sql(column, type_or_length)} IS NULL"
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows_checked,
           count(*) FILTER ({missing}) AS missing_count, count(*) FILTER ({too_long}) AS too_long_count,
           count(*) FILTER ({overflow}) AS overflow_count
    FROM {table}
    """


VIOLATION_COUNTS_SQL = "UNION ALL".join(
    _column_violations_sql(table, *column)
    for table, columns in _TARGET_TYPES.items()
    for column in columns.items()
)

DUPLICATE_KEYS_SQL = """
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT row_id) AS version_count
FROM (
    SELECT 'borrower_feed' AS table_name, borrower_code AS key_value, feed_id AS row_id FROM borrower_feed
    UNION ALL SELECT 'loan_feed', loan_code, feed_id FROM loan_feed
    UNION ALL SELECT 'score_feed', borrower_code || '|' || strftime(scored_at, '%Y-%m-%d'), feed_id FROM score_feed
    UNION ALL SELECT 'dim_borrowers', borrower_code, borrower_id FROM dim_borrowers
    UNION ALL SELECT 'fact_loans', loan_code, loan_id FROM fact_loans
    UNION ALL SELECT 'pd_model_predictions', borrower_code, pred_id FROM pd_model_predictions
)
WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

ORPHAN_KEYS_SQL = """
SELECT child_table, missing_key, count(*) AS row_count
FROM (
    SELECT 'fact_loans' AS child_table, borrower_id::VARCHAR AS missing_key
    FROM fact_loans ANTI JOIN dim_borrowers USING (borrower_id)
    UNION ALL SELECT 'pd_model_predictions', borrower_code
    FROM pd_model_predictions ANTI JOIN dim_borrowers USING (borrower_code)
    UNION ALL SELECT 'loan_feed', borrower_code FROM loan_feed ANTI JOIN dim_borrowers USING (borrower_code)
    UNION ALL SELECT 'fact_ecl_impairment', loan_id::VARCHAR
    FROM fact_ecl_impairment ANTI JOIN fact_loans USING (loan_id)
    UNION ALL SELECT 'loan_updates', loan_code FROM loan_updates ANTI JOIN fact_loans USING (loan_code)
)
WHERE missing_key IS NOT NULL GROUP BY ALL
"""

ACCEPTANCE_CHECKS_SQL = """
SELECT *, violations = 0 AS passed
FROM (
    SELECT 'loan_count' AS check_name, count(*) AS rows_checked, greatest(2000 - count(*), 0) AS violations
    FROM fact_loans
    UNION ALL SELECT 'balance_not_negative', count(*), count(*) FILTER (current_balance < 0) FROM fact_loans
    UNION ALL SELECT 'pd_12m_range', count(*), count(*) FILTER (pd_12m NOT BETWEEN 0 AND 1)
    FROM pd_model_predictions
    UNION ALL SELECT 'pd_lifetime_range', count(*), count(*) FILTER (pd_lifetime NOT BETWEEN 0 AND 1)
    FROM pd_model_predictions
    UNION ALL SELECT 'points_range', count(*), count(*) FILTER (scorecard_points NOT BETWEEN 300 AND 850)
    FROM pd_model_predictions
)
"""
