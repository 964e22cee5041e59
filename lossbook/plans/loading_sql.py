"""DuckDB SQL for the queries in :mod:`lossbook.plans.loading`. IDs of new rows are unspecified, so they are omitted."""

from lossbook.plans.book_sql import (
    VALID_SCORES_SQL,
    predictions_sql,
    score_band_sql,
    double_to_decimal_sql,
    updated_loans_sql,
)

LOAN_VALUES_SQL = """
origination_date, loan_amount, interest_rate_pct, term_months, collateral_value, current_balance,
days_past_due, is_defaulted
"""

LOADED_BORROWERS_SQL = f"""
SELECT * EXCLUDE (borrower_id, created_at) FROM dim_borrowers
UNION ALL
SELECT * EXCLUDE (feed_id) FROM (
    SELECT feed_id, borrower_code, TRY_CAST(age AS INT) AS age, employment_status,
           {double_to_decimal_sql("annual_income", "DECIMAL(12,2)")} AS annual_income,
           {double_to_decimal_sql("debt_to_income_ratio", "DECIMAL(5,4)")} AS debt_to_income_ratio,
           TRY_CAST(credit_score_bureau AS INT) AS credit_score_bureau
    FROM borrower_feed ANTI JOIN dim_borrowers USING (borrower_code)
    WHERE length(borrower_code) <= 20 AND length(employment_status) <= 50
)
WHERE COLUMNS(*) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY borrower_code ORDER BY feed_id) = 1
"""


def loan_messages_sql(borrowers_sql: str) -> str:
    """Build SQL that casts loan messages to the target types and assigns load outcomes, given the known borrowers."""
    return f"""
    WITH typed AS (
        SELECT feed_id, loan_code, borrower_code, copy_count, f.origination_date::DATE AS origination_date,
               {double_to_decimal_sql("f.loan_amount", "DECIMAL(12,2)")} AS loan_amount,
               {double_to_decimal_sql("f.interest_rate_pct", "DECIMAL(6,4)")} AS interest_rate_pct,
               TRY_CAST(f.term_months AS INT) AS term_months,
               {double_to_decimal_sql("f.collateral_value", "DECIMAL(12,2)")} AS collateral_value,
               {double_to_decimal_sql("f.current_balance", "DECIMAL(12,2)")} AS current_balance,
               TRY_CAST(coalesce(f.days_past_due, 0) AS INT) AS days_past_due,
               (coalesce(f.days_past_due, 0) >= 90)::INT AS is_defaulted,
               loan_code IS NULL OR f.origination_date IS NULL OR f.term_months IS NULL OR coalesce(
                   isnan(f.loan_amount) OR isnan(f.interest_rate_pct)
                   OR isnan(f.collateral_value) OR isnan(f.current_balance), true) AS incomplete
        FROM (SELECT *, count(*) AS copy_count FROM loan_feed GROUP BY ALL) f
    ), screened AS (
        SELECT *, CASE
            WHEN incomplete THEN 'missing_value'
            WHEN length(loan_code) > 20 THEN 'too_long'
            WHEN loan_amount IS NULL OR interest_rate_pct IS NULL OR term_months IS NULL
                 OR collateral_value IS NULL OR current_balance IS NULL OR days_past_due IS NULL THEN 'overflow'
            WHEN borrower_code IS NOT NULL AND borrower_code NOT IN (SELECT borrower_code FROM ({borrowers_sql}))
                 THEN 'unknown_borrower'
            WHEN loan_code IN (SELECT loan_code FROM fact_loans) THEN 'already_stored' END AS obstacle
        FROM typed
    )
    SELECT *, coalesce(obstacle, IF(feed_id = min(feed_id) OVER (PARTITION BY loan_code, obstacle),
                                    'loaded', 'repeat')) AS outcome
    FROM screened
    """


LOAN_OUTCOMES_SQL = f"SELECT feed_id, loan_code, outcome, copy_count FROM ({loan_messages_sql(LOADED_BORROWERS_SQL)})"

LOADED_LOANS_SQL = f"""
SELECT loan_code, borrower_code, {LOAN_VALUES_SQL} FROM fact_loans LEFT JOIN dim_borrowers USING (borrower_id)
UNION ALL
SELECT loan_code, borrower_code, {LOAN_VALUES_SQL}
FROM ({loan_messages_sql(LOADED_BORROWERS_SQL)}) WHERE outcome = 'loaded'
"""

UPDATED_LOANS_SQL = f"""
SELECT loan_id, loan_code, current_balance, collateral_value, days_past_due, is_defaulted, update_count,
       last_event_time
FROM ({updated_loans_sql("FROM fact_loans")})
"""

CASCADE_DELETE_SQL = """
WITH gone AS (SELECT borrower_id FROM dim_borrowers SEMI JOIN borrower_removals USING (borrower_code)),
gone_loans AS (SELECT loan_id FROM fact_loans JOIN gone USING (borrower_id))
SELECT 'dim_borrowers' AS table_name, borrower_id AS row_id FROM dim_borrowers ANTI JOIN gone USING (borrower_id)
UNION ALL SELECT 'fact_loans', loan_id FROM fact_loans ANTI JOIN gone_loans USING (loan_id)
UNION ALL SELECT 'fact_ecl_impairment', ecl_id FROM fact_ecl_impairment ANTI JOIN gone_loans USING (loan_id)
UNION ALL SELECT 'pd_model_predictions', pred_id FROM pd_model_predictions
"""

LATEST_BORROWER_SCORES_SQL = f"""
SELECT * FROM ({VALID_SCORES_SQL})
QUALIFY row_number() OVER (PARTITION BY borrower_code ORDER BY scored_at DESC, pd_12m DESC, feed_id DESC) = 1
"""

MERGED_PREDICTIONS_SQL = f"""
SELECT borrower_code, coalesce(w.pd_12m, p.pd_12m) AS pd_12m, coalesce(w.pd_lifetime, p.pd_lifetime) AS pd_lifetime,
       coalesce(w.scorecard_points, p.scorecard_points) AS scorecard_points,
       coalesce(w.model_type, p.model_type) AS model_type, coalesce(p.calc_date, DATE '2024-12-31') AS calc_date
FROM pd_model_predictions p FULL JOIN ({predictions_sql(LATEST_BORROWER_SCORES_SQL)}) w USING (borrower_code)
"""

SCALED_SCORES_SQL = f"""
WITH messages AS (SELECT DISTINCT feed_id, borrower_code, pd_12m FROM score_feed),
scaled AS ({predictions_sql("FROM messages WHERE pd_12m BETWEEN 0 AND 1 AND NOT isnan(pd_12m)")})
SELECT feed_id, m.borrower_code, pd_lifetime, scorecard_points, {score_band_sql("scorecard_points")} AS score_band
FROM messages m LEFT JOIN scaled USING (feed_id)
"""

BAND_MIGRATION_SQL = f"""
SELECT coalesce({score_band_sql("p.scorecard_points")}, 'unscored') AS old_band,
       {score_band_sql("m.scorecard_points")} AS new_band, count(*) AS borrower_count,
       avg(m.scorecard_points::BIGINT - p.scorecard_points) AS avg_points_change
FROM ({MERGED_PREDICTIONS_SQL}) m LEFT JOIN pd_model_predictions p USING (borrower_code) GROUP BY ALL
"""
