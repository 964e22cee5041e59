"""DuckDB reference SQL for the queries in :mod:`lossbook.plans.dashboard`."""

from lossbook.plans.book_sql import (
    PROVISION_TOTALS_SQL,
    rounded_quotient_sql,
    score_band_sql,
)

_STAGE_NAME_SQL = """
CASE ifrs9_stage WHEN 1 THEN 'Stage 1 (Performing)' WHEN 2 THEN 'Stage 2 (SICR)' WHEN 3 THEN 'Stage 3 (Defaulted)'
END AS ifrs9_stage_name
"""

PORTFOLIO_OVERVIEW_SQL = f"""
SELECT loan_id, loan_code, borrower_code, age, employment_status, annual_income, debt_to_income_ratio,
       credit_score_bureau, loan_amount, interest_rate_pct, term_months, collateral_value, current_balance AS ead,
       days_past_due, is_defaulted, p.pd_12m, p.pd_lifetime, scorecard_points, ifrs9_stage, lgd, ecl_amount,
       {_STAGE_NAME_SQL}
FROM fact_loans JOIN dim_borrowers USING (borrower_id)
LEFT JOIN pd_model_predictions p USING (borrower_code) LEFT JOIN fact_ecl_impairment USING (loan_id)
"""

ECL_SUMMARY_SQL = f"""
SELECT ifrs9_stage, {_STAGE_NAME_SQL}, {PROVISION_TOTALS_SQL},
       {rounded_quotient_sql("sum(pd_12m)", "count(*)", 6)}::DECIMAL(8,6) AS avg_pd_12m,
       {rounded_quotient_sql("sum(lgd)", "count(*)", 4)}::DECIMAL(6,4) AS avg_lgd,
       {rounded_quotient_sql("100 * sum(ecl_amount)", "sum(ead)", 4)}::DECIMAL(20,4) AS coverage_ratio_pct
FROM fact_ecl_impairment GROUP BY ifrs9_stage ORDER BY ifrs9_stage
"""

SCORE_DISTRIBUTION_SQL = f"""
SELECT {score_band_sql("scorecard_points")} AS score_band, count(*) AS borrower_count,
       {rounded_quotient_sql("100 * sum(pd_12m)", "count(*)", 2)}::DECIMAL(8,2) AS avg_pd_12m_pct,
       {rounded_quotient_sql("sum(scorecard_points)", "count(*)", 0)}::INT AS avg_scorecard_points
FROM pd_model_predictions GROUP BY score_band ORDER BY score_band
"""

TOP_IMPAIRED_LOANS_SQL = """
SELECT loan_code, borrower_code, employment_status, ifrs9_stage, days_past_due, scorecard_points, ead,
       round(100 * e.pd_12m, 2)::DECIMAL(8,2) AS pd_12m_pct, round(100 * lgd, 2)::DECIMAL(8,2) AS lgd_pct, ecl_amount
FROM fact_ecl_impairment e JOIN fact_loans USING (loan_id) JOIN dim_borrowers USING (borrower_id)
LEFT JOIN pd_model_predictions USING (borrower_code)
WHERE ifrs9_stage > 1 ORDER BY ecl_amount DESC, loan_code LIMIT 50
"""

VIEW_ROW_COUNTS_SQL = f"""
SELECT 'vw_credit_portfolio_overview' AS view_name, count(*) AS row_count FROM ({PORTFOLIO_OVERVIEW_SQL})
UNION ALL SELECT 'vw_ifrs9_ecl_summary', count(*) FROM ({ECL_SUMMARY_SQL})
UNION ALL SELECT 'vw_scorecard_distribution', count(*) FROM ({SCORE_DISTRIBUTION_SQL})
UNION ALL SELECT 'vw_top_impaired_loans', count(*) FROM ({TOP_IMPAIRED_LOANS_SQL})
UNION ALL SELECT 'vw_feature_iv_rankings', count(*) FROM feature_information_values
"""

_STAGE_PIVOT_COLUMNS = ", ".join(
    f"""count(*) FILTER (ifrs9_stage = {stage}) AS loans_stage{stage},
    sum(IF(ifrs9_stage = {stage}, ead, 0))::DECIMAL(22,2) AS ead_stage{stage},
    sum(IF(ifrs9_stage = {stage}, ecl_amount, 0))::DECIMAL(22,2) AS ecl_stage{stage}"""
    for stage in (1, 2, 3)
)
STAGING_MATRIX_SQL = f"""
SELECT employment_status, {_STAGE_PIVOT_COLUMNS}
FROM fact_ecl_impairment JOIN fact_loans USING (loan_id) JOIN dim_borrowers USING (borrower_id)
WHERE ifrs9_stage IN (1, 2, 3) GROUP BY employment_status
"""

PORTFOLIO_TOTALS_SQL = """
SELECT count(*) AS loan_count, count(DISTINCT borrower_id) AS borrower_count,
       coalesce(sum(ead), 0)::DECIMAL(22,2) AS total_ead, coalesce(sum(ecl_amount), 0)::DECIMAL(22,2) AS total_ecl,
       coalesce(sum(ead) FILTER (ifrs9_stage > 1), 0)::DECIMAL(22,2) AS impaired_ead,
       100 * total_ecl / nullif(total_ead, 0) AS coverage_ratio_pct
FROM fact_ecl_impairment LEFT JOIN fact_loans USING (loan_id)
"""

# Exact distinct counts, used as the reference for the HyperLogLog estimates.
DISTINCT_BORROWERS_SQL = """
WITH dated AS (
    SELECT *, date_trunc('quarter', origination_date)::DATE AS quarter_start
    FROM fact_loans WHERE borrower_id IS NOT NULL
)
SELECT quarter_start, count(*) AS loan_count, count(DISTINCT borrower_id) AS borrower_count,
       count(DISTINCT borrower_id) FILTER (days_past_due >= 30) AS arrears_borrower_count,
       (SELECT count(DISTINCT borrower_id) FROM dated e WHERE e.quarter_start <= d.quarter_start)
           AS borrowers_to_date
FROM dated d GROUP BY quarter_start
"""
