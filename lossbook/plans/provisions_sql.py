"""DuckDB SQL for the queries in :mod:`lossbook.plans.provisions`."""

from lossbook.plans.book_sql import (
    PROVISION_TOTALS_SQL,
    PROVISIONS_SQL,
    SCORED_LOANS_SQL,
    provisions_sql,
    score_band_sql,
    updated_loans_sql,
)

_MONTH_ENDS = ("2024-09-30", "2024-10-31", "2024-11-30", "2024-12-31")

ECL_INPUTS_SQL = f"""
SELECT loan_id, loan_code, borrower_code, annual_income, credit_score_bureau, loan_amount, current_balance,
       collateral_value, days_past_due, is_defaulted, pd_12m, pd_lifetime, scorecard_points
FROM ({SCORED_LOANS_SQL})
"""

# Excludes ecl_id, whose assignment order is unspecified.
SNAPSHOT_SQL = f"""
SELECT loan_id, DATE '2024-12-31' AS calc_date, ifrs9_stage, pd_12m, pd_lifetime, lgd, ead, ecl_amount
FROM ({PROVISIONS_SQL})
"""

STAGING_REPORT_SQL = f"""
SELECT 'Stage ' || ifrs9_stage AS stage_label, {PROVISION_TOTALS_SQL}, avg(pd_12m)::DOUBLE AS avg_pd_12m,
       avg(unrounded_lgd) AS avg_lgd, total_ecl / nullif(total_ead, 0) AS coverage_ratio
FROM ({PROVISIONS_SQL}) GROUP BY ifrs9_stage ORDER BY ifrs9_stage
"""

TOP_EXPOSURES_SQL = f"""
SELECT loan_code, borrower_code, 'Stage ' || ifrs9_stage AS stage_label, days_past_due, scorecard_points, ead,
       pd_12m, unrounded_lgd AS lgd, ecl_amount
FROM ({PROVISIONS_SQL}) WHERE ifrs9_stage > 1 ORDER BY ecl_amount DESC, loan_code LIMIT 50
"""

PROVISION_HISTORY_SQL = "UNION ALL".join(f"""
    SELECT loan_id, DATE '{month_end}' AS calc_date, days_past_due, ifrs9_stage, lgd, ead, ecl_amount
    FROM ({provisions_sql(updated_loans_sql(SCORED_LOANS_SQL, month_end))})
    """ for month_end in _MONTH_ENDS[1:])

MONTH_END_ARREARS_SQL = "UNION ALL".join(
    f" SELECT loan_id, DATE '{month_end}' AS month_end, days_past_due FROM ({updated_loans_sql('FROM fact_loans', month_end)}) "
    for month_end in _MONTH_ENDS
)

ROLL_RATES_SQL = f"""
WITH classed AS (
    SELECT *, CASE WHEN days_past_due <= 0 THEN 'current' WHEN days_past_due < 30 THEN '1-29'
                   WHEN days_past_due < 90 THEN '30-89' ELSE '90+' END AS to_class
    FROM ({MONTH_END_ARREARS_SQL})
), moves AS (SELECT *, lag(to_class) OVER (PARTITION BY loan_id ORDER BY month_end) AS from_class FROM classed)
SELECT month_end, from_class, to_class, count(*) AS loan_count,
       count(*) / sum(count(*)) OVER (PARTITION BY month_end, from_class) AS roll_rate
FROM moves WHERE from_class IS NOT NULL GROUP BY month_end, from_class, to_class
"""

STAGE_MIGRATION_SQL = f"""
SELECT coalesce(o.ifrs9_stage, 0) AS old_stage, coalesce(n.ifrs9_stage, 0) AS new_stage, count(*) AS loan_count,
       coalesce(sum(o.ead), 0)::DECIMAL(22,2) AS old_ead, coalesce(sum(n.ead), 0)::DECIMAL(22,2) AS new_ead,
       coalesce(sum(o.ecl_amount), 0)::DECIMAL(22,2) AS old_ecl,
       coalesce(sum(n.ecl_amount), 0)::DECIMAL(22,2) AS new_ecl, (new_ecl - old_ecl)::DECIMAL(22,2) AS ecl_change
FROM fact_ecl_impairment o FULL JOIN ({PROVISIONS_SQL}) n USING (loan_id) GROUP BY 1, 2
"""

PROVISION_ATTRIBUTION_SQL = f"""
WITH fresh AS ({PROVISIONS_SQL}), staying AS (
    SELECT CASE o.ifrs9_stage WHEN 1 THEN o.pd_12m WHEN 2 THEN o.pd_lifetime ELSE 1.0 END AS old_weight,
           CASE o.ifrs9_stage WHEN 1 THEN n.pd_12m WHEN 2 THEN n.pd_lifetime ELSE 1.0 END AS rescored_weight,
           o.ecl_amount AS at_start,
           at_start + round(old_weight * o.lgd * (n.ead::DECIMAL(20,2) - o.ead), 2) AS resized,
           round(old_weight * loss, 2) AS revalued, round(rescored_weight * loss, 2) AS rescored,
           n.ecl_amount AS restaged
    FROM fact_ecl_impairment o JOIN fresh n USING (loan_id)
), amounts AS (
    SELECT 1 AS step_number, ecl_amount AS amount FROM fact_ecl_impairment
    UNION ALL SELECT 2, -ecl_amount FROM fact_ecl_impairment ANTI JOIN fresh USING (loan_id)
    UNION ALL SELECT 3, ecl_amount FROM fresh ANTI JOIN fact_ecl_impairment USING (loan_id)
    UNION ALL SELECT 4, resized - at_start FROM staying
    UNION ALL SELECT 5, revalued - resized FROM staying
    UNION ALL SELECT 6, rescored - revalued FROM staying
    UNION ALL SELECT 7, restaged - rescored FROM staying
    UNION ALL SELECT 8, ecl_amount FROM fresh
)
SELECT step_number, step, count(*) FILTER (a.amount != 0) AS loan_count,
       coalesce(sum(a.amount), 0)::DECIMAL(22,2) AS amount
FROM (
    VALUES (1, 'opening'), (2, 'exits'), (3, 'entries'), (4, 'exposure'), (5, 'collateral_cover'), (6, 'pd'),
           (7, 'stage'), (8, 'closing')
) steps (step_number, step) LEFT JOIN amounts a USING (step_number) GROUP BY 1, 2
"""

STAGE_TRIGGERS_SQL = f"""
SELECT is_defaulted = 1 AS flagged, days_past_due >= 90 AS past_90, days_past_due >= 30 AS past_30,
       pd_12m >= 0.10 AS high_pd, ifrs9_stage, {PROVISION_TOTALS_SQL}
FROM ({PROVISIONS_SQL}) GROUP BY ALL
"""

RECONCILIATION_SQL = """
SELECT year(origination_date)::INT AS origination_year,
       CASE WHEN b.borrower_id IS NULL THEN 'no_borrower' WHEN pred_id IS NULL THEN 'unscored'
            ELSE 'provisioned' END AS status,
       count(*) AS loan_count, count(DISTINCT l.borrower_id) AS borrower_count,
       sum(current_balance)::DECIMAL(22,2) AS total_balance,
       sum(IF(is_defaulted = 1 OR days_past_due >= 90, current_balance, 0))::DECIMAL(22,2) AS defaulted_balance
FROM fact_loans l LEFT JOIN dim_borrowers b ON b.borrower_id = l.borrower_id
LEFT JOIN pd_model_predictions USING (borrower_code) GROUP BY 1, 2
"""

BORROWER_CONCENTRATION_SQL = f"""
SELECT borrower_code, loan_count, worst_stage, total_ead, total_ecl, rank() OVER larger AS exposure_rank,
       sum(total_ead) OVER larger / nullif(sum(total_ead) OVER (), 0) AS cumulative_ead_share
FROM (
    SELECT borrower_code, max(ifrs9_stage) AS worst_stage, {PROVISION_TOTALS_SQL}
    FROM ({PROVISIONS_SQL}) GROUP BY borrower_code
)
WINDOW larger AS (ORDER BY total_ead DESC)
"""

SEGMENT_WATCHLIST_SQL = f"""
SELECT employment_status, ifrs9_stage,
       (row_number() OVER (PARTITION BY employment_status, ifrs9_stage ORDER BY ecl_amount DESC, loan_code))::INT
           AS list_rank,
       loan_code, borrower_code, days_past_due, ead, ecl_amount
FROM ({PROVISIONS_SQL}) WHERE ifrs9_stage > 1 QUALIFY list_rank <= 10
"""

PROVISION_CUBE_SQL = f"""
SELECT employment_status, score_band, ifrs9_stage, count(*) AS loan_count,
       count(DISTINCT borrower_id) AS borrower_count, sum(ead)::DECIMAL(22,2) AS total_ead,
       sum(ecl_amount)::DECIMAL(22,2) AS total_ecl, 100 * total_ecl / nullif(total_ead, 0) AS coverage_ratio_pct
FROM (SELECT *, {score_band_sql("scorecard_points")} AS score_band FROM ({PROVISIONS_SQL}))
GROUP BY CUBE (employment_status, score_band, ifrs9_stage) HAVING count(*) > 0
"""
