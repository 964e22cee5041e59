"""DuckDB SQL for the queries in :mod:`lossbook.plans.stress`."""

from lossbook.plans.book_sql import (
    LATEST_MODEL_SCORES_SQL,
    PROVISION_TOTALS_SQL,
    PROVISIONS_SQL,
    SCORED_LOANS_SQL,
    predictions_sql,
    provisions_sql,
    double_to_decimal_sql,
)


def _totals_by_haircut_sql(haircut_expr: str) -> str:
    loans_sql = f"SELECT *, {haircut_expr} AS haircut FROM ({SCORED_LOANS_SQL})"
    return f"""
    SELECT haircut, ifrs9_stage, {PROVISION_TOTALS_SQL},
           max(IF(haircut = 0.2, total_ecl, NULL)) OVER (PARTITION BY ifrs9_stage) AS base_ecl
    FROM ({provisions_sql(loans_sql, "haircut")}) GROUP BY haircut, ifrs9_stage
    """


HAIRCUT_SENSITIVITY_SQL = f"""
SELECT * EXCLUDE (base_ecl), (total_ecl - base_ecl)::DECIMAL(22,2) AS ecl_change
FROM ({_totals_by_haircut_sql("unnest([0.00, 0.10, 0.20, 0.30, 0.40, 0.50])")})
"""

# Brute-force search over all 8,001 haircuts for every loan; only suitable for small portfolios.
BREAKEVEN_HAIRCUT_SQL = f"""
SELECT ifrs9_stage, base_ecl, min(t.haircut) FILTER (total_ecl >= 1.1 * base_ecl) AS haircut,
       arg_min(total_ecl, t.haircut) FILTER (total_ecl >= 1.1 * base_ecl) AS stressed_ecl
FROM ({_totals_by_haircut_sql("(unnest(range(2000, 10001))::INT * 0.0001)::DECIMAL(5,4)")}) t GROUP BY 1, 2
"""

STRESSED_LOANS_SQL = f"""
SELECT * REPLACE (p AS pd_12m, round(1 - (1 - p)::DECIMAL(20,6) * (1 - p) * (1 - p), 6)::DECIMAL(8,6) AS pd_lifetime)
FROM (
    SELECT *, round(least(greatest(pd_12m * pd_factor, 0), 1), 6)::DECIMAL(8,6) AS p
    FROM (SELECT *, unnest([1.00, 1.25, 1.50, 2.00, 3.00]) AS pd_factor FROM ({SCORED_LOANS_SQL}))
)
"""

PD_STRESS_SQL = f"""
SELECT pd_factor, ifrs9_stage, {PROVISION_TOTALS_SQL} FROM ({provisions_sql(STRESSED_LOANS_SQL)}) GROUP BY ALL
"""

_TERM_PD_SQL = double_to_decimal_sql(
    "1 - pow(1 - least(greatest(pd_12m, 0), 1), remaining_months / 12)", "DECIMAL(8,6)"
)
REMAINING_TERM_LOANS_SQL = f"""
SELECT * REPLACE ({_TERM_PD_SQL} AS pd_lifetime)
FROM (
    SELECT *, greatest(term_months - date_diff('month', origination_date, DATE '2024-12-01'), 1)::INT
        AS remaining_months
    FROM ({SCORED_LOANS_SQL})
)
"""

REMAINING_TERM_ECL_SQL = f"""
SELECT loan_id, base.ifrs9_stage, remaining_months, own.pd_lifetime AS term_pd, base.ecl_amount AS base_ecl,
       own.ecl_amount AS term_ecl
FROM ({PROVISIONS_SQL}) base JOIN ({provisions_sql(REMAINING_TERM_LOANS_SQL)}) own USING (loan_id)
"""

DISCOUNTED_ECL_SQL = f"""
SELECT loan_id, ifrs9_stage, n::INT AS remaining_months, ecl_amount AS base_ecl,
       sum(chance * lost) FILTER (k <= 12) AS ecl_12m, sum(chance * lost) AS lifetime_ecl,
       [ecl_12m, lifetime_ecl, any_value(loss)::DOUBLE][ifrs9_stage] AS discounted_ecl
FROM (
    SELECT *, pow(1 - p, (k - 1) / 12) - pow(1 - p, k / 12) AS chance,
           ead * IF(r = 0, (n - k + 1) / n, (1 - pow(1 + r, k - 1 - n)) / (1 - pow(1 + r, -n))) AS owed,
           IF(owed > 0, least(greatest(1 - 0.8 * collateral_value / owed, 0.05), 0.9), 0.05) * owed / pow(1 + r, k)
               AS lost
    FROM (
        SELECT *, greatest(term_months - date_diff('month', origination_date, DATE '2024-12-01'), 1) AS n,
               greatest(interest_rate_pct, 0) / 12 AS r, least(greatest(pd_12m, 0), 1)::DOUBLE AS p,
               unnest(range(1, n + 1)) AS k
        FROM ({PROVISIONS_SQL})
    )
) GROUP BY 1, 2, 3, 4
"""

CHALLENGER_SCORED_LOANS_SQL = f"""
SELECT l.* REPLACE (c.model_type AS model_type, c.pd_12m AS pd_12m, c.pd_lifetime AS pd_lifetime)
FROM ({SCORED_LOANS_SQL}) l JOIN ({predictions_sql(LATEST_MODEL_SCORES_SQL)}) c USING (borrower_code)
"""

CHALLENGER_PROVISION_SQL = f"""
SELECT c.model_type, count(*) AS loan_count, count(*) FILTER (c.ifrs9_stage != p.ifrs9_stage) AS restaged_count,
       sum(p.ead)::DECIMAL(22,2) AS total_ead, sum(p.ecl_amount)::DECIMAL(22,2) AS current_ecl,
       sum(c.ecl_amount)::DECIMAL(22,2) AS challenger_ecl
FROM ({PROVISIONS_SQL}) p JOIN ({provisions_sql(CHALLENGER_SCORED_LOANS_SQL)}) c USING (loan_id) GROUP BY 1
"""

DEFAULT_CONTAGION_SQL = f"""
SELECT borrower_code, total_owed::DECIMAL(22,2) AS total_owed, owed_in_default::DECIMAL(22,2) AS owed_in_default,
       count(*) AS pulled_count, sum(ecl_amount)::DECIMAL(22,2) AS current_ecl,
       sum(round(loss, 2))::DECIMAL(22,2) AS pulled_ecl
FROM (
    SELECT *, sum(ead) FILTER (ead > 0) OVER borrower AS total_owed,
           sum(ead) FILTER (ead > 0 AND ifrs9_stage = 3) OVER borrower AS owed_in_default
    FROM ({PROVISIONS_SQL}) WINDOW borrower AS (PARTITION BY borrower_code)
)
WHERE ifrs9_stage < 3 AND 5 * owed_in_default > total_owed GROUP BY 1, 2, 3
"""

LOANS_WITH_MACRO_SQL = """
SELECT loan_id, origination_date, is_defaulted, record_date, gdp_growth_pct, unemployment_rate_pct,
       ecb_refi_rate_pct
FROM fact_loans ASOF LEFT JOIN dim_macro_credit ON origination_date >= record_date
"""
