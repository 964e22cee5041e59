"""DuckDB SQL fragments shared by the other ``*_sql`` modules. Tables are referenced by their declared names."""

SCORED_LOANS_SQL = """
SELECT l.* EXCLUDE (created_at), b.* EXCLUDE (borrower_id, created_at),
       pd_12m, pd_lifetime, scorecard_points, model_type, (is_defaulted = 1)::INT AS bad
FROM fact_loans l JOIN dim_borrowers b USING (borrower_id) JOIN pd_model_predictions USING (borrower_code)
"""

VALID_SCORES_SQL = """
SELECT DISTINCT * FROM score_feed
WHERE pd_12m BETWEEN 0 AND 1 AND NOT isnan(pd_12m) AND length(borrower_code) <= 20 AND length(model_type) <= 50
"""

LATEST_MODEL_SCORES_SQL = f"""
SELECT * FROM ({VALID_SCORES_SQL})
QUALIFY row_number() OVER (PARTITION BY borrower_code, model_type ORDER BY scored_at DESC, pd_12m DESC) = 1
"""

PROVISION_TOTALS_SQL = """
count(*) AS loan_count, sum(ead)::DECIMAL(22,2) AS total_ead, sum(ecl_amount)::DECIMAL(22,2) AS total_ecl
"""


def score_band_sql(points: str) -> str:
    """Build SQL that maps scorecard points to a score band, or null if the points are null."""
    return f"""CASE WHEN {points} < 500 THEN '1. Poor (< 500)' WHEN {points} < 600 THEN '2. Fair (500-599)'
        WHEN {points} < 700 THEN '3. Good (600-699)' WHEN {points} >= 700 THEN '4. Excellent (700+)' END"""


def double_to_decimal_sql(expr: str, decimal_type: str) -> str:
    """Build SQL that rounds a double to a decimal type via its shortest string form, returning null on overflow."""
    return f"TRY_CAST(IF(abs({expr}) < 1e-7, 0, {expr})::VARCHAR AS {decimal_type})"


def rounded_quotient_sql(dividend: str, divisor: str, scale: int) -> str:
    """Build SQL for a quotient rounded half away from zero using integer arithmetic.

    Operands may have up to six decimal places.
    """
    numerator, denominator = (
        f"(({operand})::DECIMAL(38,6) * 1000000)::HUGEINT"
        for operand in (dividend, divisor)
    )
    unscaled = f"(2 * abs({numerator}) * {10**scale} + abs({denominator})) // (2 * nullif(abs({denominator}), 0))"
    return f"((sign({numerator}) * sign({denominator}) * ({unscaled}))::DECIMAL(30,0) * {10**-scale:.{scale}f})"


def predictions_sql(scores_sql: str) -> str:
    """Build SQL that rounds ``pd_12m`` and adds lifetime PD and scorecard points to the given scores."""
    clamped_pd = "least(greatest(s.pd_12m, 0.0001), 0.9999)"
    return f"""
    SELECT s.* REPLACE ({double_to_decimal_sql("s.pd_12m", "DECIMAL(8,6)")} AS pd_12m),
           {double_to_decimal_sql("1 - pow(1 - s.pd_12m, 3)", "DECIMAL(8,6)")} AS pd_lifetime,
           floor(least(greatest(600 + 20 * log2((1 - {clamped_pd}) / (50 * {clamped_pd})), 300), 850))::INT AS scorecard_points
    FROM ({scores_sql}) s
    """


def provisions_sql(
    scored_loans_sql: str = SCORED_LOANS_SQL, haircut: str = "0.20"
) -> str:
    """Build SQL that adds EAD, IFRS 9 stage, LGD and ECL to the given loans."""
    return f"""
    SELECT *, IF(ead > 0, loss / ead, 0.05) AS unrounded_lgd,
           IF(ead > 0, {rounded_quotient_sql("loss", "ead", 4)}, 0.05)::DECIMAL(6,4) AS lgd,
           round(loss * [pd_12m, pd_lifetime, 1.0][ifrs9_stage], 2)::DECIMAL(12,2) AS ecl_amount
    FROM (
        SELECT *, current_balance AS ead,
               CASE WHEN is_defaulted = 1 OR days_past_due >= 90 THEN 3
                    WHEN days_past_due >= 30 OR pd_12m >= 0.10 THEN 2 ELSE 1 END AS ifrs9_stage,
               IF(ead > 0, least(greatest(ead - (1 - {haircut}) * collateral_value::DECIMAL(20,2), 0.05 * ead),
                                 0.90 * ead), 0.05 * ead)::DECIMAL(24,6) AS loss
        FROM ({scored_loans_sql})
    )
    """


def updated_loans_sql(loans_sql: str, as_of_date: str = "9999-12-31") -> str:
    """Build SQL that applies loan updates up to ``as_of_date`` inclusive, adding update count and last event time."""
    latest_values_sql = ", ".join(
        f"first({column} ORDER BY event_time DESC, update_id DESC) FILTER ({column} IS NOT NULL) AS {column}"
        for column in ("current_balance", "collateral_value", "days_past_due")
    )
    return f"""
    SELECT l.* REPLACE (coalesce(u.current_balance, l.current_balance) AS current_balance,
                        coalesce(u.collateral_value, l.collateral_value) AS collateral_value,
                        coalesce(u.days_past_due, l.days_past_due) AS days_past_due,
                        coalesce((u.days_past_due >= 90)::INT, l.is_defaulted) AS is_defaulted),
           coalesce(u.update_count, 0) AS update_count, last_event_time
    FROM ({loans_sql}) l LEFT JOIN (
        SELECT loan_code, {latest_values_sql}, count(DISTINCT update_id) AS update_count, max(event_time) AS last_event_time
        FROM loan_updates WHERE event_time::DATE <= DATE '{as_of_date}' GROUP BY loan_code
    ) u USING (loan_code)
    """


def discrimination_metrics_sql(loans_sql: str, group_col: str) -> str:
    """Build SQL for counts, rank-sum AUC, Gini and KS per group. The loans must have ``pd_12m`` and ``bad`` columns."""
    return f"""
    SELECT {group_col}, count(*) AS loan_count, sum(bad)::BIGINT AS bad_count,
           (sum(bad * mid_rank) - bad_count * (bad_count + 1) / 2) / nullif(bad_count * (loan_count - bad_count), 0)
               AS auc,
           2 * auc - 1 AS gini, max(abs(bad_share - good_share)) AS ks
    FROM (
        SELECT {group_col}, bad, (rank() OVER up_to + count(*) OVER up_to) / 2 AS mid_rank,
               sum(bad) OVER up_to / nullif(sum(bad) OVER whole, 0) AS bad_share,
               sum(1 - bad) OVER up_to / nullif(sum(1 - bad) OVER whole, 0) AS good_share
        FROM ({loans_sql})
        WINDOW whole AS (PARTITION BY {group_col}), up_to AS (PARTITION BY {group_col} ORDER BY pd_12m)
    ) GROUP BY {group_col}
    """


PROVISIONS_SQL = provisions_sql()
