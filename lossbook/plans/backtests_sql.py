"""DuckDB reference SQL for the queries in :mod:`lossbook.plans.backtests`."""

from lossbook.plans.book_sql import (
    LATEST_MODEL_SCORES_SQL,
    SCORED_LOANS_SQL,
    discrimination_metrics_sql,
    score_band_sql,
)

LOANS_WITH_EXTERNAL_SCORES_SQL = f"""
SELECT model_type, pd_12m, (is_defaulted = 1)::INT AS bad
FROM fact_loans JOIN dim_borrowers USING (borrower_id) JOIN ({LATEST_MODEL_SCORES_SQL}) USING (borrower_code)
"""

EXTERNAL_MODEL_DISCRIMINATION_SQL = discrimination_metrics_sql(
    LOANS_WITH_EXTERNAL_SCORES_SQL, "model_type"
)

STORED_MODEL_DISCRIMINATION_SQL = discrimination_metrics_sql(
    SCORED_LOANS_SQL, "model_type"
)

ROC_CURVE_SQL = f"""
SELECT DISTINCT pd_12m AS threshold,
       (sum(bad) OVER flagged)::BIGINT AS bads_flagged, (sum(1 - bad) OVER flagged)::BIGINT AS goods_flagged,
       sum(bad) OVER flagged / nullif(sum(bad) OVER (), 0) AS true_positive_rate,
       sum(1 - bad) OVER flagged / nullif(sum(1 - bad) OVER (), 0) AS false_positive_rate
FROM ({SCORED_LOANS_SQL}) WINDOW flagged AS (ORDER BY pd_12m DESC)
"""

GAINS_TABLE_SQL = f"""
SELECT *, sum(bad_count) OVER (ORDER BY decile) / nullif(sum(bad_count) OVER (), 0) AS captured_bad_share,
       bad_count / loan_count / (nullif(sum(bad_count) OVER (), 0) / sum(loan_count) OVER ()) AS lift
FROM (
    SELECT decile, count(*) AS loan_count, sum(bad)::BIGINT AS bad_count, min(pd_12m) AS min_pd,
           max(pd_12m) AS max_pd, sum(current_balance)::DECIMAL(22,2) AS total_ead
    FROM (
        SELECT *, (1 + 10 * (rank() OVER (ORDER BY pd_12m DESC) - 1) // count(*) OVER ())::INT AS decile
        FROM ({SCORED_LOANS_SQL})
    ) GROUP BY decile
)
"""

CALIBRATION_CURVE_SQL = f"""
SELECT (20 * floor(scorecard_points / 20))::INT AS bucket_start, count(*) AS loan_count,
       sum(bad)::BIGINT AS default_count, avg(pd_12m)::DOUBLE AS avg_pd_12m, avg(bad) AS default_rate
FROM ({SCORED_LOANS_SQL}) GROUP BY ALL
"""

TRAFFIC_LIGHTS_SQL = f"""
SELECT {score_band_sql("scorecard_points")} AS score_band, count(*) AS loan_count, sum(bad)::BIGINT AS bad_count,
       sum(p)::DECIMAL(20,6) AS expected_bads, sum(bad - p) / nullif(sqrt(sum(p * (1 - p))), 0) AS z_score,
       CASE WHEN z_score > 3.090 THEN 'red' WHEN z_score > 1.645 THEN 'amber' WHEN z_score <= 1.645 THEN 'green'
       END AS light
FROM (SELECT *, least(greatest(pd_12m, 0), 1) AS p FROM ({SCORED_LOANS_SQL})) GROUP BY score_band
"""

VINTAGE_BACKTEST_SQL = f"""
WITH dated AS (SELECT *, date_trunc('quarter', origination_date)::DATE AS quarter_start FROM ({SCORED_LOANS_SQL})),
errors AS (
    SELECT quarter_start, sum(pd_12m)::DECIMAL(20,6) AS expected_bads, avg(pow(pd_12m - bad, 2)) AS brier_score
    FROM dated GROUP BY ALL
)
SELECT quarter_start, loan_count, bad_count, expected_bads, brier_score, auc
FROM errors JOIN ({discrimination_metrics_sql("FROM dated", "quarter_start")}) USING (quarter_start)
"""


def _loan_months_sql(loans_sql: str) -> str:
    """Build SQL that expands each loan into one row per month at risk of first default."""
    return f"""
    SELECT *, (first_default IS NOT NULL AND months_on_book = duration)::INT AS defaults,
           (date_trunc('month', origination_date) + to_months(months_on_book))::DATE AS month_start
    FROM (
        SELECT *, date_diff('month', origination_date, coalesce(first_default, DATE '2024-09-30')) AS duration,
               unnest(range(duration + 1))::INT AS months_on_book
        FROM (
            SELECT *, (SELECT min(default_date) FROM loan_defaults d WHERE d.loan_id = l.loan_id
                       AND default_date BETWEEN origination_date AND DATE '2024-09-30') AS first_default
            FROM ({loans_sql}) l WHERE origination_date <= DATE '2024-09-30'
        )
    )
    """


MONTHLY_DEFAULTS_SQL = f"""
SELECT months.*, gdp_growth_pct, unemployment_rate_pct, ecb_refi_rate_pct
FROM (
    SELECT month_start, count(*) AS at_risk_count, sum(defaults)::BIGINT AS default_count
    FROM ({_loan_months_sql("FROM fact_loans")}) GROUP BY 1
) months ASOF LEFT JOIN dim_macro_credit ON month_start > record_date
"""

DEFAULT_CURVES_SQL = f"""
WITH loans AS (SELECT *, {score_band_sql("scorecard_points")} AS score_band FROM ({_loan_months_sql(SCORED_LOANS_SQL)}))
SELECT *, 1 - product(1 - default_count / at_risk_count) OVER (PARTITION BY score_band ORDER BY months_on_book)
           AS observed_pd,
       (SELECT avg(1 - pow(1 - least(greatest(pd_12m, 0), 1), m.months_on_book / 12)) FROM loans
        WHERE loans.score_band = m.score_band AND loans.months_on_book = 0) AS model_pd
FROM (
    SELECT score_band, months_on_book, count(*) AS at_risk_count, sum(defaults)::BIGINT AS default_count
    FROM loans GROUP BY 1, 2
) m
"""
