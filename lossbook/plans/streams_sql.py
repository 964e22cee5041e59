"""DuckDB SQL for the final output tables of the streaming queries in :mod:`lossbook.plans.streams`."""

from lossbook.plans.book_sql import (
    SCORED_LOANS_SQL,
    VALID_SCORES_SQL,
    provisions_sql,
    updated_loans_sql,
)
from lossbook.plans.loading_sql import LOAN_VALUES_SQL, loan_messages_sql

STREAMED_LOANS_SQL = f"""
SELECT loan_code, feed_id, borrower_id, {LOAN_VALUES_SQL}
FROM ({loan_messages_sql("FROM dim_borrowers")}) LEFT JOIN dim_borrowers USING (borrower_code)
WHERE outcome = 'loaded'
"""

LIVE_PROVISIONS_SQL = f"""
SELECT loan_id, last_event_time, days_past_due, ifrs9_stage, lgd, ead, ecl_amount
FROM ({provisions_sql(updated_loans_sql(SCORED_LOANS_SQL))}) WHERE update_count > 0
"""

DEFAULT_ALERTS_SQL = """
SELECT * FROM (
    SELECT update_id, loan_code, event_time, IF(u.days_past_due >= 90, 'default', 'cure') AS alert,
           lag(u.days_past_due, 1, l.days_past_due) OVER (PARTITION BY loan_code ORDER BY event_time, update_id)
               AS previous_days,
           u.days_past_due
    FROM (SELECT DISTINCT * FROM loan_updates WHERE days_past_due IS NOT NULL) u
    JOIN fact_loans l USING (loan_code)
)
WHERE (previous_days >= 90) != (days_past_due >= 90)
"""

DAILY_ARREARS_SQL = """
SELECT event_time::DATE AS event_date, count(*) AS message_count,
       count(*) FILTER (days_past_due >= 30) AS past_30_count, count(*) FILTER (days_past_due >= 90) AS past_90_count,
       max(days_past_due) AS max_days_past_due,
       count(*) FILTER (received_at > event_time + INTERVAL 24 HOURS) AS late_count
FROM (SELECT DISTINCT * FROM loan_updates) GROUP BY ALL
"""

SCORE_WINDOWS_SQL = f"""
SELECT window_start, model_type, count(*) AS score_count, avg(pd_12m) AS avg_pd_12m,
       count(*) FILTER (pd_12m >= 0.10) AS high_pd_count
FROM (SELECT *, scored_at::DATE - unnest(range(7))::INT AS window_start FROM ({VALID_SCORES_SQL})) GROUP BY ALL
"""

BORROWER_MATCHES_SQL = """
SELECT l.feed_id AS loan_feed_id, b.feed_id AS borrower_feed_id, loan_code, l.borrower_code,
       l.received_at AS loan_received_at, b.received_at AS borrower_received_at
FROM (SELECT DISTINCT * FROM loan_feed ANTI JOIN dim_borrowers USING (borrower_code)) l
LEFT JOIN (SELECT DISTINCT * FROM borrower_feed) b ON b.borrower_code = l.borrower_code
    AND b.received_at BETWEEN l.received_at - INTERVAL 168 HOURS AND l.received_at + INTERVAL 168 HOURS
WHERE l.borrower_code IS NOT NULL
"""
