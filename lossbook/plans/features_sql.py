"""DuckDB SQL for the queries in :mod:`lossbook.plans.features`."""

from lossbook.policy import MODEL_FEATURES

MODELLING_FRAME_SQL = f"""
SELECT loan_id, borrower_code, {", ".join(MODEL_FEATURES.names)}, is_defaulted
FROM fact_loans JOIN dim_borrowers USING (borrower_id)
"""

# Unpivot to one row per loan and feature: numeric features go in ``value``, categorical ones in ``category``.
FEATURE_VALUES_SQL = "UNION ALL".join(f"""
    SELECT loan_id, (is_defaulted = 1)::INT AS bad, year(origination_date)::INT AS origination_year,
           '{name}' AS feature_name, {name if name in MODEL_FEATURES.numeric else "NULL"}::DECIMAL(14,4) AS value,
           {name if name in MODEL_FEATURES.categorical else "NULL"}::VARCHAR AS category
    FROM fact_loans JOIN dim_borrowers USING (borrower_id)
    """ for name in MODEL_FEATURES.names)

BINNED_VALUES_SQL = f"""
SELECT loan_id, bad, origination_year, feature_name,
       coalesce(category, (count(DISTINCT cut_value) FILTER (cut_value <= value))::VARCHAR) AS bin,
       max(cut_value) FILTER (cut_value <= value) AS lower_bound,
       min(cut_value) FILTER (cut_value > value) AS upper_bound
FROM ({FEATURE_VALUES_SQL}) LEFT JOIN feature_cuts USING (feature_name)
GROUP BY loan_id, bad, origination_year, feature_name, category
"""


def _woe_iv_sql(values_sql: str, group_columns: str) -> str:
    return f"""
    SELECT * EXCLUDE (g, b), ln(g / b) AS woe, (g - b) * ln(g / b) AS bin_iv
    FROM (
        SELECT *, greatest(good_count, 0.99) / sum(greatest(good_count, 0.99)) OVER feature AS g,
               greatest(bad_count, 0.99) / sum(greatest(bad_count, 0.99)) OVER feature AS b
        FROM (
            SELECT feature_name, {group_columns}, sum(1 - bad)::BIGINT AS good_count, sum(bad)::BIGINT AS bad_count
            FROM ({values_sql}) GROUP BY ALL
        )
        WINDOW feature AS (PARTITION BY feature_name)
    )
    """


INFORMATION_VALUES_SQL = f"""
SELECT feature_name, count(*) AS value_count, sum(bin_iv) AS information_value,
       CASE WHEN information_value < 0.02 THEN 'Not Predictive' WHEN information_value < 0.10 THEN 'Weak'
            WHEN information_value < 0.30 THEN 'Medium' WHEN information_value <= 0.50 THEN 'Strong'
            ELSE 'Suspiciously High' END AS predictive_power
FROM ({_woe_iv_sql(FEATURE_VALUES_SQL, "value, category")}) GROUP BY feature_name
"""

# Excludes iv_id, whose value is unspecified for new features.
FEATURE_RANKING_SQL = f"""
SELECT *, round(information_value, 4)::DECIMAL(7,4) AS iv_formatted
FROM (
    SELECT feature_name, coalesce(f.information_value::DECIMAL(8,6), s.information_value) AS information_value,
           coalesce(f.predictive_power, s.predictive_power) AS predictive_power
    FROM feature_information_values s FULL JOIN ({INFORMATION_VALUES_SQL}) f USING (feature_name)
)
ORDER BY information_value DESC, feature_name
"""

WOE_TABLE_SQL = _woe_iv_sql(BINNED_VALUES_SQL, "bin, lower_bound, upper_bound")

ENCODED_VALUES_SQL = f"""
SELECT loan_id, feature_name, woe FROM ({BINNED_VALUES_SQL}) JOIN ({WOE_TABLE_SQL}) USING (feature_name, bin)
"""

_WOE_COLUMNS = ", ".join(
    f"max(woe) FILTER (feature_name = '{name}') AS {name}_woe"
    for name in MODEL_FEATURES.names
)
ENCODED_LOANS_SQL = f"""
SELECT loan_id, borrower_code, is_defaulted, {_WOE_COLUMNS}
FROM ({MODELLING_FRAME_SQL}) JOIN ({ENCODED_VALUES_SQL}) USING (loan_id) GROUP BY ALL
"""

SELECTED_FEATURES_SQL = f"""
SELECT feature_name, count(*)::INT AS bin_count, sum(bin_iv) AS information_value,
       (row_number() OVER (ORDER BY sum(bin_iv) DESC, feature_name))::INT AS iv_rank,
       sum(bin_iv) >= 0.02 AS selected
FROM ({WOE_TABLE_SQL}) GROUP BY feature_name
"""

FEATURE_STABILITY_SQL = f"""
WITH counts AS (
    SELECT feature_name, bin, origination_year, count(*) AS loans FROM ({BINNED_VALUES_SQL}) GROUP BY ALL
), base AS (SELECT * FROM counts WHERE origination_year = (SELECT min(origination_year) FROM counts)),
later AS (SELECT * FROM counts ANTI JOIN base USING (origination_year)),
paired AS (
    SELECT feature_name, origination_year, coalesce(l.loans, 0) AS in_year, coalesce(b.loans, 0) AS in_base
    FROM later l FULL JOIN (
        SELECT feature_name, bin, y.origination_year, loans
        FROM base JOIN (SELECT DISTINCT feature_name, origination_year FROM later) y USING (feature_name)
    ) b USING (feature_name, origination_year, bin)
)
SELECT feature_name, origination_year, sum(in_year)::BIGINT AS loan_count, sum(in_base)::BIGINT AS base_count,
       sum((a - e) * ln(a / e)) AS psi
FROM (
    SELECT *, greatest(in_year, 0.99) / sum(greatest(in_year, 0.99)) OVER period AS a,
           greatest(in_base, 0.99) / sum(greatest(in_base, 0.99)) OVER period AS e
    FROM paired WINDOW period AS (PARTITION BY feature_name, origination_year)
) GROUP BY ALL
"""

FEATURE_CORRELATIONS_SQL = f"""
WITH encoded AS ({ENCODED_VALUES_SQL})
SELECT a.feature_name AS feature_a, b.feature_name AS feature_b, count(*) AS loan_count,
       IF(count(DISTINCT a.woe) > 1 AND count(DISTINCT b.woe) > 1, corr(a.woe, b.woe), NULL) AS correlation
FROM encoded a JOIN encoded b ON a.loan_id = b.loan_id AND a.feature_name < b.feature_name GROUP BY 1, 2
"""
