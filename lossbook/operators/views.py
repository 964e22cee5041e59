"""The five reporting views. They are SQL, so that a catalog can store them and dashboards can query them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lossbook.functions.impairment import stage_name_sql
from lossbook.functions.scoring import score_band_sql
from lossbook.operators.joins import SALT_COLUMN, HotKeys
from lossbook.operators.provisioning import TOP_EXPOSURES_LIMIT
from lossbook.sources.schemas import (
    BORROWERS,
    FEATURE_INFORMATION_VALUES,
    LOANS,
    PREDICTIONS,
    ECL_SNAPSHOT,
    Table,
)


@dataclass(frozen=True)
class View:
    """A query with a placeholder for each of its tables, and for the salts of the loan-borrower join."""

    name: str
    tables: tuple[Table, ...]
    template: str

    def sql(self, relations: Mapping[Table, str], hot: HotKeys) -> str:
        """The query over the given SQL names of its tables."""
        names = {table.name: relations[table] for table in self.tables}
        return self.template.format(
            **names, one_salt=hot.one_salt_sql("loan_id"), all_salts=hot.all_salts_sql()
        )

    def over(self, *frames: DataFrame) -> DataFrame:
        """The view's rows for DataFrames given in the order of ``tables``, without publishing anything."""
        rows = dict(zip(self.tables, frames, strict=True))
        hot = (
            find_hot_borrower_keys(rows[LOANS])
            if LOANS in rows
            else HotKeys("borrower_id")
        )
        query = self.sql({table: f"{{{table.name}}}" for table in rows}, hot)
        return frames[0].sparkSession.sql(
            query, **{table.name: frame for table, frame in rows.items()}
        )


def find_hot_borrower_keys(loans: DataFrame) -> HotKeys:
    """The borrowers whose loans a view spreads over tasks. A view stays right when they change."""
    return HotKeys.find(loans, "borrower_id")


def _rounded_quotient_sql(dividend: str, divisor: str, digits: int) -> str:
    """SQL for an exactly rounded quotient, null on a zero divisor.

    Decimal division and ``avg`` round their result, and rounding that again can go the wrong way. Cutting
    the quotient off after one further digit cannot.
    """
    shift = 10 ** (digits + 1)
    return (
        f"round(({dividend} * {shift} DIV nullif({divisor}, 0)) / {shift}BD, {digits})"
    )


def _rounded_mean_sql(value: str, digits: int) -> str:
    return _rounded_quotient_sql(
        f"sum(CAST({value} AS decimal(18,6)))", "count(*)", digits
    )


# All four tables grow with the book, so none is broadcast, and loans and borrowers are each shuffled twice. Only the
# second shuffle needs the salt. There, columns with few different values stand side by side, which compresses better.
PORTFOLIO_OVERVIEW = View(
    "vw_credit_portfolio_overview",
    (LOANS, BORROWERS, PREDICTIONS, ECL_SNAPSHOT),
    f"""
    WITH provisions AS (SELECT loan_id, ifrs9_stage, lgd, ecl_amount FROM {{fact_ecl_impairment}}),
    loans AS (
        SELECT loan_code, {{one_salt}}, is_defaulted, days_past_due, ifrs9_stage, term_months, interest_rate_pct,
               loan_amount, collateral_value, lgd, current_balance, ecl_amount, loan_id, borrower_id
        FROM {{fact_loans}} LEFT JOIN provisions USING (loan_id)
    ),
    borrowers AS (
        SELECT b.borrower_code, employment_status, {{all_salts}}, age, credit_score_bureau, debt_to_income_ratio,
               annual_income, scorecard_points, pd_12m, pd_lifetime, borrower_id
        FROM {{dim_borrowers}} b LEFT JOIN {{pd_model_predictions}} p ON p.borrower_code = b.borrower_code
    )
    SELECT loan_id, loan_code, borrower_code, age, employment_status, annual_income, debt_to_income_ratio,
           credit_score_bureau, loan_amount, interest_rate_pct, term_months, collateral_value,
           current_balance AS ead, days_past_due, is_defaulted, pd_12m, pd_lifetime, scorecard_points,
           ifrs9_stage, lgd, ecl_amount, {stage_name_sql("ifrs9_stage")} AS ifrs9_stage_name
    FROM loans JOIN borrowers USING (borrower_id, {SALT_COLUMN})
    """,
)

ECL_SUMMARY = View(
    "vw_ifrs9_ecl_summary",
    (ECL_SNAPSHOT,),
    f"""
    SELECT ifrs9_stage, {stage_name_sql("ifrs9_stage")} AS ifrs9_stage_name,
           count(*) AS loan_count, sum(ead) AS total_ead, sum(ecl_amount) AS total_ecl,
           CAST({_rounded_mean_sql("pd_12m", 6)} AS decimal(8,6)) AS avg_pd_12m,
           CAST({_rounded_mean_sql("lgd", 4)} AS decimal(6,4)) AS avg_lgd,
           CAST({_rounded_quotient_sql("100 * sum(ecl_amount)", "sum(ead)", 4)} AS decimal(20,4))
               AS coverage_ratio_pct
    FROM {{fact_ecl_impairment}} GROUP BY ifrs9_stage ORDER BY ifrs9_stage
    """,
)

SCORE_DISTRIBUTION = View(
    "vw_scorecard_distribution",
    (PREDICTIONS,),
    f"""
    SELECT {score_band_sql("scorecard_points")} AS score_band, count(*) AS borrower_count,
           CAST({_rounded_mean_sql("100 * pd_12m", 2)} AS decimal(8,2)) AS avg_pd_12m_pct,
           CAST({_rounded_mean_sql("scorecard_points", 0)} AS int) AS avg_scorecard_points
    FROM {{pd_model_predictions}} GROUP BY score_band ORDER BY score_band
    """,
)

# A left join cannot broadcast its kept side, so the few largest loans first fetch their points by an inner join.
# Both uses of 'largest' take the whole row, and therefore share its scans and shuffles.
TOP_IMPAIRED_LOANS = View(
    "vw_top_impaired_loans",
    (LOANS, BORROWERS, PREDICTIONS, ECL_SNAPSHOT),
    f"""
    WITH impaired AS (
        SELECT ecl_id, loan_code, borrower_id, days_past_due, ifrs9_stage, ead, ecl_amount,
               CAST(100 * pd_12m AS decimal(8,2)) AS pd_12m_pct, CAST(100 * lgd AS decimal(8,2)) AS lgd_pct,
               {{one_salt}}
        FROM {{fact_ecl_impairment}} JOIN {{fact_loans}} USING (loan_id) WHERE ifrs9_stage > 1
    ),
    borrowers AS (SELECT borrower_id, borrower_code, employment_status, {{all_salts}} FROM {{dim_borrowers}}),
    largest AS (
        SELECT struct(*) AS loan FROM (
            SELECT * FROM impaired JOIN borrowers USING (borrower_id, {SALT_COLUMN})
            ORDER BY ecl_amount DESC, loan_code, ecl_id LIMIT {TOP_EXPOSURES_LIMIT}
        )
    ),
    scored AS (
        SELECT /*+ BROADCAST(largest) */ loan, scorecard_points
        FROM largest JOIN {{pd_model_predictions}} p ON p.borrower_code = loan.borrower_code
    ),
    detailed AS (SELECT /*+ BROADCAST(scored) */ loan.*, scorecard_points FROM largest LEFT JOIN scored USING (loan))
    SELECT loan_code, borrower_code, employment_status, ifrs9_stage, days_past_due, scorecard_points, ead,
           pd_12m_pct, lgd_pct, ecl_amount
    FROM detailed
    ORDER BY ecl_amount DESC, loan_code LIMIT {TOP_EXPOSURES_LIMIT}
    """,
)

FEATURE_RANKING = View(
    "vw_feature_iv_rankings",
    (FEATURE_INFORMATION_VALUES,),
    """
    SELECT iv_id, feature_name, information_value, predictive_power,
           CAST(information_value AS decimal(7,4)) AS iv_formatted
    FROM {feature_information_values} ORDER BY information_value DESC, feature_name
    """,
)

VIEWS = (
    PORTFOLIO_OVERVIEW,
    ECL_SUMMARY,
    SCORE_DISTRIBUTION,
    TOP_IMPAIRED_LOANS,
    FEATURE_RANKING,
)
