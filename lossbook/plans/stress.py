"""Stress testing and scenario analysis queries for provisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lossbook.models.economy import fit_default_rate, build_planner_outlook
from lossbook.operators import breakeven, macro, stress
from lossbook.operators.scores import latest_model_scores
from lossbook.plans import book
from lossbook.sources.inputs import read_table, read_tables
from lossbook.sources.schemas import LOANS, MACRO, MACRO_SCENARIOS, SCORE_FEED


def haircut_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute provisions per stage at collateral haircuts from 0% to 50%."""
    return stress.compute_haircut_sensitivity(book.scored_loans(spark, folder))


def breakeven_haircut(spark: SparkSession, folder: str) -> DataFrame:
    """Find the smallest haircut per stage that increases provisions by at least 10%."""
    return breakeven.breakeven_haircut(book.scored_loans(spark, folder))


def pd_stress_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute stages and provisions with all PDs scaled by stress factors from 1 to 3."""
    return stress.run_pd_stress(book.scored_loans(spark, folder))


def remaining_term_ecl(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each loan's ECL over its remaining term with the baseline that uses the stored lifetime PD."""
    return stress.compute_remaining_term_ecl(
        book.scored_loans(spark, folder), book.RUN_DATE
    )


def discounted_ecl(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each loan's ECL over its amortising balance, discounted at the loan's interest rate."""
    return stress.discounted_ecl(book.scored_loans(spark, folder), book.RUN_DATE)


def challenger_provision(spark: SparkSession, folder: str) -> DataFrame:
    """Compare current stages and provisions with those under each challenger model, for the loans it covers."""
    model_scores = latest_model_scores(read_table(spark, folder, SCORE_FEED))
    return stress.compare_challenger_provisions(
        *read_tables(spark, folder, *book.SCORED_LOAN_TABLES), model_scores
    )


def default_contagion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the provision impact of cross-default for each borrower with over 20% of their exposure in default."""
    return stress.compute_default_contagion(book.scored_loans(spark, folder))


def loans_with_macro(spark: SparkSession, folder: str) -> DataFrame:
    """Join each loan to the latest macroeconomic record as of its origination date."""
    loans, macro_records = read_tables(spark, folder, LOANS, MACRO)
    return macro.with_macro(
        loans.select("loan_id", "origination_date", "is_defaulted"), macro_records
    )


def macro_scenario_ecl(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ECL under four macroeconomic scenarios, plus the probability-weighted ECL."""
    outlook = macro.scenario_outlook(read_table(spark, folder, MACRO), book.RUN_DATE)
    return macro.scenario_ecl(book.scored_loans(spark, folder), outlook)


def planned_scenario_ecl(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ECL under each planner scenario, with macroeconomic effects fitted on historical defaults."""
    model = fit_default_rate(book.load_monthly_defaults(spark, folder))
    outlook = build_planner_outlook(
        *read_tables(spark, folder, MACRO_SCENARIOS, MACRO), model, book.RUN_DATE
    )
    return macro.scenario_ecl(book.scored_loans(spark, folder), outlook)
