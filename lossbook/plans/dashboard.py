"""Dashboard queries. They report on the stored tables without recomputing scores or provisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lossbook.jobs import publish
from lossbook.operators import dashboard, sketches, views
from lossbook.sources.inputs import create_local_dataframe, read_table, read_tables
from lossbook.sources.schemas import BORROWERS, LOANS, ECL_SNAPSHOT
from lossbook.sources.warehouse import Warehouse


def portfolio_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Join each loan with its borrower and, where available, its prediction and stored provision."""
    return _query_view(views.PORTFOLIO_OVERVIEW, spark, folder)


def ecl_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the stored ECL snapshot by stage: loan count, EAD, ECL, mean PD, mean LGD and coverage ratio."""
    return _query_view(views.ECL_SUMMARY, spark, folder)


def score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the borrower count, mean PD and mean scorecard points per score band."""
    return _query_view(views.SCORE_DISTRIBUTION, spark, folder)


def top_impaired_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 loans in stages 2 and 3 by stored ECL, with borrower details."""
    return _query_view(views.TOP_IMPAIRED_LOANS, spark, folder)


def publish_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the five reporting views in the session and return their row counts."""
    view_names = publish.publish_views(
        Warehouse.trial_copy(spark, folder, *publish.VIEW_SOURCES)
    )
    return create_local_dataframe(
        spark,
        publish.count_view_rows(spark, view_names).items(),
        "view_name string, row_count bigint",
    )


def staging_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate loan count, EAD and ECL by employment status and stage for the staging heat map."""
    return dashboard.staging_matrix(
        *read_tables(spark, folder, ECL_SNAPSHOT, LOANS, BORROWERS)
    )


def portfolio_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return portfolio-level totals from the stored ECL snapshot."""
    return dashboard.portfolio_totals(*read_tables(spark, folder, ECL_SNAPSHOT, LOANS))


def approx_distinct_borrowers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct borrower counts per origination quarter: total, in arrears and cumulative."""
    return sketches.estimate_distinct_borrowers(read_table(spark, folder, LOANS))


def _query_view(view: views.View, spark: SparkSession, folder: str) -> DataFrame:
    return view.over(*read_tables(spark, folder, *view.tables))
