"""Queries that run end-to-end pipelines on a scratch copy of the warehouse."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.functions.numeric import money_sum
from lossbook.jobs.features import build_woe_dataset
from lossbook.jobs.maintenance import apply_loan_updates
from lossbook.jobs.predictions import trained_model
from lossbook.jobs.provisions import provision_book
from lossbook.jobs.runs import full_run, period_end_run
from lossbook.models.split import with_split
from lossbook.operators.views import PORTFOLIO_OVERVIEW, find_hot_borrower_keys
from lossbook.plans.book import RUN_DATE, SCORED_LOAN_TABLES
from lossbook.policy import MODEL_FEATURES
from lossbook.sources import schemas
from lossbook.sources.csv_files import read_csv_header, read_csv
from lossbook.sources.drill import run_until_commit
from lossbook.sources.inputs import create_local_dataframe, read_table, read_tables
from lossbook.sources.schemas import (
    BORROWER_FEED,
    FEATURE_INFORMATION_VALUES,
    LOAN_FEED,
    LOANS,
    SCORE_FEED,
    ECL_SNAPSHOT,
    Table,
)
from lossbook.sources.scratch import materialize, scratch_path
from lossbook.sources.warehouse import Warehouse

# Column summed for each exported file's control total, which consumers use for reconciliation.
_CONTROL_COLUMNS = {
    schemas.WOE_DATASET: "is_defaulted",
    schemas.STAGING_REPORT: "total_ecl",
    schemas.TOP_EXPOSURES_REPORT: "ecl_amount",
}


def end_to_end_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline with retraining and return each loan's PDs, stage and provision from the published overview."""
    warehouse = Warehouse.trial_copy(
        spark, folder, *SCORED_LOAN_TABLES, FEATURE_INFORMATION_VALUES
    )
    full_run(warehouse, *read_tables(spark, folder, BORROWER_FEED, LOAN_FEED), RUN_DATE)
    loan_columns = (
        "loan_code",
        "borrower_code",
        "days_past_due",
        "is_defaulted",
        "ead",
        "lgd",
    )
    risk_columns = (
        "pd_12m",
        "pd_lifetime",
        "scorecard_points",
        "ifrs9_stage",
        "ecl_amount",
    )
    return spark.table(PORTFOLIO_OVERVIEW.name).select(*loan_columns, *risk_columns)


def monotone_scorecard_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline with monotonic bins fitted on the training set only.

    Return each loan's encoded features, scores and provision.
    """
    warehouse = Warehouse.trial_copy(
        spark, folder, *SCORED_LOAN_TABLES, FEATURE_INFORMATION_VALUES
    )
    full_run(
        warehouse,
        *read_tables(spark, folder, BORROWER_FEED, LOAN_FEED),
        RUN_DATE,
        monotone=True,
        train_only=True,
    )
    encoded_loans = with_split(
        materialize(warehouse.read(schemas.WOE_DATASET).drop("borrower_code"))
    )
    scored_loans = (
        trained_model(warehouse).score(encoded_loans, "loan_pd").drop("is_defaulted")
    )
    loan_columns = (
        "loan_code",
        "borrower_code",
        "days_past_due",
        "is_defaulted",
        "split",
        *MODEL_FEATURES.encoded,
    )
    risk_columns = (
        "loan_pd",
        "pd_12m",
        "pd_lifetime",
        "scorecard_points",
        "ead",
        "lgd",
        "ifrs9_stage",
        "ecl_amount",
    )
    return (
        spark.table(PORTFOLIO_OVERVIEW.name)
        .join(scored_loans, "loan_id")
        .select(*loan_columns, *risk_columns)
    )


def deliver_audit_files(spark: SparkSession, folder: str) -> DataFrame:
    """Export the three audit CSVs to fixed paths before and after applying the servicing updates.

    Return the row counts and control totals that an external consumer would see after each export.
    """
    export_dir = scratch_path(spark)
    paths = {file: f"{export_dir}/{file.name}" for file in schemas.EXPORTED_TABLES}
    warehouse = Warehouse(spark, scratch_path(spark), paths)
    warehouse.adopt(folder, *SCORED_LOAN_TABLES, FEATURE_INFORMATION_VALUES)
    # Servicing updates never change a loan's borrower, so both exports can use the same hot keys.
    hot_keys = find_hot_borrower_keys(warehouse.read(LOANS))

    def export_files(delivery_number: int) -> list[tuple]:
        build_woe_dataset(warehouse, hot=hot_keys)
        provision_book(warehouse, RUN_DATE, hot=hot_keys)
        return [
            (delivery_number, file.name, *_compute_control_totals(spark, file, path))
            for file, path in paths.items()
        ]

    initial_totals = export_files(1)
    apply_loan_updates(warehouse, read_table(spark, folder, schemas.LOAN_UPDATES))
    schema = (
        "delivery int, file_name string, row_count bigint, control_total decimal(22,2)"
    )
    return create_local_dataframe(spark, initial_totals + export_files(2), schema)


def resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Exercise failure recovery: interrupt a period-end run twice, resume it and return the ECL snapshot.

    The first failure is injected between the borrower and loan commits, the second just before the
    completed snapshot would replace the previous one.
    """
    warehouse = Warehouse.trial_copy(
        spark, folder, *SCORED_LOAN_TABLES, ECL_SNAPSHOT, FEATURE_INFORMATION_VALUES
    )
    feeds = read_tables(spark, folder, BORROWER_FEED, LOAN_FEED, SCORE_FEED)

    def run_pipeline(target: Warehouse) -> None:
        period_end_run(target, *feeds, RUN_DATE, run_id="drill")

    for table in (LOANS, ECL_SNAPSHOT):
        run_until_commit(warehouse, table, run_pipeline)
    run_pipeline(warehouse)
    loan_codes = warehouse.read(LOANS).select("loan_id", "loan_code")
    return loan_codes.join(warehouse.read(ECL_SNAPSHOT), "loan_id").drop(
        "loan_id", "ecl_id", "created_at"
    )


def _compute_control_totals(
    spark: SparkSession, file: Table, path: str
) -> tuple[int, Decimal]:
    """Read an exported CSV independently of the warehouse and return its row count and control total."""
    if read_csv_header(spark, path) != list(file.columns):
        raise ValueError(f"{path} does not have the columns of {file.name}")
    return tuple(
        read_csv(spark, path, file.schema)
        .agg(F.count("*"), money_sum(_CONTROL_COLUMNS[file]))
        .first()
    )
