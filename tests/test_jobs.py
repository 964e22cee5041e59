"""Tests for warehouse state after batch jobs: initial runs, reruns and failure recovery."""

from __future__ import annotations

import logging
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from lossbook.jobs import load, maintenance, publish, runs
from lossbook.operators.views import VIEWS
from lossbook.plans import book, loading_sql, provisions_sql
from lossbook.plans.book import RUN_DATE
from lossbook.plans.runs import resume_after_stop
from lossbook.sources import schemas
from lossbook.sources.drill import InjectedFailure, FaultInjectingWarehouse
from lossbook.sources.inputs import read_table, read_tables
from lossbook.sources.schemas import (
    BORROWER_FEED,
    BORROWERS,
    LOAN_FEED,
    LOANS,
    PREDICTIONS,
    SCORE_FEED,
    ECL_SNAPSHOT,
)
from lossbook.sources.warehouse import MissingTableError, Warehouse
from tests.support import assert_frames_equal, make_table_df, run_sql

pytestmark = pytest.mark.slow


@pytest.fixture
def stocked(warehouse, awkward) -> Warehouse:
    warehouse.adopt(awkward, *schemas.STORED_TABLES)
    return warehouse


def run_warehouse_sql(warehouse: Warehouse, data_dir: str, query: str):
    """Run a DuckDB query against the current warehouse tables."""
    return run_sql(
        data_dir,
        query,
        **{table.name: warehouse.read(table) for table in book.SCORED_LOAN_TABLES},
    )


def assert_idempotent(warehouse: Warehouse, tables, run_job) -> None:
    snapshots = [warehouse.read(table).toArrow() for table in tables]
    run_job()
    for table, snapshot in zip(tables, snapshots, strict=True):
        assert_frames_equal(warehouse.read(table), snapshot)


def test_load_preserves_existing_rows_quarantines_invalid_rows_and_is_idempotent(
    spark, awkward, stocked
):
    feeds = read_tables(spark, awkward, BORROWER_FEED, LOAN_FEED)
    load.load_portfolio(stocked, *feeds)

    for table in (BORROWERS, LOANS):
        existing_df = read_table(spark, awkward, table)
        inserted_df = stocked.read(table).exceptAll(existing_df)
        assert existing_df.exceptAll(stocked.read(table)).isEmpty()
        assert (
            inserted_df.count() > 0
            and inserted_df.filter(
                f"created_at IS NULL OR {table.id_column} <= 5000"
            ).isEmpty()
        )
    rejects_sql = f"""SELECT feed_id, outcome AS reject_reason FROM ({loading_sql.LOAN_OUTCOMES_SQL})
        WHERE outcome NOT IN ('loaded', 'repeat', 'already_stored')"""
    rejected_borrower_count = stocked.read(schemas.REJECTED_BORROWERS).count()

    assert_idempotent(
        stocked, [BORROWERS, LOANS], lambda: load.load_portfolio(stocked, *feeds)
    )
    assert_frames_equal(
        stocked.read(schemas.REJECTED_LOANS).select("feed_id", "reject_reason"),
        run_sql(awkward, rejects_sql),
    )
    assert (
        stocked.read(schemas.REJECTED_BORROWERS).count() == rejected_borrower_count > 0
    )


def test_initial_load_creates_borrower_table(spark, warehouse):
    valid_row = dict(
        borrower_code="A",
        age=30,
        employment_status="",
        annual_income=2.675,
        debt_to_income_ratio=0.00005,
    )
    valid_row["credit_score_bureau"] = 0
    feed_rows = [
        dict(valid_row, feed_id=1, age=2**31, employment_status="x" * 51),
        dict(valid_row, feed_id=3, age=31),
        dict(valid_row, feed_id=2),
        dict(valid_row, feed_id=4, borrower_code=None),
    ]
    load.load_borrowers(
        warehouse, make_table_df(spark, BORROWER_FEED, feed_rows + feed_rows)
    )
    assert warehouse.read(BORROWERS).schema == BORROWERS.schema
    assert [row[:-1] for row in warehouse.read(BORROWERS).collect()] == [
        (1, "A", 30, "", Decimal("2.68"), Decimal("0.0001"), 0)
    ]
    quarantine_df = warehouse.read(schemas.REJECTED_BORROWERS).select(
        "feed_id", "reject_reason", "faulty_columns"
    )
    assert sorted(map(tuple, quarantine_df.collect())) == [
        (1, "too_long", "age,employment_status"),
        (4, "missing_value", "borrower_code"),
    ]


def test_loan_updates_preserve_other_columns_and_are_idempotent(
    spark, awkward, stocked
):
    def apply_updates() -> None:
        maintenance.apply_loan_updates(
            stocked, read_table(spark, awkward, schemas.LOAN_UPDATES)
        )

    servicing_columns = (
        "current_balance",
        "collateral_value",
        "days_past_due",
        "is_defaulted",
    )
    original_df = stocked.read(LOANS)
    apply_updates()
    assert_frames_equal(
        stocked.read(LOANS).drop(*servicing_columns),
        original_df.drop(*servicing_columns),
    )
    assert_idempotent(stocked, [LOANS], apply_updates)


def test_loan_updates_handle_out_of_order_batches(spark, awkward):
    updates_df = read_table(spark, awkward, schemas.LOAN_UPDATES)
    is_recent = F.expr("event_time >= '2024-11-15'")
    expected = run_sql(awkward, loading_sql.UPDATED_LOANS_SQL).drop_columns(
        ["update_count", "last_event_time"]
    )
    for batch_filters in ((is_recent, ~is_recent), (~is_recent, is_recent)):
        warehouse = Warehouse.trial_copy(spark, awkward, LOANS)
        for batch_filter in batch_filters:
            maintenance.apply_loan_updates(warehouse, updates_df.filter(batch_filter))
        assert_frames_equal(
            warehouse.read(LOANS).select(*expected.column_names), expected
        )


def test_borrower_removal_cascades_to_applied_updates_and_opening_values(
    spark, awkward, stocked
):
    maintenance.apply_loan_updates(
        stocked, read_table(spark, awkward, schemas.LOAN_UPDATES)
    )
    join_keys = {
        schemas.APPLIED_UPDATES: "loan_code",
        schemas.OPENING_VALUES: "loan_id",
    }
    original_dfs = {table: stocked.read(table) for table in (LOANS, *join_keys)}
    maintenance.remove_borrowers(
        stocked, read_table(spark, awkward, schemas.BORROWER_REMOVALS)
    )
    removed_df = original_dfs[LOANS].subtract(stocked.read(LOANS))
    for table, key in join_keys.items():
        assert_frames_equal(
            stocked.read(table),
            table.conform(original_dfs[table].join(removed_df, key, "left_anti")),
        )
        assert stocked.read(table).count() < original_dfs[table].count()


def test_failed_borrower_removal_completes_on_rerun(spark, awkward, stocked):
    requests_df = read_table(spark, awkward, schemas.BORROWER_REMOVALS)
    for table in (LOANS, BORROWERS):
        with pytest.raises(InjectedFailure):
            maintenance.remove_borrowers(
                FaultInjectingWarehouse(stocked, table), requests_df
            )
    maintenance.remove_borrowers(stocked, requests_df)
    for table in (BORROWERS, LOANS, ECL_SNAPSHOT):
        remaining_ids_sql = f"SELECT row_id FROM ({loading_sql.CASCADE_DELETE_SQL}) WHERE table_name = '{table.name}'"
        assert_frames_equal(
            stocked.read(table),
            run_sql(
                awkward,
                f"FROM {table.name} WHERE {table.id_column} IN ({remaining_ids_sql})",
            ),
        )


@pytest.mark.parametrize("database", [None, "risk_reports"])
def test_views_reflect_writes_from_another_session(
    spark, stocked, large_data_plans, database
):
    publish.publish_views(stocked, database)
    view_names = publish.publish_views(stocked, database)
    assert [spark.table(name).count() for name in (view_names[1], view_names[4])] == [
        5,
        4,
    ]
    writer = Warehouse(spark.newSession(), stocked.root)
    writer.upsert(
        PREDICTIONS,
        writer.read(PREDICTIONS)
        .filter("pred_id < 200")
        .withColumn("scorecard_points", F.lit(1)),
    )
    writer.replace(ECL_SNAPSHOT, writer.read(ECL_SNAPSHOT).filter("ifrs9_stage = 2"))
    writer.append(
        schemas.FEATURE_INFORMATION_VALUES,
        make_table_df(
            spark,
            schemas.FEATURE_INFORMATION_VALUES,
            [dict(iv_id=99, feature_name="new")],
        ),
    )
    for name, view in zip(view_names, VIEWS, strict=True):
        assert_frames_equal(
            spark.table(name), view.over(*map(writer.read, view.tables))
        )
    assert [spark.table(name).count() for name in (view_names[1], view_names[4])] == [
        1,
        5,
    ]
    assert spark.catalog.getTable(view_names[0]).isTemporary == (database is None)


def test_view_is_current_and_ignores_superseded_files_after_post_commit_failure(
    spark, stocked
):
    class FailAfterCommitWarehouse(Warehouse):
        def _commit(self, table, manifest) -> None:
            super()._commit(table, manifest)
            raise InjectedFailure

    stocked.replace(ECL_SNAPSHOT, stocked.read(ECL_SNAPSHOT))
    summary_view = publish.publish_views(stocked, "interrupted")[1]
    with pytest.raises(InjectedFailure):
        FailAfterCommitWarehouse(spark, stocked.root).replace(
            ECL_SNAPSHOT, stocked.read(ECL_SNAPSHOT).filter("ifrs9_stage = 3")
        )
    superseded_dirs = [Path(urlparse(path).path) for path in stocked.superseded()]
    # Corrupt the superseded files so that any attempt to read them fails.
    for file in (file for path in superseded_dirs for file in path.glob("*.parquet")):
        file.write_bytes(b"not Parquet")
    assert len(superseded_dirs) == 1 and [
        row.ifrs9_stage for row in spark.table(summary_view).collect()
    ] == [3]


def test_table_is_writable_after_its_views_are_dropped(spark, stocked):
    publish.publish_views(stocked, "short_lived")
    spark.sql("DROP DATABASE short_lived CASCADE")
    stocked.replace(ECL_SNAPSHOT, make_table_df(spark, ECL_SNAPSHOT, []))
    assert stocked.read(ECL_SNAPSHOT).isEmpty()


def test_publish_error_includes_missing_table_name(warehouse, awkward):
    warehouse.adopt(
        awkward, *book.SCORED_LOAN_TABLES, schemas.FEATURE_INFORMATION_VALUES
    )
    with pytest.raises(MissingTableError, match="fact_ecl_impairment"):
        publish.publish_views(warehouse)


def test_period_end_run_writes_each_table_atomically_and_recovers_from_failure(
    spark, awkward, stocked
):
    feeds = read_tables(spark, awkward, BORROWER_FEED, LOAN_FEED, SCORE_FEED)
    committed_dfs = {}
    for committed_table, failing_table in ((BORROWERS, LOANS), (LOANS, ECL_SNAPSHOT)):
        with pytest.raises(InjectedFailure):
            runs.period_end_run(
                FaultInjectingWarehouse(stocked, failing_table), *feeds, RUN_DATE
            )
        assert_frames_equal(
            stocked.read(failing_table), read_table(spark, awkward, failing_table)
        )
        committed_dfs[committed_table] = stocked.read(committed_table)
    runs.period_end_run(stocked, *feeds, RUN_DATE)

    for table, df in committed_dfs.items():
        assert_frames_equal(stocked.read(table), df)
    expected_predictions = run_sql(awkward, loading_sql.MERGED_PREDICTIONS_SQL)
    assert_frames_equal(
        stocked.read(PREDICTIONS).drop("pred_id", "created_at"), expected_predictions
    )
    snapshot_df = stocked.read(ECL_SNAPSHOT).drop("ecl_id", "created_at")
    for df, query in (
        (snapshot_df, provisions_sql.SNAPSHOT_SQL),
        (stocked.read(schemas.STAGING_REPORT), provisions_sql.STAGING_REPORT_SQL),
        (stocked.read(schemas.TOP_EXPOSURES_REPORT), provisions_sql.TOP_EXPOSURES_SQL),
    ):
        assert_frames_equal(
            df,
            run_warehouse_sql(stocked, awkward, query),
            ordered=df is not snapshot_df,
        )
    view_df = spark.table("vw_ifrs9_ecl_summary")
    report_df = stocked.read(schemas.STAGING_REPORT)
    assert_frames_equal(view_df.select("total_ecl"), report_df.select("total_ecl"))

    snapshot_by_code_df = (
        stocked.read(LOANS)
        .select("loan_id", "loan_code")
        .join(snapshot_df, "loan_id")
        .drop("loan_id")
    )
    assert_frames_equal(resume_after_stop(spark, awkward), snapshot_by_code_df)
