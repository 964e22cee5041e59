"""Tests that streaming results are independent of micro-batch boundaries and failure points."""

from __future__ import annotations

import shutil
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from lossbook.plans import loading_sql, streams_sql
from lossbook.plans.book import RUN_DATE, SCORED_LOAN_TABLES
from lossbook.sources import schemas
from lossbook.sources.drill import FaultInjectingWarehouse
from lossbook.sources.inputs import read_table, stream_table
from lossbook.sources.schemas import (
    BORROWER_FEED,
    BORROWERS,
    LOAN_FEED,
    LOAN_UPDATES,
    LOANS,
    PREDICTIONS,
    SCORE_FEED,
)
from lossbook.streaming import loans, scores, servicing
from tests.awkward_book import FEED_FILES
from tests.support import (
    assert_surrogate_keys_valid,
    assert_frames_equal,
    get_max_shuffle_rows,
    collect_records,
    run_sql,
)

pytestmark = pytest.mark.slow


@pytest.fixture
def deliver(spark, awkward, warehouse, tmp_path):
    """Return a runner that streams one new file per feed at a time, yielding the input directory after each batch.

    The second batch first fails before the write to each table in ``failing_tables``, then runs to completion.
    """
    warehouse.adopt(awkward, *schemas.STORED_TABLES)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for table in schemas.STORED_TABLES:
        shutil.copy(Path(awkward, f"{table.name}.parquet"), input_dir)

    def run_batches(start_stream, feeds, failing_tables):
        for batch_index in range(FEED_FILES):
            for feed in feeds:
                (input_dir / f"{feed.name}.parquet").mkdir(exist_ok=True)
                shutil.copy(
                    Path(awkward, f"{feed.name}.parquet", f"{batch_index}.parquet"),
                    input_dir / f"{feed.name}.parquet",
                )
            sources = [stream_table(spark, str(input_dir), feed) for feed in feeds]
            for table in failing_tables if batch_index == 1 else ():
                with pytest.raises(StreamingQueryException, match="Stopped before"):
                    start_stream(
                        FaultInjectingWarehouse(warehouse, table), *sources
                    ).awaitTermination()
            start_stream(warehouse, *sources).awaitTermination()
            yield str(input_dir)

    return run_batches


def assert_ids_stable(versions, table) -> None:
    id_maps = [
        dict(df.select(*table.key, table.id_column).collect()) for df in versions
    ]
    assert all(
        previous.items() <= current.items()
        for previous, current in zip(id_maps, id_maps[1:])
    )
    assert_surrogate_keys_valid(
        collect_records(versions[-1]),
        collect_records(versions[0]),
        table.id_column,
        *table.key,
    )


def test_loan_load(spark, awkward, warehouse, deliver):
    existing_df = read_table(spark, awkward, LOANS)
    versions = [existing_df]
    for input_dir in deliver(loans.start_loan_load, [LOAN_FEED], [LOANS]):
        versions.append(warehouse.read(LOANS))
        expected = run_sql(input_dir, streams_sql.STREAMED_LOANS_SQL)
        inserted_df = (
            versions[-1]
            .exceptAll(existing_df)
            .join(warehouse.read(loans.LOAN_SOURCES), "loan_code", "full")
        )
        assert_frames_equal(inserted_df.select(*expected.column_names), expected)
    assert_ids_stable(versions, LOANS)
    rejects_sql = f"""SELECT feed_id, outcome AS reject_reason FROM ({loading_sql.loan_messages_sql("FROM dim_borrowers")})
        WHERE outcome NOT IN ('loaded', 'repeat', 'already_stored')"""
    assert_frames_equal(
        warehouse.read(schemas.REJECTED_LOANS).select("feed_id", "reject_reason"),
        run_sql(awkward, rejects_sql),
    )


def test_prediction_upsert(spark, awkward, warehouse, deliver):
    versions = [read_table(spark, awkward, PREDICTIONS)]
    for input_dir in deliver(
        partial(scores.start_prediction_upsert, run_date=RUN_DATE),
        [SCORE_FEED],
        [PREDICTIONS],
    ):
        versions.append(warehouse.read(PREDICTIONS))
        assert_frames_equal(
            versions[-1].drop("pred_id", "created_at"),
            run_sql(input_dir, loading_sql.MERGED_PREDICTIONS_SQL),
        )
    assert_ids_stable(versions, PREDICTIONS)


@pytest.mark.parametrize(
    ("start", "feed", "table", "query"),
    [
        (
            scores.start_score_monitor,
            SCORE_FEED,
            scores.SCORE_WINDOWS,
            streams_sql.SCORE_WINDOWS_SQL,
        ),
        (
            servicing.start_provision_refresh,
            LOAN_UPDATES,
            servicing.LIVE_PROVISIONS,
            streams_sql.LIVE_PROVISIONS_SQL,
        ),
        (
            servicing.start_default_alerts,
            LOAN_UPDATES,
            servicing.DEFAULT_ALERTS,
            streams_sql.DEFAULT_ALERTS_SQL,
        ),
        (
            servicing.start_daily_arrears,
            LOAN_UPDATES,
            servicing.DAILY_ARREARS,
            streams_sql.DAILY_ARREARS_SQL,
        ),
    ],
    ids=["score monitor", "provision refresh", "default alerts", "daily arrears"],
)
def test_table_is_current_after_each_batch(
    warehouse, deliver, large_data_plans, start, feed, table, query
):
    for input_dir in deliver(start, [feed], [table]):
        assert_frames_equal(warehouse.read(table), run_sql(input_dir, query))


def test_borrower_match(warehouse, deliver, large_data_plans):
    failing_tables = [
        loans.BORROWER_ARRIVALS,
        loans.MATCHED_LOANS,
        loans.UNMATCHED_LOANS,
    ]
    for input_dir in deliver(
        loans.start_borrower_match, [LOAN_FEED, BORROWER_FEED], failing_tables
    ):
        assert_frames_equal(
            loans.read_borrower_matches(warehouse),
            run_sql(input_dir, streams_sql.BORROWER_MATCHES_SQL),
        )


@pytest.mark.parametrize(
    ("start", "feeds", "tables"),
    [
        (
            loans.start_loan_load,
            [LOAN_FEED],
            [LOANS, BORROWERS, loans.LOAN_SOURCES, schemas.REJECTED_LOANS],
        ),
        (scores.start_prediction_upsert, [SCORE_FEED], [PREDICTIONS]),
        (
            servicing.start_provision_refresh,
            [LOAN_UPDATES],
            [*SCORED_LOAN_TABLES, servicing.LIVE_PROVISIONS],
        ),
        (
            servicing.start_default_alerts,
            [LOAN_UPDATES],
            [LOANS, servicing.ARREARS_REPORTS, servicing.DEFAULT_ALERTS],
        ),
        (
            loans.start_borrower_match,
            [LOAN_FEED, BORROWER_FEED],
            [
                BORROWERS,
                loans.LOAN_ARRIVALS,
                loans.BORROWER_ARRIVALS,
                loans.MATCHED_LOANS,
                loans.UNMATCHED_LOANS,
            ],
        ),
    ],
    ids=[
        "loan load",
        "prediction upsert",
        "provision refresh",
        "default alerts",
        "borrower match",
    ],
)
def test_micro_batches_avoid_full_table_shuffles(
    spark, awkward, warehouse, large_data_plans, monkeypatch, start, feeds, tables
):
    warehouse.adopt(awkward, *SCORED_LOAN_TABLES)
    for table in tables:
        padding_exprs = (
            f"{'id' if name.endswith(('_id', '_code')) else 'NULL'} AS {name}"
            for name in table.columns
        )
        warehouse.append(
            table,
            spark.range(100_000, 120_000, numPartitions=1).selectExpr(*padding_exprs),
        )
    shuffle_row_counts = []
    original_write = DataFrameWriter.parquet

    def record_shuffle_and_write(writer: DataFrameWriter, path: str) -> None:
        if writer._df.sparkSession is spark:
            shuffle_row_counts.append(get_max_shuffle_rows(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_shuffle_and_write)
    stream = start(
        warehouse,
        *(stream_table(spark, awkward, feed, files_per_batch=1) for feed in feeds),
    )
    stream.awaitTermination()
    assert (
        stream.lastProgress.batchId >= FEED_FILES - 1
        and 0 < max(shuffle_row_counts) < 10_000
    )


def test_processing_time_trigger_reads_files_in_micro_batches(
    spark, awkward, warehouse
):
    updates_df = stream_table(spark, awkward, LOAN_UPDATES, files_per_batch=1)
    stream = servicing.start_daily_arrears(warehouse, updates_df, every="1 second")
    try:
        stream.processAllAvailable()
        assert "rocksdbGetCount" in stream.lastProgress.stateOperators[0].customMetrics
        assert stream.isActive and stream.lastProgress.batchId >= FEED_FILES - 1
    finally:
        stream.stop()
    assert_frames_equal(
        warehouse.read(servicing.DAILY_ARREARS),
        run_sql(awkward, streams_sql.DAILY_ARREARS_SQL),
    )
