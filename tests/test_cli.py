"""Tests that the CLI runs each job with the given options."""

from __future__ import annotations

from datetime import date

import pytest

from lossbook.cli import main
from lossbook.plans import book_sql, dashboard_sql, provisions_sql, streams_sql
from lossbook.sources import schemas
from lossbook.streaming.servicing import DAILY_ARREARS
from tests.support import assert_frames_equal, run_sql


@pytest.mark.slow
def test_pipeline_runs_end_to_end(spark, small, warehouse, tmp_path, capsys):
    def run_cli(*args: str) -> int:
        return main([*args, "--warehouse", warehouse.root])

    for args in (
        ("init", "--input", small),
        ("load", "--input", small),
        ("apply-updates", "--input", small),
        ("remove-borrowers", "--input", small),
        ("compact",),
        ("features",),
        ("train", "--no-benchmark"),
        ("merge-scores", "--input", small),
        (
            "provision",
            "--run-date",
            "2025-01-31",
            "--haircut",
            "0.3",
            "--staging-path",
            str(tmp_path / "audit"),
        ),
        ("backfill", "--input", small, "--dates", "2024-10-31"),
        ("publish", "--database", "cli_reports"),
        ("stream-arrears", "--input", small),
    ):
        assert run_cli(*args) == 0

    tables = {table.name: warehouse.read(table) for table in schemas.STORED_TABLES}
    expected = run_sql(
        small,
        f"SELECT loan_id, ecl_amount FROM ({book_sql.provisions_sql(haircut='0.3')})",
        **tables,
    )
    assert_frames_equal(
        spark.table("cli_reports.vw_credit_portfolio_overview").select(
            "loan_id", "ecl_amount"
        ),
        expected,
    )
    assert warehouse.read(schemas.ECL_SNAPSHOT).first().calc_date == date(2025, 1, 31)
    assert spark.read.csv(str(tmp_path / "audit"), header=True).count() == 3
    october_sql = f"SELECT loan_id, ead FROM ({provisions_sql.PROVISION_HISTORY_SQL}) WHERE calc_date = '2024-10-31'"
    comparison_sql = f"SELECT bool_and(ours.ead = october.ead) FROM ours JOIN ({october_sql}) october USING (loan_id)"
    assert run_sql(
        small, comparison_sql, ours=warehouse.read(schemas.PROVISION_HISTORY)
    )[0].to_pylist() == [True]
    assert_frames_equal(
        warehouse.read(DAILY_ARREARS), run_sql(small, streams_sql.DAILY_ARREARS_SQL)
    )
    assert run_cli("check") == 1 and "balance_not_negative" in capsys.readouterr().out


def test_lists_queries_and_writes_query_output(spark, small, tmp_path, capsys):
    assert main(["queries"]) == 0 and "ecl_summary" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "ecl_summary",
                "--input",
                small,
                "--output",
                str(tmp_path / "summary"),
            ]
        )
        == 0
    )
    assert_frames_equal(
        spark.read.parquet(str(tmp_path / "summary")),
        run_sql(small, dashboard_sql.ECL_SUMMARY_SQL),
    )


def test_rejects_unknown_query(small):
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--input", small])
