"""Tests that jobs on a large portfolio avoid unnecessary data movement and I/O without affecting results."""

from __future__ import annotations

from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from lossbook.operators.joins import HotKeys
from lossbook.operators.portfolio import scored_loans
from lossbook.operators.provisioning import get_top_exposure_candidates
from lossbook.operators.views import find_hot_borrower_keys
from lossbook.plans.book import RUN_DATE, SCORED_LOAN_TABLES
from lossbook.plans.runs import deliver_audit_files
from lossbook.sources.inputs import read_tables
from lossbook.sources.schemas import LOANS, ECL_SNAPSHOT, TOP_EXPOSURES_REPORT
from lossbook.sources.scratch import materialize
from tests.support import assert_frames_equal, get_executed_plan, make_table_df


@pytest.mark.slow
def test_hot_borrower_keys_are_detected_once_for_both_deliveries(
    spark, awkward, large_data_plans, monkeypatch
):
    def reads_loans_table(df) -> bool:
        return any(LOANS.name in file for file in df.inputFiles())

    def spy_find(df, key):
        find_calls.append(reads_loans_table(df))
        return original_find(df, key)

    def spy_salted(hot_keys, skewed_df, lookup_df, spread_by):
        salted_calls.append(reads_loans_table(skewed_df) and bool(hot_keys.parts))
        return original_salted(hot_keys, skewed_df, lookup_df, spread_by)

    find_calls = []
    salted_calls = []
    original_find = HotKeys.find
    original_salted = HotKeys.salted
    monkeypatch.setattr(HotKeys, "find", spy_find)
    monkeypatch.setattr(HotKeys, "salted", spy_salted)
    deliver_audit_files(spark, awkward)
    assert (sum(find_calls), sum(salted_calls)) == (1, 4)


def test_precomputed_hot_keys_preserve_join_result_with_null_keys_and_duplicates(
    spark, awkward, large_data_plans
):
    loans_df, borrowers_df, predictions_df = read_tables(
        spark, awkward, *SCORED_LOAN_TABLES
    )
    hot_keys = find_hot_borrower_keys(loans_df)
    null_key_exprs = {
        "loan_id": F.expr("IF(loan_id % 3 = 0, NULL, loan_id)"),
        "borrower_id": F.expr("nullif(borrower_id, 0)"),
    }
    input_dfs = (
        loans_df.union(loans_df.withColumns(null_key_exprs)),
        borrowers_df.union(borrowers_df),
        predictions_df,
    )
    assert hot_keys.parts
    assert_frames_equal(scored_loans(*input_dfs, hot_keys), scored_loans(*input_dfs))


@pytest.mark.parametrize(
    ("amounts", "kept", "second_pass"),
    [
        pytest.param([9, 8, 7, 6, None], 3, False, id="no tie"),
        pytest.param([9, 7, 7, 6, 6], 3, False, id="ties within and below"),
        pytest.param([9, 8, 7, 7, 7, 6], 5, True, id="tie for the last place"),
        pytest.param([9, 8, -7, None], 3, True, id="just enough"),
        pytest.param([9, None, None, None], 4, True, id="too few amounts"),
        pytest.param([], 0, True, id="none impaired"),
    ],
)
def test_top_exposure_candidates_usually_need_one_scan(
    spark, amounts, kept, second_pass
):
    impaired_loans = [
        dict(
            loan_id=index % 2 or None,
            ifrs9_stage=2,
            ecl_amount=amount and Decimal(amount),
        )
        for index, amount in enumerate(amounts)
    ]
    performing_loan = dict(loan_id=5, ifrs9_stage=1, ecl_amount=Decimal(99))
    candidates_df = get_top_exposure_candidates(
        materialize(
            make_table_df(spark, ECL_SNAPSHOT, [performing_loan, *impaired_loans])
        ),
        count=3,
    )
    assert_frames_equal(
        candidates_df, make_table_df(spark, ECL_SNAPSHOT, impaired_loans[:kept])
    )
    assert ("FileScan" in get_executed_plan(candidates_df)) == second_pass
