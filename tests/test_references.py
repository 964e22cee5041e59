"""Tests for foreign key validation on tables that are too large to broadcast."""

from __future__ import annotations

import re

import pytest

from lossbook.operators import joins
from lossbook.operators.quality import find_orphan_keys
from tests.support import assert_frames_equal, get_executed_plan


@pytest.mark.parametrize("size", [5000, 15_000])
def test_partition_count_scales_with_row_count(
    spark, large_data_plans, monkeypatch, size
):
    monkeypatch.setattr(joins, "KEYS_PER_TASK", 1000)
    child_df = spark.range(size).selectExpr("id", "id + 1 AS key")
    parent_df = spark.range(size).toDF("key")
    plan = get_executed_plan(find_orphan_keys(child_df, parent_df, "key"))
    join_subplan = plan[plan.index("LeftAnti") :]
    assert (
        re.findall(r"hashpartitioning\(.*, (\d+)\)", join_subplan)
        == [str(2 * size // 1000)] * 2
    )


def test_orphan_counts_are_exact_with_hot_duplicate_and_null_keys(
    spark, large_data_plans
):
    key_expr = "string(CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN -7 WHEN 2 THEN id % 1001 END) AS key"
    child_df = spark.range(20_000).selectExpr("id", key_expr)
    parent_df = spark.range(3000).selectExpr("string(nullif(id % 900, 5)) AS key")
    expected = (
        child_df.dropna().join(parent_df, "key", "left_anti").groupBy("key").count()
    )
    assert_frames_equal(
        find_orphan_keys(child_df, parent_df, "key"),
        expected.toDF("missing_key", "row_count"),
    )
