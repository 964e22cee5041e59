"""Scalability tests for large, skewed portfolios: balanced partitions, minimal scans and column pruning."""

from __future__ import annotations

import re
from functools import partial

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lossbook.operators.joins import SALT_COLUMN, HotKeys, lookup
from lossbook.operators.matching import match_loans_to_borrowers
from lossbook.operators.ordering import (
    add_sequential_ids,
    with_running_totals,
    with_previous_value,
)
from lossbook.operators.views import PORTFOLIO_OVERVIEW, TOP_IMPAIRED_LOANS
from lossbook.plans import dashboard, dashboard_sql, features, stress
from lossbook.sources.inputs import read_tables
from lossbook.sources.sizes import is_broadcastable, sized_join
from tests.support import (
    assert_frames_equal,
    get_executed_plan,
    get_max_shuffle_rows,
    run_sql,
    settings,
)


def skewed_facts(spark):
    """Build a fact DataFrame where a third of the rows have key 7 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 != 1 THEN id % 5000 END AS key"
    return spark.range(30_000).selectExpr("id", key_expr)


def get_max_partition_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, large_data_plans, how):
    fact_df = skewed_facts(spark)
    dim_df = spark.range(4000).selectExpr("int(id) AS key", "-id AS label")
    assert_frames_equal(
        lookup(fact_df, dim_df, "key", "id", how), fact_df.join(dim_df, "key", how)
    )


def test_salting_distributes_hot_keys_across_partitions(spark, large_data_plans):
    fact_df = skewed_facts(spark)
    dim_df = spark.range(5000).toDF("key")
    assert len(HotKeys.find(fact_df, "key").parts) == 2
    assert get_max_partition_share(fact_df.join(dim_df, "key", "left")) > 1 / 3
    assert get_max_partition_share(lookup(fact_df, dim_df, "key", "id", "left")) < 1 / 5


def test_unique_keys_are_not_hot_and_salt_buckets_scale_with_key_frequency(
    spark, large_data_plans
):
    with settings(spark, {"spark.sql.shuffle.partitions": "500"}):
        assert HotKeys.find(spark.range(1500), "id").parts == {}
        assert sorted(HotKeys.find(skewed_facts(spark), "key").parts.values()) == [
            1334,
            2668,
        ]


def test_small_fact_table_is_not_salted(spark):
    assert HotKeys.find(skewed_facts(spark), "key").parts == {}


def test_borrower_match_distributes_hot_borrower_code_across_partitions(
    spark, large_data_plans
):
    timestamp_sql = "TIMESTAMP_NTZ '2024-10-01'"
    loans_df = spark.range(20_000).selectExpr(
        "id loan_feed_id",
        "string(id) borrower_code",
        f"{timestamp_sql} loan_received_at",
    )
    borrowers_df = skewed_facts(spark).selectExpr(
        "id borrower_feed_id",
        "string(coalesce(key, id)) borrower_code",
        f"{timestamp_sql} borrower_received_at",
    )
    matched_df = match_loans_to_borrowers(loans_df, borrowers_df)
    assert_frames_equal(
        matched_df,
        loans_df.join(borrowers_df, "borrower_code").select(*matched_df.columns),
    )
    assert get_max_partition_share(matched_df) < 1 / 5


def test_top_impaired_loans_does_not_shuffle_predictions(
    spark, awkward, large_data_plans
):
    loans_df, borrowers_df, predictions_df, snapshot_df = read_tables(
        spark, awkward, *TOP_IMPAIRED_LOANS.tables
    )
    unmatched_df = spark.range(50_000).selectExpr("string(id) AS borrower_code")
    large_predictions_df = predictions_df.unionByName(
        unmatched_df, allowMissingColumns=True
    )
    assert (
        0
        < get_max_shuffle_rows(
            TOP_IMPAIRED_LOANS.over(
                loans_df, borrowers_df, large_predictions_df, snapshot_df
            )
        )
        < 1000
    )


def test_overview_salts_hot_borrower_and_shuffles_salt_column_only_once(
    spark, awkward, large_data_plans
):
    overview_df = dashboard.portfolio_overview(spark, awkward)
    plan = get_executed_plan(overview_df)
    first_shuffle_subplan = plan[: plan.index("fact_loans")].rpartition("Exchange")[2]
    assert SALT_COLUMN in plan and SALT_COLUMN not in first_shuffle_subplan
    assert get_max_partition_share(overview_df) < 1 / 4


@pytest.mark.parametrize(
    "kept", ["true", "false"], ids=["with scores and provisions", "without"]
)
def test_overview_matches_plain_joins_with_null_keys_and_duplicates(
    spark, awkward, large_data_plans, kept
):
    def with_duplicates_and_nulls(df, *keys):
        nullable_keys = {
            key: F.when(F.hash(key, F.lit(index)) % 4 != 0, F.col(key))
            for index, key in enumerate(keys)
        }
        return df.union(df.withColumns(nullable_keys))

    loans_df, borrowers_df, predictions_df, snapshot_df = read_tables(
        spark, awkward, *PORTFOLIO_OVERVIEW.tables
    )
    tables = dict(
        fact_loans=with_duplicates_and_nulls(
            loans_df, "loan_id", "borrower_id", "loan_code"
        ),
        dim_borrowers=with_duplicates_and_nulls(
            borrowers_df, "borrower_id", "borrower_code"
        ),
        pd_model_predictions=with_duplicates_and_nulls(
            predictions_df, "borrower_code"
        ).filter(kept),
        fact_ecl_impairment=with_duplicates_and_nulls(snapshot_df, "loan_id").filter(
            kept
        ),
    )
    expected = run_sql(awkward, dashboard_sql.PORTFOLIO_OVERVIEW_SQL, **tables)
    assert_frames_equal(PORTFOLIO_OVERVIEW.over(*tables.values()), expected)


@pytest.mark.parametrize(
    "join", [sized_join, partial(lookup, spread_by="id")], ids=["plain", "salted"]
)
@pytest.mark.parametrize(
    ("limit", "operators"),
    [
        pytest.param("1m", {"BroadcastHashJoin"}, id="small table"),
        pytest.param("300k", {"BroadcastHashJoin", "LeftSemi"}, id="small batch"),
        pytest.param("200k", {"SortMergeJoin"}, id="small partitions"),
        pytest.param("10k", {"SortMergeJoin"}, id="nothing small"),
    ],
)
def test_join_strategy_depends_on_input_sizes(spark, join, limit, operators):
    fact_df = skewed_facts(spark)
    dim_df = spark.range(100_000).selectExpr("id + 3 AS key", "-id AS label")
    # On inputs this small, AQE would otherwise convert every sort-merge join to a shuffled hash join.
    sort_merge_conf = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0"}
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": limit, **sort_merge_conf}
    ):
        joined_df = join(fact_df, dim_df, "key", how="left")
        plan = get_executed_plan(joined_df)
    assert set(re.findall(r"\w+Join|LeftSemi", plan)) == operators
    assert_frames_equal(joined_df, fact_df.join(dim_df, "key", "left"))


def test_only_inputs_of_known_small_size_are_broadcastable(spark):
    assert is_broadcastable(spark.range(1000).join(spark.range(1000), "id"))
    assert not is_broadcastable(spark.range(10**9).filter("id < 5"))
    assert not is_broadcastable(
        spark.createDataFrame(spark.sparkContext.emptyRDD(), "id bigint")
    )


@pytest.mark.parametrize("by", [[], ["group"]])
def test_running_totals_match_plain_window(spark, large_data_plans, by):
    df = spark.range(3000).selectExpr(
        "id", "IF(id % 2 = 0, 0, id % 50) AS group", "id % 11 - 3 AS amount"
    )
    group_window = Window.partitionBy(*by)
    running_total, overall_total = (
        F.sum("amount").over(window)
        for window in (group_window.orderBy(F.desc("id")), group_window)
    )
    expected = df.withColumns(
        {"running_amount": running_total, "overall_amount": overall_total}
    )
    actual = with_running_totals(df, F.desc("id"), ["amount"], by)
    assert_frames_equal(actual.select(*expected.columns), expected)
    assert get_max_partition_share(actual.filter("running_amount IS NOT NULL")) < 1 / 3


def test_previous_values_match_plain_lag(spark, large_data_plans):
    df = spark.range(3000).selectExpr(
        "id", "IF(id % 2 = 0, 25, id % 50) AS group", "nullif(id % 3, 0) AS value"
    )
    expected = df.withColumn(
        "before", F.lag("value").over(Window.partitionBy("group").orderBy("id"))
    )
    assert_frames_equal(
        with_previous_value(df, "group", ["id"], "value", "before").select(
            *expected.columns
        ),
        expected,
    )


@pytest.mark.parametrize("size", [0, 1000])
def test_sequential_ids_are_contiguous_and_stable(spark, size):
    numbered_df = add_sequential_ids(
        spark.range(size).repartition(5), "number", after=40
    )
    assigned_ids = dict(numbered_df.collect())
    assert sorted(assigned_ids.values()) == list(range(41, 41 + size))
    assert dict(numbered_df.filter("id % 2 = 0").collect()) == {
        key: assigned_ids[key] for key in range(0, size, 2)
    }


@pytest.mark.parametrize(
    "query",
    [
        features.information_value,
        features.approx_feature_quantiles,
        stress.haircut_sensitivity,
        stress.pd_stress_scenarios,
        dashboard.top_impaired_loans,
    ],
)
def test_query_scans_loans_once_without_python_udfs_or_cross_joins(
    spark, awkward, large_data_plans, query
):
    plan = get_executed_plan(query(spark, awkward))
    assert (
        sum("FileScan" in line and "fact_loans" in line for line in plan.splitlines())
        == 1
    )
    assert not any(node in plan for node in ("Python", "Cartesian", "NestedLoop"))


def test_woe_table_does_not_rescan_loans_for_totals(spark, awkward, large_data_plans):
    assert "fact_loans" not in get_executed_plan(features.woe_table(spark, awkward))


def test_macro_lookup_does_not_shuffle_loans(spark, awkward, large_data_plans):
    plan = get_executed_plan(stress.loans_with_macro(spark, awkward))
    assert "Exchange" not in plan[: plan.index("fact_loans")]
