"""Tests for exact top-k search: upper bounds, pruning and agreement with brute force."""

from __future__ import annotations

import numpy as np
import pytest

from lossbook.llm import queries, queries_sql
from lossbook.llm.top_k import (
    BLOCK_VALUES,
    RESOLUTIONS,
    SegmentedVectors,
    quantise,
    rows_per_block,
    search_top_k,
    prune_candidate_pairs,
    plan_tile_grid,
    top_k_inner_product,
)
from lossbook.sources.inputs import create_local_dataframe
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_frames_equal, get_executed_plan, run_sql


def make_vectors_df(spark, rows):
    return create_local_dataframe(spark, rows, "vec_id bigint, vector array<bigint>")


def brute_force_top_k(
    query_rows: list[tuple], corpus_rows: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        neg_scores = sorted(
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in corpus_rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(neg_scores[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize("width", [1, 7, 64, 100])
def test_upper_bound_is_never_below_score(width):
    values = np.random.default_rng(width).integers(-50, 50, size=(60, width))
    for statistics in SegmentedVectors(np.arange(60), values, RESOLUTIONS).statistics:
        assert (statistics @ statistics.T >= values @ values.T - 1e-6).all()


def test_finer_resolutions_prune_more_candidates():
    values = np.random.default_rng(0).integers(-9, 10, size=(2000, 64)).cumsum(axis=1)
    rows = np.arange(50)
    columns = np.arange(2000)
    thresholds = np.sort(values[:50] @ values.T)[:, -10]
    pair_counts = []
    for levels in range(4):
        segmented = SegmentedVectors(columns, values, RESOLUTIONS[:levels])
        pair_counts.append(
            len(
                prune_candidate_pairs(segmented, rows, segmented, columns, thresholds)[
                    0
                ]
            )
        )
    assert (
        pair_counts[0] == 50 * 1999
        and pair_counts[0] > 20 * pair_counts[1]
        and pair_counts[1] > pair_counts[2] > pair_counts[3] >= 50 * 9
    )


@pytest.mark.parametrize(("block_rows", "spread"), [(40, 2), (5000, 2), (700, 10**8)])
def test_search_matches_brute_force_with_ties_and_duplicates(spark, block_rows, spread):
    values = np.random.default_rng(1).integers(-spread, spread, size=(1500, 10))
    values[::3] = values[0]
    corpus_rows = list(enumerate(values.tolist(), -700))
    query_rows = [*corpus_rows[::29], (9999, [0] * 10)]
    result_df = top_k_inner_product(
        make_vectors_df(spark, query_rows),
        make_vectors_df(spark, corpus_rows),
        6,
        block_rows=block_rows,
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        query_rows, corpus_rows, 6
    )


@pytest.mark.parametrize("width", [1, 64, 4096])
def test_block_memory_is_independent_of_vector_width(width):
    single_vector = SegmentedVectors(
        np.arange(1), np.ones((1, width), np.int64), RESOLUTIONS
    )
    values_per_row = single_vector.values.size + sum(
        statistics.size for statistics in single_vector.statistics
    )
    assert (
        BLOCK_VALUES - values_per_row
        < rows_per_block(width) * values_per_row
        <= BLOCK_VALUES
    )


def test_tiles_are_bounded_nearly_square_and_use_all_cores():
    assert plan_tile_grid(5_000_000, 100_000_000, 50_000, cores=8) == (100, 2000)
    assert plan_tile_grid(50_000, 1_000_000, 50_000, cores=2000) == (10, 200)
    assert plan_tile_grid(0, 0, 50_000, cores=4) == (1, 4)


@pytest.mark.parametrize("component", [7, 8, 127, 128, 2**15 - 1, 2**15, 2**30])
def test_scores_are_exact_at_integer_type_boundaries(component):
    rows = list(
        enumerate(
            [
                [component] * 2,
                [component] * 2,
                [-component] * 2,
                [component, -component],
            ]
        )
    )
    segmented = SegmentedVectors(
        np.arange(4), np.array([vector for _, vector in rows]), RESOLUTIONS
    )
    expected = [
        [query_id, vec_id, score]
        for query_id, _, vec_id, score in brute_force_top_k(rows, rows, 3)
    ]
    assert search_top_k(segmented, segmented, 3).tolist() == expected


def test_search_handles_invalid_duplicate_and_empty_input(spark):
    valid_rows = [(1, [1, 2, 3]), (2, [-4]), (3, []), (4, [1] * 5000), (5, [2**31, 0])]
    invalid_rows = [(None, [9, 9]), (6, None), (7, [1, None]), (8, [2**40, 1])]
    df = with_conflicting_columns(
        make_vectors_df(spark, [*valid_rows, *invalid_rows, valid_rows[0]]),
        "width",
        "rank",
        "query_block",
    )
    assert sorted(
        map(tuple, top_k_inner_product(df, df, 20).collect())
    ) == brute_force_top_k(valid_rows, valid_rows, 20)
    for query_df, corpus_df in ((df, df.filter("false")), (df.filter("false"), df)):
        assert top_k_inner_product(query_df, corpus_df, 3).collect() == []


def test_quantise_floors_components_and_nulls_invalid_values(spark):
    embeddings_df = create_local_dataframe(
        spark,
        [([0.5, -0.001, None, float("nan"), float("-inf"), 3e38],)],
        "embedding array<float>",
    )
    assert embeddings_df.select(quantise("embedding", 64)).first()[0] == [
        32,
        -1,
        None,
        None,
        None,
        None,
    ]


def test_query_matches_sql_without_a_join(spark, small):
    result_df = queries.top_k_search(spark, small)
    assert_frames_equal(result_df, run_sql(small, queries_sql.TOP_INNER_PRODUCTS_SQL))
    assert not any(
        node in get_executed_plan(result_df)
        for node in ("Join", "Cartesian", "Broadcast")
    )
