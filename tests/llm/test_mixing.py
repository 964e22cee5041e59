"""Tests for per-source mixing targets and the pivotal rounding used to meet them."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from lossbook.llm import queries
from lossbook.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    explode_copies,
    pivotal_round_pair,
)
from lossbook.sources.inputs import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents,
    read_texts,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_records


def weights(spark, source_weights: dict):
    return create_local_dataframe(
        spark, source_weights.items(), "source string, weight double"
    )


def compute_expected_targets(sizes: dict, source_weights: dict) -> dict:
    """Allocate the total word count by weight, capping each source at 3x its size and redistributing any excess."""
    capped_targets = {}
    while True:
        uncapped_sources = [source for source in sizes if source not in capped_targets]
        words_per_weight = (sum(sizes.values()) - sum(capped_targets.values())) / (
            sum(source_weights.get(source, 0) for source in uncapped_sources) or 1
        )
        targets = {
            source: words_per_weight * source_weights.get(source, 0)
            for source in uncapped_sources
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped_sources
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | targets
        capped_targets |= newly_capped


def assert_targets_met(rows: list[dict], source_weights: dict, slack: int = 1) -> None:
    by_source = defaultdict(list)
    for row in rows:
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in compute_expected_targets(sizes, source_weights).items():
        source_rows, sampling_rate = by_source[source], target / (sizes[source] or 1)
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert all(
            abs(row["copies"] - sampling_rate) < 1 and row["copies"] <= 3
            for row in source_rows
        )
        sampled_size = sum(row["size"] * row["copies"] for row in source_rows)
        assert (
            abs(sampled_size - target)
            <= slack * max(row["size"] for row in source_rows) / 2 + 1e-6
        )


def test_pivotal_step_rounds_one_document_and_preserves_word_total_and_expectations():
    rng = random.Random(0)
    uniform_grid = (np.arange(2000) + 0.5) / 2000
    for _ in range(50):
        first, second = (
            (rng.uniform(0.01, 0.99), rng.choice([1, 7, 7, 900])) for _ in range(2)
        )
        outcomes = np.array(
            [pivotal_round_pair(first, second, u) for u in uniform_grid]
        )
        assert (
            np.isin(outcomes, [0, 1]).any(axis=1).all()
            and ((0 <= outcomes) & (outcomes <= 1)).all()
        )
        assert outcomes @ [first[1], second[1]] == pytest.approx(
            first[0] * first[1] + second[0] * second[1]
        )
        assert outcomes.mean(axis=0) == pytest.approx([first[0], second[0]], abs=1e-3)


def test_weights_cycle_in_code_point_order_with_null_last(spark, large_data_plans):
    sources = ["", "B", "a", "a10", "a2", "￮", "😀", None]
    docs = create_documents(
        spark, [(n, "x", source) for n, source in enumerate(sources * 2)]
    )
    assert dict(assign_cyclic_weights(docs, (5, 2, 1)).collect()) == dict(
        zip(sources, [5, 2, 1] * 3)
    )


def test_deep_tree_meets_targets_regardless_of_partitioning(spark, large_data_plans):
    sources = (
        ["hot"] * 600
        + ["plain"] * 200
        + ["soon full"] * 60
        + ["tiny"] * 3
        + ["unwanted"] * 40
    )
    docs = create_documents(
        spark,
        [(n, "w " * (1 + n * 7 % 50), source) for n, source in enumerate(sources)],
    )
    source_weights = {
        "hot": 1.0,
        "plain": 1.3,
        "soon full": 0.9,
        "tiny": 4.0,
        "absent": 9.0,
    }

    def collect_mix(df, seed):
        return sorted(
            collect_records(
                mix_sources(df, weights(spark, source_weights), seed=seed, node_size=9)
            ),
            key=repr,
        )

    mixed_rows = collect_mix(docs, 1)
    assert_targets_met(mixed_rows, source_weights)
    assert (
        collect_mix(docs.orderBy("text").repartition(7), 1)
        == mixed_rows
        != collect_mix(docs, 2)
    )


def test_edge_case_rows(spark):
    rows = [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "no id", "a"),
        (None, "none at all", "a"),
    ]
    rows += [(20, "said twice", "a")] * 2 + [
        (21, "w " * 200_000, "b"),
        (22, None, "wordless"),
        (22, None, "b"),
    ]
    docs = with_conflicting_columns(
        create_documents(spark, rows), "size", "chance", "node", "weight", "origin"
    )
    source_weights = {None: 1.0, "a": 1e-4, "b": 1.0, "wordless": 1.0}
    mixed_df = mix_sources(docs, weights(spark, source_weights))
    mixed_rows = collect_records(mixed_df)
    assert len(mixed_rows) == len(rows) and all(
        row["size"] == len(split_words(row["text"])) for row in mixed_rows
    )
    assert_targets_met(mixed_rows, source_weights, slack=2)
    assert_conflicting_columns_preserved(
        mixed_rows, "chance", "node", "weight", "origin"
    )
    expected = [
        (row["doc_id"], copy) for row in mixed_rows for copy in range(row["copies"])
    ]
    assert Counter(
        map(tuple, explode_copies(mixed_df).select("doc_id", "copy").collect())
    ) == Counter(expected)


def test_empty_input_returns_empty_mix(spark):
    docs = create_documents(spark, [])
    assert (
        collect_records(mix_sources(docs, assign_cyclic_weights(docs, (5, 2, 1)))) == []
    )


def test_query_mixes_every_document(spark, medium):
    rows = collect_records(queries.source_mix(spark, medium))
    texts = read_texts(medium)
    assert {row["doc_id"]: row["size"] for row in rows} == {
        doc_id: len(split_words(text)) for doc_id, text in texts.items()
    }
    assert all(row["taken"] == row["size"] * row["copies"] for row in rows)
    assert_targets_met(
        rows, dict(zip(sorted({row["source"] for row in rows}), [5, 2, 1] * 100))
    )
