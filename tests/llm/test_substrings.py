"""Tests for the count-min sketch prefilter, and for substring deduplication against a naive set-based reference."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from lossbook.llm import queries, queries_sql, substrings
from lossbook.llm.count_min import CountMinSketch
from lossbook.llm.substrings import remove_repeated_passages, compute_sketch_keys
from lossbook.llm.words import HashedWords
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    remove_duplicate_windows,
    generate_text,
    split_words,
)
from tests.support import (
    assert_frames_equal,
    get_executed_plan,
    collect_records,
    run_sql,
)


def assert_duplicate_substrings_removed(cleaned_df, texts: dict, window: int) -> None:
    rows = collect_records(cleaned_df)
    expected = remove_duplicate_windows(texts, window)
    assert {
        row["doc_id"]: split_words(row["text"]) for row in rows
    } == expected and len(rows) == len(texts)
    for row in rows:
        assert (
            row["n_words"]
            == len(split_words(texts[row["doc_id"]]))
            == row["n_removed"] + len(expected[row["doc_id"]])
        )


def test_merged_sketches_have_no_false_negatives_and_few_false_positives(spark):
    keys = np.random.default_rng(0).integers(1 << 64, size=(3, 10_000), dtype=np.uint64)
    keys[1, :100], keys[2, :50] = keys[0, :100], keys[2, 50:100]
    sketch = CountMinSketch(width=16 * keys.size, block_cells=100_000)
    sketches = pa.concat_tables(
        sketch.of_partition(partition_id, partition_keys)
        for partition_id, partition_keys in enumerate(keys)
    )
    merged = sketch.merge(spark.createDataFrame(sketches)).collect()
    for partition_id, partition_keys in enumerate(keys):
        repeated_cells = np.sort(
            [
                cell
                for row in merged
                if row.part == partition_id
                for cell in row.repeated
            ]
        )
        is_candidate = sketch.may_repeat(partition_keys, repeated_cells)
        assert is_candidate[:100].all() and is_candidate[100:].mean() < 0.01


def test_sketch_keys_are_position_independent_and_shared_by_adjacent_windows():
    words = generate_text(0, 5000).encode().split()
    keys = compute_sketch_keys(HashedWords([b" ".join(words)]), 50)
    standalone_keys = [
        compute_sketch_keys(
            HashedWords([b"\n".join(words[start : start + 50])]), 50
        ).item()
        for start in range(200)
    ]
    assert standalone_keys == keys[:200].tolist()
    assert len(keys) == 4951 and len(set(keys)) < len(keys) / 10


def test_dedup_matches_hand_computed_result(spark):
    texts = {
        1: "a b c d",
        2: " x\ta  b\nc\n\ny b c d ",
        3: "c y b. C y b",
        4: "z c y b",
    }
    cleaned = (
        remove_repeated_passages(create_documents(spark, texts.items()), window=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in cleaned] == ["a b c d", " x\ty ", "c y b. C y b", "z "]
    assert list(map(tuple, cleaned[1].removed_spans)) == [(1, 4), (5, 8)]


@pytest.mark.parametrize(
    ("window", "cells_per_key"), [(1, 16), (2, 16), (9, 16), (9, 0)]
)
def test_dedup_is_exact_on_two_word_vocabulary_even_with_saturated_sketch(
    spark, monkeypatch, window, cells_per_key
):
    monkeypatch.setattr(substrings, "_CELLS_PER_KEY", cells_per_key)
    rng = random.Random(window)
    texts = {
        doc_id: " ".join(rng.choices("ab", k=rng.randrange(40)))
        for doc_id in rng.sample(range(-99, 99), 60)
    }
    assert_duplicate_substrings_removed(
        remove_repeated_passages(create_documents(spark, texts.items()), window),
        texts,
        window,
    )


def test_deduplicates_passage_shared_by_a_third_of_documents(spark, large_data_plans):
    passage, texts = generate_text(0, 51).split(), {}
    for n in range(600):
        shared_words = passage[: (51, 49, 50, 0, 0, 0)[n % 6]]
        texts[n] = " ".join(
            [
                generate_text(2 * n + 1, n % 70),
                *shared_words,
                generate_text(2 * n + 2, n % 9),
            ]
        )
    assert_duplicate_substrings_removed(
        remove_repeated_passages(
            create_documents(spark, texts.items()), part_bytes=20_000
        ),
        texts,
        50,
    )


def test_edge_case_rows(spark):
    long_text = generate_text(0, 100_000)
    passage = generate_text(1, 60)
    unchanged_rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (30, long_text),
        *[(32, f"{passage} {passage}")] * 2,
        (32, passage),
        (33, "x " * 999),
    ]
    rows = [*unchanged_rows, (31, f"new {long_text}"), (None, f"{passage} end", None)]
    docs = corpus.with_conflicting_columns(
        create_documents(spark, rows), "part", "id", "rest", "n_words"
    )
    cleaned = collect_records(remove_repeated_passages(docs))
    expected = [*unchanged_rows, (31, "new "), (None, "end")]
    assert sorted(
        ((row["doc_id"], row["text"]) for row in cleaned), key=repr
    ) == sorted(expected, key=repr)
    corpus.assert_conflicting_columns_preserved(cleaned, "part", "id", "rest")
    assert collect_records(remove_repeated_passages(docs.filter("false"))) == []


def test_extra_columns_of_any_type_pass_through(spark):
    extra_columns = [
        "TIMESTAMP '2024-07-01 12:00:00' AS seen",
        "map('a', array(1)) AS tags",
        "NULL AS gap",
        "1.5BD AS fee",
    ]
    docs = create_documents(spark, [(1, "a b c")]).selectExpr("*", *extra_columns)
    assert (
        remove_repeated_passages(docs).select(*docs.columns).collect() == docs.collect()
    )


def test_query_matches_sql_and_shuffles_text_once(spark, small, medium):
    cleaned_df = queries.substring_dedup(spark, small)
    assert_frames_equal(cleaned_df, run_sql(small, queries_sql.REPEATED_PASSAGES_SQL))
    plan = get_executed_plan(cleaned_df)
    assert plan.count("FileScan") == 1 and "Broadcast" not in plan
    docs = queries.read_corpus_table(spark, medium)
    assert_duplicate_substrings_removed(
        remove_repeated_passages(docs), corpus.read_texts(medium), 50
    )
