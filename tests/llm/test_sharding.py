"""Tests for splitting documents into contiguous shards of nearly equal size."""

from __future__ import annotations

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from lossbook.llm import queries, queries_sql
from lossbook.llm.sharding import plan_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents,
    read_texts,
    with_conflicting_columns,
)
from tests.support import assert_frames_equal, collect_records, run_sql


def test_shard_plan_matches_hand_computed_values(spark):
    docs = create_documents(
        spark, [(4, "x" * 22), (3, "é"), (2, "x" * 32), (1, "x" * 4), (0, None)]
    )
    plan_df = (
        plan_shards(docs, shards=2)
        .orderBy("doc_id")
        .select("size", "byte_offset", "shard", "slot")
    )
    assert plan_df.collect() == [
        (8, 0, 0, 0),
        (12, 8, 0, 1),
        (40, 20, 0, 2),
        (10, 60, 1, 0),
        (30, 70, 1, 1),
    ]


def test_shards_are_balanced_with_many_duplicate_texts(spark, large_data_plans):
    docs = spark.range(6000).selectExpr(
        "id * id AS doc_id", "repeat('x', IF(id < 2000, 300, int(id % 97))) AS text"
    )
    plan_rows = collect_records(plan_shards(docs, shards=7).orderBy("doc_id"))
    sizes = Counter()
    for row in plan_rows:
        sizes[row["shard"]] += row["size"]
    assert all(abs(size - sizes.total() / 7) <= 308 for size in sizes.values())
    counts = Counter(row["shard"] for row in plan_rows)
    assert [(row["shard"], row["slot"]) for row in plan_rows] == [
        (shard, slot) for shard in range(7) for slot in range(counts[shard])
    ]


def test_edge_case_rows_are_written_in_order(spark, tmp_path, large_data_plans):
    rows = [(None, "no id", None), *enumerate(EDGE_CASE_TEXTS), (20, "x" * 1_000_000)]
    rows += [*[(21, "again")] * 3, (21, "once more")]
    docs = with_conflicting_columns(
        create_documents(spark, reversed(rows)),
        "shard",
        "slot",
        "size",
        "part",
        "document",
    )
    write_shards(docs, str(tmp_path / "shards"), shards=5)
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    assert [file.parent.name for file in files] == ["shard=0", "shard=2", "shard=4"]
    shards = [pq.ParquetFile(file).read().to_pylist() for file in files]
    assert all(
        [row["slot"] for row in shard] == list(range(len(shard))) for shard in shards
    )
    written_docs = [row["document"] for shard in shards for row in shard]
    assert [(row["doc_id"], row["text"]) for row in written_docs] == [
        row[:2] for row in rows
    ]
    assert_conflicting_columns_preserved(
        written_docs, "shard", "slot", "size", "part", "document"
    )


def test_written_shards_match_plan(spark, small, tmp_path):
    docs = queries.read_corpus_table(spark, small)
    columns = ("doc_id", "shard", "slot")
    write_shards(docs, str(tmp_path / "shards"), shards=16)
    assert_frames_equal(
        spark.read.parquet(str(tmp_path / "shards")).select(*columns),
        plan_shards(docs, 16).select(*columns),
    )


@pytest.mark.parametrize("shards", [3, 8, 50])
def test_duplicate_rows_split_at_shard_boundaries_as_planned(spark, tmp_path, shards):
    docs = create_documents(
        spark, [*[(None, None)] * 9, (1, "once"), *[(2, "again")] * 14, (3, "last")]
    )
    columns = ("doc_id", "shard", "slot")
    write_shards(docs, str(tmp_path / "shards"), shards)
    assert_frames_equal(
        spark.read.parquet(str(tmp_path / "shards")).select(*columns),
        plan_shards(docs, shards).select(*columns),
    )


def test_empty_input_produces_no_output_and_zero_shards_raises(spark, tmp_path):
    write_shards(create_documents(spark, []), str(tmp_path / "shards"), shards=3)
    assert list(tmp_path.rglob("*.parquet")) == []
    assert collect_records(plan_shards(create_documents(spark, []), shards=3)) == []
    with pytest.raises(ValueError, match="one shard"):
        plan_shards(create_documents(spark, []), shards=0)


def test_query_matches_sql(spark, medium, large_data_plans):
    plan_df = queries.balanced_shards(spark, medium)
    expected = run_sql(medium, queries_sql.BALANCED_SHARDS_SQL)
    assert_frames_equal(plan_df.select(*expected.column_names), expected)
    extra_fields = {
        row.doc_id: (row.text_crc32, row.law, row.grown_shard)
        for row in plan_df.collect()
    }
    assert extra_fields == {
        doc_id: (zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in read_texts(medium).items()
    }


@pytest.mark.parametrize(
    "rows", [[], [(None, "no id"), *enumerate(EDGE_CASE_TEXTS), *[(30, "again")] * 40]]
)
def test_query_writes_every_document_and_matches_plan(
    spark, tmp_path, monkeypatch, rows
):
    docs = create_documents(spark, rows)
    path = tmp_path / "shards"
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(queries, "scratch_path", lambda _: str(path))
    result_df = queries.balanced_shards(spark, str(tmp_path))
    plan_df = plan_shards(docs, shards=24)
    written_rows = [
        row
        for file in path.glob("shard=*/*.parquet")
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert Counter(
        (row["document"]["doc_id"], row["document"]["text"]) for row in written_rows
    ) == Counter(rows)
    assert result_df.select(*plan_df.columns).dtypes == plan_df.dtypes
    assert Counter(result_df.select(*plan_df.columns).collect()) == Counter(
        plan_df.collect()
    )
