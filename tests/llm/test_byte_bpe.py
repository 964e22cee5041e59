"""Tests that SentencePiece-based byte-level BPE matches tiktoken's token ids and decodes losslessly."""

from __future__ import annotations

import base64
import itertools
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lossbook.llm import byte_bpe, queries
from lossbook.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    decode_documents,
    encode_documents,
)
from lossbook.llm.piece_cache import resolve_vocabulary_path
from lossbook.sources.inputs import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents,
    generate_text,
    read_texts,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_records

SINGLE_BYTE_VOCAB = {bytes([code]): code for code in range(256)}


def encode_text(tokenizer: ByteBpe, text: str) -> list[int]:
    return tokenizer.encode([text.encode()])[0].tolist()


@pytest.fixture(scope="module")
def vocabulary() -> ByteBpe:
    return ByteBpe.from_file(resolve_vocabulary_path(queries.BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def expected_ids():
    lines = resolve_vocabulary_path(queries.BYTE_VOCABULARY).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.text(
        st.characters(exclude_categories=["Cs", "Cn"])
        | st.sampled_from(" \n\t'stal1.\x1c\x85\xa0")
    )
)
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, expected_ids, text):
    ids = encode_text(vocabulary, text)
    assert ids == expected_ids(text)
    assert vocabulary.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        text.encode()
    ]


def test_recent_unicode_characters_match_tiktoken(vocabulary, expected_ids):
    # After a letter or digit, 's is a contraction. Otherwise, the apostrophe is grouped with the preceding character.
    code_points = [
        *range(0x80, 0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x40000, 16),
    ]
    texts = [f"{chr(code_point)}'s" for code_point in code_points]
    encoded = vocabulary.encode([text.encode() for text in texts])
    assert [
        text for text, ids in zip(texts, encoded) if ids.tolist() != expected_ids(text)
    ] == []


def test_piece_caching_preserves_token_ids(expected_ids, monkeypatch):
    monkeypatch.setattr(byte_bpe, "_CACHED_PIECES", 500)
    tokenizer = ByteBpe.from_file(resolve_vocabulary_path(queries.BYTE_VOCABULARY))
    for length in range(6):
        texts = list(map("".join, itertools.product(" \n\xa0s'é", repeat=length)))
        encoded = tokenizer.encode([text.encode() for text in texts])
        assert [ids.tolist() for ids in encoded] == list(map(expected_ids, texts))


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    tokenizer = ByteBpe(
        SINGLE_BYTE_VOCAB | {b"bc": 300, b"ab": 301, b"aa": 400, b"xyz": 500}
    )
    assert encode_text(tokenizer, "abc") == [97, 300]
    assert encode_text(tokenizer, "aaa") == [400, 97]
    assert encode_text(tokenizer, "xyz xyz") == [500, 32, 120, 121, 122]
    assert encode_text(
        ByteBpe(SINGLE_BYTE_VOCAB | {b"a ": 256}, pattern=".+"), "a a"
    ) == [256, 97]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe({b"a": 0})


def test_edge_case_rows(spark, vocabulary, expected_ids):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id", None), *[(20, "twice")] * 2]
    rows += [(21, generate_text(1, 50_000)), (22, "ab" * 9000)]
    docs = with_conflicting_columns(create_documents(spark, rows), "token_ids", "ids")
    decoded_rows = collect_records(
        decode_documents(encode_documents(docs, vocabulary), vocabulary)
    )
    assert [row["token_ids"] for row in decoded_rows] == [
        expected_ids(row[1] or "") for row in rows
    ]
    assert [row["decoded"] for row in decoded_rows] == [
        (row[1] or "").encode() for row in rows
    ]
    assert_conflicting_columns_preserved(decoded_rows, "ids")
    assert (
        collect_records(
            decode_documents(
                encode_documents(docs.filter("false"), vocabulary), vocabulary
            )
        )
        == []
    )


def test_handles_invalid_utf8_and_unknown_token_ids(spark, vocabulary):
    # Deliberately corrupt the text: 0xFF never occurs in valid UTF-8.
    invalid_utf8_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    assert (
        decode_documents(encode_documents(invalid_utf8_df, vocabulary), vocabulary)
        .first()
        .decoded
        == "a�b".encode()
    )
    token_ids_df = create_local_dataframe(
        spark, [(None,), ([],), ([0, None, -5, 10**6, 1],)], "token_ids array<int>"
    )
    assert [
        row["decoded"]
        for row in collect_records(decode_documents(token_ids_df, vocabulary))
    ] == [b"", b"", b'!"']


def test_query_hashes_every_document_without_shuffle(spark, small, expected_ids):
    digests_df = queries.byte_bpe(spark, small)
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in read_texts(small).items()
        for ids in [expected_ids(text)]
    ]
    assert sorted(map(tuple, digests_df.collect())) == sorted(expected)
    plan = get_executed_plan(digests_df)
    assert "Exchange" not in plan and plan.count("encode_and_decode(") == 1
