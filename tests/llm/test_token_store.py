"""Tests for patched frame-of-reference (PFOR) encoding and the token store built on it."""

from __future__ import annotations

import itertools
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from lossbook.llm import pfor, queries
from lossbook.llm.json_tokenizer import JsonTokenizer, UncasedWordTokenizer
from lossbook.llm.piece_cache import resolve_vocabulary_path
from lossbook.llm.token_store import (
    read_token_range,
    read_token_store,
    write_token_store,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    generate_text,
    read_texts,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer() -> JsonTokenizer:
    return UncasedWordTokenizer(resolve_vocabulary_path(queries.WORD_VOCABULARY))


@pytest.fixture(scope="module")
def expected_ids():
    reference_tokenizer = Tokenizer.from_file(
        str(resolve_vocabulary_path(queries.WORD_VOCABULARY))
    )
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        1,
    ]


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.integers(1, 700),
    st.integers(0, 32),
    st.sampled_from([0, 50, 90, 100]),
    st.integers(0, 10**6),
)
def test_pfor_round_trips_any_range(count, bits, percentile, seed):
    rng = np.random.default_rng(seed)
    values = np.where(
        rng.random(count) < 0.05,
        rng.integers(2**32, size=count),
        rng.integers(2**bits, size=count),
    )
    encoded, block_offsets = pfor.pack(values, percentile)
    start = int(rng.integers(count))
    stop = int(rng.integers(start, count)) + 1
    assert pfor.unpack(encoded, block_offsets, 0, count).tolist() == values.tolist()
    assert (
        pfor.unpack(encoded, block_offsets, start, stop).tolist()
        == values[start:stop].tolist()
    )


def test_pfor_pack_matches_hand_computed_bytes():
    values = np.array([1000, 1001] * 64 + [7] * 5)
    values[2] = 1000 + (0x1234 << 1)
    encoded, block_offsets = pfor.pack(values)
    one_bit_block_with_outlier = (
        bytes([0xE8, 3, 0, 0, 1, 1, 2])
        + bytes([0b10101010] * 16)
        + bytes([2, 0x34, 0x12])
    )
    assert encoded == one_bit_block_with_outlier + bytes([7, 0, 0, 0, 0, 0, 0])
    assert block_offsets.tolist() == [0, 26]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.text(
        st.characters(exclude_categories=["Cs"])
        | st.sampled_from(" \n\t'sΣé.\x1c\x85\xa0")
    )
)
def test_per_word_encoding_matches_reference_tokenizer(tokenizer, expected_ids, text):
    assert tokenizer.encode([text.encode()])[0].tolist() == expected_ids(text)[:-1]


def test_word_boundaries_and_separators_match_reference_tokenizer(
    tokenizer, expected_ids
):
    texts = [
        "".join(text)
        for length in range(5)
        for text in itertools.product(" sJ'.\x01\u030c", repeat=length)
    ]
    texts += [
        "A<|endoftext|>.",
        "a<|ENDOFTEXT|>.",
        *(generate_text(seed, 200) for seed in range(3)),
    ]
    encoded = tokenizer.encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in encoded] == [
        expected_ids(text)[:-1] for text in texts
    ]


def test_whitespace_preserving_tokenizer_encodes_full_text():
    path = resolve_vocabulary_path("byte_bpe_50k.json")
    text = "two  spaces\nand a line"
    (ids,) = JsonTokenizer(path).encode([text.encode()])
    assert ids.tolist() == Tokenizer.from_file(str(path)).encode(text).ids


def test_edge_case_rows_are_stored_in_id_order(
    spark, tmp_path, large_data_plans, tokenizer, expected_ids
):
    rows = [
        (None, "no id"),
        (-5, "a"),
        (-5, "a"),
        (-5, "b"),
        *enumerate(EDGE_CASE_TEXTS),
        (30, generate_text(0, 20_000)),
    ]
    rows += [(n * 10**10, generate_text(n, n)) for n in range(1, 60)]
    docs_df = with_conflicting_columns(
        create_documents(spark, reversed(rows)), "part", "offset"
    )
    path = str(tmp_path / "store")
    write_token_store(docs_df, path, tokenizer, end_id=1, segment_tokens=300)

    sequences = [expected_ids(text) for _, text in rows]
    start_offsets = itertools.accumulate(map(len, sequences), initial=0)
    stored_rows = read_token_store(spark, path).orderBy("start").collect()
    expected = [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, start_offsets, sequences)
    ]
    assert [(*row[:3], unpack_token_ids(row.ids)) for row in stored_rows] == expected

    all_tokens = [token for ids in sequences for token in ids]
    for start, stop in (
        (129, 130),
        (len(all_tokens) - 2000, len(all_tokens) + 9),
        (5, 5),
    ):
        chunks = read_token_range(spark, path, start, stop).orderBy("start").collect()
        assert (
            unpack_token_ids(b"".join(chunk.ids for chunk in chunks))
            == all_tokens[start:stop]
        )


def test_empty_store_is_readable_and_not_overwritten(spark, tmp_path, tokenizer):
    write_token_store(create_documents(spark, []), str(tmp_path), tokenizer, end_id=1)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(
            create_documents(spark, [(1, "new")]), str(tmp_path), tokenizer, end_id=1
        )
    assert read_token_store(spark, str(tmp_path)).collect() == []


def test_query_returns_offset_length_and_checksum_per_document(
    spark, small, expected_ids
):
    sequences = {
        doc_id: expected_ids(text) for doc_id, text in sorted(read_texts(small).items())
    }
    start_offsets = itertools.accumulate(map(len, sequences.values()), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        for (doc_id, ids), start in zip(sequences.items(), start_offsets)
    ]
    assert sorted(map(tuple, queries.token_store(spark, small).collect())) == expected
