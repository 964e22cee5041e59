"""Tests that word and window hashes are equal only for equal inputs, and always for them."""

from __future__ import annotations

import itertools

import pytest

from lossbook.llm.words import HashedWords, window_fingerprints
from tests.llm.corpus import EDGE_CASE_TEXTS, sliding_windows, split_words


def assert_hashes_one_to_one(items: list, hashes: list) -> None:
    assert (
        len(set(items)) == len(set(hashes)) == len(set(zip(items, hashes, strict=True)))
    )


def test_word_hashes_are_one_to_one_at_any_length():
    texts = [text or "" for text in EDGE_CASE_TEXTS] * 2
    for length in range(1, 50):
        texts.append(
            " ".join(
                ("a" * position + char).ljust(length, "a")
                for position in range(length)
                for char in "ab\0"
            )
        )
    texts.append("\t".join(map("".join, itertools.product("etaoinsh", repeat=6))))
    words = HashedWords([text.encode() for text in texts])
    assert list(map(len, words.per_text(words.hashes))) == [
        len(split_words(text)) for text in texts
    ]
    assert_hashes_one_to_one(
        [word for text in texts for word in split_words(text)], words.hashes.tolist()
    )


@pytest.mark.parametrize("length", [1, 2, 5, 11, 50])
def test_window_hashes_are_one_to_one_and_respect_text_boundaries(length):
    texts = [list(f"{number**9:b}") for number in range(300)]
    expected = [window for text in texts for window in sliding_windows(text, length)]
    words = HashedWords([" ".join(text).encode() for text in texts])
    hashes = words.per_text(words.windows(length), length)
    assert_hashes_one_to_one(
        expected, [value for text_hashes in hashes for value in text_hashes.tolist()]
    )
    fingerprints = (
        window_fingerprints([word.encode() for word in text], length) for text in texts
    )
    assert_hashes_one_to_one(
        expected,
        [
            tuple(pair)
            for text_fingerprints in fingerprints
            for pair in text_fingerprints.tolist()
        ],
    )
