"""Per-document word, character, line and repetition counts used to assess text quality."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lossbook.llm.frames import batch_by_bytes, utf8_bytes
from lossbook.llm.words import (
    HASH_BATCH_BYTES,
    HashedWords,
    isin_sorted,
    window_coverage_mask,
    distinct,
)

REPEAT_WINDOW = 5

# Byte values counted for each character class. In UTF-8, exactly one byte per code point lies outside 0x80 to 0xBF.
_CHARACTER_CLASSES = {
    "word_chars": bytes(
        code
        for code in range(256)
        if not 0x80 <= code <= 0xBF and not bytes([code]).isspace()
    ),
    "n_symbols": b"#*$%&|<>",
    "n_upper": string.ascii_uppercase.encode(),
    "n_lower": string.ascii_lowercase.encode(),
    "n_digits": string.digits.encode(),
    "n_pauses": b".,;:",
    "n_exclamations": b"!?",
}
_CHARACTER_CLASS_MASKS = np.array(
    [
        [code in members for code in range(256)]
        for members in _CHARACTER_CLASSES.values()
    ],
    int,
)

COUNT_FIELDS = (
    "n_words",
    "n_distinct_words",
    "n_short_words",
    "n_echo_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_CLASSES,
)


def text_counts(text: Column | str = "text") -> Column:
    """Return a struct of ``COUNT_FIELDS`` computed over the full text. All counts are 0 for null or empty text.

    ``n_short_words`` counts words of at most three bytes, ``n_echo_words`` words equal to the previous word, and
    ``n_repeat_words`` words in a five-word window that occurs more than once in the text. Lines are split on line
    feeds and blank lines are ignored; a duplicate line equals an earlier one. ``word_chars`` is the number of code
    points in words.
    """

    @F.arrow_udf(f"struct<{', '.join(f'{name}: bigint' for name in COUNT_FIELDS)}>")
    def count_texts(texts: pa.Array) -> pa.Array:
        counts = [
            doc_counts
            for batch in batch_by_bytes(texts, HASH_BATCH_BYTES)
            for doc_counts in _compute_text_counts(batch)
        ]
        return pa.StructArray.from_arrays(
            list(np.array(counts, np.int64).reshape(-1, len(COUNT_FIELDS)).T),
            COUNT_FIELDS,
        )

    return count_texts(utf8_bytes(text))


def _compute_text_counts(texts: list[bytes]) -> Iterator[tuple[int, ...]]:
    words = HashedWords(texts)
    all_window_hashes = words.per_text(words.windows(REPEAT_WINDOW), REPEAT_WINDOW)
    per_text = zip(
        texts,
        words.per_text(words.hashes),
        words.per_text(words.lengths <= 3),
        all_window_hashes,
    )
    for text, word_hashes, is_short, window_hashes in per_text:
        lines = [line for line in text.split(b"\n") if line.strip()]
        yield (
            len(word_hashes),
            len(distinct(word_hashes)),
            np.count_nonzero(is_short),
            np.count_nonzero(word_hashes[1:] == word_hashes[:-1]),
            _count_repeat_words(window_hashes, len(word_hashes)),
            len(lines),
            len(lines) - len(set(lines)),
            *(
                _CHARACTER_CLASS_MASKS
                @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            ).tolist(),
        )


def _count_repeat_words(window_hashes: np.ndarray, n_words: int) -> int:
    sorted_hashes = np.sort(window_hashes)
    duplicates = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicates):
        return 0
    return np.count_nonzero(
        window_coverage_mask(
            np.flatnonzero(isin_sorted(window_hashes, duplicates)),
            REPEAT_WINDOW,
            n_words,
        )
    )
