"""Word-splitting patterns for Spark, and hashing of words and sliding word windows inside tasks.

Texts are UTF-8 bytes in this module. ``bytes.split`` splits on exactly the whitespace that delimits words.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

# The odd multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)
_HALF_HASH_BITS = np.uint64(32)

# Approximate bytes of text per hashing batch, chosen so intermediate arrays fit in the CPU cache.
HASH_BATCH_BYTES = 1 << 18

# Word hashing is vectorised, eight bytes at a time. The few words longer than this are hashed individually.
_LONG_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class HashedWords:
    """Word ``lengths`` and 64-bit ``hashes`` for a batch of texts, concatenated in input order."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        joined = b" ".join([*texts, b" " * 8])
        starts, ends = find_word_spans(joined).T
        self.lengths = ends - starts
        self.hashes = _hash_words(joined, starts, self.lengths)
        self._bounds = np.searchsorted(
            starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        ).tolist()

    def windows(self, length: int) -> np.ndarray:
        """Return a 64-bit hash per window of ``length`` words, wide enough to compare windows within a few texts."""
        return reduce_sliding_windows(self.hashes, length, _hash_pairs)

    def per_text(self, values: np.ndarray, length: int = 1) -> list[np.ndarray]:
        """Split ``values`` (one per window of ``length`` words) by text, dropping windows that span texts."""
        return [
            values[start : max(end - length + 1, start)]
            for start, end in pairwise(self._bounds)
        ]


def window_fingerprints(words: Sequence[bytes], length: int) -> np.ndarray:
    """Return two independent 64-bit hashes per window, making collisions negligible at corpus scale."""
    return reduce_sliding_windows(
        np.frombuffer(b"".join(map(xxh3_128_digest, words)), "<u8").reshape(-1, 2),
        length,
        _hash_pairs,
    )


def reduce_sliding_windows(
    values: np.ndarray,
    length: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``length`` values by combining subwindows of doubling length, which may overlap."""
    current_length = 1
    while current_length < length:
        step = min(current_length, length - current_length)
        values = combine(values[:-step], values[step:])
        current_length += step
    return values


def window_coverage_mask(starts: np.ndarray, length: int, n_words: int) -> np.ndarray:
    """Return a boolean mask of the words covered by the windows beginning at ``starts``."""
    deltas = np.bincount(starts, minlength=n_words + 1) - np.bincount(
        starts + length, minlength=n_words + 1
    )
    return np.cumsum(deltas[:n_words]) > 0


def find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and end (exclusive) of each run of true values, one run per row."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def word_byte_mask(byte_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the non-whitespace bytes."""
    return (byte_values != 0x20) & ((byte_values < 0x09) | (byte_values > 0x0D))


def find_word_spans(text: bytes) -> np.ndarray:
    """Return the start and end (exclusive) byte offsets of each word, one word per row."""
    return find_true_runs(word_byte_mask(np.frombuffer(text, np.uint8)))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, sorting is several times faster than ``numpy.unique``."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ``values`` that occur in ``sorted_values``."""
    if not len(sorted_values):
        return np.zeros(values.shape, bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def mix_hash_bits(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix in which every input bit affects both halves of the output."""
    hashes = (hashes ^ (hashes >> _HALF_HASH_BITS)) * _SCRAMBLE
    return hashes ^ (hashes >> _HALF_HASH_BITS)


def _hash_words(text: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash per word. ``text`` must have at least eight bytes of padding after its last word."""
    uint64_view = np.ndarray(len(text) - 7, "<u8", text, strides=1)
    hashes = lengths.astype(np.uint64) * _GOLDEN
    pending = slice(None)
    for offset in range(0, _LONG_WORD_BYTES, 8):
        chunk = uint64_view[starts[pending] + offset] & _LOW_BYTE_MASKS.take(
            lengths[pending] - offset, mode="clip"
        )
        hashes[pending] = mix_hash_bits(
            mix_hash_bits(hashes[pending] ^ chunk) * _GOLDEN
        )
        pending = np.flatnonzero(lengths > offset + 8)
    for word_index in pending:
        hashes[word_index] = xxh3_64_intdigest(
            text[starts[word_index] : starts[word_index] + lengths[word_index]]
        )
    return hashes


def _hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix_hash_bits(left * _GOLDEN + right)
