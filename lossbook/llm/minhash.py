"""Shingle sets and their circulant MinHash signatures (Li and Li, 2021)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

from lossbook.llm.words import HashedWords, distinct

_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH settings. A signature has ``bands * rows`` values, drawn from permutations of size ``universe``.

    Two sets with Jaccard similarity s share no band with probability (1 - s^rows)^bands. With the defaults, this
    false negative rate is 3e-6 at s = 0.8 and 7e-9 at s = 0.85.
    """

    shingle_words: int = 5
    bands: int = 32
    rows: int = 5
    universe: int = 1 << 20
    seed: int = 0


def compute_shingle_sets(texts: Sequence[bytes], shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, after lowercasing ASCII letters.

    A text with fewer than ``shingle_size`` words forms a single shingle, and a text without words has no shingles.
    """
    words = HashedWords([text.lower() for text in texts])
    return [
        (
            np.array([xxh3_64_intdigest(word_hashes.tobytes())], np.uint64)
            if 0 < len(word_hashes) < shingle_size
            else distinct(shingles)
        )
        for word_hashes, shingles in zip(
            words.per_text(words.hashes),
            words.per_text(words.windows(shingle_size), shingle_size),
        )
    ]


class CirculantMinHash:
    """MinHash using only two permutations: the first maps shingles to positions and the second ranks those positions.

    Signature value k is the minimum rank after circularly shifting the second permutation by k + 1 positions. A
    shingle's ranks across all shifts are therefore contiguous and can be read as a single slice.
    """

    def __init__(self, settings: MinHashSettings) -> None:
        rng = np.random.default_rng(settings.seed)
        n_hashes = settings.bands * settings.rows
        self._places = rng.permutation(settings.universe).astype(np.int32)
        ranks = rng.permutation(settings.universe).astype(np.int32)
        self._shifted_ranks = sliding_window_view(
            np.concatenate([ranks[1:], ranks[:n_hashes]]), n_hashes
        )
        self._band_weights = (
            rng.integers(1 << 64, size=(settings.bands, settings.rows), dtype=np.uint64)
            | 1
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a non-empty shingle set."""
        positions = self._places[shingles % np.uint64(len(self._places))]
        batches = (
            positions[start : start + _SHINGLE_BATCH_SIZE]
            for start in range(0, len(positions), _SHINGLE_BATCH_SIZE)
        )
        return np.min(
            [self._shifted_ranks[batch].min(axis=0) for batch in batches], axis=0
        )

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one 64-bit LSH bucket key per signature band, or an empty array for an empty set."""
        if not len(shingles):
            return shingles
        bands = (
            self.signature(shingles).astype(np.uint64).reshape(self._band_weights.shape)
        )
        return ((bands + 1) * self._band_weights).sum(axis=1)
