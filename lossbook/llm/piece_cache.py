"""Utilities shared by both tokenizers: vocabulary path resolution and a cache of encoded pieces."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa

# Longer pieces are not cached, which limits a cache entry to about 250 bytes.
_MAX_PIECE_BYTES = 32


def resolve_vocabulary_path(filename: str, folder: str | None = None) -> Path:
    """Return the path of ``filename`` in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], filename)


class PieceCache:
    """Encodes texts piece by piece, passing only cache misses to ``encode``.

    ``find_boundaries`` marks the bytes before which a text can be split without changing its token ids. ``encode``
    returns each piece's ids as little-endian 32-bit integers. At most ``size`` pieces are cached between calls.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        encode: Callable[[list[str]], Iterable[bytes]],
        size: int,
    ) -> None:
        self._may_cut = find_boundaries
        self._encode = encode
        self._size = size
        self._known: dict[bytes, bytes] = {}

    def ids(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids of each text. Invalid UTF-8 bytes are replaced with U+FFFD."""
        joined = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = np.append(self._may_cut(np.frombuffer(joined, np.uint8)), True)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(joined)]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        encoded_pieces = self._look_up(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        ).take(pieces.indices)
        _, offsets, packed = encoded_pieces.buffers()
        token_offsets = (
            np.frombuffer(offsets, np.int64)[np.searchsorted(boundaries, text_offsets)]
            // 4
        )
        return np.split(np.frombuffer(packed, "<u4", token_offsets[-1]), token_offsets)[
            1:-1
        ]

    def _look_up(self, pieces: list[bytes]) -> pa.LargeBinaryArray:
        packed = list(map(self._known.get, pieces))
        misses = [index for index, ids in enumerate(packed) if ids is None]
        for index, ids in zip(
            misses,
            self._encode([pieces[index].decode(errors="replace") for index in misses]),
        ):
            packed[index] = ids
            if len(pieces[index]) <= _MAX_PIECE_BYTES:
                self._known[pieces[index]] = ids
        if len(self._known) > self._size:
            # Evict the newest entries, since frequent pieces tend to be cached early.
            for _ in range(len(self._known) - self._size * 3 // 4):
                self._known.popitem()
        return pa.array(packed, pa.large_binary())
