"""Wrappers for the ``tokenizers`` library that are serialised to executors as their JSON definition."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from struct import pack

import numpy as np
from tokenizers import Tokenizer

from lossbook.llm.piece_cache import PieceCache

_MAX_CACHED_WORDS = 1_000_000
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b" " * 5)

# UTF-8 lead bytes of combining accents, which may compose differently with uppercase and lowercase letters.
_ACCENT_BYTES = (b"\xcc", b"\xcd")

# Library call overhead exceeds the cost of encoding a word, so words are batched with this rare separator after each.
_SEPARATOR = " \x01 "
_ENCODE_BATCH_WORDS = 128


class JsonTokenizer:
    """Encodes full texts using any tokenizer JSON file, without adding special tokens."""

    def __init__(self, path: str | Path) -> None:
        self.__setstate__(Path(path).read_text(encoding="utf-8"))

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids of each text. Invalid UTF-8 is treated as U+FFFD."""
        return [self._ids(text.decode(errors="replace")) for text in texts]

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4")

    def __getstate__(self) -> str:
        return self._definition

    def __setstate__(self, definition: str) -> None:
        self._definition, self._tokenizer = definition, Tokenizer.from_str(definition)


class UncasedWordTokenizer(JsonTokenizer):
    """Produces the same ids as :class:`JsonTokenizer` much faster by caching the encoding of each distinct word.

    Only valid for tokenizers that lowercase their input, split on and discard whitespace, split between a letter
    and a punctuation mark, and pass runs of ASCII letters to the model unchanged.
    """

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        return self._cache.ids(
            [self._folded(text).translate(_WHITESPACE_TO_SPACE) for text in texts]
        )

    def _folded(self, text: bytes) -> bytes:
        lowercased = text.lower()
        return (
            text
            if any(marker in lowercased for marker in self._case_matters)
            else lowercased
        )

    def _encode_words(self, pieces: list[str]) -> Iterator[bytes]:
        words = [piece.lstrip(" ") for piece in pieces]
        ascii_lower_mask = [
            word.isascii() and word.isalpha() and word.islower() for word in words
        ]
        fallback_ids = self._encode_together(
            [
                word
                for word, is_ascii_lower in zip(words, ascii_lower_mask)
                if not is_ascii_lower
            ]
        )
        tokenize = self._tokenizer.model.tokenize
        for word, is_ascii_lower in zip(words, ascii_lower_mask):
            if is_ascii_lower:
                ids = [token.id for token in tokenize(word)]
                yield pack(f"<{len(ids)}I", *ids)
            else:
                yield next(fallback_ids)

    def _encode_together(self, words: list[str]) -> Iterator[bytes]:
        separator_ids = self._ids(_SEPARATOR)
        for start in range(0, len(words), _ENCODE_BATCH_WORDS):
            batch = words[start : start + _ENCODE_BATCH_WORDS]
            ids = self._ids(_SEPARATOR.join([*batch, ""]))
            word_ends = (
                np.flatnonzero(ids == separator_ids).tolist()
                if len(separator_ids) == 1
                else []
            )
            if len(word_ends) == len(batch):
                packed_ids = ids.tobytes()
                yield from (
                    packed_ids[4 * prev_end + 4 : 4 * end]
                    for prev_end, end in pairwise([-1, *word_ends])
                )
            else:
                # Encode word by word: a word contains the separator, or the separator is not a single token.
                yield from (self._ids(word).tobytes() for word in batch)

    def __setstate__(self, definition: str) -> None:
        super().__setstate__(definition)
        added_tokens = (
            token.content.encode().lower()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._case_matters = (*_ACCENT_BYTES, *added_tokens)
        self._cache = PieceCache(
            _word_boundary_mask, self._encode_words, _MAX_CACHED_WORDS
        )


def _word_boundary_mask(codes: np.ndarray) -> np.ndarray:
    """Flag word boundaries: all spaces, plus punctuation from '!' to '/' that follows an ASCII letter."""
    prev_lower = np.roll(codes, 1) | 0x20
    return (codes == ord(" ")) | (codes >= ord("!")) & (codes <= ord("/")) & (
        prev_lower >= ord("a")
    ) & (prev_lower <= ord("z"))
