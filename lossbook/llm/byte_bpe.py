"""Byte-level BPE tokenization with SentencePiece, built from a token rank file.

SentencePiece merges characters by repeatedly picking the adjacent pair whose merged piece has the highest score.
Mapping each byte to one character, scoring each token by its negative rank and disabling normalisation makes this
equivalent to byte-level BPE. The model is serialised directly from the ranks, with no training step.
"""

from __future__ import annotations

import base64
import codecs
import struct
from collections.abc import Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lossbook.llm.frames import (
    batch_by_bytes,
    to_list_array,
    broadcast_with_class,
    utf8_bytes,
)
from lossbook.llm.piece_cache import PieceCache

# Pre-tokenization pattern of common byte-level vocabularies: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map byte b to the character U+0100 + b. None of these characters has a special meaning in SentencePiece.
_BYTE_TO_CHAR = "".join(chr(0x100 + byte) for byte in range(256))
_CHAR_TO_BYTE = {ord(char): byte for byte, char in enumerate(_BYTE_TO_CHAR)}

# Bound worker memory by limiting the piece cache size and the encode and decode batch sizes.
_CACHED_PIECES = 400_000
_ENCODE_BATCH_BYTES = 2 << 20
_DECODE_BATCH_ROWS = 512

# Field numbers and enum values from SentencePiece's protobuf model schema.
_MODEL_PIECES = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT = 1
_PIECE_SCORE = 2
_PIECE_TYPE = 3
_TYPE_UNKNOWN = 2
_TRAINER_MODEL_TYPE, _TYPE_BPE = 3, 2
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5


class ByteBpe:
    """Byte-level BPE vocabulary that uses each token's rank as its id. It has no special tokens."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens = sorted(filter(None, ranks), key=ranks.get)
        self.pattern = pattern
        self._aligned_pattern = _align_pattern_with_tiktoken(pattern)
        self.model = _serialise_model(
            (_bytes_to_chars(token), -ranks[token]) for token in tokens
        )
        self._ranks = [ranks[token] for token in tokens]
        self._processor = None

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a file with one base64 token and its rank per line. Executors do not need access to the file."""
        entries = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids of each UTF-8 text, encoding each pattern match independently."""
        self._load()
        return self._cache.ids(texts)

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes, skipping null and unknown ids."""
        self._load()
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        offsets = np.append(0, np.cumsum(id_lists.value_lengths().fill_null(0)))
        return pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, tokens), pa.scalar(b"")
        )

    def _load(self) -> None:
        if self._processor is None:
            self._processor = SentencePieceProcessor(model_proto=self.model)
            pieces = self._processor.id_to_piece(list(range(len(self._ranks))))
            self._piece_ranks = dict(zip(pieces, self._ranks))
            tokens = {
                rank: codecs.charmap_encode(piece, None, _CHAR_TO_BYTE)[0]
                for piece, rank in self._piece_ranks.items()
            }
            self._tokens = pa.array(
                [tokens.get(rank, b"") for rank in range(self._ranks[-1] + 2)]
            )
            self._pre_tokens = regex.compile(
                self._aligned_pattern, regex.VERSION1
            ).findall
            self._cache = PieceCache(self._may_cut, self._merge, _CACHED_PIECES)

    def _may_cut(self, codes: np.ndarray) -> np.ndarray:
        """Flag safe split points: with the default pattern, a space next to visible ASCII always starts a pre-token."""
        is_visible = np.pad((codes > 0x20) & (codes < 0x7F), 1)
        return (
            (codes == 0x20)
            & (is_visible[:-2] | is_visible[2:])
            & (self.pattern == SPLIT_PATTERN)
        )

    def _merge(self, texts: list[str]) -> Iterator[bytes]:
        """Yield packed ids per text. A pre-token in the vocabulary stays intact, even if no merge order produces it."""
        pre_token_lists = [
            [_bytes_to_chars(match.encode()) for match in self._pre_tokens(text)]
            for text in texts
        ]
        merged = iter(
            self._processor.encode(
                [
                    pre_token
                    for pre_tokens in pre_token_lists
                    for pre_token in pre_tokens
                ],
                num_threads=1,
            )
        )
        for pre_tokens in pre_token_lists:
            ids = []
            for pre_token, piece_ids in zip(pre_tokens, merged):
                rank = self._piece_ranks.get(pre_token)
                ids.extend(
                    map(self._ranks.__getitem__, piece_ids) if rank is None else [rank]
                )
            yield struct.pack(f"<{len(ids)}I", *ids)

    def __getstate__(self) -> dict:
        pickled_attrs = ("pattern", "model", "_aligned_pattern", "_ranks")
        return {name: getattr(self, name) for name in pickled_attrs} | {
            "_processor": None
        }


def encode_documents(docs: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Add a ``token_ids`` column with the token ids of each row's full text, without a shuffle.

    Null and empty texts produce an empty array, and invalid UTF-8 is treated as U+FFFD. Only ``text`` is read, so
    duplicate rows are preserved and other columns may be null. Empty input returns an empty result.
    """
    broadcast_vocab = broadcast_with_class(docs.sparkSession, vocabulary)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_batches(batches, broadcast_vocab.value)

    return docs.withColumn("token_ids", encode(utf8_bytes()))


def decode_documents(docs: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. Null and empty arrays decode to empty bytes.

    The column is binary because a slice of a text's token ids may end in the middle of a multi-byte character.
    """
    broadcast_vocab = broadcast_with_class(docs.sparkSession, vocabulary)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for start in range(0, len(id_lists), _DECODE_BATCH_ROWS):
                yield broadcast_vocab.value.decode(
                    id_lists.slice(start, _DECODE_BATCH_ROWS)
                )

    return docs.withColumn("decoded", decode("token_ids"))


def round_trip_documents(docs: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Combine :func:`encode_documents` and :func:`decode_documents` in one Python UDF instead of two."""
    broadcast_vocab = broadcast_with_class(docs.sparkSession, vocabulary)
    output_cols = ["token_ids", "decoded"]

    @F.arrow_udf("struct<token_ids: array<int>, decoded: binary>")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in _encode_batches(batches, broadcast_vocab.value):
            yield pa.StructArray.from_arrays(
                [id_lists, broadcast_vocab.value.decode(id_lists)], output_cols
            )

    result_struct = encode_and_decode(utf8_bytes())
    return docs.withColumns({name: result_struct[name] for name in output_cols})


def _encode_batches(
    batches: Iterator[pa.Array], vocabulary: ByteBpe
) -> Iterator[pa.ListArray]:
    sub_batches = (
        batch
        for texts in batches
        for batch in batch_by_bytes(texts, _ENCODE_BATCH_BYTES)
    )
    return (to_list_array(vocabulary.encode(batch), np.int32) for batch in sub_batches)


def _align_pattern_with_tiktoken(pattern: str) -> str:
    """Align the pattern's letter and digit classes with tiktoken, whose Unicode version may differ from ``regex``'s.

    Models are served with tiktoken, so training data must be split the same way. A single-byte encoding keeps only
    the characters that its pattern matches, which lets us enumerate a character class.
    """
    all_chars = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for char_class in (r"\p{L}", r"\p{N}"):
        encoding = tiktoken.Encoding(
            char_class,
            pat_str=char_class,
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        mismatched_chars = set(
            bytes(encoding.encode_ordinary(all_chars)).decode()
        ) ^ set(regex.findall(char_class, all_chars))
        if mismatched_chars:
            pattern = pattern.replace(
                char_class,
                f"[{char_class}~~{_build_character_class(mismatched_chars)}]",
            )
    return pattern


def _build_character_class(characters: Iterable[str]) -> str:
    code_points = np.array(sorted(map(ord, characters)))
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "[" + "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs) + "]"


def _bytes_to_chars(token: bytes) -> str:
    return codecs.charmap_decode(token, None, _BYTE_TO_CHAR)[0]


def _serialise_model(scored_pieces: Iterable[tuple[str, int]]) -> bytes:
    """Serialise a BPE model with identity normalisation. The required unknown piece is appended last."""
    pieces = [
        _encode_protobuf_field(_PIECE_TEXT, text.encode())
        + _encode_protobuf_field(_PIECE_SCORE, float(score))
        for text, score in scored_pieces
    ]
    pieces.append(
        _encode_protobuf_field(_PIECE_TEXT, b"<unk>")
        + _encode_protobuf_field(_PIECE_TYPE, _TYPE_UNKNOWN)
    )
    disabled_flags = (
        _encode_protobuf_field(flag, 0)
        for flag in (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_WHITESPACES, _ESCAPE_WHITESPACES)
    )
    return (
        b"".join(_encode_protobuf_field(_MODEL_PIECES, piece) for piece in pieces)
        + _encode_protobuf_field(
            _MODEL_TRAINER, _encode_protobuf_field(_TRAINER_MODEL_TYPE, _TYPE_BPE)
        )
        + _encode_protobuf_field(
            _MODEL_NORMALIZER,
            _encode_protobuf_field(_NORMALIZER_NAME, b"identity")
            + b"".join(disabled_flags),
        )
    )


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
