"""Store a corpus as one compressed sequence of token ids, in ascending ``doc_id`` order.

A store is a directory with two tables. Spark writes both, so any file system it supports can be used and failed
tasks leave no partial output::

    segments/   groups of whole documents: ids, lengths, encoded blocks and the byte offset of each block
    parts/      the token count and global token offset of each segment file

Blocks are encoded with :mod:`lossbook.llm.pfor`. ``parts`` is written last; without it a store cannot be read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lossbook.llm import pfor
from lossbook.llm.frames import (
    iter_arrow_values,
    batch_by_bytes,
    broadcast_with_class,
    utf8_bytes,
)

SEGMENT_TOKENS = 1 << 16

# Approximate bytes of text per encoder call, large enough that most words in a batch are duplicates.
_ENCODE_BATCH_BYTES = 8 << 20

_SEGMENTS_SCHEMA = "offset long, n_tokens long, doc_ids array<long>, lengths array<int>, block_starts array<int>, blocks binary"

# Spark reads thousands of rows per batch but never more than one row group, so small row groups limit reader memory.
_SEGMENT_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 10,
}


class Encoder(Protocol):
    """Converts UTF-8 texts to token ids. Must be serialisable so it can be broadcast to executors."""

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]: ...


def write_token_store(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    end_id: int,
    percentile: float = pfor.PERCENTILE,
    segment_tokens: int = SEGMENT_TOKENS,
) -> None:
    """Encode each text in full, append ``end_id`` and write a new store. An existing store is never overwritten.

    Null or empty text is stored as just ``end_id``, and invalid UTF-8 bytes are treated as U+FFFD. Every row is
    stored: null ids sort first, and rows with the same id are ordered by text. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    broadcast_encoder = broadcast_with_class(spark, encoder)
    schema = to_arrow_schema(StructType.fromDDL(_SEGMENTS_SCHEMA))

    def encode_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            encoded_chunks = map(
                broadcast_encoder.value.encode,
                batch_by_bytes(batch["text"], _ENCODE_BATCH_BYTES),
            )
            sequences = (
                np.append(token_ids, np.uint32(end_id))
                for chunk in encoded_chunks
                for token_ids in chunk
            )
            yield from zip(iter_arrow_values(batch["doc_id"]), sequences)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for segment in _group_into_segments(encode_documents(batches), segment_tokens):
            doc_ids, sequences = zip(*segment)
            token_ids = np.concatenate(sequences)
            blocks, block_starts = pfor.pack(token_ids, percentile)
            row = (
                offset,
                len(token_ids),
                doc_ids,
                list(map(len, sequences)),
                block_starts,
                blocks,
            )
            yield pa.record_batch([[value] for value in row], schema=schema)
            offset += len(token_ids)

    partitioned_df = docs.select(
        "doc_id", utf8_bytes().alias("text")
    ).repartitionByRange("doc_id")
    segments = partitioned_df.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, _SEGMENTS_SCHEMA
    )
    segments.withColumn("part", F.spark_partition_id()).write.options(
        **_SEGMENT_WRITE_OPTIONS
    ).parquet(f"{path}/segments")

    totals = (
        _read_segments(spark, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("part_tokens"))
    )
    part_start = F.sum("part_tokens").over(Window.orderBy("part")) - F.col(
        "part_tokens"
    )
    totals.withColumn("part_start", part_start).write.parquet(f"{path}/parts")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` for each stored document.

    ``ids`` contains little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer``.
    """

    def unpack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_rows(batches):
            token_ids = pfor.unpack(
                segment["blocks"],
                np.array(segment["block_starts"]),
                0,
                segment["n_tokens"],
            )
            doc_offsets = np.cumsum([0, *segment["lengths"]])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                    "start": segment["start"] + doc_offsets[:-1],
                    "n_tokens": np.diff(doc_offsets),
                    "ids": [
                        doc_tokens.tobytes()
                        for doc_tokens in np.split(
                            token_ids.astype("<u4"), doc_offsets[1:-1]
                        )
                    ],
                }
            )

    segments = _read_segments_with_offsets(spark, path)
    return segments.mapInArrow(
        unpack_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Return the tokens in ``[start, stop)`` as one row of ``start`` and ``ids`` per overlapping segment.

    Files of other partitions are skipped, and the block offset index is used to decode only the required blocks.
    """

    def unpack_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_rows(batches):
            local_start = max(start - segment["start"], 0)
            local_stop = min(stop - segment["start"], segment["n_tokens"])
            token_ids = pfor.unpack(
                segment["blocks"],
                np.array(segment["block_starts"]),
                local_start,
                local_stop,
            )
            yield pa.record_batch(
                {
                    "start": [segment["start"] + local_start],
                    "ids": [token_ids.astype("<u4").tobytes()],
                }
            )

    def overlaps(start_col: str, count_col: str) -> Column:
        return F.greatest(start_col, F.lit(start)) < F.least(
            F.col(start_col) + F.col(count_col), F.lit(stop)
        )

    partition_ids = [
        row.part
        for row in _read_partition_index(spark, path)
        .where(overlaps("part_start", "part_tokens"))
        .collect()
    ]
    segments = _read_segments_with_offsets(spark, path).where(
        F.col("part").isin(partition_ids) & overlaps("start", "n_tokens")
    )
    return segments.mapInArrow(unpack_range, "start long, ids binary")


def _group_into_segments(
    documents: Iterable[tuple[int, np.ndarray]], target_tokens: int
) -> Iterator[list[tuple[int, np.ndarray]]]:
    segment, n_tokens = [], 0
    for doc_id, token_ids in documents:
        segment.append((doc_id, token_ids))
        n_tokens += len(token_ids)
        if n_tokens >= target_tokens:
            yield segment
            segment, n_tokens = [], 0
    if segment:
        yield segment


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_SEGMENTS_SCHEMA}, part int").parquet(
        f"{path}/segments"
    )


def _read_partition_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the partition index, which has one row per writer shuffle partition regardless of corpus size."""
    return spark.read.schema("part int, part_tokens long, part_start long").parquet(
        f"{path}/parts"
    )


def _read_segments_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    joined_df = _read_segments(spark, path).join(
        F.broadcast(_read_partition_index(spark, path)), "part"
    )
    return joined_df.withColumn("start", F.expr("part_start + offset"))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        row for batch in batches for row in iter_arrow_values(batch.to_struct_array())
    )
