"""Deduplicate long passages that already occur in an earlier document.

Grouping every word window would shuffle several times the corpus size. Instead, a first pass counts windows in a
count-min sketch, which never undercounts, and a second pass runs an exact grouping on only the candidate duplicates.

A window's sketch key is its minimizer (the smallest hash of its half-length subwindows), counted once per document.
Identical windows have identical keys, so there are no false negatives. Adjacent windows usually share a key, which
allows a much smaller sketch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lossbook.llm.count_min import PARTITION_SKETCH_SCHEMA, CountMinSketch
from lossbook.llm.frames import iter_arrow_values, batch_by_bytes
from lossbook.llm.words import (
    HASH_BATCH_BYTES,
    HashedWords,
    window_coverage_mask,
    distinct,
    find_true_runs,
    reduce_sliding_windows,
    window_fingerprints,
    find_word_spans,
)

WINDOW_SIZE = 50

# Target partition size. A task loads one partition at a time, and processes several once _MAX_TASKS is exceeded.
PARTITION_BYTES = 16 << 20
_MAX_TASKS = 200_000

# Used only for sizing: bytes per word, overhead bytes per row, and cells per key in each sketch row.
_WORD_BYTES = 6
_ROW_BYTES = 64
_CELLS_PER_KEY = 16

_CANDIDATES_SCHEMA = "part int, high long, low long, first_id long, places array<long>"
_DEDUPLICATED_TEXTS_SCHEMA = "text binary, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

# A position within a partition packs the row index into the high bits and the word index into this many low bits.
_WORD_INDEX_BITS = 32

_CONFIRMED_POSITIONS_PER_ROW = 1024


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_SIZE, part_bytes: int = PARTITION_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id, keeping all rows.

    Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (zero-based word indices, end exclusive).
    Words are not normalised, and windows are compared by 128-bit fingerprints of the original input. Whitespace in
    the remaining text is preserved.

    Null texts and texts shorter than a window are unchanged. Duplicates within a text, or between rows with the same
    id, are not removed. Null ids sort last. Empty input produces an empty result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    text_bytes, n_rows = docs.agg(
        F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count("*")
    ).first()
    cores = docs.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        math.ceil((text_bytes + n_rows * _ROW_BYTES) / part_bytes), cores
    )
    expected_keys = text_bytes / _WORD_BYTES * 2 / (window // 2 + 2)
    sketch = CountMinSketch(width=math.ceil(_CELLS_PER_KEY * expected_keys) + 1)

    def group_by_partition(df: DataFrame) -> GroupedData:
        return df.repartitionById(min(n_partitions, _MAX_TASKS), "part").groupBy("part")

    # All three passes reuse the same shuffle of the documents.
    keyed_docs = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_partitions))
        .cast("int")
        .alias("part"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("id"),
        F.col("text").cast("binary").alias("text"),
        F.struct("*").dropFields("text").alias("rest"),
    )
    corpus = group_by_partition(keyed_docs)
    sketches = corpus.applyInArrow(
        lambda part: _sketch_partition(part, sketch, window), PARTITION_SKETCH_SCHEMA
    )
    candidates = corpus.cogroup(
        group_by_partition(sketch.merge(sketches))
    ).applyInArrow(
        lambda part, merged_sketch: _find_candidate_windows(
            part, merged_sketch, sketch, window
        ),
        _CANDIDATES_SCHEMA,
    )
    # Each window has one row per partition here, regardless of how many documents contain it.
    candidates_with_owner = candidates.withColumn(
        "owner", F.min("first_id").over(Window.partitionBy("high", "low"))
    )
    duplicates = candidates_with_owner.where(
        "first_id IS NULL OR owner < first_id"
    ).select("part", "places")
    schema = StructType(
        [keyed_docs.schema["rest"], *StructType.fromDDL(_DEDUPLICATED_TEXTS_SCHEMA)]
    )
    # Tasks receive timestamps in the session time zone but must return them in UTC.
    arrow_schema = to_arrow_schema(schema)
    deduplicated_df = corpus.cogroup(group_by_partition(duplicates)).applyInArrow(
        lambda part, part_duplicates: _deduplicate_partition(
            part, part_duplicates, window
        ).cast(arrow_schema),
        schema,
    )

    added_columns = ["n_words", "n_removed", "removed_spans"]
    original_columns = (
        (
            F.col("text").cast("string")
            if name.lower() == "text"
            else F.col("rest")[name]
        ).alias(name)
        for name in docs.columns
        if name.lower() not in added_columns
    )
    return deduplicated_df.select(*original_columns, *added_columns)


def compute_sketch_keys(words: HashedWords, window: int) -> np.ndarray:
    """Return each window's sketch key, which depends only on the words in that window."""
    subwindow_size = window - window // 2
    return reduce_sliding_windows(
        words.windows(subwindow_size), window - subwindow_size + 1, np.minimum
    )


def _sketch_partition(part: pa.Table, sketch: CountMinSketch, window: int) -> pa.Table:
    batches = map(HashedWords, batch_by_bytes(part["text"], HASH_BATCH_BYTES))
    keys = [
        distinct(doc_keys)
        for words in batches
        for doc_keys in words.per_text(compute_sketch_keys(words, window), window)
    ]
    return sketch.of_partition(part["part"][0].as_py(), np.concatenate(keys))


def _find_candidate_starts(
    part: pa.Table, merged_sketch: pa.Table, sketch: CountMinSketch, window: int
) -> Iterator[np.ndarray]:
    """Yield the start indices of each text's candidate duplicate windows. Consecutive equal keys share one lookup."""
    repeated_cells = np.sort(merged_sketch["repeated"].combine_chunks().flatten())
    for words in map(HashedWords, batch_by_bytes(part["text"], HASH_BATCH_BYTES)):
        keys = compute_sketch_keys(words, window)
        bounds = _find_run_boundaries(keys[:, None])
        is_candidate = np.repeat(
            sketch.may_repeat(keys[bounds[:-1]], repeated_cells), np.diff(bounds)
        )
        yield from map(np.flatnonzero, words.per_text(is_candidate, window))


def _find_candidate_windows(
    part: pa.Table, merged_sketch: pa.Table, sketch: CountMinSketch, window: int
) -> pa.Table:
    """Return one row per distinct candidate window, with its positions for the smallest id in this partition.

    Occurrences under larger ids are confirmed duplicates. They are emitted as separate rows with a null ``first_id``
    and synthetic keys, so a frequent window does not cause skew by sending all its positions to one task.
    """
    part = _sort_partition(part)
    fingerprints = [np.empty((0, 2), np.uint64)]
    positions = [np.empty(0, np.int64)]
    for row_index, starts in enumerate(
        _find_candidate_starts(part, merged_sketch, sketch, window)
    ):
        if len(starts):
            words = (
                part["text"][row_index].as_py().split()[starts[0] : starts[-1] + window]
            )
            fingerprints.append(window_fingerprints(words, window)[starts - starts[0]])
            positions.append((row_index << _WORD_INDEX_BITS) + starts)

    fingerprints = np.concatenate(fingerprints).view(np.int64)
    positions = np.concatenate(positions)
    order = np.lexsort(fingerprints.T)
    fingerprints = fingerprints[order]
    positions = positions[order]
    bounds = _find_run_boundaries(fingerprints)
    ids = part["id"].to_numpy()[positions >> _WORD_INDEX_BITS]
    run_starts = bounds[:-1]
    is_confirmed = ids > np.repeat(ids[run_starts], np.diff(bounds))
    candidate_offsets = np.searchsorted(np.flatnonzero(~is_confirmed), bounds)
    confirmed_ends = np.arange(
        len(positions), candidate_offsets[-1], -_CONFIRMED_POSITIONS_PER_ROW
    )[::-1]
    partition_id = part["part"][0].as_py()
    list_offsets = np.append(candidate_offsets, confirmed_ends).astype(np.int32)
    return pa.table(
        {
            "part": np.full(len(list_offsets) - 1, partition_id, np.int32),
            "high": np.append(
                fingerprints[run_starts, 0], np.full(len(confirmed_ends), partition_id)
            ),
            "low": np.append(fingerprints[run_starts, 1], confirmed_ends),
            "first_id": pa.concat_arrays(
                [pa.array(ids[run_starts]), pa.nulls(len(confirmed_ends), pa.int64())]
            ),
            "places": pa.ListArray.from_arrays(
                list_offsets,
                np.append(positions[~is_confirmed], positions[is_confirmed]),
            ),
        }
    )


def _deduplicate_partition(
    part: pa.Table, duplicates: pa.Table, window: int
) -> pa.Table:
    part = _sort_partition(part)
    row_indices, starts = np.divmod(
        np.sort(duplicates["places"].combine_chunks().flatten()), 1 << _WORD_INDEX_BITS
    )
    starts_per_row = np.split(
        starts, np.searchsorted(row_indices, np.arange(1, len(part)))
    )
    texts, n_words, spans = zip(
        *map(
            partial(_remove_windows, window=window),
            iter_arrow_values(part["text"]),
            starts_per_row,
        )
    )
    return pa.table(
        {
            "rest": part["rest"],
            "text": pa.array(texts, pa.binary()),
            "n_words": n_words,
            "n_removed": [
                sum(end - start for start, end in doc_spans) for doc_spans in spans
            ],
            "removed_spans": pa.array(spans, _SPANS_TYPE),
        }
    )


def _remove_windows(
    text: bytes | None, starts: np.ndarray, window: int
) -> tuple[bytes | None, int, list[tuple[int, int]]]:
    """Remove the windows at ``starts`` and their trailing whitespace; return (text, original word count, spans)."""
    if not len(starts):
        return text, len((text or b"").split()), []
    offsets = np.append(find_word_spans(text)[:, 0], len(text))
    spans = find_true_runs(window_coverage_mask(starts, window, len(offsets) - 1))
    slice_bounds = [0, *offsets[spans.ravel()], len(text)]
    remaining_text = b"".join(
        text[start:end] for start, end in zip(slice_bounds[::2], slice_bounds[1::2])
    )
    return remaining_text, len(offsets) - 1, list(map(tuple, spans.tolist()))


def _find_run_boundaries(rows: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal matrix rows, followed by the end index of the last run."""
    is_boundary = np.ones(len(rows) + 1, bool)
    is_boundary[1:-1] = (rows[1:] != rows[:-1]).any(axis=1)
    return np.flatnonzero(is_boundary)


def _sort_partition(part: pa.Table) -> pa.Table:
    """Sort by id and text so row indices are stable across passes and task retries, regardless of input order."""
    return part.sort_by([("id", "ascending"), ("text", "ascending")])
