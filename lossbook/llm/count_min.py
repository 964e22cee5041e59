"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005) sized to its input.

A fixed-size sketch eventually saturates and reports every key as a duplicate. This one scales its cell count with the
input, so it is split into blocks that are merged independently. Each partition sends only its non-zero cells and gets
back only those whose merged count is at least 2. Nothing is collected to the driver or broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lossbook.llm.words import isin_sorted, mix_hash_bits

PARTITION_SKETCH_SCHEMA = "part int, block int, cells array<int>, counts array<tinyint>"

# Counters only need to distinguish a single occurrence from multiple occurrences.
_MIN_REPEAT_COUNT = 2


@dataclass(frozen=True)
class CountMinSketch:
    """Sketch with ``depth`` rows of ``width`` cells, indexed row-major and split into blocks of ``block_cells``."""

    width: int
    depth: int = 2
    block_cells: int = 1 << 22

    def cells(self, keys: np.ndarray) -> np.ndarray:
        """Hash 64-bit keys to cell indices, returning one row per sketch row and one column per key."""
        row_indices = np.arange(self.depth, dtype=np.uint64)[:, None]
        col_indices = mix_hash_bits(
            mix_hash_bits(keys ^ mix_hash_bits(row_indices + 1))
        ) % np.uint64(self.width)
        return (row_indices * np.uint64(self.width) + col_indices).astype(np.int64)

    def of_partition(self, partition_id: int, keys: np.ndarray) -> pa.Table:
        """Build the sketch of one partition's keys, with one ``PARTITION_SKETCH_SCHEMA`` row per non-empty block."""
        cells, counts = np.unique(self.cells(keys), return_counts=True)
        block_ids, block_starts = np.unique(
            cells // self.block_cells, return_index=True
        )
        offsets = pa.array(np.append(block_starts, len(cells)), pa.int32())
        return pa.table(
            {
                "part": np.full(len(block_ids), partition_id, np.int32),
                "block": block_ids.astype(np.int32),
                "cells": pa.ListArray.from_arrays(
                    offsets, (cells % self.block_cells).astype(np.int32)
                ),
                "counts": pa.ListArray.from_arrays(
                    offsets, np.minimum(counts, _MIN_REPEAT_COUNT).astype(np.int8)
                ),
            }
        )

    def merge(self, sketches: DataFrame) -> DataFrame:
        """Sum the partition sketches and return each partition's ``repeated`` cells, one row per ``part`` and block."""

        def merge_block(block: pa.Table) -> pa.Table:
            cell_lists = block["cells"].combine_chunks()
            cells = cell_lists.flatten().to_numpy()
            counters = np.zeros(self.block_cells, np.int32)
            np.add.at(
                counters,
                cells,
                block["counts"].combine_chunks().flatten().to_numpy().astype(np.int32),
            )
            repeated_indices = np.flatnonzero(counters[cells] >= _MIN_REPEAT_COUNT)
            offsets = pa.array(
                np.searchsorted(repeated_indices, cell_lists.offsets), pa.int32()
            )
            global_cells = (
                cells[repeated_indices].astype(np.int64)
                + block["block"][0].as_py() * self.block_cells
            )
            return pa.table(
                {
                    "part": block["part"],
                    "repeated": pa.ListArray.from_arrays(offsets, global_cells),
                }
            )

        return sketches.groupBy("block").applyInArrow(
            merge_block, "part int, repeated array<long>"
        )

    def may_repeat(self, keys: np.ndarray, repeated_cells: np.ndarray) -> np.ndarray:
        """Flag keys whose estimated count (the minimum counter) is at least 2. ``repeated_cells`` must be sorted."""
        return isin_sorted(self.cells(keys), repeated_cells).all(axis=0)
