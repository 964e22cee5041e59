"""Running totals, lagged values and row numbers that scale to groups of any size.

A window function processes each group in one task. Here rows are range-partitioned into chunks regardless of
group boundaries, the window runs within each chunk, and a small table carries the state between chunks.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lossbook.sources.inputs import create_local_dataframe
from lossbook.sources.scratch import materialize

_CHUNK_COLUMN = "_chunk"


def with_running_totals(
    df: DataFrame,
    order_by: Column,
    measures: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum ``running_<measure>``, including the current row, and group total ``overall_<measure>``.

    The input must be aggregated to one row per group and ``order_by`` value, and group keys must not be null.
    """
    chunks = _assign_range_chunks(df, [*group_by, order_by])
    chunk_keys = [*group_by, _CHUNK_COLUMN]
    group_window = Window.partitionBy(*group_by).orderBy(_CHUNK_COLUMN)
    chunk_window = Window.partitionBy(*chunk_keys).orderBy(order_by)

    def window_sums(
        prefix: str, window: WindowSpec, frame_end: int
    ) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return {prefix + name: F.sum(name).over(frame) for name in measures}

    # Only a chunk's first and last groups can span other chunks, so this has at most two rows per chunk.
    cross_chunk_totals = (
        chunks.groupBy(*chunk_keys)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .withColumns(
            window_sums("_earlier_", group_window, -1)
            | window_sums("_group_", group_window, Window.unboundedFollowing)
        )
        .withColumn("_chunks", F.count("*").over(Window.partitionBy(*group_by)))
        .filter("_chunks > 1")
        .drop(*measures)
    )
    return (
        _repartition_by_chunk(chunks)
        .withColumns(
            window_sums("_so_far_", chunk_window, Window.currentRow)
            | window_sums("_part_", chunk_window, Window.unboundedFollowing)
        )
        .join(F.broadcast(cross_chunk_totals), chunk_keys, "left")
        .selectExpr(
            *df.columns,
            *(
                f"coalesce(_earlier_{name}, 0) + _so_far_{name} AS running_{name}"
                for name in measures
            ),
            *(
                f"coalesce(_group_{name}, _part_{name}) AS overall_{name}"
                for name in measures
            ),
        )
    )


def with_previous_value(
    df: DataFrame,
    group_by: str,
    order_by: Sequence[str],
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add the lag of ``value_column``, which is null in a group's first row. The ordering must have no ties."""
    chunks = _assign_range_chunks(df, [group_by, *order_by])
    # The last row of each chunk, keyed by the ID of the next chunk.
    boundary_values = (
        chunks.groupBy(_CHUNK_COLUMN)
        .agg(F.max(F.struct(group_by, *order_by, value_column)).alias("last"))
        .select(
            F.lead(_CHUNK_COLUMN)
            .over(Window.orderBy(_CHUNK_COLUMN))
            .alias(_CHUNK_COLUMN),
            f"last.{group_by}",
            F.col(f"last.{value_column}").alias(output_column),
        )
    )
    chunk_window = Window.partitionBy(_CHUNK_COLUMN, group_by).orderBy(*order_by)
    previous_value = F.when(
        F.row_number().over(chunk_window) > 1, F.lag(value_column).over(chunk_window)
    ).otherwise(F.col(output_column))
    joined_df = _repartition_by_chunk(chunks).join(
        F.broadcast(boundary_values), [_CHUNK_COLUMN, group_by], "left"
    )
    return joined_df.withColumn(output_column, previous_value).drop(_CHUNK_COLUMN)


def add_sequential_ids(df: DataFrame, id_column: str, after: int = 0) -> DataFrame:
    """Assign gapless sequential IDs starting at ``after + 1``, in no particular order.

    Rows are materialized once and numbered by their position in the files. This avoids shuffling them, and a
    retried task assigns each row the same ID.
    """
    materialized_df = materialize(df).selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _place"
    )
    rows_per_file = dict(sorted(materialized_df.groupBy("_file").count().collect()))
    start_ids = zip(
        rows_per_file, accumulate(rows_per_file.values(), initial=after + 1)
    )
    file_offsets = create_local_dataframe(
        df.sparkSession, start_ids, "_file string, _start bigint"
    )
    joined_df = materialized_df.join(F.broadcast(file_offsets), "_file")
    return joined_df.withColumn(id_column, F.expr("_start + _place")).drop(
        "_file", "_start", "_place"
    )


def _assign_range_chunks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows and label them with chunk IDs that increase in sort order.

    Range boundaries are sampled, so the result is materialized to keep the IDs stable across reads.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            _CHUNK_COLUMN, F.spark_partition_id()
        )
    )


def _repartition_by_chunk(chunks: DataFrame) -> DataFrame:
    """Put each chunk (one file) in its own partition. Hash partitioning on so few IDs would cause collisions."""
    return chunks.repartitionById(max(len(chunks.inputFiles()), 1), _CHUNK_COLUMN)
