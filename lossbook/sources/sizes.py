"""Input size estimates for choosing join and partitioning strategies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_KEY_BROADCAST_INPUT_BYTES = 32 << 20

_TASKS_FOR_SMALL_INPUT = 4


def estimate_input_bytes(df: DataFrame) -> int:
    """Sum the size estimates of the logical plan's leaf nodes. Sources of unknown size are treated as very large.

    Spark estimates a join's size as the product of its input sizes, which grossly overestimates joins on a key.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_broadcastable(df: DataFrame) -> bool:
    """True if the inputs lie within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_input_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def should_broadcast_keys(df: DataFrame) -> bool:
    """Return whether the input is small enough to broadcast its join keys and avoid shuffling the other table."""
    return estimate_input_bytes(df) <= MAX_KEY_BROADCAST_INPUT_BYTES


def sized_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join using the cheapest strategy for the estimated input sizes.

    Neither side may be larger than its source data, and ``right`` must have few rows per join key.
    """
    on = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(right):
        return left.join(F.broadcast(right), on, how)
    return left.join(prefilter_by_keys(right, left, on), on, how)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, on: list[str]) -> DataFrame:
    """If ``keys_df`` is small, use a broadcast semi join to drop unmatched rows from ``df`` before the shuffle."""
    return (
        df.join(F.broadcast(keys_df.select(*on)), on, "left_semi")
        if is_broadcastable(keys_df)
        else df
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input so that expensive per-row work does not run in a single task."""
    return df.repartition(_TASKS_FOR_SMALL_INPUT) if is_broadcastable(df) else df
