"""Many-to-one joins that handle skewed join keys.

A single leasing customer can hold a third of all loans. A plain shuffle join would send them all to one task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.sources.scratch import materialize_if_large
from lossbook.sources.sizes import (
    estimate_input_bytes,
    should_broadcast_keys,
    is_broadcastable,
    prefilter_by_keys,
    get_shuffle_partitions,
)

SALT_COLUMN = "_salt"

# Hot keys are detected from a sample of about 1 MB of input, and at least one row in ten thousand.
_SAMPLE_BYTES = 1 << 20
_MIN_SAMPLE_FRACTION = 1e-4

# A key with fewer sampled rows has no reliable frequency estimate, and would not overload a task anyway.
_MIN_SAMPLED_ROWS = 20

# Caps the number of hot keys, and therefore the total salt buckets. Adaptive execution handles any remaining skew.
_MAX_HOT_KEYS = 2000

# Salt buckets for a key at the hot threshold. Buckets are hash-partitioned, so they must be small to balance evenly.
_MIN_SALT_BUCKETS = 4

# Target number of rows, across both sides, that each task sorts in a key-only join.
KEYS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class HotKeys:
    """The frequent values of a join key and the number of salt buckets for each.

    Values are identified by hash, which handles nulls and all data types uniformly. The choice of values only
    affects performance: a join on key and salt returns the same rows regardless.
    """

    key: str
    parts: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def find(cls, df: DataFrame, key: str) -> HotKeys:
        """Detect key values that would each fill a quarter of an average shuffle partition. Small inputs have none."""
        if is_broadcastable(df):
            return cls(key)
        max_keys = min(4 * get_shuffle_partitions(df.sparkSession), _MAX_HOT_KEYS)
        fraction = min(
            1.0,
            max(_SAMPLE_BYTES / max(estimate_input_bytes(df), 1), _MIN_SAMPLE_FRACTION),
        )
        sample = (
            df.select(key)
            .sample(fraction, seed=0)
            .select(F.xxhash64(key).alias("hash"))
        )
        counts = dict(
            sample.rollup("hash").count().orderBy(F.desc("count")).take(max_keys + 1)
        )
        total = counts.pop(None, 0)
        hot_counts = {
            key_hash: n
            for key_hash, n in counts.items()
            if n >= _MIN_SAMPLED_ROWS and n * max_keys > total
        }
        return cls(
            key,
            {
                key_hash: math.ceil(_MIN_SALT_BUCKETS * n * max_keys / total)
                for key_hash, n in hot_counts.items()
            },
        )

    @property
    def join_columns(self) -> list[str]:
        """The join columns for the DataFrames returned by :meth:`salted`."""
        return [self.key, SALT_COLUMN] if self.parts else [self.key]

    def salted(
        self, facts: DataFrame, dimension: DataFrame, spread_by: str
    ) -> tuple[DataFrame, DataFrame]:
        """Salt both sides of a join so that a hot key's rows in ``facts`` are distributed across tasks.

        The salt is derived deterministically from the data, so a retried task partitions rows the same way.
        """
        if not self.parts:
            return facts, dimension
        # Align the key types, because equal numbers of different widths hash differently.
        dimension = dimension.withColumn(
            self.key, F.col(self.key).try_cast(facts.schema[self.key].dataType)
        )
        return facts.selectExpr(
            "*", self.one_salt_sql(spread_by)
        ), dimension.selectExpr("*", self.all_salts_sql())

    def one_salt_sql(self, spread_by: str) -> str:
        """Return the fact-side select expression, which assigns each row a salt bucket by hashing ``spread_by``."""
        return f"pmod(hash({spread_by}), {self.parts_sql()}) AS {SALT_COLUMN}"

    def all_salts_sql(self) -> str:
        """Return the dimension-side select expression, which replicates a hot key's rows to every salt bucket."""
        return f"explode(sequence(0, {self.parts_sql()} - 1)) AS {SALT_COLUMN}"

    def parts_sql(self) -> str:
        """Return SQL for the salt bucket count of a row's key, which is 1 unless the key is hot."""
        if not self.parts:
            return "1"
        hash_sql = f"xxhash64({self.key})"
        hot_hashes_sql = ", ".join(f"{key_hash}L" for key_hash in self.parts)
        entries_sql = ", ".join(
            f"{key_hash}L, {count}" for key_hash, count in self.parts.items()
        )
        return (
            f"IF({hash_sql} IN ({hot_hashes_sql}), map({entries_sql})[{hash_sql}], 1)"
        )


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    keys_like: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join facts to a dimension, broadcasting it if it is small and salting the hot keys otherwise.

    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'. ``spread_by`` names a column that distinguishes fact
    rows with the same key. ``keys_like`` is a cheaper DataFrame to read that contains at least the fact keys.
    Detecting hot keys takes a pass over those keys; pass ``hot`` to skip it if they are already known.
    """
    if is_broadcastable(dimension):
        return facts.join(F.broadcast(dimension), key, how)
    fact_keys = facts if keys_like is None else keys_like
    hot = hot or HotKeys.find(fact_keys, key)
    salted_facts, salted_dim = hot.salted(
        facts, prefilter_by_keys(dimension, fact_keys, [key]), spread_by
    )
    return salted_facts.join(salted_dim, hot.join_columns, how).drop(SALT_COLUMN)


def find_unmatched_keys(
    facts: DataFrame, dimension: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Return the non-null key of every fact row that has no match in the dimension.

    Key-only rows compress so well that a normal-sized shuffle partition holds many millions and takes gigabytes
    to sort. The partition count is therefore based on the row count, keeping task memory constant as tables grow.
    """
    non_null_facts = facts.filter(F.col(key).isNotNull())
    dim_keys = dimension.select(key)
    if is_broadcastable(dim_keys) or is_broadcastable(non_null_facts):
        return lookup(non_null_facts, dim_keys, key, spread_by, "left_anti").select(key)
    num_partitions = max(
        math.ceil((facts.count() + dimension.count()) / KEYS_PER_TASK),
        get_shuffle_partitions(facts.sparkSession),
    )
    hot = HotKeys.find(non_null_facts, key)
    salted_facts, salted_dim = (
        df.repartition(num_partitions, *hot.join_columns)
        for df in hot.salted(non_null_facts, dim_keys, spread_by)
    )
    return salted_facts.join(
        salted_dim.hint("merge"), hot.join_columns, "left_anti"
    ).select(key)


def filter_by_batch_keys(df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose key appears in the batch, materialized for reuse if large.

    Unless the batch is itself large, ``df`` is filtered during the scan, so downstream work scales with the
    batch size. The first column of ``df`` must distinguish rows with the same key.
    """
    batch_keys = batch.select(key).distinct()
    if should_broadcast_keys(batch):
        return materialize_if_large(df.join(F.broadcast(batch_keys), key, "left_semi"))
    return materialize_if_large(lookup(df, batch_keys, key, df.columns[0], "left_semi"))
