"""DataFrame and Arrow helpers shared by the corpus operators."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def utf8_bytes(text: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def join_results(
    df: DataFrame, results_df: DataFrame, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Left join ``results_df`` (at most one row per key) onto ``df``, overwriting non-key columns of the same name.

    ``join_keys`` maps the key columns of ``results_df`` to expressions over ``df``. The join is null-safe.
    """
    right_aliases, left_aliases = (
        {name: f"{name}_{uuid.uuid4().hex}" for name in names}
        for names in (results_df.columns, join_keys)
    )
    # Precompute the join keys so their inputs can be pruned: text that is unused downstream is not shuffled.
    keyed_df = df.withColumns(
        {left_aliases[name]: expr for name, expr in join_keys.items()}
    )
    join_conditions = [
        F.col(left_aliases[name]).eqNullSafe(F.col(right_aliases[name]))
        for name in join_keys
    ]
    result_cols = {
        name: F.col(right_aliases[name])
        for name in results_df.columns
        if name not in join_keys
    }
    joined_df = keyed_df.join(
        results_df.withColumnsRenamed(right_aliases), join_conditions, "left"
    )
    return joined_df.withColumns(result_cols).drop(
        *right_aliases.values(), *left_aliases.values()
    )


def broadcast_with_class(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size along with its class. Each Python worker caches one copy across tasks."""
    return spark.sparkContext.broadcast(_PickleByValueWrapper(value))


class _PickleByValueWrapper:
    """Unpickles to the wrapped object with its class. Broadcasts use plain pickle, which stores classes by reference."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def iter_arrow_values(values: pa.Array | pa.ChunkedArray) -> Iterator:
    """Iterate lazily over an Arrow column to avoid holding two copies of a batch of long texts in memory."""
    return (value.as_py() for value in values)


def batch_by_bytes(
    texts: pa.Array | pa.ChunkedArray, target_bytes: int
) -> Iterator[list[bytes]]:
    """Yield the texts in order, in batches of roughly ``target_bytes`` bytes. Nulls are treated as empty."""
    batch, batch_bytes = [], 0
    for text in iter_arrow_values(texts):
        batch.append(text or b"")
        batch_bytes += len(batch[-1]) + 1
        if batch_bytes >= target_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def to_list_array(arrays: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Build an Arrow list array with one list per NumPy array."""
    offsets = np.cumsum([0, *map(len, arrays)])
    values = np.concatenate(
        [np.empty(0, dtype), *arrays], dtype=dtype, casting="unsafe"
    )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
