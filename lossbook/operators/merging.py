"""Deduplication by key and upsert helpers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossbook.operators.ordering import add_sequential_ids
from lossbook.sources.schemas import Table
from lossbook.sources.scratch import materialize
from lossbook.sources.sizes import is_broadcastable, sized_join


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key in sort order. Partial aggregation reduces hot keys before the shuffle."""
    return (
        df.groupBy(*keys)
        .agg(F.min(_to_sortable_struct(df, keys, order_by)).alias("row"))
        .select(*keys, "row.*")
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key in sort order. In a streaming query, that row is the only state kept per key."""
    return (
        df.groupBy(*keys)
        .agg(F.max(_to_sortable_struct(df, keys, order_by)).alias("row"))
        .select(*keys, "row.*")
    )


def filter_new_keys(
    incoming_df: DataFrame, existing_df: DataFrame, key: str
) -> DataFrame:
    """Return the incoming rows whose key is not in ``existing_df``. Expects one incoming row per key."""
    return sized_join(incoming_df, existing_df.select(key), key, "left_anti")


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def highest_id(*id_dfs: DataFrame) -> int:
    """Return the maximum value across single-column DataFrames, floored at 0."""
    ids = union_all([df.toDF("id") for df in id_dfs])
    return max(ids.agg(F.max("id")).first()[0] or 0, 0)


def upsert_rows(
    table: Table,
    existing_df: DataFrame,
    incoming_df: DataFrame,
    last_id: int,
    on_insert: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the result of upserting ``incoming_df``, which must have one row per key, into ``existing_df``.

    Existing rows keep their ID, ``created_at`` and any other columns absent from ``incoming_df``. Inserted rows get
    IDs starting at ``last_id + 1``, the current timestamp and the values in ``on_insert``.
    """
    keys, incoming_df = list(table.key), materialize(incoming_df)
    update_columns = [
        name
        for name in table.columns
        if name in incoming_df.columns and name not in keys
    ]
    changes = incoming_df.select(*keys, F.struct(*update_columns).alias("_change"))
    is_unmatched = F.col("_change").isNull()
    updated_df = sized_join(existing_df, changes, keys, "left").withColumns(
        {
            name: F.when(is_unmatched, F.col(name)).otherwise(
                F.col("_change")[name].cast(table.columns[name])
            )
            for name in update_columns
        }
    )
    new_df = sized_join(incoming_df, existing_df.select(keys), keys, "left_anti")
    if is_broadcastable(incoming_df):
        new_df = new_df.withColumn(
            table.id_column,
            F.row_number().over(Window.orderBy(*keys)).cast("long") + last_id,
        )
    else:
        new_df = add_sequential_ids(new_df, table.id_column, last_id)
    inserted_df = new_df.withColumns(
        {"created_at": F.localtimestamp(), **(on_insert or {})}
    )
    return table.conform(updated_df).union(table.conform(inserted_df))


def _to_sortable_struct(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Pack the non-key columns into a struct that sorts by ``order_by``."""
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    return F.expr(f"struct({', '.join([*order_by, *other_columns])})")
