"""Helpers for building inputs and comparing results."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from lossbook.sources.inputs import create_local_dataframe
from lossbook.sources.schemas import Table

# Disable automatic broadcast joins and shuffle partition coalescing to simulate large-data plans.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def make_table_df(
    spark: SparkSession, table: Table, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the table's schema, filling omitted columns with null."""
    return create_local_dataframe(
        spark, [[row.get(name) for name in table.columns] for row in rows], table.schema
    )


def write_parquet(path: Path, table: Table, rows: list[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(table.schema)), path)


def run_sql(folder: str, query: str, **tables: DataFrame) -> pa.Table:
    """Run DuckDB SQL on a folder's Parquet tables. DataFrames in `tables` add or override tables by name."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            if path.stem not in tables:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.sql(query).to_arrow_table()


def collect_records(df: DataFrame | pa.Table) -> list[dict]:
    return _to_arrow(df).to_pylist()


def assert_frames_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match. Only floating-point values are compared with a tolerance."""
    tables = [_to_arrow(actual), _to_arrow(expected)]
    actual_columns, expected_columns = (
        [(field.name, field.type) for field in table.schema] for table in tables
    )
    assert actual_columns == expected_columns
    actual_rows, expected_rows = (
        [tuple(row.values()) for row in table.to_pylist()] for table in tables
    )
    assert len(actual_rows) == len(expected_rows)
    if not ordered:
        actual_rows, expected_rows = (
            sorted(rows, key=_row_sort_key) for rows in (actual_rows, expected_rows)
        )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_approx_if_float, expected_row))


def assert_surrogate_keys_valid(
    after: list[dict], before: list[dict], id_column: str, key_column: str
) -> None:
    """Assert that existing keys keep their IDs and new keys get unique IDs above the previous maximum."""
    old_ids, new_ids = (
        {row[key_column]: row[id_column] for row in rows} for rows in (before, after)
    )
    assert len(set(new_ids.values())) == len(after) > len(before)
    assert {key: new_ids[key] for key in old_ids} == old_ids
    assert min(new_ids[key] for key in new_ids.keys() - old_ids.keys()) > max(
        old_ids.values()
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_max_shuffle_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the largest number of rows written by any single shuffle."""

    def get_subtree_max(node) -> int:
        if "QueryStage" in node.nodeName():
            return get_subtree_max(node.plan())
        if node.nodeName() == "AdaptiveSparkPlan":
            return get_subtree_max(node.executedPlan())
        records_written = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_maxima = (
            get_subtree_max(children.apply(index)) for index in range(children.size())
        )
        return max(
            [
                records_written.get().value() if records_written.isDefined() else 0,
                *child_maxima,
            ]
        )

    df.collect()
    return get_subtree_max(df._jdf.queryExecution().executedPlan())


def _to_arrow(df: DataFrame | pa.Table) -> pa.Table:
    return df if isinstance(df, pa.Table) else df.toArrow()


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-11) if isinstance(value, float) else value
    )


def _row_sort_key(row: tuple) -> list[tuple]:
    return [(value is None, value) for value in row if not isinstance(value, float)]
