"""Publish the reporting views."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from lossbook.jobs.base import job
from lossbook.operators.views import VIEWS, find_hot_borrower_keys
from lossbook.sources.schemas import LOANS
from lossbook.sources.warehouse import Warehouse

VIEW_SOURCES = tuple(dict.fromkeys(table for view in VIEWS for table in view.tables))


@job
def publish_views(warehouse: Warehouse, database: str | None = None) -> list[str]:
    """Create or replace the five views and return their names. The views reflect later changes by any writer.

    With ``database`` they are permanent catalog views, otherwise session-scoped temporary views.
    """
    warehouse.require(*VIEW_SOURCES)
    if database:
        warehouse.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    view_type, prefix = ("VIEW", f"{database}.") if database else ("TEMPORARY VIEW", "")
    hot_keys = find_hot_borrower_keys(warehouse.read(LOANS))
    wrap_target = inheritable_thread_target(warehouse.spark)
    # These calls mostly wait on directory listings and small Spark jobs, so run them concurrently.
    with ThreadPoolExecutor(len(VIEWS)) as pool:
        queries = pool.map(wrap_target(warehouse.live_sql), VIEW_SOURCES)
        relations = {
            table: f"({query})"
            for table, query in zip(VIEW_SOURCES, queries, strict=True)
        }
        statements = [
            f"CREATE OR REPLACE {view_type} {prefix}{view.name} AS {view.sql(relations, hot_keys)}"
            for view in VIEWS
        ]
        list(pool.map(wrap_target(warehouse.spark.sql), statements))
    return [prefix + view.name for view in VIEWS]


def count_view_rows(spark: SparkSession, view_names: Sequence[str]) -> dict[str, int]:
    """Count the rows in each named view concurrently. A single query would resolve their tables sequentially."""
    count_rows = inheritable_thread_target(spark)(
        lambda name: spark.table(name).count()
    )
    with ThreadPoolExecutor(len(VIEWS)) as pool:
        return dict(zip(view_names, pool.map(count_rows, view_names), strict=True))
