"""Registry of predefined queries, keyed by name, for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lossbook.plans import (
    backtests,
    dashboard,
    features,
    loading,
    models,
    provisions,
    quality,
    runs,
    streams,
    stress,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        loading,
        quality,
        features,
        models,
        backtests,
        provisions,
        stress,
        dashboard,
        runs,
        streams,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
