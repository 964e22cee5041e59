from __future__ import annotations

import os
from pathlib import Path

import pytest

from lossbook.session import build_session
from lossbook.sources import scratch
from lossbook.sources.warehouse import Warehouse
from tests import awkward_book
from tests.support import LARGE_DATA_SETTINGS, settings

# Tests run many short jobs, which finish faster with the JIT limited to the C1 compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a time zone with daylight saving to expose unintended time zone dependencies.
            "spark.sql.session.timeZone": "Europe/Berlin",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_book.write(data_dir)
    return str(data_dir)


@pytest.fixture
def large_data_plans(spark, monkeypatch):
    """Force Spark and the library to use the query plans they would choose for very large datasets."""
    monkeypatch.setattr(scratch, "INLINE_ROWS", 0)
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "awkward"])
def folder(request) -> str:
    """Return a data directory: the sample dataset with small-input plans, or the edge-case one with large-input plans."""
    if request.param == "awkward":
        request.getfixturevalue("large_data_plans")
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
