"""Scratch storage for intermediate results, kept in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from lossbook.sources.files import TemporaryFolder
from lossbook.sources.sizes import is_broadcastable

# Summaries with at most this many rows are inlined in the query plan instead of read from files.
INLINE_ROWS = 2000

# Codec for job output. It compresses IDs, codes and amounts much better than Spark's default.
PARQUET_CODEC = "zstd"

_application_folders: WeakKeyDictionary[SparkContext, TemporaryFolder] = (
    WeakKeyDictionary()
)
_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path, cleaned up by the enclosing :func:`scratch_scope` or otherwise on application exit."""
    scratch_dir = _scope_folder.get() or _get_application_folder(spark)
    return f"{scratch_dir.location}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete intermediate results created inside the block on exit.

    Jobs use this to keep scratch files from accumulating in a long-running application or stream.
    DataFrames built inside the block must not be used after it exits.
    """
    scratch_dir = TemporaryFolder(spark, _get_application_folder(spark).location, "job")
    token = _scope_folder.set(scratch_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        scratch_dir.remove()


def materialize(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to temporary Parquet files and read it back, by default in the same session."""
    spark = reader or df.sparkSession
    path = scratch_path(spark)
    writer = (
        df.write.option("compression", PARQUET_CODEC)
        if _scope_folder.get()
        else df.write
    )
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse if its inputs are large. Small ones are cheaper to recompute than to write."""
    return df if is_broadcastable(df) else materialize(df)


def materialize_summary(summary: DataFrame) -> DataFrame:
    """Materialize an aggregate that is usually small but unbounded, such as one row per category."""
    result = materialize_if_large(summary)
    head = result.limit(INLINE_ROWS + 1).toArrow()
    if head.num_rows > INLINE_ROWS:
        return materialize(summary) if result is summary else result
    return summary.sparkSession.createDataFrame(head, summary.schema)


def enable_checkpoints(spark: SparkSession) -> None:
    """Set a checkpoint directory if none is set, so long model fits can truncate lineage even in local mode."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(_get_application_folder(spark).location)


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    sc = spark.sparkContext
    if sc not in _application_folders:
        configured_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        checkpoint_dir = resolve_checkpoint_dir(configured_dir, sc.master)
        _application_folders[sc] = TemporaryFolder(spark, checkpoint_dir, "lossbook")
    return _application_folders[sc]


def resolve_checkpoint_dir(checkpoint_dir: str | None, master: str) -> str:
    """Return the configured checkpoint directory, falling back to the system temp directory only in local mode."""
    if checkpoint_dir:
        return checkpoint_dir
    if master == "local" or master.startswith("local["):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach"
    )
