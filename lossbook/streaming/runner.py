"""Helpers for starting streams that merge micro-batches into warehouse tables.

Spark replays the last batch on restart, so every batch handler must be idempotent.
No stream sets a watermark: feeds can be arbitrarily late, and a watermark would drop messages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lossbook.sources.schemas import Table
from lossbook.sources.scratch import materialize, scratch_scope
from lossbook.sources.warehouse import Warehouse

# State grows with the feeds, so it is kept in RocksDB instead of on the heap, with changelog checkpointing to
# upload only each batch's changes. Row count tracking is disabled because it costs an extra read per write.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_stream(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows and its batch id to ``handler``.

    ``every`` is the trigger interval, such as '1 minute'. Without it, the query processes available data and stops.
    Progress is checkpointed in the warehouse under ``name``, and a restart resumes from that checkpoint.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            # Materialize the batch so that repeated reads do not rerun the stateful operators.
            handler(materialize(batch_df, reader=warehouse.spark), batch_id)

    writer = (
        df.writeStream.queryName(f"{name} in {warehouse.root}")
        .outputMode("update")
        .foreachBatch(run_batch)
        .option("checkpointLocation", f"{warehouse.root}/_checkpoints/{name}")
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _use_rocksdb_state_store(df.sparkSession):
        return writer.start()


def start_upsert_stream(
    warehouse: Warehouse, table: Table, aggregates: DataFrame, every: str | None
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation into a table with the same key."""
    return start_stream(
        warehouse,
        table.name,
        aggregates,
        lambda batch_df, _: warehouse.upsert(table, batch_df),
        every,
    )


def deduplicate_stream(messages: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate a stream by message id, regardless of how far apart the duplicates arrive.

    On a stream, ``dropDuplicates`` shuffles every duplicate. Deduplicating within each Arrow batch first
    prevents a heavily repeated message from skewing the shuffle toward one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[id_col].to_numpy(), return_index=True)[1])

    return messages.mapInArrow(deduplicate_batches, messages.schema).dropDuplicates(
        [id_col]
    )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Apply the state store defaults to streams started in this context, without overriding session settings."""
    unset_keys = [key for key in _STATE_STORE_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
