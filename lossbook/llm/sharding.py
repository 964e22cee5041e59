"""Split a corpus into contiguous shards of nearly equal size, using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lossbook.llm.frames import utf8_bytes
from lossbook.sources.scratch import materialize

# Storage overhead per record in bytes, excluding the text.
RECORD_OVERHEAD = 8

_SORT_COLUMNS = ("doc_id", "size", "text_crc32")
_MAX_COPY_INDEX = 2**63 - 1


def plan_shards(
    docs: DataFrame, shards: int, overhead: int = RECORD_OVERHEAD
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, ``byte_offset``, ``shard`` and ``slot``.

    Documents are ordered by id and their total byte range is split evenly. Each document is assigned to the shard
    containing its midpoint, so shard sizes differ from the mean by at most the size of the largest document. A
    document larger than a shard can leave neighbouring shards empty. Slots are consecutive from 0 within each shard.
    Only sizes and checksums are shuffled, never the text.

    ``size`` is the text's UTF-8 byte length (0 for null) plus ``overhead``. Identical texts are assigned by id like
    any others, so large groups of duplicates do not cause skew. Null ids sort first, rows with the same id are ordered
    by size and checksum, and each duplicate row gets its own slot. Empty input produces an empty plan.
    """
    return _assign_shards(_compute_size_and_checksum(docs, overhead), shards)


def write_shards(
    docs: DataFrame, path: str, shards: int, overhead: int = RECORD_OVERHEAD
) -> None:
    """Write the shards from :func:`plan_shards` to new ``shard=N`` directories, each one file sorted by ``slot``.

    All input columns are stored in the ``document`` struct. Rows are assigned by binary search over the shard
    boundaries, so the text is shuffled only once. If a boundary splits a group of duplicate rows, the boundary rows
    need one extra shuffle to number the duplicates.
    """
    record_key = F.struct(
        *(F.col(name).cast("long").alias(name) for name in _SORT_COLUMNS)
    )
    sort_key = F.struct(
        record_key.alias("record"), F.col("copy").cast("long").alias("copy")
    )
    copy_index = F.row_number().over(
        Window.partitionBy(*_SORT_COLUMNS).orderBy("shard", "slot")
    )
    shard_starts = (
        plan_shards(docs, shards, overhead)
        .withColumn("copy", copy_index)
        .filter("slot = 0")
    )
    # One entry per shard. Serialising the list to JSON makes it a single literal in the query plan.
    boundaries_df = shard_starts.agg(
        F.sort_array(F.collect_list(F.struct(sort_key.alias("first"), "shard"))).alias(
            "starts"
        )
    )
    boundaries_json, splits_duplicates = boundaries_df.select(
        F.to_json("starts"), F.array_max("starts.first.copy") > 1
    ).first()
    boundaries = F.from_json(
        F.lit(boundaries_json), boundaries_df.schema["starts"].dataType
    )

    def advance_search(index: Column, stride: Column) -> Column:
        return F.when(
            F.try_element_at(boundaries, index + stride)["first"] <= sort_key,
            index + stride,
        ).otherwise(index)

    strides = F.lit([1 << bit for bit in reversed(range(shards.bit_length()))])
    boundary = F.element_at(boundaries, F.aggregate(strides, F.lit(0), advance_search))
    records = _compute_size_and_checksum(
        docs, overhead, F.struct("*").alias("document")
    ).withColumn("copy", F.lit(_MAX_COPY_INDEX))
    if splits_duplicates:
        is_boundary = boundary["first"]["record"] == record_key
        arbitrary_copy_index = F.row_number().over(
            Window.partitionBy(*_SORT_COLUMNS).orderBy(*_SORT_COLUMNS)
        )
        records = records.filter(~is_boundary).unionByName(
            records.filter(is_boundary).withColumn("copy", arbitrary_copy_index)
        )
    slot = (
        F.row_number()
        .over(Window.partitionBy("shard").orderBy(*_SORT_COLUMNS))
        .cast("long")
        - 1
    )
    sharded_df = records.withColumn("shard", boundary["shard"]).drop("copy")
    sharded_df.repartitionById(shards, "shard").withColumn(
        "slot", slot
    ).write.partitionBy("shard").parquet(path)


def describe_shards(
    spark: SparkSession, path: str, schema: StructType, overhead: int = RECORD_OVERHEAD
) -> DataFrame:
    """Recompute the columns of :func:`plan_shards` from the output of :func:`write_shards`.

    ``schema`` is the document schema. It is required because an empty corpus writes no files to infer it from.
    """
    shard_schema = (
        StructType().add("document", schema).add("slot", "long").add("shard", "integer")
    )
    stored_docs = (
        spark.read.schema(shard_schema)
        .parquet(path)
        .select("document.doc_id", "document.text", "shard", "slot")
    )
    # The sizes are used twice, so materialize them to read the text only once.
    records = materialize(
        _compute_size_and_checksum(stored_docs, overhead, F.col("shard"), F.col("slot"))
    )
    totals = records.groupBy("shard").agg(F.sum("size").alias("bytes"))
    shard_offsets = totals.select(
        "shard",
        (F.sum("bytes").over(Window.orderBy("shard")) - F.col("bytes")).alias(
            "earlier"
        ),
    )
    offset = (
        F.col("earlier")
        + F.sum("size").over(Window.partitionBy("shard").orderBy("slot"))
        - F.col("size")
    )
    return records.join(F.broadcast(shard_offsets), "shard").select(
        *_SORT_COLUMNS, offset.alias("byte_offset"), "shard", "slot"
    )


def _compute_size_and_checksum(
    docs: DataFrame, overhead: int, *extra_columns: Column
) -> DataFrame:
    size = F.octet_length(utf8_bytes()).cast("long") + overhead
    return docs.select(
        "doc_id",
        size.alias("size"),
        F.crc32(utf8_bytes()).alias("text_crc32"),
        *extra_columns,
    )


def _assign_shards(records: DataFrame, shards: int) -> DataFrame:
    if shards < 1:
        raise ValueError("There must be at least one shard")
    # Range boundaries are sampled and can change on recomputation, so materialize the partitions before reuse.
    partitioned_df = materialize(
        records.repartitionByRange(*_SORT_COLUMNS).withColumn(
            "part", F.spark_partition_id()
        )
    )
    global_window = Window.orderBy("part")
    totals = partitioned_df.groupBy("part").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows")
    )
    # One row per shuffle partition, regardless of corpus size.
    partition_offsets = totals.select(
        "part",
        (F.sum("bytes").over(global_window) - F.col("bytes")).alias("earlier_bytes"),
        (F.sum("rows").over(global_window) - F.col("rows")).alias("earlier_rows"),
        F.sum("bytes")
        .over(
            global_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        .alias("total"),
    )
    partition_window = (
        Window.partitionBy("part")
        .orderBy(*_SORT_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    midpoint_shard_sql = f"CAST(2 * byte_offset + size AS DECIMAL(20, 0)) * {shards} div greatest(2 * total, 1)"
    sharded_df = materialize(
        partitioned_df.repartitionById(max(len(partitioned_df.inputFiles()), 1), "part")
        .join(F.broadcast(partition_offsets), "part")
        .withColumn(
            "byte_offset",
            F.col("earlier_bytes")
            + F.sum("size").over(partition_window)
            - F.col("size"),
        )
        .withColumn(
            "place", F.col("earlier_rows") + F.row_number().over(partition_window)
        )
        .selectExpr(
            *records.columns,
            "byte_offset",
            "place",
            f"int(least({midpoint_shard_sql}, {shards - 1})) AS shard",
        )
    )
    shard_starts = sharded_df.groupBy("shard").agg(F.min("place").alias("first_place"))
    slot = F.expr("place - first_place AS slot")
    return sharded_df.join(F.broadcast(shard_starts), "shard").select(
        *records.columns, "byte_offset", "shard", slot
    )
