"""Readers for input directories, which contain one ``<table>.parquet`` file or directory per table or feed."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lossbook.sources.files import HadoopFileSystem
from lossbook.sources.schemas import Table


def table_path(folder: str, table: Table) -> str:
    """Return the path of a table within an input directory."""
    return f"{folder}/{table.name}.parquet"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table or feed with its declared schema."""
    return spark.read.schema(table.schema).parquet(table_path(folder, table))


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read several tables, in the order given."""
    return [read_table(spark, folder, table) for table in tables]


def stream_table(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a feed as a stream with its declared schema. New files are picked up in subsequent micro-batches."""
    path = table_path(folder, table)
    if not HadoopFileSystem(spark, path).exists(path):
        raise FileNotFoundError(f"No feed at {path}")
    reader = spark.readStream.schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a literal path to be a directory. A glob pattern can also match a single file.
    return reader.parquet(f"{folder}/{{{table.name}.parquet}}")


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so its rows are inlined in the query plan with a known size."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
