"""A directory of Parquet tables with atomic commits, plus the CSV files exported from it.

Plain Parquet has no transactions, so writes never modify existing files. Each write creates new folders and then adds
a small numbered manifest listing the folders that now make up the table. The manifest is the only commit point: jobs
and views both read the latest one and scan its folders directly. A job that fails before committing changes nothing::

    fact_loans/manifests/00000002.json
    fact_loans/data/version=00000001-5f3a9c1e/part=all/part-...parquet
    fact_loans/data/version=00000002-b07d22c4/part=all/part-...parquet

Each table supports one writer at a time. Nothing is ever deleted: see :meth:`Warehouse.superseded`.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.sources.csv_files import publish_csv, list_archived_exports, read_csv
from lossbook.sources.files import HadoopFileSystem
from lossbook.sources.inputs import create_local_dataframe, table_path
from lossbook.sources.schemas import EXPORTED_TABLES, WOE_DATASET, Table
from lossbook.sources.scratch import PARQUET_CODEC, materialize, scratch_path
from lossbook.sources.sizes import (
    estimate_input_bytes,
    should_broadcast_keys,
    is_broadcastable,
    sized_join,
)

# Tables updated by key are hash-bucketed. These set the target bucket size and the maximum bucket count.
BUCKET_BYTES = 16 << 20
MAX_BUCKETS = 1 << 14

# Spark SQL infers a folder's schema from its first file. This empty version sorts first and is never superseded.
_SCHEMA_VERSION = "version=00000000-schema"


class MissingTableError(LookupError):
    """Raised when a required table has never been written."""


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version. ``highest_id`` is set only if the writer recorded it."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    buckets: int = 1
    highest_id: int | None = None


class Warehouse:
    """Reads and writes the tables under ``root``, which can be on any file system that Spark supports.

    ``csv_paths`` sets the export paths for the encoded loans and the reports; the default is under ``root/files``.
    Exports are plain CSV, except encoded loans with no explicit path: those are intermediate data and are gzipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        csv_paths: Mapping[Table, str] | None = None,
    ) -> None:
        self.spark = spark
        self.files = HadoopFileSystem(spark, root)
        self.root = self.files.absolute(root)
        self.csv_paths = {
            table: f"{self.root}/files/{table.name}" for table in EXPORTED_TABLES
        } | dict(csv_paths or {})
        self.compressed_files = {WOE_DATASET} - set(csv_paths or {})

    @classmethod
    def trial_copy(cls, spark: SparkSession, input_dir: str, *tables: Table) -> Self:
        """Create a scratch warehouse seeded from an input directory's tables, without modifying them."""
        warehouse = cls(spark, scratch_path(spark))
        warehouse.adopt(input_dir, *tables)
        return warehouse

    def adopt(self, input_dir: str, *tables: Table) -> None:
        """Register an input directory's files as the first version of each table, without copying them.

        Tables that already exist in the warehouse or are missing from the directory are skipped.
        """
        source_fs = HadoopFileSystem(self.spark, str(input_dir))
        for table in tables:
            path = source_fs.absolute(table_path(input_dir, table))
            if source_fs.exists(path) and not self.exists(table):
                self._commit(table, Manifest(1, [path]))

    def exists(self, table: Table) -> bool:
        if path := self.csv_paths.get(table):
            return HadoopFileSystem(self.spark, path).exists(path)
        return self._current(table.name).number > 0

    def require(self, *tables: Table) -> None:
        missing = [table.name for table in tables if not self.exists(table)]
        if missing:
            raise MissingTableError(f"{self.root} has no table {', '.join(missing)}")

    def read(self, table: Table) -> DataFrame:
        """Read the table's current version, which is empty if never written. Later writes affect only CSV reads."""
        if table in self.csv_paths and self.exists(table):
            return read_csv(self.spark, self.csv_paths[table], table.schema)
        return self._scan(table, self._current(table.name).folders)

    def live_sql(self, table: Table) -> str:
        """Build a view query that resolves the latest manifest at query time and reads only the listed folders.

        Writers do not need to refresh the view, so it reflects commits from any session or application.
        """
        table_dir = f"{self.root}/{table.name}"
        columns = ", ".join(table.columns)
        if not self.files.names(
            schema_dir := f"{table_dir}/data/{_SCHEMA_VERSION}/part=all"
        ):
            self._scan(table, []).write.mode("append").parquet(schema_dir)
        folders_sql = f"""(
            SELECT transform(max_by(manifest.folders, manifest.number), folder -> substring_index(folder, '/', -2))
            FROM (SELECT from_json(value, 'number int, folders array<string>') AS manifest FROM text.`{table_dir}/manifests`)
        )"""
        external_folders = (
            folder
            for folder in self._current(table.name).folders
            if "/data/version=" not in folder
        )
        folder_exprs = {
            f"{table_dir}/data": "concat('version=', version, '/part=', part)"
        }
        folder_exprs |= {
            folder: f"substring_index({_quote_sql_string(folder)}, '/', -2)"
            for folder in external_folders
        }
        return " UNION ALL ".join(
            f"SELECT {columns} FROM parquet.`{source}` WHERE array_contains({folders_sql}, {folder_expr})"
            for source, folder_expr in folder_exprs.items()
        )

    def location(self, table: Table) -> str:
        """Return the fixed path of a CSV, or the current folder of a table that is always fully overwritten."""
        self.require(table)
        (folder,) = (
            [self.csv_paths[table]]
            if table in self.csv_paths
            else self._current(table.name).folders
        )
        return folder

    def version(self, table: Table) -> Manifest:
        """Return a Parquet table's current manifest; its number is 0 if the table was never written."""
        return self._current(table.name)

    def highest_id(self, table: Table) -> int:
        """Return the table's maximum id, at least 0. Scans the table only if the last write did not record it."""
        recorded_id = self._current(table.name).highest_id
        return (
            _get_max_id(table, self.read(table), 0)
            if recorded_id is None
            else recorded_id
        )

    def superseded(self) -> Iterator[str]:
        """Yield folders and exports that no table or view references. They can be expired once readers finish."""
        for table_name in self.files.names(self.root):
            current, data_dir = (
                self._current(table_name),
                f"{self.root}/{table_name}/data",
            )
            in_use, next_version = (
                set(current.folders),
                f"version={current.number + 1:08d}",
            )
            for version in self.files.names(data_dir):
                if _SCHEMA_VERSION < version < next_version:
                    partitions = (
                        f"{data_dir}/{version}/{part}"
                        for part in self.files.names(f"{data_dir}/{version}")
                    )
                    yield from (folder for folder in partitions if folder not in in_use)
        for path in self.csv_paths.values():
            yield from list_archived_exports(self.spark, path)

    def superseded_manifests(self) -> Iterator[str]:
        """Yield all but each table's latest manifest. Streams add one per batch, and views read all of them."""
        for table_name in self.files.names(self.root):
            manifest_dir = f"{self.root}/{table_name}/manifests"
            yield from (
                f"{manifest_dir}/{manifest}"
                for manifest in self.files.names(manifest_dir)[:-1]
            )

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        if table in self.csv_paths:
            publish_csv(
                table.conform(df), self.csv_paths[table], table in self.compressed_files
            )
        else:
            self.commit(table, self.prepare_replace(table, df))

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows without rewriting existing data. Their keys must be new."""
        self.commit(table, self.prepare_append(table, df))

    def prepare_replace(self, table: Table, df: DataFrame) -> Manifest:
        """Stage the files for a Parquet table's :meth:`replace`. They are not visible until :meth:`commit`."""
        version = self._current(table.name).number + 1
        return Manifest(version, self._write(table, version, df))

    def prepare_append(self, table: Table, df: DataFrame) -> Manifest:
        """Stage the files for an :meth:`append`. They are not visible until :meth:`commit`."""
        current = self._current(table.name)
        written = self._write(table, current.number + 1, df)
        added = (
            [] if current.folders and self._scan(table, written).isEmpty() else written
        )
        return Manifest(current.number + 1, current.folders + added, current.buckets)

    def commit(self, table: Table, manifest: Manifest) -> None:
        """Commit a staged version. Fails if the table has changed since it was staged."""
        self._commit(table, manifest)

    def insert_absent(self, table: Table, df: DataFrame) -> None:
        """Insert the rows whose key is not yet in the table. Keys in ``df`` must be unique."""
        key_cols = list(table.key)
        existing_keys = self.read(table).select(key_cols)
        if should_broadcast_keys(df) and not is_broadcastable(existing_keys):
            existing_keys = existing_keys.join(
                F.broadcast(df.select(key_cols)), key_cols, "left_semi"
            )
        self.append(table, sized_join(df, existing_keys, key_cols, "left_anti"))

    def upsert(self, table: Table, df: DataFrame, ids_after: int | None = None) -> None:
        """Insert or replace rows by key. Keys in ``df`` must be unique.

        Callers that assigned new ids pass their starting :meth:`highest_id` as ``ids_after`` to record the new maximum.
        """
        df = materialize(table.conform(df)) if self.exists(table) else df
        max_id = None if ids_after is None else _get_max_id(table, df, ids_after)
        self.replace_keys(table, df.select(*table.key), df, max_id)

    def replace_keys(
        self, table: Table, keys: DataFrame, df: DataFrame, max_id: int | None = None
    ) -> None:
        """Replace all rows matching ``keys`` with ``df``, rewriting only the buckets those keys hash to.

        A table must always use the same key columns. Unbucketed rows are bucketed as part of the write, so the
        whole table is rewritten on the first such write and whenever it has doubled in size.
        """
        current = self._current(table.name)
        key_cols = keys.columns
        required_buckets = (
            1
            << (
                estimate_input_bytes(self._scan(table, current.folders)) // BUCKET_BYTES
            ).bit_length()
        )
        buckets = max(current.buckets, min(required_buckets, MAX_BUCKETS))
        bucket = F.concat(
            F.pmod(F.xxhash64(*key_cols), F.lit(buckets)), F.lit(f"-of-{buckets}")
        )
        unchanged = [
            folder
            for folder in current.folders
            if buckets > 1 and folder.endswith(f"-of-{buckets}")
        ]
        if unchanged:
            unbucketed_keys = self._scan(
                table, sorted(set(current.folders) - set(unchanged))
            ).select(key_cols)
            affected_buckets = {
                name
                for (name,) in keys.union(unbucketed_keys)
                .select(bucket)
                .distinct()
                .collect()
            }
            unchanged = [
                folder
                for folder in unchanged
                if folder.rpartition("part=")[2] not in affected_buckets
            ]
        existing = self._scan(table, sorted(set(current.folders) - set(unchanged)))
        unmatched = existing.join(
            F.broadcast(keys) if should_broadcast_keys(keys) else keys,
            key_cols,
            "left_anti",
        )
        merged = unmatched.unionByName(table.conform(df))
        written = self._write(
            table,
            current.number + 1,
            merged.repartition(bucket) if buckets > 1 else merged,
            bucket,
        )
        self._commit(
            table, Manifest(current.number + 1, unchanged + written, buckets, max_id)
        )

    def replace_dates(
        self, table: Table, df: DataFrame, date_col: str, dates: Sequence[date]
    ) -> None:
        """Overwrite the given date partitions and keep all others. The table must only be written this way."""
        current = self._current(table.name)
        partitions = tuple(f"part={day.isoformat()}" for day in dates)
        written = self._write(
            table,
            current.number + 1,
            df.filter(F.col(date_col).isin(*dates)),
            F.col(date_col),
        )
        unchanged = [
            folder for folder in current.folders if not folder.endswith(partitions)
        ]
        self._commit(table, Manifest(current.number + 1, unchanged + written))

    def _current(self, table_name: str) -> Manifest:
        latest = self.files.last_json(f"{self.root}/{table_name}/manifests")
        return (
            Manifest(**json.loads(self.files.read_text(latest)))
            if latest
            else Manifest()
        )

    def _commit(self, table: Table, manifest: Manifest) -> None:
        path = f"{self.root}/{table.name}/manifests/{manifest.number:08d}.json"
        self.files.create_text(path, json.dumps(asdict(manifest)))

    def _write(
        self,
        table: Table,
        version: int,
        df: DataFrame,
        partition_col: Column | None = None,
    ) -> list[str]:
        """Write one new folder per value of ``partition_col`` and return their paths."""
        version_dir = f"{self.root}/{table.name}/data/version={version:08d}-{uuid.uuid4().hex[:8]}"
        if partition_col is None:
            table.conform(df).write.option("compression", PARQUET_CODEC).parquet(
                f"{version_dir}/part=all"
            )
        else:
            partitioned = table.conform(df).withColumn("part", partition_col)
            partitioned.write.option("compression", PARQUET_CODEC).partitionBy(
                "part"
            ).parquet(version_dir)
        return [f"{version_dir}/{name}" for name in self.files.names(version_dir)]

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return create_local_dataframe(self.spark, [], table.schema)
        return self.spark.read.schema(table.schema).parquet(*folders)


def _get_max_id(table: Table, df: DataFrame, lower_bound: int) -> int:
    return df.agg(F.greatest(F.max(table.id_column), F.lit(lower_bound))).first()[0]


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
