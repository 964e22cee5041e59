"""Read and write CSV with a header, using a dialect that round-trips strings exactly."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lossbook.sources.files import HadoopFileSystem, TemporaryFolder

# Quotes are escaped by doubling (RFC 4180), with no other escape character. Surrounding whitespace is preserved.
CSV_OPTIONS = dict(
    header=True,
    escape='"',
    charToEscapeQuoteEscaping='"',
    ignoreLeadingWhiteSpace=False,
    ignoreTrailingWhiteSpace=False,
)

# Multiline CSV is not splittable, so one task reads each file. This limits files to a few hundred megabytes.
ROWS_PER_FILE = 1_000_000

# With nullValue set, quoted empty strings are preserved and only unquoted empty fields are read as null.
# The sentinel is longer than any stored string, so it cannot collide with a real value.
_NULL_MARKER = "null" * 32

# Repeated values compress well even at gzip's fastest level.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_csv(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Write CSV files to a new directory, optionally gzip-compressed."""
    df.write.options(
        **CSV_OPTIONS,
        **(_GZIP_OPTIONS if compressed else {}),
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(path)


def publish_csv(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Publish a directory of CSV files at a fixed path, replacing the previous export.

    Files are written to a sibling staging directory and then renamed, so a failed write leaves the previous export
    intact. Replaced exports are archived: see :func:`list_archived_exports`. Fails if the path has non-CSV entries.
    """
    fs = HadoopFileSystem(df.sparkSession, path)
    path = fs.absolute(path)
    if not all(name.endswith((".csv", ".csv.gz")) for name in fs.names(path)):
        raise FileExistsError(f"{path} holds something other than an earlier delivery")
    staging_dir = TemporaryFolder(df.sparkSession, path.rpartition("/")[0], "_draft")
    archived_path = f"{_archive_path(path)}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    try:
        write_csv(df, f"{staging_dir.location}/csv", compressed)
        if fs.exists(path):
            fs.move(path, archived_path)
        fs.move(f"{staging_dir.location}/csv", path)
    finally:
        if fs.exists(archived_path) and not fs.exists(path):
            fs.move(archived_path, path)
        staging_dir.remove()


def list_archived_exports(spark: SparkSession, path: str) -> list[str]:
    """List the archived export directories for a path, each named with the timestamp of its replacement."""
    fs = HadoopFileSystem(spark, path)
    archive_dir = _archive_path(fs.absolute(path))
    return [f"{archive_dir}/{name}" for name in fs.names(archive_dir)]


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV with an explicit schema, failing on a header mismatch or malformed value."""
    options = dict(enforceSchema=False, mode="FAILFAST")
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, **options, multiLine=True, nullValue=_NULL_MARKER)
        .csv(path)
    )


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV file or directory."""
    if not HadoopFileSystem(spark, path).exists(path):
        raise FileNotFoundError(f"No CSV at {path}")
    return spark.read.options(**CSV_OPTIONS).csv(path).columns


def _archive_path(path: str) -> str:
    parent, _, name = path.rpartition("/")
    return f"{parent}/_earlier/{name}"
