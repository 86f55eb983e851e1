"""Ledger CSV I/O. Commas, quotes, line breaks, leading/trailing spaces and empty strings all round-trip."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageledger.errors import SchemaError
from stageledger.sources.filesystem import FileSystem
from stageledger.sources.schemas import (
    LEDGER_SCHEMA,
    SNAPSHOT_COLUMNS,
    TABLE_SCHEMAS,
    Columns,
    to_ddl,
    require_columns,
)

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSxxx"

# A multiline CSV file is read by a single task, so cap each file at roughly 500 MB uncompressed.
_ROWS_PER_FILE = 1_000_000

# Multiline CSV is already non-splittable, so gzip costs no parallelism. Higher levels are slow and gain little.
_COMPRESSION = {"compression": "gzip", "zlib.compress.level": "THREE"}

# Early ledger versions stored the event timestamp as `event_timestamp_x`.
_EVENT_TIMESTAMP_COLUMNS = ("event_timestamp", "event_timestamp_x")


def write_ledger_csv(ledger: DataFrame, path: str) -> None:
    """Write gzipped CSV files with headers, preserving row order. Nulls are empty fields; empty strings are quoted."""
    writer = ledger.write.options(**_CSV_OPTIONS, **_COMPRESSION)
    writer.options(timestampFormat=_TIME_FORMAT, maxRecordsPerFile=_ROWS_PER_FILE).csv(
        path
    )


def read_ledger_csv(
    spark: SparkSession, path: str, schema: Columns = LEDGER_SCHEMA
) -> DataFrame:
    """Read a CSV ledger with an explicit schema. A mismatched header or malformed row fails the job."""
    # By default, quoted empty fields are also read as null. A unique `nullValue` sentinel limits that to unquoted ones.
    options = {
        "multiLine": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    }
    return (
        spark.read.schema(to_ddl(schema))
        .options(**_CSV_OPTIONS, **options)
        .csv(path, maxColumns=2 * len(schema))
    )


def find_csv_versions(spark: SparkSession, root: str) -> dict[int, str]:
    """Map version numbers to the ``version=N`` directories of an externally written CSV history."""
    return {
        int(number): path
        for number, path in FileSystem(spark, root).partitions(root, "version").items()
    }


def read_ledger_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of the CSV files in a directory."""
    fs = FileSystem(spark, path)
    header = next(filter(None, map(fs.csv_header, fs.data_files(path))), None)
    if header is None:
        raise SchemaError(f"There is no CSV header in {path}")
    return header


def read_ledger_cells(
    spark: SparkSession, path: str, version: int, all_columns: bool = False
) -> DataFrame:
    """Read a directory of CSV files into the `ledger_snapshots` schema, using their legacy or current header.

    If `all_columns` is set, columns outside that schema are appended.
    """
    header = read_ledger_header(spark, path)
    available_columns = (
        {*header, *_EVENT_TIMESTAMP_COLUMNS}
        if set(header) & set(_EVENT_TIMESTAMP_COLUMNS)
        else header
    )
    require_columns(f"Ledger version {version}", available_columns, SNAPSHOT_COLUMNS)

    new_columns = {
        name: F.lit(None).cast("string")
        for name in _EVENT_TIMESTAMP_COLUMNS
        if name not in header
    }
    # Assign `line_id` directly on the scan so that it is stable across task retries.
    new_columns |= {
        "line_id": F.monotonically_increasing_id(),
        "snapshot_version": F.lit(version).cast("bigint"),
    }
    raw_df = read_ledger_csv(spark, path, dict.fromkeys(header, "string"))
    extra_columns = [
        name
        for name in header
        if all_columns and name not in TABLE_SCHEMAS["ledger_snapshots"]
    ]
    return raw_df.withColumns(new_columns).select(
        *TABLE_SCHEMAS["ledger_snapshots"], *extra_columns
    )
