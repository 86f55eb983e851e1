"""Readers for the Parquet input tables, each stored as a file or directory named ``NAME.parquet``."""

from dataclasses import dataclass, fields
from functools import partial
from typing import Self

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stageledger.errors import SchemaError
from stageledger.functions.csv_fields import with_csv_field
from stageledger.sources.filesystem import FileSystem
from stageledger.sources.schemas import TABLE_SCHEMAS, check_schema, to_ddl
from stageledger.workspace import run_concurrently

SCORE_KEY = "recordid"


@dataclass(frozen=True)
class StudySources:
    """Inputs for tracked studies and their three stages. `score_records` has a `file_id` and `record_id` per line."""

    studies: DataFrame
    assets: DataFrame
    study_view_records: DataFrame
    parquet_records: DataFrame
    score_records: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.studies.sparkSession

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> Self:
        """Read all source tables from `root` and validate their schemas."""
        names = [field.name for field in fields(cls) if field.name != "score_records"]
        *tables, score_lines = read_tables(spark, root, *names, "score_lines")
        return cls(
            **dict(zip(names, tables)), score_records=parse_score_lines(score_lines)
        )


@dataclass(frozen=True)
class LedgerSources(StudySources):
    """All input tables for a ledger build."""

    participants: DataFrame
    participant_details: DataFrame
    deny_list: DataFrame
    adherence: DataFrame
    exports: DataFrame
    participant_versions: DataFrame


def has_table(spark: SparkSession, root: str, name: str) -> bool:
    """Return whether the table exists under `root`."""
    return f"{name}.parquet" in FileSystem(spark, root).names(root)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table with its declared schema, preserving any extra columns.

    The stored schema is validated first, because Spark would read a missing column as nulls.
    """
    path = f"{root}/{name}.parquet"
    try:
        stored_schema = dict(spark.read.parquet(path).dtypes)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise SchemaError(f"There is no {name} table at {path}") from error
    check_schema(name, stored_schema)
    return spark.read.schema(to_ddl({**stored_schema, **TABLE_SCHEMAS[name]})).parquet(
        path
    )


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Read and validate multiple tables concurrently."""
    return run_concurrently(
        spark, (partial(read_table, spark, root, name) for name in names)
    )


def parse_score_lines(score_lines: DataFrame) -> DataFrame:
    """Parse each score line using its own CSV header and return its `file_id` and `record_id`."""
    return with_csv_field(
        score_lines, "csv_header", "csv_line", SCORE_KEY, "record_id"
    ).select("file_id", "record_id")
