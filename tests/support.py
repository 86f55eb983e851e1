"""Helpers for building test DataFrames and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter

from stageledger.sources.schemas import TABLE_SCHEMAS, TYPED_SNAPSHOT_SCHEMA, to_ddl
from stageledger.sql_definitions import SqlDefinitions
from stageledger.stages import STAGES
from stageledger.workspace import create_small_df

SQL_DEFINITIONS = SqlDefinitions()

# Disable shuffle partition coalescing so that small inputs are spread across several tasks, as large ones would be.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def utc(iso_string: str) -> datetime:
    return datetime.fromisoformat(iso_string).replace(tzinfo=timezone.utc)


def make_df(spark, schema, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the given schema, filling missing fields with null."""
    return create_small_df(
        spark, [[row.get(column) for column in schema] for row in rows], to_ddl(schema)
    )


def make_ledger_df(spark, rows: list[dict]) -> DataFrame:
    """Create a typed ledger DataFrame in which every stage flag defaults to 1."""
    rows_with_defaults = [
        {"line_id": line_id, **dict.fromkeys(STAGES, 1), **row}
        for line_id, row in enumerate(rows)
    ]
    return make_df(spark, TYPED_SNAPSHOT_SCHEMA, rows_with_defaults)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named query's reference SQL against the tables in `data_dir`."""
    return run_sql(SQL_DEFINITIONS.statement(name), data_dir)


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order and casting timestamps to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    normalized_columns = (
        c.cast(pa.timestamp("us", "UTC")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    )
    return list(zip(*(column.to_pylist() for column in normalized_columns)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order but counting duplicates. Floats use a tolerance."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    sort_key_indices = sorted(
        range(actual.num_columns),
        key=lambda i: pa.types.is_floating(actual.schema[i].type),
    )

    def sort_rows(table: pa.Table) -> list[tuple]:
        return sorted(
            collect_tuples(table),
            key=lambda row: [(row[i] is None, row[i]) for i in sort_key_indices],
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def read_file_contents(directory: Path | str) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def get_final_plan(df: DataFrame, capsys) -> str:
    """Execute `df` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute `df` and count the rows written by shuffles whose schema contains `column` at any nesting depth."""

    def count_in_subtree(node) -> int:
        node_type = node.getClass().getSimpleName()
        children = node.children()
        if node_type == "AdaptiveSparkPlanExec":
            return count_in_subtree(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_in_subtree(node.plan())
        shuffles_column = (
            node_type == "ShuffleExchangeExec"
            and f"{column}:" in node.schema().catalogString()
        )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return records_written + sum(
            count_in_subtree(children.apply(i)) for i in range(children.size())
        )

    df.toArrow()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


@contextmanager
def written_tables():
    """Yield a list that captures every DataFrame written as Parquet inside the block."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, path, **options):
        written_dfs.append(writer._df)
        original_write(writer, path, **options)

    with patch.object(DataFrameWriter, "parquet", capture_and_write):
        yield written_dfs


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-7, abs_tol=1e-20)
    return got == wanted
