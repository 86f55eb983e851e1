"""Data layout and filter helpers that let downstream jobs skip Parquet row groups when reading a few keys."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Caps the number of shard IDs that a job collects to the driver and pushes down to a scan.
NUM_SHARDS = 1 << 16


def compute_shard(key: str) -> Column:
    """Hash `key` to a shard ID in the range [0, `NUM_SHARDS`)."""
    return F.expr(f"int(pmod(xxhash64({key}), {NUM_SHARDS}))")


def clustered(rows: DataFrame, column: str) -> DataFrame:
    """Cluster rows by `column` so each Parquet row group holds few distinct values. Skewed values span files."""
    return rows.hint("rebalance", column).sortWithinPartitions(column)


def collect_distinct_values(rows: DataFrame, value_col: Column) -> list[int]:
    """Collect the sorted, distinct, non-null values of a bounded integer column, such as a shard or a day."""
    return sorted(rows.select(value_col).dropna().distinct().toArrow()[0].to_pylist())


def only(rows: DataFrame, column: str, values: Collection[int]) -> DataFrame:
    """Filter to rows where `column` is in `values`. The predicate is pushed down to skip non-matching row groups."""
    return rows.filter(
        f"{column} IN ({', '.join(map(str, values))})" if values else "false"
    )
