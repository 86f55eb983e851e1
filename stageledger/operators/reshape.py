"""Pivot long tables to wide format for reporting."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

COLUMNS_PER_BLOCK = 1_000


def pivot_wide(
    df: DataFrame, index_col: str, pivot_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Pivot to one row per `index_col`, summing `value_col` per combination of the string `pivot_cols` (0 if absent).

    Output columns are named by joining their pivot values with spaces. Names that Spark would find ambiguous, such as
    'Android' and 'android', get a numeric suffix. Use `pivot_blocks` if the pivot keys may have high cardinality.
    """
    keyed_df = _with_pivot_key(df, pivot_cols)
    return _pivot_on_keys(
        keyed_df,
        index_col,
        _distinct_pivot_keys(keyed_df, pivot_cols).collect(),
        value_col,
    )


def pivot_blocks(
    df: DataFrame,
    index_col: str,
    pivot_cols: Sequence[str],
    value_col: str,
    columns_per_block: int = COLUMNS_PER_BLOCK,
) -> Iterator[DataFrame]:
    """Yield the result of `pivot_wide` in one or more blocks of columns, each with all rows and `index_col`."""
    keyed_df = _with_pivot_key(df, pivot_cols)
    key_batches = batched(
        _distinct_pivot_keys(keyed_df, pivot_cols).toLocalIterator(), columns_per_block
    )
    yield _pivot_on_keys(keyed_df, index_col, next(key_batches, ()), value_col)
    yield from (
        _pivot_on_keys(keyed_df, index_col, key_rows, value_col)
        for key_rows in key_batches
    )


def _with_pivot_key(df: DataFrame, pivot_cols: Sequence[str]) -> DataFrame:
    return df.withColumn("_key", F.to_json(F.array(*pivot_cols)))


def _distinct_pivot_keys(keyed_df: DataFrame, pivot_cols: Sequence[str]) -> DataFrame:
    return keyed_df.select(*pivot_cols, "_key").distinct().orderBy(*pivot_cols)


def _pivot_on_keys(
    keyed_df: DataFrame, index_col: str, key_rows: Sequence[Row], value_col: str
) -> DataFrame:
    if not key_rows:
        return keyed_df.select(index_col)
    wide_df = (
        keyed_df.groupBy(index_col)
        .pivot("_key", [row[-1] for row in key_rows])
        .sum(value_col)
    )
    temp_cols = [f"_{i}" for i in range(len(key_rows))]
    filled_df = wide_df.toDF(index_col, *temp_cols).selectExpr(
        index_col, *(f"coalesce({column}, 0)" for column in temp_cols)
    )
    return filled_df.toDF(
        *_make_names_unique([index_col, *(" ".join(row[:-1]) for row in key_rows)])
    )


def _make_names_unique(base_names: Iterable[str]) -> list[str]:
    names: dict[str, str] = {}
    for base_name in base_names:
        name, suffix = base_name, 1
        while not name or name.lower() in names:
            suffix += 1
            name = f"{base_name} #{suffix}"
        names[name.lower()] = name
    return list(names.values())
