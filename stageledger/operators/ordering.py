"""Order-dependent operators that avoid processing an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stageledger.operators.joins import adaptive_skew_join
from stageledger.workspace import scratch_table


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to `order_by`, which must have no ties.

    Spark also applies the rank limit before the shuffle, so each task emits one row per key, even for hot keys.
    """
    latest_first_window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    return (
        df.withColumn("_place", F.row_number().over(latest_first_window))
        .filter("_place = 1")
        .drop("_place")
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number in `order_by` order, using a range sort and per-partition offsets."""
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    sorted_df = scratch_table(
        df.orderBy(*order_by).withColumns(position_cols), "ordered"
    )
    partition_stats = (
        sorted_df.groupBy("_slice").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets, next_number = {}, 1
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id] = next_number - first_id
        next_number += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return sorted_df.withColumn(
        output_col, F.expr(f"_id + array({offsets_sql})[_slice]")
    ).drop("_slice", "_id")


def find_consecutive_runs(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Find each key's maximal runs of consecutive rows with the same non-null `value_col` (gaps and islands).

    Returns the keys, `value_col`, `length`, the `order_by` columns of the `first` and `last` row as structs, and the
    `previous_value` and `next_value` of the adjacent runs, null at either end. `order_by` must have no ties.

    Rows are range-partitioned evenly and runs are found within each partition. Only runs that touch a partition
    boundary, at most two per partition, are then grouped by key and merged.
    """
    partitioned_df = _partition_by_range(
        df.select(*keys, *order_by, value_col), [*keys, *order_by]
    )
    partition_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    with_neighbours_df = partitioned_df.withColumns(
        {
            "previous_value": F.lag(value_col).over(partition_window),
            "next_value": F.lead(value_col).over(partition_window),
            "_place": F.row_number().over(partition_window),
        }
    )
    # Keep only the first and last row of each run. Their `length` contributions sum to the run length.
    is_run_start, is_run_end = (
        f"{side}_value IS DISTINCT FROM {value_col}" for side in ("previous", "next")
    )
    length = F.expr(f"if({is_run_end}, _place, 0) - if({is_run_start}, _place - 1, 0)")
    endpoints_df = with_neighbours_df.filter(
        f"{is_run_start} OR {is_run_end}"
    ).withColumns(
        {"first": F.struct(*order_by), "last": F.struct(*order_by), "length": length}
    )
    partial_runs_df = _merge_adjacent_runs(
        endpoints_df, [*keys, "_slice"], order_by, value_col
    )

    keyed_runs_df = partial_runs_df.withColumn(
        "_apart",
        F.expr("if(previous_value IS NULL OR next_value IS NULL, NULL, first)"),
    )
    boundary_window = Window.partitionBy(*keys, "_apart").orderBy("first")
    linked_runs_df = keyed_runs_df.withColumns(
        {
            "previous_value": F.coalesce(
                "previous_value", F.lag(value_col).over(boundary_window)
            ),
            "next_value": F.coalesce(
                "next_value", F.lead(value_col).over(boundary_window)
            ),
        }
    )
    return _merge_adjacent_runs(
        linked_runs_df, [*keys, "_apart"], ["first"], value_col
    ).drop("_apart")


def find_preceding_values(
    query_df: DataFrame,
    reference_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """For each distinct key and `value_col` in `query_df`, find that key's largest smaller value in `reference_df`.

    Both inputs are unioned and range-partitioned, and the last reference value is forward-filled, first within each
    partition and then across partitions. This avoids a pairwise join of the values.
    """
    columns = [*keys, value_col]
    combined_df = (
        query_df.selectExpr(*columns, "NULL AS _held")
        .union(reference_df.selectExpr(*columns, f"{value_col} AS _held"))
        .dropna(subset=columns)
        .distinct()
    )
    partitioned_df = scratch_table(_partition_by_range(combined_df, columns), "sliced")
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    carryover_df = (
        partitioned_df.groupBy(*keys, "_slice")
        .agg(F.max("_held").alias("_held"))
        .select(
            *keys,
            "_slice",
            F.max("_held")
            .over(preceding_window.partitionBy(*keys).orderBy("_slice"))
            .alias("_carried"),
        )
    )
    # Sort query rows before reference rows with the same value, so only strictly smaller values precede them.
    partition_window = preceding_window.partitionBy(*keys, "_slice").orderBy(
        value_col, F.asc_nulls_first("_held")
    )
    local_matches_df = partitioned_df.withColumn(
        "_near", F.max("_held").over(partition_window)
    ).filter("_held IS NULL")
    joined_df = adaptive_skew_join(local_matches_df, carryover_df, [*keys, "_slice"])
    return joined_df.selectExpr(*columns, f"coalesce(_near, _carried) AS {output_col}")


def _partition_by_range(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by `order_by` and add the partition ID as `_slice`. Bounds are resampled on each evaluation."""
    return df.repartitionByRange(*order_by).withColumn("_slice", F.spark_partition_id())


def _merge_adjacent_runs(
    partial_runs_df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Merge adjacent partial runs that have the same value."""
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partial_runs_df.withColumn(
            "_run",
            F.count_if(F.expr(f"previous_value IS DISTINCT FROM {value_col}")).over(
                running_window
            ),
        )
        .groupBy(*group_cols, "_run", value_col)
        .agg(
            F.expr("sum(length) AS length"),
            F.expr("min(first) AS first"),
            F.expr("max(last) AS last"),
            F.expr(f"max(nullif(previous_value, {value_col})) AS previous_value"),
            F.expr(f"max(nullif(next_value, {value_col})) AS next_value"),
        )
        .drop("_run")
    )
