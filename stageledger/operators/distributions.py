"""Exact medians and kernel density estimates for integer columns, computed from value counts."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stageledger.operators.joins import salted_lookup, adaptive_skew_join
from stageledger.workspace import checkpoint, scratch_table

MIN_DENSITY = 1e-18

# Beyond this many bandwidths the kernel is below 1e-37, too small to affect any reported density.
_KERNEL_RADIUS = 13


def exact_medians(
    df: DataFrame, by: Sequence[str], value_col: str, weight_col: str = "1"
) -> DataFrame:
    """Return each group's non-null count `n` and exact `median`, which is null if all values are null.

    Spark's built-in median holds all distinct values of a group in one task. This instead buckets values by square
    root and ranks only those in the one or two buckets containing the median. For durations in seconds between any
    two timestamps, there are at most about a million buckets, each with at most about a million distinct values.
    For pre-aggregated input, `weight_col` names the column holding each row's frequency.
    """
    bucket_id = F.expr(f"bigint(signum({value_col}) * sqrt(abs({value_col})))")
    counts = _value_counts(df, by, value_col, weight_col).withColumn("_band", bucket_id)
    window = Window.partitionBy(*by)
    lower_rank = "(n + 1) DIV 2"
    upper_rank = "n DIV 2 + 1"
    median_buckets = (
        counts.groupBy(*by, "_band")
        .agg(F.sum("_count").alias("_size"))
        .withColumns(
            {
                "n": F.sum("_size").over(window),
                "_through": F.sum("_size").over(window.orderBy("_band")),
            }
        )
        .filter(f"_through >= {lower_rank} AND _through - _size < {upper_rank}")
        .selectExpr(*by, "_band", "n", "_through - _size AS _before")
    )
    join_keys = [*by, "_band"]
    return (
        adaptive_skew_join(counts, median_buckets, join_keys, null_safe=join_keys)
        .withColumn(
            "_place",
            F.min("_before").over(window)
            + F.sum("_count").over(window.orderBy(value_col)),
        )
        .groupBy(*by, "n")
        .agg(
            F.expr(
                f"(min(if(_place >= {lower_rank}, {value_col}, NULL)) + min(if(_place >= {upper_rank}, {value_col}, NULL)))"
                " / 2 AS median"
            )
        )
    )


def kernel_density(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    n_points: int = 200,
    weight_col: str = "1",
) -> DataFrame:
    """Compute a Gaussian kernel density estimate per group, returning `point`, `x`, `density` and `bandwidth`.

    Groups with fewer than two distinct values are omitted. The bandwidth follows Scott's rule, and the evenly spaced
    grid extends three bandwidths beyond the minimum and maximum. Each distinct value contributes only to grid points
    within the kernel radius.
    """
    counts = checkpoint(
        _value_counts(df, by, value_col, weight_col).filter("_count > 0")
    )
    grids = scratch_table(_build_kde_grids(counts, by, value_col, n_points), "grids")

    centre = f"({value_col} - _start) / _step"
    radius = f"{_KERNEL_RADIUS} * bandwidth / _step"
    points_in_radius = f"sequence(greatest(floor({centre} - {radius}), 0), least(ceil({centre} + {radius}), {n_points - 1}))"
    kernel_sums = (
        salted_lookup(counts, grids, by, spread_by=value_col, null_safe=by)
        .withColumn("point", F.expr(f"explode(cast({points_in_radius} AS array<int>))"))
        .withColumn("_z", F.expr(f"(_start + point * _step - {value_col}) / bandwidth"))
        .groupBy(*by, "point")
        .agg(F.expr("sum(_count * exp(-_z * _z / 2)) AS _sum"))
    )
    grid_points = grids.withColumn(
        "point", F.expr(f"explode(sequence(0, {n_points - 1}))")
    )
    density = f"_sum / (_n * bandwidth * {math.sqrt(math.tau)}D)"
    return adaptive_skew_join(
        grid_points, kernel_sums, [*by, "point"], "left", null_safe=by
    ).selectExpr(
        *by,
        "point",
        "_start + point * _step AS x",
        f"if({density} >= {MIN_DENSITY}, {density}, 0D) AS density",
        "bandwidth",
    )


def _value_counts(
    df: DataFrame, by: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    return df.groupBy(*by, value_col).agg(
        F.expr(f"coalesce(sum(if({value_col} IS NULL, 0, {weight_col})), 0) AS _count")
    )


def _build_kde_grids(
    counts: DataFrame, by: Sequence[str], value_col: str, n_points: int
) -> DataFrame:
    """Return each group's sample size `_n`, `bandwidth`, and grid `_start` and `_step`."""
    group_stats = counts.groupBy(*by).agg(
        F.expr("sum(_count) AS _n"),
        F.expr(f"sum(cast(_count AS decimal(38)) * {value_col}) AS _total"),
        F.expr(
            f"sum(cast(_count AS decimal(38)) * {value_col} * {value_col}) AS _squares"
        ),
        F.expr(f"min({value_col}) AS _least"),
        F.expr(f"max({value_col}) AS _most"),
    )
    # Centre the squares on the integer part of the mean using exact decimals to avoid catastrophic cancellation.
    sum_sq_deviations = "double(_squares - (_total DIV _n) * (_total + _total % _n)) - pow(_total % _n, 2) / _n"
    return (
        group_stats.filter("_least < _most")
        .withColumn(
            "bandwidth",
            F.expr(f"sqrt(({sum_sq_deviations}) / (_n - 1)) * pow(_n, -0.2D)"),
        )
        .selectExpr(
            *by,
            "_n",
            "bandwidth",
            "_least - 3 * bandwidth AS _start",
            f"(_most - _least + 6 * bandwidth) / {n_points - 1} AS _step",
        )
    )
