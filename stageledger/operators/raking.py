"""Raking, or iterative proportional fitting: weights that make a sample match a population's margins."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageledger.operators.joins import adaptive_skew_join
from stageledger.workspace import scratch_table


def rake(cells_df: DataFrame, margins: Sequence[str], n_iterations: int) -> DataFrame:
    """Compute the per-row `weight` for each cell with sampled rows, and return it as a materialised table.

    `cells_df` has one row per combination of the non-null `margins`, with `population` and `sampled` counts. Values
    absent from the sample cannot be weighted, so their cells are excluded from the population. Each iteration
    rescales the weights to every margin in turn.

    A weight is the product of one factor per margin. The cells are materialised once, and each step runs a single
    aggregation over them to replace one margin's small factor table.
    """
    covered_df = cells_df = scratch_table(cells_df, "cells")
    for margin in margins:
        covered_df = adaptive_skew_join(
            covered_df,
            cells_df.filter("sampled > 0").select(margin).distinct(),
            [margin],
            "left_semi",
        )
    covered_df = scratch_table(covered_df, "covered-cells")

    factors: dict[str, DataFrame] = {}
    for margin in list(margins) * n_iterations:
        factors.pop(margin, None)
        factor_expr = F.expr(
            f"sum(population) / sum(weight * sampled) AS {margin}_factor"
        )
        factors[margin] = scratch_table(
            _with_weight(covered_df, factors).groupBy(margin).agg(factor_expr),
            "factors",
        )
    return scratch_table(
        _with_weight(covered_df.filter("sampled > 0"), factors).select(
            *margins, "weight"
        ),
        "weights",
    )


def _with_weight(cells_df: DataFrame, factors: Mapping[str, DataFrame]) -> DataFrame:
    joined_df = reduce(
        lambda df, margin: adaptive_skew_join(df, factors[margin], [margin]),
        factors,
        cells_df,
    )
    return joined_df.withColumn(
        "weight",
        F.expr(" * ".join(["1D", *(f"{margin}_factor" for margin in factors)])),
    )
