"""Attribute missing scores to causes that overlap too much for univariate tests to rank them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageledger.defaults import CONDITIONS, RARE_CATEGORY_ROWS
from stageledger.operators.categories import category_totals
from stageledger.plans.diagnostics.profiles import build_missingness_profiles
from stageledger.workspace import scratch_table, create_small_df

_SCHEMA = "round_no int, variable string, category string, n_rows bigint, n_lost bigint, rows_left bigint, excess double"


def rank_loss_causes(
    ledger: DataFrame, max_causes: int = 10, variables: Sequence[str] = CONDITIONS
) -> DataFrame:
    """Rank distinct causes greedily, removing the category with the highest excess loss in each iteration.

    A category's `excess` is its lost row count minus the count expected at the loss rate of all remaining rows.
    Category totals are computed once, then updated incrementally by subtracting the counts of the removed rows.
    """
    profiles = build_missingness_profiles(ledger, variables)
    remaining = profiles.table
    n_remaining = profiles.n_rows
    n_missing = profiles.n_missing
    totals = category_totals(remaining, variables)
    causes = []
    while len(causes) < max_causes and 0 < n_missing < n_remaining:
        totals = scratch_table(
            totals.filter(f"n_rows > {RARE_CATEGORY_ROWS}"), "category-totals"
        )
        # Scale the excess by the remaining row count to keep it an integer, so that ties compare exactly.
        scaled_excess_expr = f"cast(n_missing AS decimal(18)) * {n_remaining} - cast(n_rows AS decimal(18)) * {n_missing}"
        best = (
            totals.withColumn("scaled_excess", F.expr(scaled_excess_expr))
            .filter("scaled_excess > 0")
            .orderBy(F.desc("scaled_excess"), "variable", "category")
            .first()
        )
        if best is None:
            break
        excess = int(best.scaled_excess) / n_remaining
        causes.append(
            (
                len(causes) + 1,
                best.variable,
                best.category,
                best.n_rows,
                best.n_missing,
                n_remaining,
                excess,
            )
        )
        totals = _subtract_counts(
            totals,
            category_totals(
                remaining.filter(F.col(best.variable) == best.category), variables
            ),
        )
        remaining = remaining.filter(~F.col(best.variable).eqNullSafe(best.category))
        n_remaining -= best.n_rows
        n_missing -= best.n_missing
    return create_small_df(ledger.sparkSession, causes, _SCHEMA)


def _subtract_counts(totals: DataFrame, removed_totals: DataFrame) -> DataFrame:
    signed_counts = totals.union(
        removed_totals.selectExpr("variable", "category", "-n_rows", "-n_missing")
    )
    return signed_counts.groupBy("variable", "category").agg(
        *(F.sum(name).alias(name) for name in ("n_rows", "n_missing"))
    )
