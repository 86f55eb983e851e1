"""Materialize the conditions and outcomes of the scoring stage for analyses that scan them repeatedly."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stageledger.workspace import scratch_table


@dataclass(frozen=True)
class MissingnessProfiles:
    """A materialized `table` of the variables as strings with `n_rows` and `n_missing`, plus totals of both counts."""

    table: DataFrame
    n_rows: int
    n_missing: int

    @property
    def has_both_outcomes(self) -> bool:
        return 0 < self.n_missing < self.n_rows


def filter_due_for_scoring(ledger: DataFrame) -> DataFrame:
    """Return the completed assessments that have reached Parquet, the input to scoring."""
    return ledger.filter("was_completed = 1 AND in_parquet = 1")


def build_missingness_profiles(
    ledger: DataFrame, variables: Sequence[str], merged: bool = False
) -> MissingnessProfiles:
    """Materialize `variables` and a missing-score indicator for the assessments due for scoring.

    `merged` pre-aggregates identical rows. This requires a shuffle, so it is only worthwhile with few variables.
    """
    table = filter_due_for_scoring(ledger).selectExpr(
        *(f"string({name}) AS {name}" for name in variables),
        "1L AS n_rows",
        "bigint(in_scores = 0) AS n_missing",
    )
    sum_exprs = (F.expr("sum(n_rows) AS n_rows"), F.expr("sum(n_missing) AS n_missing"))
    if merged:
        table = table.groupBy(*variables).agg(*sum_exprs)
    totals = Observation()
    table = scratch_table(table.observe(totals, *sum_exprs), "profiles")
    return MissingnessProfiles(
        table, totals.get.get("n_rows") or 0, totals.get.get("n_missing") or 0
    )
