"""Control counts for a ledger build, covering participants, each source and the resulting ledger."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageledger.plans.ledger.reconcile import LedgerBuild

_RECORD_COUNT_COLUMNS = {
    "in_parent": "parent_records",
    "in_study_project": "view_records",
    "in_parquet": "parquet_records",
    "in_scores": "score_records",
}


def build_ledger_aggregates() -> list[Column]:
    """Build aggregates that count reconciled rows (those with expected work or an upload) and total ledger rows."""
    return [
        F.expr(
            "count_if(was_completed IS NOT NULL OR in_parent = 1) AS reconciled_rows"
        ),
        F.expr("count(*) AS ledger_rows"),
    ]


def compute_source_counts(build: LedgerBuild) -> DataFrame:
    """Return one row with the counts of participants, expected work and records in each stage."""
    return _combine_single_rows(*_aggregate_sources(build))


def compute_control_counts(build: LedgerBuild) -> DataFrame:
    """Return one row with the counts from `compute_source_counts` and `build_ledger_aggregates`."""
    return _combine_single_rows(
        *_aggregate_sources(build), build.ledger.agg(*build_ledger_aggregates())
    )


def _aggregate_sources(build: LedgerBuild) -> list[DataFrame]:
    return [
        build.accounts.filter("tracked").selectExpr(
            "count(*) AS tracked_participants",
            "max(created_on) AS newest_account",
            "count_if(new_opt_out) AS new_opt_outs",
            "count_if(eligible) AS sharing_participants",
        ),
        build.expected.selectExpr("count(*) AS expected_rows"),
        build.records.selectExpr(
            *(
                f"count_if({stage} = 1) AS {name}"
                for stage, name in _RECORD_COUNT_COLUMNS.items()
            )
        ),
    ]


def _combine_single_rows(*dfs: DataFrame) -> DataFrame:
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    return unioned.selectExpr(*(f"max({name}) AS {name}" for name in unioned.columns))
