"""Detect schema drift: columns that were renamed, dropped or newly populated between ledger versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageledger.functions.flags import percent
from stageledger.sources.schemas import SNAPSHOT_COLUMNS

_STORED_COLUMNS = (*SNAPSHOT_COLUMNS, "event_timestamp_x")


def detect_column_drift(cells: DataFrame, max_change: float = 20) -> DataFrame:
    """Compute each column's non-null rate in every stored version, before any cleaning.

    A column has `drifted` when its `pct_filled` differs from the previous version by more than `max_change`
    percentage points.
    """
    counts = cells.groupBy("snapshot_version").agg(
        F.expr("count(*) AS row_count"),
        *(F.expr(f"count({name}) AS {name}") for name in _STORED_COLUMNS),
    )
    stack_args = ", ".join(f"'{name}', {name}" for name in _STORED_COLUMNS)
    return (
        counts.selectExpr(
            "snapshot_version",
            f"stack({len(_STORED_COLUMNS)}, {stack_args}) AS (column_name, filled)",
            "row_count",
        )
        .withColumn("pct_filled", percent("filled", "row_count"))
        .selectExpr(
            "*",
            "lag(pct_filled) OVER (PARTITION BY column_name ORDER BY snapshot_version) AS previous_pct",
        )
        .selectExpr(
            "*", f"(abs(pct_filled - previous_pct) > {max_change}) IS TRUE AS drifted"
        )
    )
