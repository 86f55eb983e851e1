"""Compute the completeness trend across stored ledger versions."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageledger.defaults import FIRST_COMPARABLE_VERSION, TREND_CUTOFF
from stageledger.plans.dashboard.funnels import unpivot_stage_counts
from stageledger.sources.snapshots import is_scorable, cast_cells
from stageledger.stages import COUNT_COLUMN

TREND_PART = "trend_counts"


def snapshot_trend(
    cells: DataFrame,
    first_version: int = FIRST_COMPARABLE_VERSION,
    cutoff: datetime = TREND_CUTOFF,
) -> DataFrame:
    """Run `compute_version_trend` on stored string cells. Supports legacy and current schemas, batch and streaming."""
    return compute_version_trend(cast_cells(cells), first_version, cutoff)


def compute_version_trend(
    history: DataFrame,
    first_version: int = FIRST_COMPARABLE_VERSION,
    cutoff: datetime = TREND_CUTOFF,
) -> DataFrame:
    """Compute the funnel of every version in a typed history, for all time and for work started after `cutoff`.

    `time_frame` is either 'beginning' or the cutoff year. `as_of` is the version's latest start time. A version without
    reported rows is included with zero counts.
    """
    per_version = history.filter(F.col("snapshot_version") >= first_version).groupBy(
        "snapshot_version"
    )
    return compute_trend_from_counts(
        per_version.agg(*build_trend_aggregates(cutoff)), cutoff
    )


def build_trend_aggregates(cutoff: datetime = TREND_CUTOFF) -> list[Column]:
    """Build the integer-valued aggregate expressions that summarize one version for the trend.

    Versions are immutable, so the results are stored with each version in its `TREND_PART` part.
    """
    is_counted = is_scorable() & F.isnotnull("was_completed")
    frame_filters = {
        "all": is_counted,
        "recent": is_counted & (F.col("started_on") > cutoff),
    }
    counts = (
        F.count_if(in_frame & (F.col(stage) == 1)).alias(f"{frame}_{name}")
        for frame, in_frame in frame_filters.items()
        for stage, name in COUNT_COLUMN.items()
    )
    return [
        F.max(F.when(is_counted, F.unix_micros("started_on"))).alias("as_of_micros"),
        *counts,
    ]


def compute_trend_from_counts(
    counts: DataFrame, cutoff: datetime = TREND_CUTOFF
) -> DataFrame:
    """Convert the `build_trend_aggregates` results of each `snapshot_version` to `compute_version_trend` rows."""
    stack_args = ", ".join(
        f"'{label}', " + ", ".join(f"{frame}_{name}" for name in COUNT_COLUMN.values())
        for label, frame in (("beginning", "all"), (cutoff.year, "recent"))
    )
    stacked = counts.selectExpr(
        "snapshot_version",
        "timestamp_micros(as_of_micros) AS as_of",
        f"stack(2, {stack_args}) AS (time_frame, {', '.join(COUNT_COLUMN.values())})",
    )
    funnels = unpivot_stage_counts(stacked, ["snapshot_version", "time_frame", "as_of"])
    return funnels.selectExpr(
        "snapshot_version", "time_frame", "stage", "as_of", "n", "pct"
    )
