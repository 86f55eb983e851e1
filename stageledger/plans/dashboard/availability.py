"""Availability metrics: the percentage of completed work present at each stage, and observed stage combinations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stageledger.functions.flags import flag_pattern
from stageledger.functions.times import week_end
from stageledger.operators.categories import unpivot_categories
from stageledger.operators.periods import fill_missing_periods
from stageledger.plans.cohorts import filter_completed
from stageledger.stages import DELIVERY_STAGES, PERCENT_COLUMN, STAGES

DIMENSIONS = ("assessment_id", "study_id", "os_name")


def weekly_availability(ledger_df: DataFrame) -> DataFrame:
    """Compute the completed row count and the percentage at each stage by start week, including empty weeks."""
    weekly_df = (
        filter_completed(ledger_df)
        .groupBy(week_end("started_on").alias("week_end"))
        .agg(*_availability_aggregates())
    )
    return fill_missing_periods(weekly_df, "week_end", "week", zeros=["n_completed"])


def availability_by_dimension(
    ledger_df: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Compute availability metrics for every non-null category of each dimension, in a single pass."""
    categories_df = unpivot_categories(
        filter_completed(ledger_df), dimensions, DELIVERY_STAGES
    )
    return categories_df.groupBy(F.expr("variable AS dimension"), "category").agg(
        *_availability_aggregates()
    )


def stage_intersections(ledger_df: DataFrame) -> DataFrame:
    """Count rows per observed combination of the five stage flags, to reveal skipped stages and orphan records.

    A null `was_completed` is counted separately. `merged_count` treats it as 1 instead, to match older charts.
    """
    combinations_df = ledger_df.groupBy(*STAGES).agg(F.count("*").alias("row_count"))
    merged_window = Window.partitionBy(
        F.expr("coalesce(was_completed, 1)"), *DELIVERY_STAGES
    )
    return combinations_df.select(
        flag_pattern().alias("pattern"),
        "*",
        F.sum("row_count").over(merged_window).alias("merged_count"),
    )


def _availability_aggregates() -> list[Column]:
    percentages = (
        F.expr(f"100D * sum({stage}) / count(*) AS {name}")
        for stage, name in PERCENT_COLUMN.items()
    )
    return [F.expr("count(*) AS n_completed"), *percentages]
