"""Funnels: record counts per stage, as a percentage of completed assessments.

A funnel counts every reported row with the stage flag set, including abandoned or declined assessments that were
still uploaded. Percentages can therefore exceed 100.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageledger.functions.flags import percent, stage_counts
from stageledger.functions.labels import format_funnel_caption, format_week_title
from stageledger.functions.times import month_end, week_end
from stageledger.operators.periods import fill_missing_periods
from stageledger.plans.cohorts import filter_reported
from stageledger.stages import COUNT_COLUMN, STAGES

CUBE_DIMENSIONS = ("study_id", "assessment_id", "os_name", "month_end")


def unpivot_stage_counts(counts: DataFrame, id_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot each `stage_counts` row into five rows of `id_cols`, `stage`, `stage_order`, `n` and `pct`."""
    stack_args = ", ".join(
        f"'{stage}', {order}, {COUNT_COLUMN[stage]}"
        for order, stage in enumerate(STAGES, start=1)
    )
    stacked = counts.selectExpr(
        *id_cols,
        f"stack({len(STAGES)}, {stack_args}) AS (stage, stage_order, n)",
        "n_completed",
    )
    return stacked.withColumn("pct", percent("n", "n_completed")).drop("n_completed")


def completion_funnel(ledger: DataFrame) -> DataFrame:
    """Build the all-time funnel, with a caption per stage."""
    return unpivot_stage_counts(
        filter_reported(ledger).agg(*stage_counts())
    ).withColumn("caption", format_funnel_caption("pct", "n"))


def weekly_funnel(ledger: DataFrame) -> DataFrame:
    """Build a funnel per start week, including empty weeks between the first and last."""
    return unpivot_stage_counts(_count_stages_by_week(ledger), ["week_end"]).drop(
        "stage_order"
    )


def build_recent_weekly_funnels(ledger: DataFrame, num_weeks: int = 2) -> DataFrame:
    """Build titled, captioned funnels for the last `num_weeks` calendar weeks, relative to the data, not today."""
    recent_weeks = (
        _count_stages_by_week(ledger).orderBy(F.desc("week_end")).limit(num_weeks)
    )
    numbered = recent_weeks.selectExpr(
        "posexplode(sort_array(collect_list(struct(*)), false)) AS (weeks_back, week)"
    )
    return unpivot_stage_counts(
        numbered.select("weeks_back", "week.*"), ["weeks_back", "week_end"]
    ).select(
        "weeks_back",
        "stage",
        "week_end",
        format_week_title("week_end").alias("title"),
        "n",
        "pct",
        format_funnel_caption("pct", "n").alias("caption"),
    )


def funnel_cube(
    ledger: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS
) -> DataFrame:
    """Aggregate stage counts for every combination of `dimensions`, with all subtotals.

    Null is kept as a separate category so that unexported assessments stay visible. `grain` has one digit per
    dimension: '1' if the row is grouped by it and '0' if it is rolled up.
    """
    # Pre-aggregate at the finest grain so that the cube does not replicate every ledger row per grouping set.
    base_counts = (
        filter_reported(ledger)
        .withColumn("month_end", month_end("started_on"))
        .groupBy(*dimensions)
        .agg(*stage_counts())
    )
    grain = F.expr(
        " || ".join(f"string(1 - grouping({name}))" for name in dimensions)
    ).alias("grain")
    totals = base_counts.cube(*dimensions).agg(
        grain, *(F.expr(f"sum({name}) AS {name}") for name in COUNT_COLUMN.values())
    )
    projected = totals.selectExpr("grain", *dimensions, *COUNT_COLUMN.values())
    return projected.withColumn("pct_scores", percent("n_scores", "n_completed"))


def build_instance_funnel(ledger: DataFrame) -> DataFrame:
    """Build a funnel of completed instances per study, deduplicating instances with multiple records or reports."""
    instances = (
        filter_reported(ledger)
        .filter("study_id IS NOT NULL AND instance_guid IS NOT NULL")
        .groupBy("study_id", "external_id", "instance_guid")
        .agg(
            F.expr("count(*) AS ledger_rows"),
            *(F.expr(f"max({stage}) AS {stage}") for stage in STAGES),
        )
    )
    return instances.groupBy("study_id").agg(
        F.expr("sum(ledger_rows) AS ledger_rows"),
        F.expr("count(*) AS instances"),
        *stage_counts("was_completed = 1"),
    )


def _count_stages_by_week(ledger: DataFrame) -> DataFrame:
    weekly_counts = (
        filter_reported(ledger)
        .groupBy(week_end("started_on").alias("week_end"))
        .agg(*stage_counts())
    )
    return fill_missing_periods(
        weekly_counts, "week_end", "week", zeros=COUNT_COLUMN.values()
    )
