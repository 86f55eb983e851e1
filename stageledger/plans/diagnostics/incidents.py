"""Data loss over time: export backlogs, availability drops and outages."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stageledger.defaults import RARE_CATEGORY_ROWS
from stageledger.functions.times import utc_day, week_end
from stageledger.operators.ordering import find_consecutive_runs
from stageledger.operators.periods import fill_missing_periods
from stageledger.plans.cohorts import filter_completed, filter_valid_timestamps
from stageledger.stages import DELIVERY_STAGES, PREVIOUS_STAGE, STUDY_STAGES
from stageledger.workspace import checkpoint


def compute_daily_export_backlog(ledger: DataFrame) -> DataFrame:
    """Compute each study's daily parent export backlog, with the completed assessments `entered` and `cleared`.

    An assessment enters the backlog on its finish date and clears on its file's arrival date, but never before it
    entered. Each study's series extends to the latest event date across all studies.
    """
    completed = filter_valid_timestamps(
        filter_completed(ledger).filter("study_id IS NOT NULL"), by="finished_on"
    )
    with_dates = completed.withColumns(
        {"finished": utc_day("finished_on"), "arrived": utc_day("created_on")}
    )
    events_expr = "stack(2, finished, true, if(arrived < finished, finished, arrived), false) AS (backlog_day, enters)"
    daily_counts = checkpoint(
        with_dates.selectExpr("study_id", events_expr)
        .groupBy("study_id", "backlog_day")
        .agg(
            F.expr("count_if(enters) AS entered"),
            F.expr("count_if(NOT enters) AS cleared"),
        )
    )
    with_last_day = daily_counts.withColumn(
        "last_day", daily_counts.selectExpr("max(backlog_day)").scalar()
    )
    filled = fill_missing_periods(
        with_last_day,
        "backlog_day",
        "day",
        ["study_id"],
        ["entered", "cleared"],
        until="last_day",
    )
    return filled.selectExpr(
        "*",
        "sum(entered - cleared) OVER (PARTITION BY study_id ORDER BY backlog_day) AS backlog",
    )


def compute_availability_alerts(
    ledger: DataFrame, lookback_weeks: int = 4, min_drop: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Count `due` and `passed` rows per study, stage and week, setting `alert` when the pass rate drops sharply.

    A row is due at a stage once it has reached the previous stage. An alert requires a rate at least `min_drop` below
    that of the preceding `lookback_weeks` calendar weeks, and more than `RARE_CATEGORY_ROWS` due rows in each period.
    """
    count_exprs = [
        F.expr(f"count_if({previous_stage} = 1 AND {predicate}) AS {stage}_{name}")
        for stage, previous_stage in PREVIOUS_STAGE.items()
        for name, predicate in (("due", "true"), ("passed", f"{stage} = 1"))
    ]
    stack_args = ", ".join(
        f"'{stage}', {stage}_due, {stage}_passed" for stage in DELIVERY_STAGES
    )
    weekly_counts = (
        filter_valid_timestamps(filter_completed(ledger).filter("study_id IS NOT NULL"))
        .groupBy("study_id", week_end("started_on").alias("week_end"))
        .agg(*count_exprs)
        .selectExpr(
            "*", f"stack({len(DELIVERY_STAGES)}, {stack_args}) AS (stage, due, passed)"
        )
        .filter("due > 0")
        .selectExpr("study_id", "stage", "week_end", "due", "passed")
    )
    lookback_window = (
        Window.partitionBy("study_id", "stage")
        .orderBy(F.unix_date("week_end"))
        .rangeBetween(-7 * lookback_weeks, -1)
    )
    # Compare rates by cross-multiplying so that floating-point error cannot hide a drop of exactly `min_drop`.
    scaled_drop_expr = "cast(due AS decimal(38)) * prior_passed - cast(prior_due AS decimal(38)) * passed"
    meets_threshold = f"({scaled_drop_expr}) * {min_drop.denominator} >= cast(due AS decimal(38)) * prior_due * {min_drop.numerator}"
    return weekly_counts.withColumns(
        {
            f"prior_{name}": F.coalesce(F.sum(name).over(lookback_window), F.lit(0))
            for name in ("due", "passed")
        }
    ).withColumn(
        "alert",
        F.expr(f"least(due, prior_due) > {RARE_CATEGORY_ROWS} AND {meets_threshold}"),
    )


def outage_runs(ledger: DataFrame, min_length: int = 5) -> DataFrame:
    """Find runs of at least `min_length` consecutive uploads in a study that were lost at the same stage.

    Each stage considers only uploads that reached the previous stage. A run is `ongoing` if no upload follows it.
    """
    stack_args = ", ".join(
        f"'{stage}', {PREVIOUS_STAGE[stage]}, {stage}" for stage in STUDY_STAGES
    )
    uploads = filter_valid_timestamps(
        ledger.filter("study_id IS NOT NULL"), by="uploaded_on"
    )
    attempts = uploads.selectExpr(
        "*", f"stack({len(STUDY_STAGES)}, {stack_args}) AS (stage, due, passed)"
    ).filter("due = 1")
    runs = find_consecutive_runs(
        attempts, ["study_id", "stage"], ["uploaded_on", "line_id"], "passed"
    )
    return runs.filter(f"passed = 0 AND length >= {min_length}").selectExpr(
        "study_id",
        "stage",
        "first.line_id AS first_line_id",
        "first.uploaded_on AS run_start",
        "last.uploaded_on AS run_end",
        "length AS lost",
        "next_value IS NULL AS ongoing",
    )
