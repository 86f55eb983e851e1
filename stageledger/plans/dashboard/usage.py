"""App usage metrics: active participants, retention and version adoption."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stageledger.defaults import RELEASED_OS_NAMES
from stageledger.functions.times import month_end, week_end
from stageledger.operators.ordering import find_consecutive_runs
from stageledger.operators.periods import fill_missing_periods
from stageledger.operators.reshape import pivot_blocks
from stageledger.plans.cohorts import filter_valid_timestamps, filter_reported
from stageledger.sources.versions import VersionedFolder
from stageledger.workspace import checkpoint

_RELEASE_KEY = ("os_name", "app_version")


def weekly_version_share(ledger: DataFrame) -> DataFrame:
    """Count distinct `users` in reported rows per week, OS and app version, with their `share` of the OS total.

    A user on two versions in the same week counts toward both, so shares sum to 1 for each week and OS.
    """
    user_counts = (
        filter_valid_timestamps(
            filter_reported(ledger).filter(
                "os_name IS NOT NULL AND app_version IS NOT NULL"
            )
        )
        .groupBy(week_end("started_on").alias("week_end"), *_RELEASE_KEY)
        .agg(F.count_distinct("health_code").alias("users"))
    )
    return user_counts.withColumn(
        "share",
        F.expr("try_divide(users, sum(users) OVER (PARTITION BY week_end, os_name))"),
    )


def version_share_matrix(shares: DataFrame) -> DataFrame:
    """Expand `weekly_version_share` output to every week-release pair, filling a missing `share` with 0."""
    valid_shares = checkpoint(shares.filter("share IS NOT NULL"))
    # The week array and each release's map stay small, as both are bounded by the number of calendar weeks.
    weeks = valid_shares.agg(F.collect_set("week_end")).scalar()
    by_release = valid_shares.groupBy(*_RELEASE_KEY).agg(
        F.expr("map_from_entries(collect_list((week_end, share))) AS by_week")
    )
    return (
        by_release.withColumn("weeks", weeks)
        .withColumn("week_end", F.explode("weeks"))
        .selectExpr(
            "week_end", *_RELEASE_KEY, "coalesce(by_week[week_end], 0D) AS share"
        )
    )


def publish_version_share_table(matrix: DataFrame, output_dir: str) -> list[str]:
    """Publish the matrix in wide format: one row per week and one column per OS and version, e.g. 'Android 97'.

    Versions are client-supplied, so their cardinality is unbounded. Columns that do not fit in the
    'version_share_table' part overflow into 'version_share_table_2' and so on. Returns the part names.
    """
    output = VersionedFolder(matrix.sparkSession, output_dir)
    draft, part_names = output.draft(), []
    for part_number, block in enumerate(
        pivot_blocks(matrix, "week_end", _RELEASE_KEY, "share"), start=1
    ):
        part_names.append(
            "version_share_table" + (f"_{part_number}" if part_names else "")
        )
        draft.write(part_names[-1], block)
    output.commit(draft)
    return part_names


def get_current_version_mix(
    shares: DataFrame, os_names: Sequence[str] = RELEASED_OS_NAMES
) -> DataFrame:
    """Return version shares for `os_names` as integer percentages, for the latest week with activity on any OS."""
    nonzero_shares = checkpoint(shares.filter("share > 0"))
    last_week = nonzero_shares.selectExpr("max(week_end)").scalar()
    latest_shares = nonzero_shares.filter(
        (F.col("week_end") == last_week) & F.col("os_name").isin(*os_names)
    )
    pct_expr = (
        "int(bround(100D * users / sum(users) OVER (PARTITION BY os_name))) AS pct"
    )
    return latest_shares.selectExpr(*_RELEASE_KEY, "week_end", "users", pct_expr)


def compute_app_upgrade_paths(ledger: DataFrame) -> DataFrame:
    """Count participants' app version transitions per OS, with the first and last time each occurred."""
    usage_events = filter_valid_timestamps(
        filter_reported(ledger).dropna(subset=["health_code", *_RELEASE_KEY])
    )
    version_runs = find_consecutive_runs(
        usage_events,
        ["health_code", "os_name"],
        ["started_on", "line_id"],
        "app_version",
    )
    return (
        version_runs.filter("previous_value IS NOT NULL")
        .groupBy(
            "os_name",
            F.expr("previous_value AS from_version"),
            F.expr("app_version AS to_version"),
        )
        .agg(
            F.expr("count(*) AS moves"),
            F.expr("count(DISTINCT health_code) AS users"),
            F.expr("min(first.started_on) AS first_move"),
            F.expr("max(first.started_on) AS last_move"),
        )
    )


def monthly_active_users(ledger: DataFrame) -> DataFrame:
    """Count distinct participants who started an assessment in each month, including empty months."""
    monthly_counts = ledger.groupBy(month_end("started_on").alias("month_end")).agg(
        F.count_distinct("health_code").alias("active_users")
    )
    return fill_missing_periods(
        monthly_counts,
        "month_end",
        "month",
        zeros=["active_users"],
        mark_last="is_latest",
    )


def build_retention_cohorts(ledger: DataFrame) -> DataFrame:
    """Group participants into cohorts by first active month and compute retention through the latest month."""
    valid_rows = filter_valid_timestamps(ledger.filter("health_code IS NOT NULL"))
    active_months = valid_rows.select(
        "health_code", month_end("started_on").alias("month_end")
    ).distinct()
    # Deduplication leaves at most one row per participant and month, so the window partitions stay small.
    cohort_counts = checkpoint(
        active_months.withColumn(
            "cohort_month", F.min("month_end").over(Window.partitionBy("health_code"))
        )
        .groupBy("cohort_month", "month_end")
        .agg(F.count("*").alias("active_users"))
    )
    with_last_month = cohort_counts.withColumn(
        "last_month", cohort_counts.selectExpr("max(month_end)").scalar()
    )
    filled = fill_missing_periods(
        with_last_month,
        "month_end",
        "month",
        ["cohort_month"],
        ["active_users"],
        until="last_month",
    )
    return filled.selectExpr(
        "cohort_month",
        "int(months_between(month_end, cohort_month)) AS months_later",
        "first(active_users) OVER (PARTITION BY cohort_month ORDER BY month_end) AS cohort_size",
        "active_users",
    ).withColumn("retention", F.expr("active_users / cohort_size"))
