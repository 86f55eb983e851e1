"""Adherence report: an initial summary of a newly built ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageledger.functions.times import week_end
from stageledger.plans.cohorts import fill_start_from_upload
from stageledger.plans.dashboard.availability import (
    DIMENSIONS,
    availability_by_dimension,
    stage_intersections,
)
from stageledger.plans.dashboard.delays import (
    delay_counts,
    delay_density,
    delay_medians,
    weekly_delay_medians,
)
from stageledger.plans.dashboard.studies import presence_timeline
from stageledger.sources.snapshots import is_scorable
from stageledger.sources.versions import VersionedFolder
from stageledger.stages import PERCENT_COLUMN, STAGES
from stageledger.workspace import scratch_table

REPORT_COLUMNS = (
    *STAGES,
    *DIMENSIONS,
    "started_on",
    "finished_on",
    "uploaded_on",
    "exported_on",
    "created_on",
)


def publish_report(
    built_ledger: DataFrame, studies: DataFrame, output_dir: str
) -> DataFrame:
    """Publish 'report', 'presence_timeline', 'delay_density' and 'weekly_delay_medians'; return the 'report' table.

    Unlike the dashboard, the report uses the upload time as the start time for unreported uploads.
    """
    prepared = fill_start_from_upload(
        built_ledger.selectExpr(*REPORT_COLUMNS).filter(is_scorable())
    )
    ledger = scratch_table(
        prepared.withColumn("line_id", F.monotonically_increasing_id()), "report-ledger"
    )
    delay_frequencies = scratch_table(delay_counts(ledger, weekly=True), "delay-counts")
    table_builders = {
        "report": lambda: build_report_metrics(ledger, delay_frequencies),
        "presence_timeline": lambda: presence_timeline(ledger, studies).drop("line_id"),
        "delay_density": lambda: delay_density(delay_frequencies),
        "weekly_delay_medians": lambda: weekly_delay_medians(delay_frequencies),
    }
    output = VersionedFolder(ledger.sparkSession, output_dir)
    return output.read("report", [output.publish_parts(table_builders)])


def build_report_metrics(ledger: DataFrame, delay_frequencies: DataFrame) -> DataFrame:
    """Union stage intersections, availability and median delays into `section`, `item`, `metric` and `amount`."""
    intersections = stage_intersections(ledger).selectExpr(
        "'intersection' AS section",
        "pattern AS item",
        "'rows' AS metric",
        "double(row_count) AS amount",
    )
    stack_args = ", ".join(
        f"'{stage}', {column}" for stage, column in PERCENT_COLUMN.items()
    )
    availability = availability_by_dimension(
        ledger.withColumn("week", week_end("started_on")), ["week", *DIMENSIONS]
    )
    return intersections.union(
        availability.selectExpr(
            "dimension", "category", f"stack({len(PERCENT_COLUMN)}, {stack_args})"
        )
    ).union(
        delay_medians(delay_frequencies).selectExpr(
            "'delay'", "'all'", "metric", "median_s"
        )
    )
