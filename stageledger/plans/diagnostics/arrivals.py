"""File arrival diagnostics that the delay medians and funnels do not cover."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageledger.functions.flags import percent
from stageledger.functions.times import SECONDS_PER_DAY, elapsed_seconds, week_end
from stageledger.plans.cohorts import filter_completed
from stageledger.plans.dashboard.delays import with_delays

HORIZONS = {
    "1 minute": 60,
    "10 minutes": 600,
    "1 hour": 3_600,
    "1 day": SECONDS_PER_DAY,
    "7 days": 7 * SECONDS_PER_DAY,
    "30 days": 30 * SECONDS_PER_DAY,
}


def compute_export_arrival_curve(
    ledger: DataFrame, horizons: Mapping[str, int] = HORIZONS
) -> DataFrame:
    """Compute the percentage of completed assessments stored within each `horizon` of finishing, per study.

    A median delay covers only files that arrived. Here, unexported assessments stay in the denominator, while those
    that finished less than one horizon before the ledger's latest event are excluded as not yet `due`.
    """
    latest_event_time = ledger.selectExpr(
        "max(greatest(finished_on, created_on))"
    ).scalar()
    completed = with_delays(
        filter_completed(ledger).filter("study_id IS NOT NULL")
    ).withColumn("now", latest_event_time)
    horizon_aggs = (
        F.struct(
            F.lit(name).alias("horizon"),
            F.expr(f"{seconds}L AS horizon_s"),
            F.expr(f"count_if(age_s >= {seconds}) AS due"),
            F.expr(f"count_if(age_s >= {seconds} AND store_s <= {seconds}) AS arrived"),
        )
        for name, seconds in horizons.items()
    )
    curves = (
        completed.withColumn("age_s", elapsed_seconds("finished_on", "now"))
        .groupBy("study_id")
        .agg(F.array(*horizon_aggs).alias("curve"))
    )
    return curves.selectExpr("study_id", "inline(curve)").withColumn(
        "pct", percent("arrived", "due")
    )


def detect_device_clock_skew(
    ledger: DataFrame, min_early_uploads: int = 3
) -> DataFrame:
    """Find devices whose clock runs ahead, which understates every delay measured from their finish times.

    A device is flagged if at least `min_early_uploads` of its files, and at least half, have a negative upload delay.
    `ahead_s` is the magnitude of the most negative delay, a lower bound on the clock skew.
    """
    return (
        with_delays(ledger.filter("health_code IS NOT NULL"))
        .groupBy("health_code", "device_name")
        .agg(
            F.expr("count(upload_s) AS uploads"),
            F.expr("count_if(upload_s < 0) AS early_uploads"),
            F.expr("-min(upload_s) AS ahead_s"),
        )
        .filter(
            f"early_uploads >= {min_early_uploads} AND 2 * early_uploads >= uploads"
        )
    )


def count_unreported_uploads(ledger: DataFrame) -> DataFrame:
    """Count exported records with no adherence row, per study and upload week. All funnels exclude these records."""
    records = (
        ledger.filter("in_parent = 1 AND record_id IS NOT NULL")
        .groupBy("study_id", week_end("uploaded_on").alias("week_end"), "record_id")
        .agg(F.expr("count(was_completed) = 0 AS is_unreported"))
    )
    weekly_counts = records.groupBy("study_id", "week_end").agg(
        F.expr("count(*) AS records"), F.expr("count_if(is_unreported) AS unreported")
    )
    return weekly_counts.withColumn("pct_unreported", percent("unreported", "records"))
