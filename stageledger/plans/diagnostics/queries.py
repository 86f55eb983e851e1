"""Entry points that run the diagnostics on a directory of tables. Jobs write to a new scratch directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stageledger.defaults import DIAGNOSIS_START, P_VALUE_THRESHOLD
from stageledger.plans.diagnostics import (
    arrivals,
    causes,
    incidents,
    missingness,
    upload_loss,
    worklist,
)
from stageledger.sources.snapshots import load_snapshot, read_cells, read_latest_ledger
from stageledger.workspace import create_scratch_dir


def loss_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the completed but unscored assessments into the incremental loss at each stage."""
    return missingness.loss_waterfall(read_latest_ledger(spark, data_dir))


def missingness_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and present records at each stage for every category of the collection conditions."""
    return missingness.build_missingness_contingency(
        read_latest_ledger(spark, data_dir)
    )


def missingness_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between missingness and each collection condition, per stage."""
    return missingness.compute_missingness_chi_square(
        missingness_contingency(spark, data_dir)
    )


def missingness_diagnosis(
    spark: SparkSession,
    data_dir: str,
    scope: missingness.DiagnosisScope = missingness.DiagnosisScope(),
    p_cutoff: float = P_VALUE_THRESHOLD,
) -> DataFrame:
    """Return the conditions associated with loss at each stage, with the odds of loss per category."""
    ledger = read_latest_ledger(spark, data_dir)
    published = missingness.publish_diagnosis(
        ledger, create_scratch_dir(spark, "diagnosis"), scope, p_cutoff
    )
    return published.drop("odds_text", "p_text")


def study_missingness_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the missingness tests within each study."""
    return missingness.scan_missingness_by_study(read_latest_ledger(spark, data_dir))


def loss_cause_peeling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten distinct causes that explain the most missing scores."""
    return causes.rank_loss_causes(read_latest_ledger(spark, data_dir))


def daily_export_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the completed assessments not yet in the parent export, per study and day."""
    return incidents.compute_daily_export_backlog(read_latest_ledger(spark, data_dir))


def availability_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly pass rates per study and stage, flagging those far below the previous four weeks."""
    return incidents.compute_availability_alerts(read_latest_ledger(spark, data_dir))


def outage_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs of consecutive uploads lost at the same stage within a study."""
    return incidents.outage_runs(read_latest_ledger(spark, data_dir))


def reprocessing_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every completed but unscored assessment with its first missing stage."""
    return worklist.publish_worklist(
        read_latest_ledger(spark, data_dir), create_scratch_dir(spark, "worklist")
    )


def export_arrival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of completed assessments stored within a minute, an hour, a day and so on, per study."""
    return arrivals.compute_export_arrival_curve(read_latest_ledger(spark, data_dir))


def device_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect devices whose clocks run ahead and distort the delay metrics."""
    return arrivals.detect_device_clock_skew(read_latest_ledger(spark, data_dir))


def unreported_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exported records that the app never reported, per study and week. The funnels exclude these records."""
    return arrivals.count_unreported_uploads(read_latest_ledger(spark, data_dir))


def upload_loss_diagnosis(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = DIAGNOSIS_START,
    end: datetime | None = None,
) -> DataFrame:
    """Identify the devices, app versions and assessments associated with loss between completion and export."""
    full_ledger = load_snapshot(read_cells(spark, data_dir), unscored=())
    return upload_loss.diagnose_upload_loss(
        full_ledger, missingness.DiagnosisScope(start, end)
    )
