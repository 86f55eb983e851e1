"""Queries that analyze the stored ledger versions in a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from stageledger.plans.history import changes, drift, forecast, trend
from stageledger.plans.history.archive import LedgerArchive
from stageledger.sources.snapshots import (
    load_history,
    load_snapshot,
    read_cells,
    list_stored_versions,
)
from stageledger.workspace import create_scratch_dir


def snapshot_load(
    spark: SparkSession, data_dir: str, version: int | None = None
) -> DataFrame:
    """Load a ledger version (the latest by default) as typed rows, excluding the assessment that is never scored."""
    return load_snapshot(read_cells(spark, data_dir), version)


def snapshot_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completeness trend across stored versions, for all data and for recent data."""
    return trend.snapshot_trend(read_cells(spark, data_dir))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that were added, were removed or changed stage between consecutive stored versions."""
    return changes.diff_snapshots(*_read_history(spark, data_dir))


def record_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the initially unscored records that had been scored by each later version."""
    return changes.compute_record_recovery(*_read_history(spark, data_dir))


def ledger_history_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the earlier versions, add the latest, and return the version ranges over which each row is unchanged."""
    cells = read_cells(spark, data_dir)
    archive = LedgerArchive(spark, create_scratch_dir(spark, "archive"))
    versions = list_stored_versions(cells, first=None)
    archive.add(cells, versions[:-1])
    archive.add(cells, versions)
    return archive.spans()


def snapshot_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's fill rate per stored version, flagging jumps caused by schema changes."""
    return drift.detect_column_drift(read_cells(spark, data_dir))


def recovery_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's current and forecast final percentage of scored records, with a 90% prediction interval."""
    return forecast.forecast_recovery(
        forecast.build_survival_spells(*_read_history(spark, data_dir))
    )


def late_record_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unscored record's probability of being late rather than lost, to identify which need reprocessing."""
    return forecast.predict_recovery_probabilities(
        forecast.build_survival_spells(*_read_history(spark, data_dir))
    )


def _read_history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[int]]:
    cells = read_cells(spark, data_dir)
    return load_history(cells), list_stored_versions(cells)
