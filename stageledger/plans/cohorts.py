"""Ledger cohorts used as inputs to the analyses."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageledger.operators.filters import filter_without_pushdown


def filter_reported(ledger_df: DataFrame) -> DataFrame:
    """Keep rows with an adherence record, completed or not. Only these have a known outcome."""
    return ledger_df.filter("was_completed IS NOT NULL")


def filter_completed(ledger_df: DataFrame) -> DataFrame:
    """Keep rows for work that was finished and not declined, and is therefore expected to reach every stage."""
    return ledger_df.filter("was_completed = 1")


def filter_valid_timestamps(ledger_df: DataFrame, by: str = "started_on") -> DataFrame:
    """Keep rows with a valid (non-null) timestamp in the `by` column."""
    return filter_without_pushdown(ledger_df, f"{by} IS NOT NULL")


def filter_started_between(
    ledger_df: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Keep rows started strictly after `start` and strictly before `end`. Omitted bounds are not applied."""
    started_on = F.col("started_on")
    is_after = F.lit(True) if start is None else started_on > start
    is_before = F.lit(True) if end is None else started_on < end
    return filter_without_pushdown(
        ledger_df.withColumn("_in_range", is_after & is_before), "_in_range"
    ).drop("_in_range")


def fill_start_from_upload(ledger_df: DataFrame) -> DataFrame:
    """Fill null start times with the upload time, so that unreported uploads appear in time-based analyses."""
    return ledger_df.withColumn("started_on", F.coalesce("started_on", "uploaded_on"))
