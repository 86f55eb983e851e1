"""Entry points that run the estimates on a directory of tables. Jobs write to a new scratch directory by default."""

from pyspark.sql import DataFrame, SparkSession

from stageledger.plans.estimates import sampling, sketches
from stageledger.plans.ledger.listings import get_valid_listings
from stageledger.sources.snapshots import read_latest_ledger
from stageledger.sources.tables import StudySources, read_table
from stageledger.sources.versions import VersionedFolder
from stageledger.workspace import create_scratch_dir


def approx_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate active users by study and month, including all totals, from one stored sketch per study and month."""
    output = VersionedFolder(
        spark, output_dir or create_scratch_dir(spark, "user-sketches")
    )
    user_sketches = output.publish(
        "user_sketches",
        sketches.build_user_sketches(read_latest_ledger(spark, data_dir)),
    )
    return sketches.estimate_active_users(user_sketches)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of each delay metric, per study."""
    return sketches.estimate_delay_quantiles(read_latest_ledger(spark, data_dir))


def approx_stage_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the record id overlap between raw stages, as a quick health check that needs no ledger build."""
    valid_listings = get_valid_listings(StudySources.read(spark, data_dir))
    return sketches.estimate_stage_overlap(
        read_table(spark, data_dir, "exports"), valid_listings
    )


def approx_loss_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the participants, session instances and devices that each account for a large share of missing scores."""
    return sketches.find_loss_heavy_hitters(read_latest_ledger(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible sample of records, stratified by study and stage pattern."""
    return sampling.audit_sample(read_latest_ledger(spark, data_dir))
