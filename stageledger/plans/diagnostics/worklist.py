"""Build the reprocessing worklist of completed but unscored assessments, partitioned by first missing stage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageledger.functions.flags import first_missing_stage, has_skipped_stage
from stageledger.functions.times import elapsed_seconds
from stageledger.plans.cohorts import filter_completed
from stageledger.sources.versions import VersionedFolder


def build_reprocessing_worklist(ledger: DataFrame) -> DataFrame:
    """List completed but unscored rows with their `first_missing` stage and whether they reached a later stage.

    `age_s` is measured up to the ledger's latest finish time, so the result does not depend on when the job runs.
    """
    unscored = filter_completed(ledger).filter("in_scores = 0")
    return unscored.withColumn(
        "latest", ledger.selectExpr("max(finished_on)").scalar()
    ).select(
        *(
            "line_id",
            "record_id",
            "study_id",
            "external_id",
            "instance_guid",
            "finished_on",
        ),
        first_missing_stage().alias("first_missing"),
        has_skipped_stage().alias("found_later"),
        elapsed_seconds("finished_on", "latest").alias("age_s"),
    )


def publish_worklist(ledger: DataFrame, output_dir: str) -> DataFrame:
    """Publish 'worklist' partitioned by `first_missing` and `study_id`, replacing the previous version."""
    worklist = build_reprocessing_worklist(ledger)
    # Partition paths cannot distinguish an empty id from null, so also store the id in the data files.
    with_exact_id = worklist.withColumn("exact_study_id", F.col("study_id"))
    published = VersionedFolder(ledger.sparkSession, output_dir).publish(
        "worklist", with_exact_id, ["first_missing", "study_id"]
    )
    return published.withColumn("study_id", F.col("exact_study_id")).select(
        *worklist.columns
    )
