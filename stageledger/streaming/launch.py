"""Launch streaming jobs on an inbox: a landing directory with one subdirectory of Parquet files per table."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stageledger.plans.ledger.listings import resolve_study_lists
from stageledger.plans.ledger.queries import eligible_participants, study_asset_catalog
from stageledger.plans.ledger.uploads import get_current_versions, build_uploader_lookup
from stageledger.sources.tables import read_table, read_tables
from stageledger.streaming.counts import SnapshotTrend, VersionUsers, WeeklyCompletions
from stageledger.streaming.job import (
    FILES_PER_BATCH,
    MAX_FILE_AGE,
    StreamJob,
    read_stream,
)
from stageledger.streaming.overdue import OverdueUploads
from stageledger.streaming.presence import StagePresence
from stageledger.streaming.uploads import LatestUploads, UploadIngest
from stageledger.workspace import scratch_table, run_concurrently


@dataclass(frozen=True)
class StreamSetup:
    """A job class and the inputs to its `start` method, in order: streaming tables, then static input loaders."""

    job: type[StreamJob]
    streamed: tuple[str, ...]
    static: tuple[Callable[[SparkSession, str], DataFrame], ...] = ()

    def start(
        self,
        job: StreamJob,
        inbox: str,
        table_dir: str,
        files_per_batch: int = FILES_PER_BATCH,
        max_file_age: str = MAX_FILE_AGE,
    ) -> StreamingQuery:
        """Start `job`, streaming files from ``inbox/TABLE`` and loading static inputs from `table_dir`."""
        read_source = partial(
            read_stream,
            job.spark,
            files_per_batch=files_per_batch,
            max_file_age=max_file_age,
        )
        streams = (read_source(f"{inbox}/{name}", name) for name in self.streamed)
        return job.start(*streams, *self.static_inputs(job.spark, table_dir))

    def static_inputs(self, spark: SparkSession, table_dir: str) -> list[DataFrame]:
        """Materialize the static inputs once, so they stay consistent across batches and are not recomputed."""
        return run_concurrently(
            spark, (partial(loader, spark, table_dir) for loader in self.static)
        )


def _load_eligible_participants(spark: SparkSession, table_dir: str) -> DataFrame:
    return scratch_table(eligible_participants(spark, table_dir), "eligible")


def _load_participant_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    return scratch_table(
        get_current_versions(read_table(spark, table_dir, "participant_versions")),
        "versions",
    )


def _load_uploaders(spark: SparkSession, table_dir: str) -> DataFrame:
    return build_uploader_lookup(
        *read_tables(spark, table_dir, "participant_versions", "studies")
    )


def _load_study_lists(spark: SparkSession, table_dir: str) -> DataFrame:
    return resolve_study_lists(
        study_asset_catalog(spark, table_dir),
        read_table(spark, table_dir, "parquet_records"),
    )


STREAMS = {
    "upload_ingest": StreamSetup(UploadIngest, ("exports",), (_load_uploaders,)),
    "latest_uploads": StreamSetup(LatestUploads, ("exports",)),
    "version_users": StreamSetup(VersionUsers, ("exports",)),
    "weekly_completions": StreamSetup(
        WeeklyCompletions, ("adherence",), (_load_eligible_participants,)
    ),
    "overdue_uploads": StreamSetup(
        OverdueUploads,
        ("adherence", "exports"),
        (_load_eligible_participants, _load_participant_versions),
    ),
    "stage_presence": StreamSetup(
        StagePresence,
        ("study_view_records", "parquet_records", "score_lines"),
        (_load_study_lists,),
    ),
    "snapshot_trend": StreamSetup(SnapshotTrend, ("ledger_snapshots",)),
}
