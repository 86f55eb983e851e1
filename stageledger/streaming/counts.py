"""Streaming aggregates for weekly completions, app version adoption and the recovery trend."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stageledger.defaults import FIRST_COMPARABLE_VERSION, TREND_CUTOFF
from stageledger.functions.client_info import with_client_fields
from stageledger.functions.times import week_end
from stageledger.plans.cohorts import filter_valid_timestamps
from stageledger.plans.history.trend import snapshot_trend
from stageledger.plans.ledger.participants import build_expected_assessments
from stageledger.plans.ledger.uploads import parse_uploads
from stageledger.sources.changelog import ReduceFn
from stageledger.streaming.job import RunningAggregate, StreamJob, UpsertJob

_RELEASE_WEEK_KEY = ("week_end", "os_name", "app_version")
_USER_WEEK_KEY = (*_RELEASE_WEEK_KEY, "health_code")


class SnapshotTrend(RunningAggregate):
    """Updates the recovery trend incrementally as snapshot rows arrive, without rereading earlier versions."""

    def start(
        self,
        snapshots: DataFrame,
        first_version: int = FIRST_COMPARABLE_VERSION,
        cutoff: datetime = TREND_CUTOFF,
    ) -> StreamingQuery:
        """Start the query on a stream of `ledger_snapshots` rows. A version may span multiple batches."""
        return self._keep_current(snapshot_trend(snapshots, first_version, cutoff))


class WeeklyCompletions(StreamJob):
    """Counts started, completed and declined assessments by study and start week."""

    def start(
        self, adherence: DataFrame, eligible_participants: DataFrame
    ) -> StreamingQuery:
        """Start the query on a stream of `adherence` rows, restricted to `eligible_participants`."""

        def update_counts(batch_df: DataFrame, batch_id: int) -> None:
            counts = filter_valid_timestamps(
                build_expected_assessments(batch_df, eligible_participants)
            ).select(
                "study_id",
                week_end("started_on").alias("week_end"),
                F.expr("1 AS n_started"),
                F.expr("was_completed AS n_completed"),
                F.expr("int(declined IS TRUE) AS n_declined"),
            )
            if self.batches.latest():
                counts = counts.union(self.read())
            self.batches.publish_parts(
                {"counts": lambda: _sum_completions(counts)}, batch_id
            )

        return self._start(adherence, update_counts)

    def read(self) -> DataFrame:
        """Read the cumulative counts from the latest committed batch."""
        return self.batches.read("counts")


class VersionUsers(UpsertJob):
    """Computes upload counts and exact distinct uploader counts by week, operating system and app version."""

    def start(self, exports: DataFrame) -> StreamingQuery:
        """Start the query on a stream of `exports` rows."""
        uploads = with_client_fields(parse_uploads(exports)).withColumn(
            "week_end", week_end("uploaded_on")
        )
        return self._start(uploads.select(*_USER_WEEK_KEY), self._count)

    def read(self) -> DataFrame:
        """Read the cumulative counts from the latest committed batch."""
        return self.batches.read("counts")

    def _count(self, uploads: DataFrame, batch_id: int) -> None:
        with self._tables.batch(batch_id) as write_table:
            users = write_table(
                "seen",
                uploads.groupBy(*_USER_WEEK_KEY).agg(F.count("*").alias("uploads")),
            ).dropna()
            counts = users.selectExpr(*_RELEASE_WEEK_KEY, "0L AS users", "uploads")
            if not self._tables.is_empty():
                counts = counts.union(self.read())
                # This lower bound is pushed down to the scan, which skips files from earlier weeks.
                min_week_end = users.selectExpr("min(week_end)").scalar()
                existing_users = self._tables.changes("seen").filter(
                    F.col("week_end") >= min_week_end
                )
                users = users.join(existing_users, list(_USER_WEEK_KEY), "left_anti")
            write_table(
                "counts",
                _sum_user_counts(
                    counts.union(users.selectExpr(*_RELEASE_WEEK_KEY, "1L", "0L"))
                ),
            )

    def _folds(self) -> dict[str, ReduceFn]:
        return {"seen": _sum_uploads}


def _sum_completions(counts: DataFrame) -> DataFrame:
    sum_exprs = (
        F.expr(f"sum({name}) AS {name}")
        for name in ("n_started", "n_completed", "n_declined")
    )
    return counts.groupBy("study_id", "week_end").agg(*sum_exprs)


def _sum_uploads(seen: DataFrame) -> DataFrame:
    return (
        seen.groupBy(*_USER_WEEK_KEY)
        .agg(F.expr("sum(uploads) AS uploads"))
        .sortWithinPartitions("week_end")
    )


def _sum_user_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_RELEASE_WEEK_KEY).agg(
        F.expr("sum(users) AS users"), F.expr("sum(uploads) AS uploads")
    )
