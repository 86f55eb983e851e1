"""Detect completed assessments whose file did not arrive within 24 hours of completion."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stageledger.functions.times import SECONDS_PER_DAY, parse_epoch_millis, utc_day
from stageledger.operators.joins import salted_lookup
from stageledger.operators.screening import split_by_bloom_filter
from stageledger.plans.cohorts import filter_completed, filter_valid_timestamps
from stageledger.plans.ledger.participants import build_expected_assessments
from stageledger.plans.ledger.reconcile import PAIR_JOIN_KEY
from stageledger.plans.ledger.uploads import VERSION_KEY
from stageledger.sources.changelog import ReduceFn
from stageledger.sources.pruning import clustered, only, collect_distinct_values
from stageledger.streaming.job import UpsertJob
from stageledger.workspace import cached

# Compare timestamps as epoch microseconds, because adding a 24-hour interval would be affected by daylight saving.
_DAY_MICROS = SECONDS_PER_DAY * 1_000_000
_COMPLETION_KEY = ("user_id", "instance_guid", "finished_on", "study_id", "external_id")

# Bin size in days for the range join between completions and their files. It does not affect results.
_PERIOD_DAYS = 16


class OverdueUploads(UpsertJob):
    """Joins the adherence and export streams, allowing arbitrarily late data on either side.

    State is kept in three tables. 'arrivals' holds the first and last file arrival time per join key and day.
    'waiting' holds completions that had no matching file when ingested, and flags them once one arrives. 'clock'
    holds the latest arrival time, which determines what is overdue. The first two are clustered by day, so a batch
    reads only data within a day of its own rows, however late those rows are.
    """

    def start(
        self,
        adherence: DataFrame,
        exports: DataFrame,
        eligible: DataFrame,
        versions: DataFrame,
    ) -> StreamingQuery:
        """Start the query on both streams, with `eligible` participants and `versions` from `get_current_versions`."""
        uploaders = versions.select(*VERSION_KEY, "external_id")
        files = exports.select(
            "instance_guid",
            *VERSION_KEY,
            parse_epoch_millis("created_on").alias("arrived"),
        )
        combined_stream = adherence.selectExpr("*", "false AS is_file").unionByName(
            files.selectExpr("*", "true AS is_file"), allowMissingColumns=True
        )
        return self._start(combined_stream, partial(self._match, eligible, uploaders))

    def read(self) -> DataFrame:
        """Return unmatched completions whose `due_on` is earlier than the latest arrival time."""
        latest_arrival = self._tables.read("clock").scalar()
        due_on = f"timestamp_micros(unix_micros(finished_on) + {_DAY_MICROS}) AS due_on"
        return (
            self._tables.read("waiting")
            .selectExpr(*_COMPLETION_KEY, due_on)
            .filter(F.col("due_on") < latest_arrival)
        )

    def _match(
        self, eligible: DataFrame, uploaders: DataFrame, rows: DataFrame, batch_id: int
    ) -> None:
        files = rows.filter("is_file")
        uploads = salted_lookup(
            files.filter("instance_guid IS NOT NULL"),
            uploaders,
            VERSION_KEY,
            spread_by="arrived",
        )
        arrival_ranges = uploads.withColumns(
            {
                "day": _to_epoch_day("arrived"),
                "first": F.col("arrived"),
                "last": F.col("arrived"),
            }
        )
        assessments = build_expected_assessments(
            rows.filter("NOT is_file AND instance_guid IS NOT NULL"), eligible
        )
        completions = filter_valid_timestamps(
            filter_completed(assessments), by="finished_on"
        ).select(*_COMPLETION_KEY)
        with self._tables.batch(batch_id) as write_table, cached(completions):
            write_table("clock", _get_latest_arrival_time(files))
            arrivals = write_table(
                "arrivals", _aggregate_daily_arrivals(arrival_ranges)
            )
            changes = self._waiting_changes(completions, arrivals).withColumn(
                "day", _to_epoch_day("finished_on")
            )
            write_table("waiting", clustered(changes, "day"))

    def _waiting_changes(
        self, completions: DataFrame, arrivals: DataFrame
    ) -> DataFrame:
        """Return new completions with no matching file yet, plus pending completions matched by a new file."""
        candidates = completions.withColumn("was_waiting", F.lit(False))
        if not self._tables.is_empty():
            pending = _get_pending_completions(
                self._around("waiting", collect_distinct_values(arrivals, F.col("day")))
            )
            candidates = candidates.union(pending.selectExpr(*_COMPLETION_KEY, "true"))
            prior_arrivals = self._around(
                "arrivals",
                collect_distinct_values(completions, _to_epoch_day("finished_on")),
            )
            arrivals = arrivals.unionByName(
                split_by_bloom_filter(prior_arrivals, completions, PAIR_JOIN_KEY)[0]
            )
        return (
            _with_answered_flag(candidates, arrivals)
            .filter("answered = was_waiting")
            .drop("was_waiting")
        )

    def _around(self, table: str, days: list[int]) -> DataFrame:
        """Read a table's changelog for `days` and their adjacent days."""
        days_to_scan = sorted({day + offset for day in days for offset in (-1, 0, 1)})
        return only(self._tables.changes(table), "day", days_to_scan).drop("batch")

    def _folds(self) -> dict[str, ReduceFn]:
        return {
            "arrivals": _aggregate_daily_arrivals,
            "waiting": lambda changes: clustered(
                _get_pending_completions(changes), "day"
            ),
            "clock": _get_latest_arrival_time,
        }


def _to_epoch_day(timestamp_col: str) -> Column:
    return F.unix_date(utc_day(timestamp_col))


def _with_answered_flag(candidates: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Deduplicate completions and add `answered`: whether a matching file arrived within 24 hours, inclusive.

    The window covers the whole completion day, the end of the previous day and the start of the next. If any arrival
    falls within it, so does the first or last arrival of one of those days. Each day's two arrivals are exploded into
    the time bins they can match, usually just one, so a single equi-join replaces comparing every completion with
    every file.
    """
    binned_candidates = candidates.withColumn(
        "period", F.floor(_to_epoch_day("finished_on") / _PERIOD_DAYS)
    )
    period_expr = f"explode(sequence(floor((day - 1) / {_PERIOD_DAYS}), floor((day + 1) / {_PERIOD_DAYS}))) AS period"
    binned_arrivals = arrivals.selectExpr(*PAIR_JOIN_KEY, "first", "last", period_expr)
    in_window = (
        f"abs(unix_micros({column}) - unix_micros(finished_on)) <= {_DAY_MICROS}"
        for column in ("first", "last")
    )
    return (
        salted_lookup(
            binned_candidates,
            binned_arrivals,
            [*PAIR_JOIN_KEY, "period"],
            "user_id, finished_on",
            "left",
            ["external_id"],
        )
        .groupBy(*_COMPLETION_KEY)
        .agg(
            F.expr(f"any(({' OR '.join(in_window)}) IS TRUE) AS answered"),
            F.expr("any(was_waiting) AS was_waiting"),
        )
    )


def _aggregate_daily_arrivals(arrivals: DataFrame) -> DataFrame:
    daily = arrivals.groupBy(*PAIR_JOIN_KEY, "day").agg(
        F.expr("min(first) AS first"), F.expr("max(last) AS last")
    )
    return clustered(daily, "day")


def _get_pending_completions(changes: DataFrame) -> DataFrame:
    return (
        changes.groupBy(*_COMPLETION_KEY, "day")
        .agg(F.expr("any(answered) AS answered"))
        .filter("NOT answered")
    )


def _get_latest_arrival_time(files: DataFrame) -> DataFrame:
    return files.selectExpr("max(arrived) AS arrived")
