"""Tests that streaming jobs match batch results regardless of micro-batch boundaries, ordering and restarts."""

import os
import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stageledger.sources.pruning import only
from stageledger.sources.versions import VersionedFolder
from stageledger.streaming import overdue
from stageledger.streaming.launch import STREAMS
from tests import made_up_tables
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    settings,
    count_shuffled_rows,
    collect_tuples,
    utc,
)


def write_input_file(input_dir, table, rows):
    table_dir = input_dir / table
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(made_up_tables.to_arrow_table(table, rows), path)
    return path


@pytest.mark.parametrize("name", STREAMS)
def test_exactly_once_with_failures_before_and_after_commit(
    spark, salted, awkward_dir, tmp_path, monkeypatch, name
):
    stream_config = STREAMS[name]
    rows_by_table = made_up_tables.generate_edge_case_rows(seed=1)
    input_dir = tmp_path / "inbox"
    for table in stream_config.streamed:
        shuffled_rows = random.Random(2).sample(
            rows_by_table[table], len(rows_by_table[table])
        )
        for batch_slice in (slice(150), slice(150, 160), slice(160, None)):
            write_input_file(input_dir, table, shuffled_rows[batch_slice])

    original_commit = VersionedFolder.commit
    pending_failures = ["after", "before"]

    def commit_with_injected_failure(folder, draft, *tags):
        failure_point = (
            pending_failures.pop() if draft.number == 1 and pending_failures else None
        )
        if failure_point != "before":
            original_commit(folder, draft, *tags)
        if failure_point:
            raise OSError(f"stopped {failure_point} the commit")

    def run_stream():
        job = stream_config.job(spark, str(tmp_path / "job"))
        stream_config.start(
            job, str(input_dir), awkward_dir, files_per_batch=1
        ).awaitTermination()
        return job

    monkeypatch.setattr(VersionedFolder, "commit", commit_with_injected_failure)
    monkeypatch.setattr("stageledger.streaming.job.COMPACT_EVERY", 2)
    for failure_point in ("before", "after"):
        with pytest.raises(StreamingQueryException, match=f"stopped {failure_point}"):
            run_stream()
    job = run_stream()

    expected = run_reference_sql(name, awkward_dir)
    if name == "stage_presence":
        skipped = [
            "01" in "".join(map(str, flags)) for _, *flags in collect_tuples(expected)
        ]
        expected = expected.append_column("skipped", [skipped])
    assert_same_rows(job.read(), expected)
    if name == "upload_ingest":
        processed_ids_df = (
            job.read()
            .select("row_id")
            .union(job.quarantined().filter("reason IS NOT NULL").select("row_id"))
        )
        assert sorted(collect_tuples(processed_ids_df)) == sorted(
            (row["row_id"],) for row in rows_by_table["exports"]
        )


def test_older_upload_in_backdated_file_is_counted_without_replacing_latest(
    spark, empty_dir, tmp_path
):
    stream_config = STREAMS["latest_uploads"]
    input_dir = tmp_path / "inbox"
    job = stream_config.job(spark, str(tmp_path / "job"))
    write_input_file(
        input_dir,
        "exports",
        [{"row_id": 1, "record_id": "r", "uploaded_on": "2023-06-01 00:00:00"}],
    )
    stream_config.start(job, str(input_dir), empty_dir).awaitTermination()
    os.utime(
        write_input_file(
            input_dir,
            "exports",
            [{"row_id": 2, "record_id": "r", "uploaded_on": "2023-01-01 00:00:00"}],
        ),
        (1, 1),
    )
    stream_config.start(job, str(input_dir), empty_dir).awaitTermination()
    assert collect_tuples(job.read().select("row_id", "uploads")) == [(1, 2)]


def test_files_older_than_max_file_age_are_not_reprocessed(spark, empty_dir, tmp_path):
    stream_config = STREAMS["latest_uploads"]
    input_dir = tmp_path / "inbox"
    job = stream_config.job(spark, str(tmp_path / "job"))
    for day in (1, 30):
        os.utime(
            write_input_file(input_dir, "exports", [{"row_id": day, "record_id": "r"}]),
            (day * 86_400,) * 2,
        )
        stream_config.start(
            job, str(input_dir), empty_dir, max_file_age="7d"
        ).awaitTermination()
    for day in (2, 29):
        os.utime(
            write_input_file(
                input_dir, "exports", [{"row_id": day, "record_id": f"of day {day}"}]
            ),
            (day * 86_400,) * 2,
        )
    stream_config.start(
        job, str(input_dir), empty_dir, max_file_age="7d"
    ).awaitTermination()
    assert sorted(collect_tuples(job.read().select("record_id", "uploads"))) == [
        ("of day 29", 1),
        ("r", 2),
    ]


def test_late_arriving_file_clears_overdue_completion(spark, tmp_path, monkeypatch):
    finished_on = utc("2023-03-11 20:00")
    one_day = timedelta(hours=24)
    one_ms = timedelta(milliseconds=1)
    participant_key = {"health_code": "h", "participant_version": 1}
    tables = {
        "studies": [{"project_id": "p", "study_id": "s"}],
        "participants": [
            {"user_id": "u", "study_ids": ["s"], "created_on": "2022-01-01 00:00:00"}
        ],
        "participant_versions": [
            {**participant_key, "row_id": 1, "study_memberships": "|s|"}
        ],
    }
    table_dir = made_up_tables.write(tables, tmp_path / "tables")
    input_dir = tmp_path / "inbox"
    stream_config = STREAMS["overdue_uploads"]

    def ingest_and_get_overdue(**created_on_by_guid):
        millis_by_guid = {
            guid: round(created_on.timestamp() * 1000)
            for guid, created_on in created_on_by_guid.items()
        }
        write_input_file(
            input_dir,
            "exports",
            [
                {**participant_key, "instance_guid": guid, "created_on": created_on}
                for guid, created_on in millis_by_guid.items()
            ],
        )
        job = stream_config.job(spark, str(tmp_path / "job"))
        stream_config.start(job, str(input_dir), table_dir).awaitTermination()
        return sorted(collect_tuples(job.read().select("instance_guid", "due_on")))

    completion = {
        "user_id": "u",
        "study_id": "s",
        "finished_on": finished_on.isoformat(),
    }
    write_input_file(
        input_dir,
        "adherence",
        [{**completion, "instance_guid": guid} for guid in "abc"],
    )
    assert ingest_and_get_overdue(a=finished_on + one_day) == []
    assert ingest_and_get_overdue(b=finished_on + one_day + one_ms) == [
        ("b", finished_on + one_day),
        ("c", finished_on + one_day),
    ]
    assert ingest_and_get_overdue(
        b=finished_on - one_day - one_ms, c=finished_on - one_day
    ) == [("b", finished_on + one_day)]

    days_read = []
    monkeypatch.setattr(
        overdue,
        "only",
        lambda df, column, days: days_read.extend(days) or only(df, column, days),
    )
    assert ingest_and_get_overdue(b=utc("1970-01-11")) == [("b", finished_on + one_day)]
    assert days_read == [9, 10, 11]


def test_completions_match_files_within_one_day_without_shuffle_fanout(spark):
    cases_df = spark.range(240).selectExpr(
        *(
            "'u' AS user_id",
            "'s' AS study_id",
            "string(NULL) AS external_id",
            "string(id) AS instance_guid",
        ),
        "(id % 48 - 24) * 86400 + 3600 AS finish",
        "array(-86401, -86400, 0, 86400, 86401)[int(id / 48)] AS delay",
    )
    completions_df = cases_df.selectExpr(
        "*", "timestamp_seconds(finish) AS finished_on", "false AS was_waiting"
    )
    timestamp_exprs = (
        f"timestamp_seconds(finish + delay) AS {name}" for name in ("first", "last")
    )
    files_df = cases_df.selectExpr(
        "instance_guid",
        "external_id",
        "int(floor((finish + delay) / 86400)) AS day",
        *timestamp_exprs,
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        flagged_df = overdue._with_answered_flag(completions_df, files_df)
        assert count_shuffled_rows(flagged_df, "finished_on") <= 2 * 240
    expected_df = cases_df.selectExpr(
        "instance_guid", "abs(delay) <= 86400 AS answered"
    )
    assert_same_rows(flagged_df.select("instance_guid", "answered"), expected_df)


def test_streaming_aggregation_does_not_modify_shared_session_config(spark, tmp_path):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "123"}):
        job = STREAMS["snapshot_trend"].job(spark, str(tmp_path))
    assert [
        session.conf.get("spark.sql.shuffle.partitions")
        for session in (spark, job.spark)
    ] == ["8", "2"]
    assert job.spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == "123"
