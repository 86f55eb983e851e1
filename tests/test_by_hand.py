"""Tests with hand-computed results, to catch logic errors shared by a query and its reference SQL."""

import math
from datetime import date, timedelta

import pytest

from stageledger.plans.dashboard import funnels, studies, usage
from stageledger.plans.diagnostics import arrivals, incidents, queries, upload_loss
from stageledger.plans.diagnostics.missingness import DiagnosisScope
from stageledger.plans.history.drift import detect_column_drift
from stageledger.registry import QUERIES
from stageledger.sources.schemas import TABLE_SCHEMAS
from tests import made_up_tables
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    make_df,
    make_ledger_df,
    collect_tuples,
    utc,
)

NOON = utc("2023-07-31 12:00")


def after_noon(**offset):
    return NOON + timedelta(**offset)


def make_rows(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def make_studies_df(spark, *study_ids):
    return make_df(
        spark,
        TABLE_SCHEMAS["studies"],
        [
            {"project_id": "p", "study_id": study_id, "study_name": study_id}
            for study_id in study_ids
        ],
    )


@pytest.fixture(scope="module")
def on_sources(spark, tmp_path_factory):
    """Return a query runner over two synthetic studies, of which only 's' is configured correctly."""
    memberships = {
        "ann": "|s=ann|",
        "bo": "|s= bo|",
        "cy": "|t=other|s=cy|",
        "di": "|s=di|",
        "ed": "|s=ed|",
    }
    tables = {
        "studies": make_rows("project_id study_id", ("P", "s"), ("Q", "t")),
        "assets": make_rows(
            "asset_id parent_id asset_name asset_type list_order",
            ("view", "P", "Raw Data View", "EntityView", 1),
            ("versions", "P", "Participant Versions", "TableEntity", 2),
            ("data", "P", "parquet", "Folder", 3),
            ("scores", "P", "scores", "Folder", 4),
            ("file", "scores", "s.csv", "FileEntity", 1),
            ("mistyped", "Q", "Raw Data View", "TableEntity", 1),
            ("misnamed", "Q", "Parquet ", "Folder", 2),
        ),
        "participants": make_rows(
            "user_id external_id study_ids created_on",
            *((name, name, ["s"], "2022-01-01 00:00:00") for name in memberships),
        ),
        "deny_list": [{"user_id": "di"}] * 2,
        "participant_details": [{"user_id": "ed", "sharing_scope": "no_sharing"}],
        "participant_versions": make_rows(
            "row_id health_code study_memberships participant_version",
            *(
                (row_id, *participant, 1)
                for row_id, participant in enumerate(memberships.items())
            ),
        ),
        "adherence": make_rows(
            "user_id study_id instance_guid finished_on",
            *((name, "s", "i", "x") for name in memberships),
        ),
        "exports": make_rows(
            "row_id record_id health_code participant_version instance_guid",
            *(
                (row_id, f"of {name}", name, 1, "i")
                for row_id, name in enumerate([*memberships, "nobody"])
            ),
        ),
        "study_view_records": make_rows(
            "view_id record_id",
            *(
                ("view", record_id)
                for record_id in (
                    "of ann",
                    "of ann",
                    "of cy",
                    "of di",
                    "of nobody",
                    "",
                    None,
                )
            ),
            ("mistyped", "of ed"),
        ),
        "parquet_records": make_rows(
            "folder_id dataset_name recordid", ("data", "dataset_metadata", "of ann ")
        ),
        "score_lines": make_rows(
            "file_id csv_header csv_line", ("file", "score,recordid", "5,of di")
        ),
    }
    tables_dir = made_up_tables.write(tables, tmp_path_factory.mktemp("by-hand"))
    return lambda query_name: sorted(
        collect_tuples(QUERIES[query_name](spark, tables_dir))
    )


def test_stage_presence_counts_only_listings_from_study_assets(on_sources):
    assert on_sources("stage_presence") == [
        ("of ann", 1, 0, 0),
        ("of ann ", 0, 1, 0),
        ("of cy", 1, 0, 0),
        ("of di", 1, 0, 1),
        ("of nobody", 1, 0, 0),
    ]


def test_misattributed_records_are_classified_by_reason(on_sources):
    assert on_sources("stray_records") == [
        ("in_parquet", "s", "of ann ", "never_exported", None),
        ("in_study_project", "s", "of cy", "other_study", "t"),
        ("in_study_project", "s", "of nobody", "dropped_upload", None),
    ]


def test_opt_out_exposure_includes_users_on_and_off_deny_list(on_sources):
    assert on_sources("opt_out_exposure") == [
        ("di", "of di", "s", False, 1, 0, 1),
        ("ed", "of ed", "s", True, 0, 0, 0),
    ]


def test_pairing_repairs_handle_whitespace_and_later_memberships(on_sources):
    assert on_sources("pairing_repairs") == [
        ("of bo", "bo", "s", "bo", "i", "stray_space"),
        ("of cy", "cy", "s", "cy", "i", "later_membership"),
    ]


def test_missing_study_assets_report_near_matches(on_sources):
    assert on_sources("study_setup_gaps") == [
        ("Q", "t", "parquet_folder_id", "wrong_name", "misnamed", "Parquet "),
        ("Q", "t", "score_file_id", "absent", None, None),
        ("Q", "t", "score_folder_id", "absent", None, None),
        ("Q", "t", "versions_table_id", "absent", None, None),
        ("Q", "t", "view_id", "wrong_type", "mistyped", "Raw Data View"),
    ]


def test_session_with_unexported_assessment_is_partially_scored(spark):
    rows = make_rows(
        "study_id external_id instance_guid session_guid session_instance_guid in_scores",
        ("s", "ann", "first", "morning", "day 1", 1),
        ("s", "ann", "second", None, None, 0),
        ("s", "bo", "second", "morning", "day 1", 1),
        ("s", "cy", "first", None, None, 0),
        ("s", "cy", "nobody exported it", None, None, 0),
        ("s", None, "first", "morning", "day 1", 1),
    )
    assert set(
        collect_tuples(
            studies.compute_session_completeness(make_ledger_df(spark, rows))
        )
    ) == {
        ("s", "morning", 3, 1, 1, 1, 1, 100 / 3),
        ("s", None, 0, 0, 0, 0, 1, None),
    }


def test_presence_timeline_filters_by_study(spark):
    rows = make_rows(
        "study_id started_on",
        ("a", NOON),
        ("b", None),
        ("b", after_noon(days=1)),
        ("b", NOON),
    )
    timeline_df = studies.presence_timeline(
        make_ledger_df(spark, rows), make_studies_df(spark, "a", "b"), study="b"
    )
    ranked_rows = sorted(
        collect_tuples(timeline_df.select("study_rank", "line_id", "study_label"))
    )
    assert ranked_rows == [(1, 3, "b(p)"), (2, 2, "b(p)"), (3, 1, "b(p)")]


def test_retention_counts_users_returning_after_inactivity(spark):
    activity = [
        ("a", "2023-01-31"),
        ("a", "2023-01-01"),
        ("a", "2023-03-01"),
        ("b", "2023-01-15"),
        ("c", "2023-03-31"),
    ]
    ledger_df = make_ledger_df(
        spark,
        make_rows(
            "health_code started_on",
            *((health_code, utc(day)) for health_code, day in activity),
        ),
    )
    assert sorted(collect_tuples(usage.build_retention_cohorts(ledger_df))) == [
        (date(2023, 1, 31), 0, 2, 2, 1),
        (date(2023, 1, 31), 1, 2, 0, 0),
        (date(2023, 1, 31), 2, 2, 1, 0.5),
        (date(2023, 3, 31), 0, 1, 1, 1),
    ]


def test_instance_funnel_counts_distinct_completed_instances(spark):
    rows = make_rows(
        "study_id external_id instance_guid was_completed in_scores",
        *(("s", None, "i", 1, scored) for scored in (0, 1, 1)),
        ("s", "bo", "i", 1, 0),
        ("s", "cy", "i", 0, 1),
        ("s", "di", "i", None, 1),
    )
    assert collect_tuples(
        funnels.build_instance_funnel(make_ledger_df(spark, rows))
    ) == [("s", 5, 3, 2, 2, 2, 2, 1)]


def test_scorecard_breaks_worst_stage_tie_by_earliest_stage(spark):
    rows = make_rows(
        "study_id external_id was_completed in_parquet in_scores started_on finished_on created_on",
        ("s", "ann", 1, 1, 1, NOON, NOON, after_noon(seconds=10)),
        ("s", "ann", 1, 0, 0, None, NOON, None),
        ("s", None, 1, 1, 0, None, None, None),
        ("s", "bo", 0, 1, 0, after_noon(days=1), NOON, after_noon(seconds=15)),
    )
    assert sorted(
        collect_tuples(
            studies.build_study_scorecard(
                make_ledger_df(spark, rows), make_studies_df(spark, "s", "s", "unused")
            )
        )
    ) == [
        ("s", 2, 3, 1, 100 / 3, "in_parquet", 12.5, after_noon(days=1)),
        ("unused", 0, 0, 0, None, None, None, None),
    ]


def test_backlog_exit_date_never_precedes_entry_date(spark):
    export_times = [after_noon(days=-3), after_noon(days=2), None]
    ledger_df = make_ledger_df(
        spark,
        make_rows(
            "study_id finished_on created_on",
            *(("s", NOON, created_on) for created_on in export_times),
        ),
    )
    assert sorted(
        collect_tuples(incidents.compute_daily_export_backlog(ledger_df))
    ) == [
        ("s", date(2023, 7, 31), 3, 1, 2),
        ("s", date(2023, 8, 1), 0, 0, 2),
        ("s", date(2023, 8, 2), 0, 1, 1),
    ]


def test_arrival_curve_includes_missing_exports_and_excludes_too_recent_rows(spark):
    timestamps = [
        (NOON, after_noon(seconds=60)),
        (NOON, after_noon(hours=1)),
        (NOON, None),
        (after_noon(minutes=58), None),
    ]
    ledger_df = make_ledger_df(
        spark,
        make_rows(
            "study_id finished_on created_on", *(("s", *pair) for pair in timestamps)
        ),
    )
    curve_df = arrivals.compute_export_arrival_curve(
        ledger_df, {"minute": 60, "hour": 3_600, "day": 86_400}
    ).drop("study_id")
    assert collect_tuples(curve_df) == [
        ("minute", 60, 4, 1, 25),
        ("hour", 3_600, 3, 2, 200 / 3),
        ("day", 86_400, 0, 0, None),
    ]


def test_clock_skew_requires_minimum_count_and_share_of_early_uploads(spark):
    delays = {
        "ahead": [-5, -90, -1, 4, 4, 4],
        "mostly right": [-5, -5, -5, 0, 0, 0, 0],
        "few": [-9, -9],
    }
    uploads = (
        ("h", device, NOON, after_noon(seconds=delay))
        for device in delays
        for delay in delays[device]
    )
    ledger_df = make_ledger_df(
        spark, make_rows("health_code device_name finished_on uploaded_on", *uploads)
    )
    assert collect_tuples(arrivals.detect_device_clock_skew(ledger_df)) == [
        ("h", "ahead", 6, 3, 90)
    ]


def test_unreported_uploads_count_distinct_records(spark):
    records = [
        ("twice", 1, 1),
        ("twice", 0, 1),
        ("unreported", None, 1),
        ("orphan", None, 0),
    ]
    rows = make_rows(
        "study_id uploaded_on record_id was_completed in_parent",
        *(("s", NOON, *record) for record in records),
    )
    assert collect_tuples(
        arrivals.count_unreported_uploads(make_ledger_df(spark, rows))
    ) == [("s", date(2023, 8, 6), 2, 1, 50)]


def test_column_drift_flags_renames_but_not_small_fill_rate_drops(spark):
    rows = [{"snapshot_version": 6, "event_timestamp_x": "t", "os_name": "x"}] * 5
    rows += [
        {"snapshot_version": 9, "event_timestamp": "t", "os_name": os_name}
        for os_name in [*"xxxx", None]
    ]
    drift_df = detect_column_drift(
        make_df(spark, TABLE_SCHEMAS["ledger_snapshots"], rows)
    ).where("drifted")
    drifted_columns = set(
        collect_tuples(
            drift_df.select(
                "snapshot_version", "column_name", "previous_pct", "pct_filled"
            )
        )
    )
    assert drifted_columns == {
        (9, "event_timestamp", 0, 100),
        (9, "event_timestamp_x", 100, 0),
    }


def test_upload_loss_imputes_device_by_nearest_time_and_assessment_by_instance(spark):
    rows = make_rows(
        "study_id external_id started_on in_parent instance_guid os_name assessment_id session_guid",
        ("s", "ann", after_noon(hours=2), 1, "names", "new", "fnamea", "x"),
        ("s", "ann", NOON, 1, "words", "old", "spelling", "x"),
        ("s", "ann", after_noon(minutes=59), 0, "words"),
        ("s", "ann", after_noon(hours=1), 0, "unknown"),
        ("s", "ann", after_noon(hours=9), 0, None),
        ("s", "ann", after_noon(hours=9), 0, "names"),
        ("s", "bo", NOON, 0, "words"),
    )
    diagnosis_df = upload_loss.diagnose_upload_loss(
        make_ledger_df(spark, rows), DiagnosisScope(end=after_noon(days=1), rare_rows=0)
    )
    assert sorted(
        collect_tuples(diagnosis_df.where("variable IN ('os_name', 'assessment_id')"))
    ) == [
        ("assessment_id", "spelling", 2, 1, 2, 1),
        ("os_name", "new", 2, 0, None, 1),
        ("os_name", "old", 1, 1, 1, 1),
    ]


def test_upload_loss_matches_reference_sql(spark, salted, data_dir):
    diagnosis_table = queries.upload_loss_diagnosis(spark, data_dir).toArrow()
    assert_same_rows(
        diagnosis_table.drop_columns("p_value"),
        run_reference_sql("upload_loss_counts", data_dir),
    )

    # With three categories (two degrees of freedom), the chi-squared p-value has a closed form.
    for _, group in diagnosis_table.to_pandas().groupby("variable"):
        observed = group[["n_missing", "n_present"]].to_numpy()
        expected = (
            observed.sum(axis=1, keepdims=True) * observed.sum(axis=0) / observed.sum()
        )
        if len(group) == 3:
            assert group["p_value"].iloc[0] == pytest.approx(
                math.exp(-((observed - expected) ** 2 / expected).sum() / 2)
            )
