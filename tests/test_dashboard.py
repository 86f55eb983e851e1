"""Tests for dashboard and report publishing, and for individual panel logic on hand-written ledgers."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stageledger.plans.dashboard import availability, funnels, queries, studies, usage
from stageledger.plans.dashboard.refresh import (
    read_panel,
    refresh_dashboard,
    run_dashboard_refresh,
)
from stageledger.plans.dashboard.report import publish_report
from stageledger.plans.diagnostics import incidents, missingness
from stageledger.plans.diagnostics.worklist import publish_worklist
from stageledger.plans.history.convert import TypedHistory
from stageledger.plans.history.trend import snapshot_trend
from stageledger.plans.stores import open_ledger
from stageledger.sources.ledger_csv import write_ledger_csv
from stageledger.sources.schemas import TABLE_SCHEMAS
from stageledger.sources.snapshots import read_cells
from stageledger.sources.versions import VersionedFolder
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    make_df,
    make_ledger_df,
    collect_tuples,
    utc,
    written_tables,
)

MONDAY = utc("2023-07-31")


def test_refresh_replaces_all_panels(spark, empty_dir, awkward_dir, tmp_path):
    run_dashboard_refresh(spark, empty_dir, str(tmp_path))
    manifest = run_dashboard_refresh(
        spark, awkward_dir, str(tmp_path), code_ref="abc123"
    ).collect()
    assert [(row.snapshot_version, row.code_ref) for row in manifest] == [
        (12, "abc123")
    ] * 13
    for row in manifest:
        assert_same_rows(
            read_panel(spark, str(tmp_path), row.panel),
            run_reference_sql(row.panel, awkward_dir),
        )


def test_report_uses_upload_date_for_unreported_rows_and_writes_panels(spark, tmp_path):
    rows = [
        {"study_id": "s", "started_on": MONDAY, "finished_on": utc("2023-07-31 00:01")},
        {"study_id": "s", "started_on": MONDAY, "finished_on": utc("2023-07-31 00:03")},
        {"study_id": "s", "was_completed": None, "uploaded_on": utc("2023-07-20")},
    ]
    studies_df = make_df(
        spark,
        TABLE_SCHEMAS["studies"],
        [{"project_id": "p1", "study_id": "s", "study_name": "Sleep"}],
    )
    publish_report(make_ledger_df(spark, rows), studies_df, str(tmp_path))

    first_row = (
        read_panel(spark, str(tmp_path), "presence_timeline")
        .filter("study_rank = 1")
        .first()
    )
    assert (first_row.study_label, first_row.started_day, first_row.was_completed) == (
        "Sleep(p1)",
        date(2023, 7, 20),
        None,
    )
    assert read_panel(spark, str(tmp_path), "delay_density").count() == 200
    weekly_df = read_panel(spark, str(tmp_path), "weekly_delay_medians").filter(
        "metric = 'completion'"
    )
    assert [row.median_s for row in weekly_df.orderBy("week_end").collect()] == [
        None,
        None,
        120,
    ]


def test_funnel_can_exceed_100_percent_but_availability_cannot(spark):
    ledger_df = make_ledger_df(
        spark, [{"started_on": MONDAY, "was_completed": flag} for flag in (1, 0, None)]
    )
    assert [row.pct for row in funnels.completion_funnel(ledger_df).collect()] == [
        100,
        200,
        200,
        200,
        200,
    ]
    assert collect_tuples(availability.weekly_availability(ledger_df)) == [
        (date(2023, 8, 6), 1, 100, 100, 100, 100)
    ]


def test_weekly_funnels_include_empty_previous_week_only_within_data_range(spark):
    def get_funnel_labels(*start_times):
        funnels_df = funnels.build_recent_weekly_funnels(
            make_ledger_df(spark, [{"started_on": start} for start in start_times])
        )
        return set(collect_tuples(funnels_df.select("weeks_back", "title", "caption")))

    latest_week = (0, "week ending 06-Aug-2023", "100%\n\nn=1")
    assert get_funnel_labels(MONDAY, None) == {latest_week}
    assert get_funnel_labels(MONDAY, utc("2023-01-01")) == {
        latest_week,
        (1, "week ending 30-Jul-2023", None),
    }


def test_version_mix_rounds_half_to_even(spark):
    android_row = {"started_on": MONDAY, "os_name": "Android"}
    rows = [
        {**android_row, "app_version": str(min(n, 1)), "health_code": str(n)}
        for n in range(8)
    ]
    mix_df = usage.get_current_version_mix(
        usage.weekly_version_share(make_ledger_df(spark, rows))
    )
    assert sorted(collect_tuples(mix_df.select("app_version", "pct"))) == [
        ("0", 12),
        ("1", 88),
    ]


def test_version_share_matrix_is_written_in_wide_format(spark, awkward_dir, tmp_path):
    long_rows = sorted(
        collect_tuples(queries.version_share_matrix(spark, awkward_dir, str(tmp_path)))
    )
    wide_rows = sorted(
        collect_tuples(read_panel(spark, str(tmp_path), "version_share_table"))
    )
    assert [(week, share) for week, *shares in wide_rows for share in shares] == [
        (row[0], row[-1]) for row in long_rows
    ]


def test_version_share_table_is_split_into_column_blocks_above_10k_versions(
    spark, tmp_path
):
    shares_df = spark.range(10_050).selectExpr(
        "date'2023-08-06' AS week_end",
        "'Android' AS os_name",
        "string(id) AS app_version",
        "1 / 10050 AS share",
    )
    parts = usage.publish_version_share_table(
        usage.version_share_matrix(shares_df), str(tmp_path)
    )
    version = VersionedFolder(spark, str(tmp_path)).get()
    blocks = [
        pq.read_table(version.part(part), partitioning=None).to_pylist()[0]
        for part in parts
    ]
    stored_shares = {
        name: share
        for block in blocks
        for name, share in block.items()
        if name != "week_end"
    }
    assert stored_shares == {
        f"Android {app_version}": 1 / 10_050 for app_version in range(10_050)
    }


def test_participant_session_pivot_filters_by_study_and_stage(spark):
    rows = [
        ("s", "ann", "one", 1),
        ("s", "ann", "one", 0),
        ("s", "bo", "two", 1),
        ("other", "cy", "three", 1),
    ]
    ledger_df = make_ledger_df(
        spark,
        [
            dict(zip(("study_id", "external_id", "session_guid", "in_scores"), row))
            for row in rows
        ],
    )
    pivot_df = studies.pivot_participant_sessions(ledger_df, "s")
    assert (pivot_df.columns, sorted(collect_tuples(pivot_df))) == (
        ["external_id", "one", "two"],
        [("ann", 2, 0), ("bo", 0, 1)],
    )
    assert sorted(
        collect_tuples(studies.pivot_participant_sessions(ledger_df, "s", "in_scores"))
    ) == [("ann", 1, 0), ("bo", 0, 1)]


def test_snapshot_trend_respects_first_version_and_cutoff(spark, awkward_dir):
    trend_df = snapshot_trend(
        read_cells(spark, awkward_dir), first_version=10, cutoff=utc("2030-01-01")
    )
    has_rows = {
        (row.snapshot_version, row.time_frame): row.n > 0 for row in trend_df.collect()
    }
    assert has_rows == {
        (10, "beginning"): False,
        (10, "2030"): False,
        (12, "beginning"): True,
        (12, "2030"): False,
    }


def test_diagnosis_respects_date_range_stage_and_p_value_cutoff(spark, tmp_path):
    start, end = utc("2023-07-01"), utc("2023-08-01")
    rows = [{"started_on": MONDAY, "os_name": "bad", "in_scores": 0}] * 11
    rows += [{"started_on": MONDAY, "os_name": "good"}] * 11 + [
        {"started_on": MONDAY, "os_name": "rare"}
    ] * 10
    rows += [{"started_on": bound, "os_name": "rare"} for bound in (start, end)]
    ledger_df = make_ledger_df(spark, rows)
    scope = missingness.DiagnosisScope(start, end, ["in_scores"])

    diagnosis_df = missingness.publish_diagnosis(
        ledger_df, str(tmp_path), scope
    ).select("category", "odds_text", "p_text")
    assert sorted(collect_tuples(diagnosis_df)) == [
        ("bad", "inf", "2e-05"),
        ("good", "0.0", "2e-05"),
    ]
    assert ("total", 11, 100 * 11 / 32, 32) in collect_tuples(
        read_panel(spark, str(tmp_path), "losses")
    )
    assert missingness.diagnose_missingness(ledger_df, scope, p_cutoff=1e-6).isEmpty()
    with pytest.raises(ValueError, match="stages"):
        missingness.DiagnosisScope(stages=["in_parent"])


def test_availability_drop_of_exactly_20_points_triggers_alert(spark):
    def make_week_rows(study_id, start, scored_count):
        return [
            {
                "study_id": study_id,
                "started_on": start,
                "in_scores": int(n < scored_count),
            }
            for n in range(20)
        ]

    rows = make_week_rows("exact", utc("2023-07-03"), 6) + make_week_rows(
        "exact", MONDAY, 2
    )
    rows += make_week_rows("too long ago", utc("2023-06-26"), 20) + make_week_rows(
        "too long ago", MONDAY, 0
    )
    alerts_df = incidents.compute_availability_alerts(
        make_ledger_df(spark, rows)
    ).filter("alert")
    assert collect_tuples(alerts_df.select("study_id", "stage")) == [
        ("exact", "in_scores")
    ]


def test_worklist_is_partitioned_by_stage_and_study_and_replaced_on_publish(
    spark, tmp_path
):
    publish_worklist(
        make_ledger_df(spark, [{"study_id": "old", "in_scores": 0}]), str(tmp_path)
    )
    publish_worklist(
        make_ledger_df(spark, [{"study_id": "new", "in_parquet": 0, "in_scores": 0}]),
        str(tmp_path),
    )
    worklist_dir = Path(VersionedFolder(spark, str(tmp_path)).get().part("worklist"))
    assert [
        str(path.relative_to(worklist_dir)) for path in worklist_dir.glob("*/*")
    ] == ["first_missing=in_parquet/study_id=new"]


def test_typed_store_uses_zstd_and_is_not_copied_on_refresh(spark, tmp_path):
    raw_df = make_df(
        spark,
        TABLE_SCHEMAS["ledger_snapshots"],
        [{"was_completed": "1", "started_on": "2023-07-31 00:00:00"}] * 3,
    )
    write_ledger_csv(raw_df.drop("line_id", "snapshot_version"), str(tmp_path / "csv"))
    TypedHistory(spark, str(tmp_path / "typed")).convert({7: str(tmp_path / "csv")})
    stored_ledger = open_ledger(spark, str(tmp_path / "typed"))
    output_dir = str(tmp_path / "panels")
    with written_tables() as written_dfs:
        refresh_dashboard(
            stored_ledger, make_df(spark, TABLE_SCHEMAS["studies"], []), output_dir
        )
    assert read_panel(spark, output_dir, "presence_timeline").count() == 3
    assert not any({"line_id", "device_name"} <= set(df.columns) for df in written_dfs)
    footers = map(pq.read_metadata, tmp_path.rglob("*.parquet"))
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}
