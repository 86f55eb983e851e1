"""End-to-end CLI tests, from source tables through the published ledger to the dashboard."""

import shutil

import pytest

from stageledger.cli import main
from stageledger.plans.dashboard.refresh import read_panel
from stageledger.plans.history.convert import TypedHistory
from stageledger.plans.history.trend import snapshot_trend
from stageledger.plans.ledger.deny_list import refresh_deny_list
from stageledger.plans.ledger.participants import CONSENT_TABLES
from stageledger.registry import QUERIES
from stageledger.sources.tables import read_tables
from tests.support import assert_same_rows, run_reference_sql, collect_tuples


@pytest.fixture
def run(spark, awkward_dir, capsys):
    def run_command(*args, status=0):
        table_args = (
            [] if args[0] in ("list", "convert-history") else ["--tables", awkward_dir]
        )
        assert main([*map(str, args), *table_args], spark) == status
        return "".join(capsys.readouterr())

    return run_command


def test_pipeline_from_sources_to_dashboard(spark, run, awkward_dir, tmp_path):
    deny_list_dir, store_dir, dashboard_dir, report_dir, history_dir = (
        str(tmp_path / name) for name in "abcde"
    )
    run("deny-list", "--output", deny_list_dir)
    assert "ledger_rows" in run(
        "build", "--output", store_dir, "--deny-list", deny_list_dir
    )

    run("dashboard", "--store", store_dir, "--output", dashboard_dir)
    funnel_df = read_panel(spark, dashboard_dir, "completion_funnel").drop("caption")
    assert_same_rows(funnel_df, run_reference_sql("sources_to_funnel", awkward_dir))
    trend_df = read_panel(spark, dashboard_dir, "snapshot_trend")
    assert {row.snapshot_version for row in trend_df.collect()} == {7, 9, 10, 12, 13}
    run("report", "--store", store_dir, "--output", report_dir)
    assert_same_rows(
        read_panel(spark, report_dir, "report"),
        run_reference_sql("adherence_report", awkward_dir),
    )
    run("convert-history", "--csv", store_dir, "--output", history_dir)
    assert (
        TypedHistory(spark, history_dir).read().count()
        == read_panel(spark, dashboard_dir, "presence_timeline").count()
    )
    run("dashboard", "--store", history_dir, "--output", dashboard_dir)
    assert_same_rows(
        read_panel(spark, dashboard_dir, "completion_funnel").drop("caption"), funnel_df
    )
    assert_same_rows(
        read_panel(spark, dashboard_dir, "snapshot_trend"),
        trend_df.where("snapshot_version = 13"),
    )
    assert_same_rows(
        snapshot_trend(TypedHistory(spark, history_dir).read()),
        trend_df.where("snapshot_version = 13"),
    )
    assert "versions: 13." in run(
        "archive", "--store", store_dir, "--output", tmp_path / "archive"
    )


def test_merge_applies_stored_deny_list_and_feeds_dashboard(
    spark, run, awkward_dir, empty_dir, tmp_path
):
    deny_list_dir, store_dir, dashboard_dir = (str(tmp_path / name) for name in "abc")
    *consent_dfs, _ = read_tables(spark, awkward_dir, *CONSENT_TABLES)
    refresh_deny_list(*consent_dfs, seed_list=consent_dfs[1], root=deny_list_dir)
    run(
        "merge",
        "--arrivals",
        empty_dir,
        "--output",
        store_dir,
        "--deny-list",
        deny_list_dir,
    )
    assert store_dir in run(
        "dashboard", "--store", store_dir, "--output", dashboard_dir
    )

    # All participants have opted out, leaving one unreported row per record.
    record_count = (
        run_reference_sql("ledger_build", awkward_dir)
        .to_pandas()
        .query("assessment_id != 'fnamea'")["record_id"]
        .nunique()
    )
    timeline_df = read_panel(spark, dashboard_dir, "presence_timeline")
    assert collect_tuples(timeline_df.groupBy("was_completed").count()) == [
        (None, record_count)
    ]
    assert "no finished ledger" in run(
        "dashboard", "--store", tmp_path / "none", "--output", dashboard_dir, status=1
    )


def test_drill_down_commands(run, tmp_path):
    assert "phone2" in run(
        "diagnose",
        "--output",
        tmp_path / "a",
        "--stage",
        "in_scores",
        "--start",
        "2022-01-01",
    )
    assert "s.2" in run("sessions", "--study", "alpha", "--version", 9)
    assert "|beta" not in run("presence", "--study", "alpha")
    assert "in_parquet" in run("worklist", "--output", tmp_path / "b")
    assert "bad_client_info" in run("validate", "--output", tmp_path / "c")
    assert "was_completed" in run(
        "query", "completion_funnel", "--output", tmp_path / "d"
    )


def test_merge_and_stream_commands(run, empty_dir, awkward_dir, tmp_path):
    merge_args = ("merge", "--arrivals", empty_dir, "--output", tmp_path / "ledger")
    assert "Merged" in run(*merge_args)
    assert "nothing changed" in run(*merge_args)
    (tmp_path / "inbox" / "exports").mkdir(parents=True)
    shutil.copy(f"{awkward_dir}/exports.parquet", tmp_path / "inbox" / "exports")
    assert "Android" in run(
        "stream",
        "version_users",
        "--inbox",
        tmp_path / "inbox",
        "--output",
        tmp_path / "users",
    )


def test_list_prints_all_queries_with_descriptions(run):
    lines = run("list").splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_unknown_version_exits_with_error_message(run):
    assert "version 99 is not stored" in run(
        "sessions", "--study", "alpha", "--version", 99, status=1
    )
