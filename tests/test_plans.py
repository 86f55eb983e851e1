"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from stageledger.registry import QUERIES
from tests.support import get_final_plan


@pytest.fixture
def plan(spark, sample_dir, capsys):
    return lambda name: get_final_plan(QUERIES[name](spark, sample_dir), capsys)


def parse_scanned_columns(plan_text: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan_text)
    ]


def test_panel_query_prunes_columns_and_pushes_down_version_filter(plan):
    plan_text = plan("monthly_active_users")
    assert parse_scanned_columns(plan_text) == [
        {"snapshot_version", "assessment_id", "started_on", "health_code"}
    ]
    assert "EqualTo(snapshot_version," in plan_text


@pytest.mark.parametrize(
    "name",
    [
        "weekly_funnel",
        "delay_medians",
        "weekly_delay_medians",
        "audit_sample",
        "funnel_cube",
    ],
)
def test_ledger_is_scanned_once(plan, name):
    assert len(parse_scanned_columns(plan(name))) == 1


@pytest.mark.parametrize(
    "name",
    [
        "weekly_availability",
        "weekly_version_share",
        "outage_runs",
        "loss_waterfall",
        "score_keys",
    ],
)
def test_filters_do_not_repeat_regex_parsing(plan, name):
    filters = [line for line in plan(name).splitlines() if " Filter " in line]
    assert filters and not any(re.search("RLIKE|regexp_", line) for line in filters)


@pytest.mark.parametrize("name", ["delivered_uploads", "audit_sample"])
def test_window_group_limits_are_applied_before_shuffle(plan, name):
    plan_text = plan(name)
    assert (
        len(re.findall(r"WindowGroupLimit .*Partial", plan_text))
        == len(re.findall(r"Window \[", plan_text))
        > 0
    )


@pytest.mark.parametrize(
    "name",
    [
        "participant_session_matrix",
        "version_share_matrix",
        "delay_density",
        "source_conflicts",
        "dropped_uploads",
    ],
)
def test_queries_use_equi_joins_and_no_python_udfs(plan, name):
    assert not re.search("CartesianProduct|NestedLoopJoin|Python", plan(name))
