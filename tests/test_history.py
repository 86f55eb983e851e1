"""Tests for snapshot diffs and forecasts, using synthetic histories with known outcomes and a held-out version."""

import random
from itertools import pairwise

import pytest

from stageledger.errors import UnknownVersionError, VersionConflictError
from stageledger.plans.history import changes, forecast
from stageledger.plans.history.archive import LedgerArchive
from stageledger.sources.snapshots import load_history, read_cells, list_stored_versions
from stageledger.stages import DELIVERY_STAGES
from tests.support import (
    to_pandas,
    run_reference_sql,
    make_ledger_df,
    count_shuffled_rows,
    collect_tuples,
    written_tables,
)

VERSIONS = [3, 4, 6, 7, 8, 9]


def test_diff_snapshots_over_long_history(spark):
    rng = random.Random(1)
    versions = list(range(7, 90, 2))
    record_ids = ["a", "b", "c"]
    states = {
        (v, record_id): rng.choice([None, "0000", "1011", "1111", "1111"])
        for v in versions
        for record_id in record_ids
    }
    rows = [
        {
            "snapshot_version": version,
            "record_id": record_id,
            **dict(zip(DELIVERY_STAGES, map(int, state))),
        }
        for (version, record_id), state in states.items()
        if state
    ]
    assert sorted(
        collect_tuples(
            changes.diff_snapshots(make_ledger_df(spark, rows), versions).drop(
                "change_kind"
            )
        )
    ) == [
        (
            version,
            record_id,
            prev_version,
            states[prev_version, record_id],
            states[version, record_id],
        )
        for prev_version, version in pairwise(versions)
        for record_id in record_ids
        if states[prev_version, record_id] != states[version, record_id]
    ]


def test_archive_deduplicates_unchanged_rows_and_restores_any_version(spark, tmp_path):
    snapshots = {2: "aabc", 3: "aac", 7: "abc", 8: "abd"}
    history_df = make_ledger_df(
        spark,
        [
            {"snapshot_version": v, "record_id": record_id}
            for v in snapshots
            for record_id in snapshots[v]
        ],
    )
    archive = LedgerArchive(spark, str(tmp_path))
    assert [
        archive.add(history_df, versions) for versions in ([2, 3], [3, 7], [8], [8])
    ] == [[2, 3], [7], [8], []]
    spans = sorted(
        collect_tuples(
            archive.spans().select(
                "record_id", "first_version", "last_version", "copies"
            )
        )
    )
    assert spans == [
        ("a", 2, 3, 2),
        ("a", 7, 8, 1),
        ("b", 2, 2, 1),
        ("b", 7, 8, 1),
        ("c", 2, 7, 1),
        ("d", 8, 8, 1),
    ]
    assert {
        v: "".join(sorted(row.record_id for row in archive.contents(v).collect()))
        for v in snapshots
    } == snapshots
    with pytest.raises(VersionConflictError):
        archive.add(history_df, [5])
    with pytest.raises(UnknownVersionError):
        archive.contents(5)


def test_archive_shuffles_unchanged_rows_once_on_write_and_never_on_read(
    spark, tmp_path
):
    rows = [
        {"snapshot_version": v, "record_id": str(record_idx)}
        for v in VERSIONS
        for record_idx in range(100)
    ]
    make_ledger_df(spark, rows[:-1]).write.parquet(str(tmp_path / "history"))
    archive = LedgerArchive(spark, str(tmp_path / "archive"))
    with written_tables() as written_dfs:
        archive.add(spark.read.parquet(str(tmp_path / "history")), VERSIONS)
    assert sum(count_shuffled_rows(df, "record_id") for df in written_dfs) == 100
    spans_df = archive.spans()
    assert (spans_df.count(), count_shuffled_rows(spans_df, "record_id")) == (100, 2)


def test_forecast_matches_known_outcome(spark):
    rng = random.Random(1)
    rows = []
    final_scored_counts = {}
    for study_id, late_share in (("patient", 0.8), ("broken", 0.0), ("complete", None)):
        for record_idx in range(900):
            first_step = rng.randrange(len(VERSIONS))
            if late_share is None or rng.random() < 0.5:
                scored_step = first_step
            elif rng.random() < late_share:
                scored_step = first_step + 1 + int(rng.expovariate(0.7))
            else:
                scored_step = None
            final_scored_counts[study_id] = final_scored_counts.get(study_id, 0) + (
                scored_step is not None
            )
            key_fields = {"record_id": f"{study_id}{record_idx}", "study_id": study_id}
            for step in range(first_step, len(VERSIONS)):
                is_scored = int(scored_step is not None and step >= scored_step)
                rows.append(
                    {
                        **key_fields,
                        "snapshot_version": VERSIONS[step],
                        "in_scores": is_scored,
                    }
                )

    spells_df = forecast.build_survival_spells(make_ledger_df(spark, rows), VERSIONS)
    forecasts = {
        row.study_id: row for row in forecast.forecast_recovery(spells_df).collect()
    }
    for study_id, row in forecasts.items():
        assert (
            row.pct_scored
            <= row.pct_low
            <= 100 * final_scored_counts[study_id] / 900
            <= row.pct_high
            <= 100
        )
    assert forecasts["patient"].pct_forecast == pytest.approx(
        final_scored_counts["patient"] / 9, abs=2
    )
    assert forecasts["broken"].pct_forecast == pytest.approx(
        forecasts["broken"].pct_scored, abs=3
    )

    probabilities_pdf = to_pandas(
        forecast.predict_recovery_probabilities(spells_df)
    ).query("study_id == 'patient'")
    assert probabilities_pdf["chance"].sum() == pytest.approx(
        forecasts["patient"].expected_late
    )
    assert (
        probabilities_pdf.groupby("versions_waited")["chance"]
        .mean()
        .is_monotonic_decreasing
    )


def test_probabilities_and_intervals_predict_held_out_version(spark, sample_dir):
    raw_df = read_cells(spark, sample_dir)
    *training_versions, held_out_version = list_stored_versions(raw_df)
    spells_df = forecast.build_survival_spells(load_history(raw_df), training_versions)
    probabilities_pdf = to_pandas(
        forecast.predict_recovery_probabilities(spells_df, horizon=1)
    )

    latest_pdf = run_reference_sql("snapshot_load", sample_dir).to_pandas()
    assert set(latest_pdf["snapshot_version"]) == {held_out_version}
    outcomes_pdf = probabilities_pdf.merge(
        latest_pdf.groupby("record_id")["in_scores"].max(), on="record_id"
    )
    mean_ranks = (
        outcomes_pdf["chance"].rank(pct=True).groupby(outcomes_pdf["in_scores"]).mean()
    )
    area_under_curve = 0.5 + mean_ranks[1] - mean_ranks[0]
    assert area_under_curve > 0.75

    forecast_pdf = to_pandas(forecast.forecast_recovery(spells_df, horizon=1))
    recovered_counts = (
        forecast_pdf["study_id"]
        .map(outcomes_pdf.groupby("study_id")["in_scores"].sum())
        .fillna(0)
    )
    actual_pct = (
        100 * (forecast_pdf["scored"] + recovered_counts) / forecast_pdf["records"]
    )
    assert (
        actual_pct.between(forecast_pdf["pct_low"], forecast_pdf["pct_high"]).mean()
        >= 0.8
    )
    assert (actual_pct - forecast_pdf["pct_forecast"]).abs().mean() < (
        actual_pct - forecast_pdf["pct_scored"]
    ).abs().mean()


def simulate_spells(spark, studies: int, records: int, in_batches: bool):
    """Return simulated survival spells and the percentage of records eventually scored in each study.

    About half of the unscored records are late. A late record is scored with probability 0.5 per version,
    either independently or, if ``in_batches`` is set, together with all other late records in its study.
    """
    rng = random.Random(3)
    rows = []
    final_scored_pcts = {}
    for study_id in map(str, range(studies)):
        batch_runs = [rng.random() < 0.5 for _ in VERSIONS]
        is_late = [rng.random() < 0.5 for _ in range(records)]
        final_scored_pcts[study_id] = 100 * sum(is_late) / records
        for record_idx in range(records):
            first_step = rng.randrange(len(VERSIONS))
            is_scored = False
            for step in range(first_step, len(VERSIONS)):
                is_scored |= (
                    is_late[record_idx]
                    and step > first_step
                    and (batch_runs[step] if in_batches else rng.random() < 0.5)
                )
                key_fields = {
                    "record_id": f"{study_id} {record_idx}",
                    "study_id": study_id,
                    "snapshot_version": VERSIONS[step],
                }
                rows.append({**key_fields, "in_scores": int(is_scored)})
    return (
        forecast.build_survival_spells(make_ledger_df(spark, rows), VERSIONS),
        final_scored_pcts,
    )


def test_prediction_interval_covers_batched_recovery(spark):
    spells_df, final_scored_pcts = simulate_spells(
        spark, studies=40, records=300, in_batches=True
    )
    forecast_pdf = to_pandas(forecast.forecast_recovery(spells_df))
    assert (
        forecast_pdf["study_id"]
        .map(final_scored_pcts)
        .between(forecast_pdf["pct_low"], forecast_pdf["pct_high"])
        .mean()
        >= 0.85
    )


def test_prediction_interval_narrows_with_more_independent_records(spark):
    def compute_mean_interval_width(records):
        forecast_pdf = to_pandas(
            forecast.forecast_recovery(
                simulate_spells(spark, 3, records, in_batches=False)[0]
            )
        )
        return (forecast_pdf["pct_high"] - forecast_pdf["pct_low"]).mean()

    assert compute_mean_interval_width(4_000) < compute_mean_interval_width(250) / 2
