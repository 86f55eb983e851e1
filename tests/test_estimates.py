"""Tests that sketches and the audit sample stay within their error bounds relative to exact counts."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from stageledger.plans.estimates import queries, sampling, sketches
from stageledger.sources.snapshots import read_latest_ledger
from tests.support import (
    to_pandas,
    assert_same_rows,
    run_reference_sql,
    make_ledger_df,
    collect_tuples,
)


def test_active_users(spark, data_dir):
    ledger_pdf = (
        run_reference_sql("snapshot_load", data_dir)
        .to_pandas()
        .dropna(subset=["study_id", "started_on", "health_code"])
    )
    months = ledger_pdf["started_on"].dt.to_period("M").dt.end_time.dt.date
    groups = {}
    for study_id, month, health_code in zip(
        ledger_pdf["study_id"], months, ledger_pdf["health_code"]
    ):
        for key in (
            ("study_month", study_id, month),
            ("study", study_id, None),
            ("month", None, month),
            ("all", None, None),
        ):
            groups.setdefault(key, []).append(health_code)

    estimates = collect_tuples(queries.approx_active_users(spark, data_dir))
    assert Counter({row[:3]: row[3] for row in estimates}) == {
        key: len(health_codes) for key, health_codes in groups.items()
    }
    for *key, _, user_count in estimates:
        assert user_count == pytest.approx(
            len(set(groups[tuple(key)])), rel=0.05, abs=2
        )


def test_delay_quantiles(spark, data_dir):
    studies_pdf = (
        run_reference_sql("snapshot_load", data_dir)
        .select(["line_id", "study_id"])
        .to_pandas()
    )
    delays_pdf = (
        run_reference_sql("delay_values", data_dir)
        .to_pandas()
        .merge(studies_pdf)
        .dropna()
    )
    sorted_delays = {
        key: np.sort(group["seconds"])
        for key, group in delays_pdf.groupby(["study_id", "metric"])
    }

    estimates = collect_tuples(queries.approx_delay_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in estimates) == sorted(
        (*key, percentile) for key in sorted_delays for percentile in (50, 90, 99)
    )
    for study_id, metric, percentile, n, delay in estimates:
        ranks = np.flatnonzero(sorted_delays[study_id, metric] == delay) + 1
        assert n == len(sorted_delays[study_id, metric])
        assert np.abs(ranks - n * percentile / 100).min() <= 0.002 * n + 1


def test_stage_overlap(spark, data_dir):
    stage_queries = {
        "in_parent": "latest_uploads",
        "in_study_project": "study_view_keys",
    }
    stage_queries |= {"in_parquet": "parquet_keys", "in_scores": "score_keys"}
    ids = {
        stage: set(run_reference_sql(name, data_dir)["record_id"].to_pylist())
        for stage, name in stage_queries.items()
    }
    assert collect_tuples(queries.approx_stage_overlap(spark, data_dir)) == [
        (a, b, len(ids[a]), len(ids[b]), len(ids[a] & ids[b]), len(ids[a] - ids[b]))
        for a, b in combinations(ids, 2)
    ]


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    exports_df = spark.range(600_000).selectExpr("string(id) AS record_id")
    listings_df = spark.range(200_000, 700_000).selectExpr(
        "'in_parquet' AS stage", "string(id) AS record_id"
    )
    overlap = (
        sketches.estimate_stage_overlap(exports_df, listings_df)
        .where("stage_a = 'in_parent' AND stage_b = 'in_parquet'")
        .first()
    )
    assert overlap[2:] == pytest.approx(
        (600_000, 500_000, 400_000, 200_000), abs=0.015 * 700_000
    )

    ledger_df = spark.range(600_000).selectExpr(
        "string(id % 3) AS study_id",
        "timestamp_seconds(0) AS started_on",
        "string(id % 100000) AS health_code",
        "CASE WHEN id % 100 = 0 THEN 'heavy' WHEN id % 201 = 1 THEN 'light' ELSE string(id) END AS external_id",
        "1 AS was_completed",
        "0 AS in_scores",
    )
    user_counts = [
        row.users
        for row in sketches.estimate_active_users(
            sketches.build_user_sketches(ledger_df)
        ).collect()
    ]
    assert user_counts == pytest.approx([100_000] * 8, rel=0.03)
    heavy_hitters = collect_tuples(
        sketches.find_loss_heavy_hitters(ledger_df, ["external_id"])
    )
    assert heavy_hitters == [
        ("external_id", "heavy", pytest.approx(6_000, abs=600), 600_000)
    ]


def test_loss_heavy_hitters(spark, data_dir):
    unscored_pdf = (
        run_reference_sql("snapshot_load", data_dir)
        .to_pandas()
        .query("was_completed == 1 and in_scores == 0")
    )
    exact_counts = {
        (name, value): n
        for name in sketches.HEAVY_HITTER_COLUMNS
        for value, n in unscored_pdf[name].value_counts().items()
    }
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_tuples(queries.approx_loss_heavy_hitters(spark, data_dir))
    }
    assert {
        key for key, n in exact_counts.items() if n >= 0.01 * len(unscored_pdf)
    } <= heavy_hitters.keys()
    for key, (estimate, total) in heavy_hitters.items():
        assert total == len(unscored_pdf)
        assert exact_counts[key] >= 0.005 * total >= abs(estimate - exact_counts[key])


def test_audit_sample_fills_every_stratum_and_ignores_row_order(spark, data_dir):
    strata = {}
    for row in run_reference_sql("snapshot_load", data_dir).to_pylist():
        flags = (
            row[name]
            for name in (
                "was_completed",
                "in_parent",
                "in_study_project",
                "in_parquet",
                "in_scores",
            )
        )
        if row["record_id"] is not None:
            pattern = "".join("?" if flag is None else str(flag) for flag in flags)
            strata.setdefault((row["study_id"], pattern), set()).add(row["record_id"])

    sample_df = queries.audit_sample(spark, data_dir)
    sampled_rows = set(collect_tuples(sample_df))
    assert Counter(row[:2] for row in sampled_rows) == {
        key: min(len(record_ids), 20) for key, record_ids in strata.items()
    }
    for study_id, pattern, record_id, stratum_size, weight in sampled_rows:
        assert record_id in strata[study_id, pattern]
        assert (stratum_size, weight) == (
            len(strata[study_id, pattern]),
            stratum_size / min(stratum_size, 20),
        )
    assert_same_rows(
        sampling.audit_sample(read_latest_ledger(spark, data_dir).repartition(7)),
        sample_df,
    )


def test_audit_sample_is_uniform_over_distinct_records(spark):
    record_ids = ["r0"] * 20 + [f"r{n}" for n in range(1, 10)]
    ledger_df = make_ledger_df(
        spark,
        [
            {"study_id": str(n), "record_id": record_id}
            for n in range(500)
            for record_id in record_ids
        ],
    )
    sample_counts = to_pandas(sampling.audit_sample(ledger_df, per_stratum=4))[
        "record_id"
    ].value_counts()
    assert sample_counts.tolist() == pytest.approx([200] * 10, abs=45)
