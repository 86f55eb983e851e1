"""Tests for the models and iterative analyses, using brute force, optimality conditions and holdout data."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stageledger.defaults import CONDITIONS
from stageledger.operators.logistic import fit_logistic, with_probability
from stageledger.operators.mixture import fit_log_normal_mixture
from stageledger.operators.raking import rake
from stageledger.plans.diagnostics.causes import rank_loss_causes
from stageledger.plans.diagnostics.queries import loss_cause_peeling
from stageledger.plans.models import odds, queries, risk, rules, weights
from stageledger.sources.snapshots import read_latest_ledger
from stageledger.sources.versions import VersionedFolder
from stageledger.workspace import create_small_df
from tests.support import (
    to_pandas,
    assert_same_rows,
    run_reference_sql,
    make_ledger_df,
    settings,
    count_shuffled_rows,
    collect_tuples,
)


@pytest.fixture
def due(data_dir) -> pd.DataFrame:
    """Return the rows eligible for scoring, with their condition columns as strings."""
    pdf = (
        run_reference_sql("snapshot_load", data_dir)
        .to_pandas()
        .query("was_completed == 1 and in_parquet == 1")
    )
    return pdf.assign(was_completed="1", missing=1 - pdf["in_scores"])


def iter_category_stats(pdf, variables=CONDITIONS):
    for variable in variables:
        for category, (n_rows, n_missing) in (
            pdf.groupby(variable)["missing"].agg(["size", "sum"]).iterrows()
        ):
            yield variable, category, int(n_rows), int(n_missing)


def log_loss(labels, probs):
    return -np.where(labels == 1, np.log(probs), np.log(1 - probs)).mean()


def test_loss_cause_ranking_matches_brute_force(spark, data_dir, due):
    expected = []
    while len(expected) < 10:
        rate = Fraction(int(due["missing"].sum()), len(due))
        candidates = [
            (n_rows * rate - n_missing, *key, n_rows, n_missing)
            for *key, n_rows, n_missing in iter_category_stats(due)
            if n_rows > 10
        ]
        neg_excess, variable, category, n_rows, n_missing = min(candidates)
        if neg_excess >= 0:
            break
        expected.append(
            (
                len(expected) + 1,
                variable,
                category,
                n_rows,
                n_missing,
                len(due),
                float(-neg_excess),
            )
        )
        due = due[due[variable] != category]
    assert collect_tuples(loss_cause_peeling(spark, data_dir)) == expected


def test_loss_cause_ranking_breaks_ties_by_name_and_stops_without_excess_loss(spark):
    ledger = make_ledger_df(
        spark, [{"os_name": "x", "device_name": "y", "in_scores": 0}] * 11 + [{}] * 11
    )
    assert collect_tuples(rank_loss_causes(ledger)) == [
        (1, "device_name", "y", 11, 11, 22, 5.5)
    ]


def test_nonresponse_weights_match_row_level_raking(spark, data_dir):
    margins = list(weights.MARGINS)
    completed = (
        run_reference_sql("snapshot_load", data_dir)
        .to_pandas()
        .query("was_completed == 1")
        .dropna(subset=margins)
    )
    scored = completed.query("in_scores == 1").assign(weight=1.0)
    population = completed[
        np.all([completed[margin].isin(scored[margin]) for margin in margins], axis=0)
    ]
    for margin in margins * 20:
        target_totals = scored[margin].map(population[margin].value_counts())
        scored["weight"] *= target_totals / scored.groupby(margin)["weight"].transform(
            "sum"
        )

    actual = dict(
        collect_tuples(
            queries.nonresponse_weights(spark, data_dir).select("line_id", "weight")
        )
    )
    assert actual == pytest.approx(
        dict(zip(scored["line_id"], scored["weight"])), rel=1e-10
    )
    assert sum(actual.values()) == pytest.approx(len(population))


def test_raking_works_with_auto_broadcast_disabled(spark):
    rows = [
        ("a", "x", 10, 2),
        ("a", "y", 4, 5),
        ("b", "x", 7, 0),
        ("b", "y", 9, 1),
        ("unsampled", "x", 4, 0),
    ]
    cells = create_small_df(
        spark, rows, "p string, q string, population bigint, sampled bigint"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        raked = {
            (p, q): weight
            for p, q, weight in collect_tuples(rake(cells, ["p", "q"], 1))
        }
    # Raking on p gives weights 2, 2 and 16. Raking on q then scales x from 4 to 17, and y from 26 to 13.
    assert raked == pytest.approx({("a", "x"): 8.5, ("a", "y"): 1, ("b", "y"): 8})


def test_adjusted_odds_maximise_penalised_likelihood(spark, data_dir, due):
    fitted = sorted(collect_tuples(queries.adjusted_missingness_odds(spark, data_dir)))
    assert [row[:4] for row in fitted] == sorted(
        row for row in iter_category_stats(due, odds.COVARIATES) if row[2] > 10
    )

    indicators = np.column_stack(
        [due[variable] == category for variable, category, *_ in fitted]
    )
    coefficients = np.log([row[4] for row in fitted])
    intercept = 0.0
    for _ in range(50):
        probs = 1 / (1 + np.exp(-intercept - indicators @ coefficients))
        intercept -= (probs - due["missing"]).sum() / (probs * (1 - probs)).sum()
    np.testing.assert_allclose(
        indicators.T @ (probs - due["missing"]) + coefficients, 0, atol=1e-6
    )


def make_indicators_df(spark, **categories):
    rows = [
        (variable, category)
        for variable, levels in categories.items()
        for category in levels
    ]
    return create_small_df(spark, rows, "variable string, category string")


def test_logistic_fit_converges_with_thousands_of_indicators_and_raises_at_max_passes(
    spark,
):
    rng = np.random.default_rng(1)
    names = [str(number) for number in range(2_500)]
    p = rng.integers(2_500, size=12_000)
    q = rng.integers(20, size=12_000)
    missing_counts = rng.binomial(
        8, 1 / (1 + np.exp(1 - rng.normal(size=2_500)[p] - q / 20))
    )
    rows = [
        (names[a], names[b], 8, int(n_missing))
        for a, b, n_missing in zip(p, q, missing_counts)
    ]
    profiles = create_small_df(
        spark, rows, "p string, q string, n_rows bigint, n_missing bigint"
    )
    indicators = make_indicators_df(spark, p=names, q=names[:19])

    model = {
        (variable, name): value
        for variable, name, value in collect_tuples(
            fit_logistic(profiles, indicators, "pq")
        )
    }
    p_coefs, q_coefs = (
        np.array([model.get((variable, name), 0) for name in names])
        for variable in "pq"
    )
    residuals = (
        8 / (1 + np.exp(-model[None, None] - p_coefs[p] - q_coefs[q])) - missing_counts
    )
    gradient = [
        residuals.sum(),
        *(np.bincount(p, residuals) + p_coefs),
        *(np.bincount(q, residuals) + q_coefs[:20])[:19],
    ]
    assert len(model) == 2_520
    np.testing.assert_allclose(gradient, 0, atol=1e-6)
    with pytest.raises(ArithmeticError, match="converge"):
        fit_logistic(profiles, indicators, "pq", max_passes=2)


@pytest.mark.parametrize("scale", [1, 10_000])
def test_logistic_fit_converges_quickly_with_collinear_variables_at_any_scale(
    spark, scale
):
    rng = np.random.default_rng(2)
    row_counts = rng.integers(5, 2_000, size=60)
    missing_counts = rng.binomial(row_counts, rng.uniform(0.2, 0.8, size=60))
    rows = [
        (
            str(n),
            str(n // 10),
            int(row_counts[n]) * scale,
            int(missing_counts[n]) * scale,
        )
        for n in range(60)
    ]
    profiles = create_small_df(
        spark, rows, "p string, q string, n_rows bigint, n_missing bigint"
    )
    model = fit_logistic(
        profiles,
        make_indicators_df(spark, p=map(str, range(60)), q="012345"),
        "pq",
        max_passes=10,
    )
    coefficients = {
        (variable, name): value for variable, name, value in collect_tuples(model)
    }
    for p, q, n_rows, n_missing in rows:
        prob = 1 / (
            1
            + math.exp(
                -coefficients[None, None] - coefficients["p", p] - coefficients["q", q]
            )
        )
        assert n_rows * prob + coefficients["p", p] == pytest.approx(
            n_missing, rel=1e-9
        )


@pytest.mark.parametrize(("most_categories", "is_shuffled"), [(2, False), (1, True)])
def test_scoring_shuffles_rows_only_for_high_cardinality_variables(
    spark, salted, monkeypatch, most_categories, is_shuffled
):
    monkeypatch.setattr(
        "stageledger.operators.logistic._BROADCAST_CATEGORIES", most_categories
    )
    terms = [(None, None, 0.0), ("p", "0", math.log(3)), ("p", "1", -math.log(3))]
    model = create_small_df(
        spark, terms, "variable string, category string, coefficient double"
    )
    scored = with_probability(
        spark.range(30).selectExpr("id AS line_id", "nullif(id % 3, 2) AS p"),
        model,
        "chance",
    )
    assert (count_shuffled_rows(scored, "line_id") > 0) == is_shuffled
    assert [prob for *_, prob in sorted(collect_tuples(scored))] == pytest.approx(
        [0.75, 0.25, 0.5] * 10
    )


def test_logistic_fit_converges_on_trillion_rows_with_always_missing_category(spark):
    counts = [("a", "x", 40, 30), ("a", "y", 50, 5), ("b", "x", 20, 20)]
    rows = [
        (p, q, n_rows * 10**10, n_missing * 10**10)
        for p, q, n_rows, n_missing in counts
    ]
    profiles = create_small_df(
        spark, rows, "p string, q string, n_rows bigint, n_missing bigint"
    )
    model = fit_logistic(profiles, make_indicators_df(spark, p="ab", q="xy"), "pq")
    probs = [
        row.chance
        for row in with_probability(profiles, model, "chance")
        .orderBy("p", "q")
        .collect()
    ]
    assert probs == pytest.approx([0.75, 0.1, 1])


def test_risk_model_fits_per_study_risk_for_thousand_studies(spark, tmp_path):
    rng = np.random.default_rng(2)
    study_ids = rng.integers(1_000, size=100_000)
    pdf = pd.DataFrame(
        {
            "line_id": range(100_000),
            "study_id": study_ids.astype(str),
            "was_completed": 1,
            "in_parquet": 1,
        }
    )
    pdf["in_scores"] = (rng.random(100_000) > rng.beta(1, 3, 1_000)[study_ids]).astype(
        int
    )
    ledger = spark.createDataFrame(pa.Table.from_pandas(pdf))
    is_holdout = pdf["line_id"] % 5 == 0
    risk.train_risk_model(ledger.where("line_id % 5 > 0"), str(tmp_path), ["study_id"])
    assert VersionedFolder(spark, str(tmp_path)).read("risk_model").count() == 1_001

    holdout = to_pandas(risk.score_risk(ledger.where("line_id % 5 = 0"), str(tmp_path)))
    training = (1 - pdf["in_scores"][~is_holdout]).groupby(pdf["study_id"])
    baseline = holdout["study_id"].map((training.sum() + 1) / (training.size() + 2))
    assert log_loss(holdout["is_missing"], holdout["risk"]) <= 1.005 * log_loss(
        holdout["is_missing"], baseline
    )


def test_models_handle_ledger_without_missing_scores(spark, tmp_path):
    ledger = make_ledger_df(spark, [{"study_id": "s"}] * 18)
    assert odds.estimate_adjusted_odds_ratios(ledger).isEmpty()
    assert collect_tuples(rules.fit_missingness_rules(ledger)) == [(1, [], 18, 0)]
    assert [
        row.risk for row in risk.train_and_score_risk(ledger, str(tmp_path)).collect()
    ] == pytest.approx([0.05] * 18)


def test_risk_model_beats_study_rate_baseline_on_holdout(spark, data_dir, due):
    scored = to_pandas(queries.missing_score_risk(spark, data_dir)).merge(
        due, on="line_id", validate="1:1"
    )
    assert len(scored) == len(due)
    assert (scored["held_out"] == (scored["started_on"].dt.second < 12)).all()
    assert scored.groupby(list(CONDITIONS), dropna=False)["risk"].nunique().max() == 1

    holdout = scored[scored["held_out"]]
    training = scored[~scored["held_out"]].groupby("study_id")["missing"]
    baseline = (
        holdout["study_id"]
        .map((training.sum() + 1) / (training.size() + 2))
        .fillna(0.5)
    )
    assert log_loss(holdout["is_missing"], holdout["risk"]) < log_loss(
        holdout["missing"], baseline
    )


def test_holdout_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    ledger = read_latest_ledger(spark, sample_dir)
    flipped = risk.with_holdout_flag(ledger).withColumn(
        "in_scores", F.expr("if(held_out, 1 - in_scores, in_scores)")
    )
    assert_same_rows(
        *(
            risk.train_and_score_risk(df, str(tmp_path)).drop("is_missing")
            for df in (ledger, flipped)
        )
    )


def test_rules_partition_rows_and_match_or_beat_best_decision_stump(
    spark, data_dir, due
):
    def impurity(n_rows, n_missing):
        return Fraction(n_missing * (n_rows - n_missing), n_rows)

    leaves = collect_tuples(queries.missingness_rules(spark, data_dir))
    leaves_per_row = np.zeros(len(due))
    for _, conditions, n_rows, n_missing in leaves:
        leaf_mask = np.ones(len(due), dtype=bool)
        for variable, _, category in (
            condition.partition("=") for condition in conditions
        ):
            leaf_mask &= (due[variable.rstrip("!")] == category) != variable.endswith(
                "!"
            )
        assert len(conditions) <= 4 and n_rows > 10
        assert (n_rows, n_missing) == (leaf_mask.sum(), due["missing"][leaf_mask].sum())
        leaves_per_row += leaf_mask
    assert (leaves_per_row == 1).all()

    total = len(due)
    total_missing = int(due["missing"].sum())
    stump_impurities = [
        impurity(n, m) + impurity(total - n, total_missing - m)
        for *_, n, m in iter_category_stats(due)
        if 10 < n < total - 10
    ]
    assert sum(impurity(*leaf[2:]) for leaf in leaves) <= min(stump_impurities)


def test_delay_regimes_converge_to_good_local_optimum(spark, data_dir):
    delays = run_reference_sql("record_delays", data_dir).to_pandas()["store_s"]
    log_delays = np.sort(np.log(delays[delays > 0].to_numpy()))

    def joint_density(weight, mean, stddev):
        return (
            weight
            * np.exp(-(((log_delays[:, None] - mean) / stddev) ** 2) / 2)
            / (stddev * math.sqrt(math.tau))
        )

    def log_likelihood(*parameters):
        return np.log(joint_density(*parameters).sum(axis=1)).mean()

    regime_ids, *fitted, median_delays = map(
        np.array, zip(*collect_tuples(queries.delay_regimes(spark, data_dir)))
    )
    assert regime_ids.tolist() == [1, 2, 3] and (np.diff(fitted[1]) > 0).all()
    assert fitted[0].sum() == pytest.approx(1) and median_delays == pytest.approx(
        np.exp(fitted[1])
    )

    posteriors = joint_density(*fitted) / joint_density(*fitted).sum(
        axis=1, keepdims=True
    )
    mean = log_delays @ posteriors / posteriors.sum(axis=0)
    stddev = np.sqrt(
        (posteriors * (log_delays[:, None] - mean) ** 2).sum(axis=0)
        / posteriors.sum(axis=0)
    )
    assert (
        log_likelihood(posteriors.mean(axis=0), mean, np.maximum(stddev, 0.01))
        - log_likelihood(*fitted)
        < 1e-5
    )
    tertile_stats = np.array(
        [(tertile.mean(), tertile.std()) for tertile in np.array_split(log_delays, 3)]
    )
    assert log_likelihood(*fitted) >= log_likelihood(1 / 3, *tertile_stats.T)


def test_mixture_recovers_small_components_alongside_dominant_one(spark):
    rng = np.random.default_rng(1)
    components = [(0.8, 4.3, 0.4), (0.15, 9.0, 1.0), (0.05, 13.0, 0.6)]
    values = [
        (round(v),)
        for weight, mean, stddev in components
        for v in rng.lognormal(mean, stddev, round(weight * 8_000))
    ]
    fitted = collect_tuples(
        fit_log_normal_mixture(create_small_df(spark, values, "v bigint"), "v", 3, 30)
    )
    np.testing.assert_allclose([row[1:] for row in fitted], components, atol=0.08)


def test_mixture_requires_enough_distinct_values_and_handles_point_mass(spark):
    def fit(values):
        return collect_tuples(
            fit_log_normal_mixture(
                create_small_df(spark, [(v,) for v in values], "v bigint"), "v", 3, 30
            )
        )

    assert fit([None, -5, 0, *range(1, 30)] * 3) == []
    fitted = fit([600] * 1_000 + list(range(1, 31)))
    assert len(fitted) == 3 and all(
        weight > 0 and stddev >= 0.01 for _, weight, _, stddev in fitted
    )
