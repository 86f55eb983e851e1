"""Distinguish late records from lost ones and forecast each study's completeness.

The model is a mixture cure model. Of the records that are unscored when first seen, a fraction `late` is eventually
scored, each with probability `pace` per ledger version; the rest are never scored. Both parameters are estimated per
study and `situation`: the record's first missing stage, or 'fresh' if it was stored within a day of the ledger build.
The longer a record stays unscored, the less likely it is to be late rather than lost.

Records tend to be recovered in batches, so the correlation between a group's records within a version is estimated
from the history. A higher correlation reduces the effective sample size and widens the prediction interval.

The posterior is evaluated on a fixed grid over a life table, so the history is aggregated once and never rescanned.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stageledger.functions.flags import first_missing_stage, percent
from stageledger.functions.times import SECONDS_PER_DAY, elapsed_seconds
from stageledger.operators.joins import salted_lookup, adaptive_skew_join
from stageledger.plans.history.changes import format_version_array
from stageledger.workspace import checkpoint, scratch_table

_GRID_STEPS = 24
_GROUP_KEY = ("study_id", "situation")

# Posterior probability that a record is late rather than lost, after `waited` versions without a score.
_LATE_POSTERIOR_SQL = (
    "(late * pow(1 - pace, waited) / (late * pow(1 - pace, waited) + 1 - late))"
)


@dataclass(frozen=True)
class Prior:
    """Hyperparameters of the prior for each group.

    The pooled data of all studies in the same situation is weighted as `pooled_records` records, which stabilizes
    estimates for small and new studies. `slowest_pace` is the minimum per-version probability that a late record is
    scored. The default caps the mean delay at ten versions, since a short history cannot distinguish slower records
    from lost ones.
    """

    pooled_records: float = 10
    slowest_pace: float = 0.1


def build_survival_spells(history: DataFrame, versions: Sequence[int]) -> DataFrame:
    """Return one row per record, with the survival spells used for fitting and prediction.

    `past` is set for records that were unscored when first seen. It holds the step `first_seen`, the `situation` at
    that step, the number of later versions spent unscored (`waited`), and whether the record was then `recovered`.
    `now` is set for records that are unscored in the last of the ordered `versions`. `current` indicates whether the
    record is present in that version.
    """
    observations = (
        history.filter(
            F.isnotnull("record_id") & F.col("snapshot_version").isin(*versions)
        )
        .withColumn(
            "step",
            F.expr(
                f"array_position({format_version_array(versions)}, snapshot_version)"
            ),
        )
        .withColumn("stuck_at", first_missing_stage())
    )
    lifecycles = scratch_table(
        observations.groupBy("record_id").agg(
            F.expr("min(step) AS first_seen"),
            F.expr("max(step) AS last_seen"),
            F.expr("min(if(in_scores = 1, step, NULL)) AS first_scored"),
            F.expr("max(if(in_scores = 1, step, NULL)) AS last_scored"),
            F.expr("min(struct(step, stuck_at, created_on)) AS first"),
            F.expr("max(struct(step, study_id, stuck_at)) AS last"),
        ),
        "record-lives",
    )
    # One row per version. Approximate its build time by the creation time of its newest record.
    build_times = lifecycles.groupBy("first_seen").agg(
        F.expr("max(first.created_on) AS built_on")
    )
    is_fresh = elapsed_seconds("first.created_on", "built_on") < SECONDS_PER_DAY
    situation = F.when(is_fresh, "fresh").otherwise(F.col("first.stuck_at"))
    classified = lifecycles.join(
        F.broadcast(checkpoint(build_times)), "first_seen"
    ).withColumn("situation", situation)

    past_spell_sql = (
        "struct(first_seen, situation, coalesce(first_scored - 1, last_seen) - first_seen AS waited,"
        " first_scored IS NOT NULL AS recovered)"
    )
    # A record that loses its score starts a new spell, classified by its current first missing stage.
    open_spell_sql = (
        "struct(if(last_scored IS NULL, situation, last.stuck_at) AS situation,"
        " last_seen - coalesce(last_scored + 1, first_seen) AS waited)"
    )
    is_current = f"last_seen = {len(versions)}"
    return classified.selectExpr(
        "record_id",
        "last.study_id",
        f"{is_current} AS current",
        f"if(first_scored IS DISTINCT FROM first_seen, {past_spell_sql}, NULL) AS past",
        f"if({is_current} AND last_scored IS DISTINCT FROM last_seen, {open_spell_sql}, NULL) AS now",
    )


def predict_recovery_probabilities(
    spells: DataFrame, horizon: int | None = None, prior: Prior = Prior()
) -> DataFrame:
    """Predict each unscored record's probability (`chance`) of being scored eventually or within `horizon` versions."""
    keys = [*_GROUP_KEY, "waited"]
    probs = (
        _predict_on_grid(spells, horizon, prior)
        .groupBy(*keys)
        .agg(F.expr("sum(weight * chance) AS chance"))
    )
    pending = spells.filter("now IS NOT NULL").select("record_id", "study_id", "now.*")
    joined = salted_lookup(
        pending,
        scratch_table(probs, "chances"),
        keys,
        spread_by="record_id",
        null_safe=_GROUP_KEY,
    )
    return joined.withColumnRenamed("waited", "versions_waited")


def forecast_recovery(
    spells: DataFrame,
    horizon: int | None = None,
    level: float = 0.9,
    prior: Prior = Prior(),
) -> DataFrame:
    """Return each study's current percentage of scored records and its forecast, eventual or within `horizon` versions.

    `pct_low` and `pct_high` bound a prediction interval with coverage `level`. It includes parameter uncertainty in
    `late` and `pace`, assumed fully correlated within a study, and the process variance of records and batches.
    """
    independent_var = "sum(waiting * chance * (1 - chance))"
    correlated_var = "pow(sum(waiting * sqrt(chance * (1 - chance))), 2)"
    grid_moments = (
        _predict_on_grid(spells, horizon, prior)
        .groupBy(*_GROUP_KEY, "late", "pace", "weight", "correlation")
        .agg(
            F.expr("sum(waiting * chance) AS mean"),
            F.expr(
                f"(1 - correlation) * {independent_var} + correlation * {correlated_var} AS luck"
            ),
        )
    )
    per_group = grid_moments.groupBy(*_GROUP_KEY).agg(
        F.expr("sum(weight * mean) AS expected"),
        F.expr("sum(weight * luck) AS luck"),
        F.expr(
            "sqrt(greatest(sum(weight * mean * mean) - pow(sum(weight * mean), 2), 0)) AS doubt"
        ),
    )
    per_study = per_group.groupBy("study_id").agg(
        F.expr("sum(expected) AS expected_late"),
        F.expr(
            f"{NormalDist().inv_cdf((1 + level) / 2)}D * sqrt(sum(luck) + pow(sum(doubt), 2)) AS margin"
        ),
    )
    current_counts = (
        spells.filter("current AND study_id IS NOT NULL")
        .groupBy("study_id")
        .agg(
            F.expr("count(*) AS records"),
            F.expr("count_if(now IS NULL) AS scored"),
            F.expr("count(now) AS unscored"),
        )
    )
    numerators = {
        "pct_scored": "scored",
        "pct_forecast": "(scored + expected_late)",
        "pct_low": "(scored + greatest(expected_late - margin, 0))",
        "pct_high": "(scored + least(expected_late + margin, unscored))",
    }
    forecast = current_counts.join(per_study, "study_id", "left").fillna(0)
    return forecast.withColumns(
        {name: percent(expr, "records") for name, expr in numerators.items()}
    ).drop("margin")


def _predict_on_grid(spells: DataFrame, horizon: int | None, prior: Prior) -> DataFrame:
    """Return the `waiting` count, recovery `chance` and posterior `weight` per group, `waited` and grid point."""
    past_spells = spells.filter("past IS NOT NULL").selectExpr("study_id", "past.*")
    open_spells = spells.filter("now IS NOT NULL").selectExpr(
        "study_id", "NULL", "now.*", "NULL"
    )
    life_table = scratch_table(
        past_spells.union(open_spells)
        .groupBy(*_GROUP_KEY, "first_seen", "waited")
        .agg(
            F.expr("count_if(recovered) AS recovered"),
            F.expr("count_if(NOT recovered) AS unrecovered"),
            F.expr("count_if(recovered IS NULL) AS waiting"),
        ),
        "life-table",
    )
    grid_fits = scratch_table(
        _compute_grid_log_likelihoods(life_table, prior), "grid-fits"
    )
    posterior = _compute_posterior(
        grid_fits, _estimate_batch_correlation(life_table, grid_fits), prior
    )
    horizon_prob = "1" if horizon is None else f"(1 - pow(1 - pace, {horizon}))"
    joined = adaptive_skew_join(
        life_table.filter("waiting > 0"), posterior, _GROUP_KEY, null_safe=_GROUP_KEY
    )
    return joined.withColumn(
        "chance", F.expr(f"{horizon_prob} * {_LATE_POSTERIOR_SQL}")
    )


def _compute_grid_log_likelihoods(life_table: DataFrame, prior: Prior) -> DataFrame:
    """Compute the log-likelihood `fit` per group and grid point (`late`, `pace`), assuming independent records.

    `evidence` is the number of records that contribute to the likelihood.
    """
    # Uniform weights on this grid correspond to the Jeffreys prior. The points are densest near 0 and 1.
    points = (
        math.sin(math.pi / 2 * (step + 0.5) / _GRID_STEPS) ** 2
        for step in range(_GRID_STEPS)
    )
    axis = f"explode(array({', '.join(f'{point}D' for point in points)}))"
    log_likelihood = (
        "recovered * (ln(late * pace) + waited * ln(1 - pace))"
        " + unrecovered * ln(1 - late + late * pow(1 - pace, waited))"
    )
    return (
        life_table.withColumn("late", F.expr(axis))
        .withColumn("pace", F.expr(axis))
        .withColumn(
            "pace", prior.slowest_pace + (1 - prior.slowest_pace) * F.col("pace")
        )
        .groupBy(*_GROUP_KEY, "late", "pace")
        .agg(
            F.expr(f"sum({log_likelihood}) AS fit"),
            F.expr("sum(recovered + if(waited > 0, unrecovered, 0)) AS evidence"),
        )
    )


def _estimate_batch_correlation(life_table: DataFrame, fits: DataFrame) -> DataFrame:
    """Estimate, per group, the `correlation` between records at risk in the same version and their `batch` size.

    The correlation is a method-of-moments estimate shared by all groups of a situation. It measures the overdispersion
    of each version's recoveries around the maximum-likelihood fit, which uses two degrees of freedom.
    """
    mle = (
        fits.groupBy(*_GROUP_KEY)
        .agg(F.expr("max(struct(fit, late, pace)) AS best"))
        .select(*_GROUP_KEY, "best.*")
    )
    trials = life_table.selectExpr(
        "*", "explode(sequence(0L, waited)) AS so_far"
    ).selectExpr(
        *_GROUP_KEY,
        "first_seen + so_far AS step",
        "so_far AS waited",
        "recovered + if(so_far < waited, unrecovered, 0) AS at_risk",
        "if(so_far = waited, recovered, 0) AS recovered",
    )
    per_version = (
        adaptive_skew_join(trials, mle, _GROUP_KEY, null_safe=_GROUP_KEY)
        .withColumn("hazard", F.expr(f"pace * {_LATE_POSTERIOR_SQL}"))
        .groupBy(*_GROUP_KEY, "step")
        .agg(
            F.expr("double(sum(at_risk)) AS size"),
            F.expr("pow(sum(recovered - at_risk * hazard), 2) AS scatter"),
            F.expr("sum(at_risk * hazard * (1 - hazard)) AS alone"),
            F.expr("pow(sum(at_risk * sqrt(hazard * (1 - hazard))), 2) AS together"),
        )
    )
    version_count = "count_if(size > 0)"
    per_group = per_version.groupBy(*_GROUP_KEY).agg(
        F.expr(
            f"sum(scatter) * {version_count} / greatest({version_count} - 2, 1) - sum(alone) AS excess"
        ),
        F.expr("sum(if(size > 1, together - alone, 0)) AS room"),
        F.expr("coalesce(try_divide(sum(size * size), sum(size)), 1) AS batch"),
    )
    excess_var, max_excess_var = (
        F.sum(name).over(Window.partitionBy("situation")) for name in ("excess", "room")
    )
    correlation = F.least(
        F.greatest(F.try_divide(excess_var, max_excess_var), F.lit(0.0)), F.lit(1.0)
    )
    return per_group.select(*_GROUP_KEY, "batch", correlation.alias("correlation"))


def _compute_posterior(
    fits: DataFrame, batch_stats: DataFrame, prior: Prior
) -> DataFrame:
    """Compute the posterior `weight` per group and grid point, dividing each group's own fit by its design effect."""
    all_studies = Window.partitionBy("situation", "late", "pace")
    group = Window.partitionBy(*_GROUP_KEY)
    log_posterior = (
        "fit / (1 + (batch - 1) * correlation)"
        f" + pooled_fit * {prior.pooled_records} / greatest(pooled_evidence, {prior.pooled_records}, 1)"
    )
    pooled = fits.withColumns(
        {
            f"pooled_{name}": F.sum(name).over(all_studies)
            for name in ("fit", "evidence")
        }
    )
    return (
        adaptive_skew_join(pooled, batch_stats, _GROUP_KEY, null_safe=_GROUP_KEY)
        .withColumn("score", F.expr(log_posterior))
        .withColumn("odds", F.exp(F.col("score") - F.max("score").over(group)))
        .select(
            *_GROUP_KEY,
            "late",
            "pace",
            "correlation",
            (F.col("odds") / F.sum("odds").over(group)).alias("weight"),
        )
    )
