"""Log-normal mixture models fitted to positive integers by expectation-maximisation (EM)."""

from collections.abc import Sequence
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageledger.operators.filters import filter_without_pushdown
from stageledger.workspace import create_small_df

MIN_STDDEV = 0.01

# The bin width is 1/20 of the minimum standard deviation. Fewer than 88,000 bins cover all positive 64-bit values.
_BIN_WIDTH = MIN_STDDEV / 20
_CONVERGENCE_TOLERANCE = 1e-7

_SCHEMA = "component int, share double, log_mean double, log_sd double"


def fit_log_normal_mixture(
    df: DataFrame,
    value_col: str,
    n_components: int,
    min_distinct: int,
    boundaries: Sequence[int] = (),
) -> DataFrame:
    """Fit the `share`, `log_mean` and `log_sd` of each `component`, numbered from 1 by ascending mean.

    Non-positive values are ignored. The result is empty if fewer than `min_distinct` distinct values remain. The best
    of several initialisations is kept. `boundaries`, the expected upper bound of each component except the last, adds
    one more initialisation.

    A single pass builds a fine-grained histogram with the count, mean and variance of the log values in each bin.
    EM needs only these statistics, so its iterations do not rescan the data.
    """
    log_sql = f"ln({value_col})"
    count_sql = "double(`count`)"
    bins = (
        filter_without_pushdown(df, f"{value_col} > 0")
        .groupBy(value_col)
        .count()
        .groupBy(F.expr(f"floor({log_sql} / {_BIN_WIDTH}D) AS bin"))
        .agg(
            F.expr("count(*) AS distinct_values"),
            F.expr(f"sum({count_sql}) AS size"),
            F.expr(f"sum({count_sql} * {log_sql}) / sum({count_sql}) AS mean"),
            F.expr(
                f"sum({count_sql} * {log_sql} * {log_sql}) / sum({count_sql}) AS mean_square"
            ),
        )
        .toArrow()
        .sort_by("bin")
    )
    if bins["distinct_values"].to_numpy().sum() < min_distinct:
        return create_small_df(df.sparkSession, [], _SCHEMA)

    bin_counts, bin_means, bin_mean_squares = (
        bins[name].to_numpy() for name in ("size", "mean", "mean_square")
    )
    bin_mass = bin_counts / bin_counts.sum()
    bin_variances = np.maximum(bin_mean_squares - bin_means**2, 0)
    initial_splits = _initial_quantile_splits(n_components)
    component_mass = np.bincount(
        np.searchsorted(np.log(boundaries), bin_means), bin_mass, n_components
    )
    if len(boundaries) == n_components - 1 and component_mass.all():
        initial_splits.append(np.cumsum(component_mass)[:-1])
    fits = (
        _maximise_likelihood(bin_mass, bin_means, bin_variances, quantiles)
        for quantiles in initial_splits
    )
    _, *best_params = max(fits, key=itemgetter(0))
    sorted_components = sorted(
        np.column_stack(best_params).tolist(), key=lambda component: component[1]
    )
    component_rows = [
        (number, *component)
        for number, component in enumerate(sorted_components, start=1)
    ]
    return create_small_df(df.sparkSession, component_rows, _SCHEMA)


def _initial_quantile_splits(n_components: int) -> list[np.ndarray]:
    """Return quantile splits for initialising EM: one evenly spaced, and one narrowing towards each tail.

    With only the even split, EM tends to split a dominant mode in two and merge the smaller ones.
    """
    steps = np.arange(1, n_components)
    return [steps / n_components, 1 - 0.25**steps, 0.25 ** steps[::-1]]


def _maximise_likelihood(
    bin_mass: np.ndarray,
    bin_means: np.ndarray,
    bin_variances: np.ndarray,
    quantiles: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """Run EM from sorted bins split at `quantiles`. Return log-likelihood, weights, means and standard deviations."""
    cumulative_mass = np.cumsum(bin_mass)
    edges = np.array([0, *quantiles, 1])[:, None]
    assigned_mass = np.maximum(
        np.minimum(cumulative_mass, edges[1:])
        - np.maximum(cumulative_mass - bin_mass, edges[:-1]),
        0,
    )
    previous_log_likelihood = -np.inf
    # The floor on the standard deviations bounds the likelihood, so the loop is guaranteed to converge.
    while True:
        weights = np.maximum(assigned_mass.sum(axis=1), np.finfo(float).tiny)
        means = (assigned_mass * bin_means).sum(axis=1) / weights
        squared_deviations = bin_variances + (bin_means - means[:, None]) ** 2
        stddevs = np.maximum(
            np.sqrt((assigned_mass * squared_deviations).sum(axis=1) / weights),
            MIN_STDDEV,
        )

        log_joint = np.log(weights / stddevs)[:, None] - squared_deviations / (
            2 * stddevs[:, None] ** 2
        )
        max_log_joint = log_joint.max(axis=0)
        joint = np.exp(log_joint - max_log_joint)
        density = joint.sum(axis=0)
        log_likelihood = (bin_mass * (max_log_joint + np.log(density))).sum()
        if not np.isfinite(log_likelihood):
            raise ArithmeticError("The mixture fit broke down")
        if log_likelihood - previous_log_likelihood < _CONVERGENCE_TOLERANCE:
            return log_likelihood, weights, means, stddevs
        previous_log_likelihood = log_likelihood
        assigned_mass = joint * (bin_mass / density)
