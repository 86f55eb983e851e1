"""Ridge logistic regression on one-hot encoded categories, with the encoding and the model stored as tables.

A model has one `coefficient` per `variable` and `category`. The intercept is in the row where both are null.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageledger.operators.joins import salted_lookup
from stageledger.operators.ordering import number_rows
from stageledger.workspace import scratch_table, create_small_df

_TOLERANCE = 1e-12

# The full Hessian is computed for up to this many leading slots (feature indices), and only its diagonal for the
# rest. This only speeds up solving for each step; it does not affect the optimum.
_DENSE_SLOTS = 512

# Variables with more categories than this use a shuffle join, unless Spark finds them small enough to broadcast.
_BROADCAST_CATEGORIES = 100_000


def intercept_only_model(spark: SparkSession, intercept: float) -> DataFrame:
    """Create a model with an intercept and no features."""
    return create_small_df(
        spark,
        [(None, None, intercept)],
        "variable string, category string, coefficient double",
    )


def fit_logistic(
    profiles_df: DataFrame,
    indicators_df: DataFrame,
    variables: Sequence[str],
    max_passes: int = 10_000,
) -> DataFrame:
    """Fit a model minimising total log loss plus half the sum of squared coefficients, excluding the intercept.

    `profiles_df` is a materialised table with the `variables`, `n_rows` and `n_missing`, and must contain both
    outcomes. `indicators_df` lists each `variable` and `category` that gets a coefficient, with no limit on their
    number; including `n_rows` reduces the passes needed. The number of Newton iterations is roughly independent of
    the row count, even with collinear variables. Raises `ArithmeticError` if the fit does not converge within
    `max_passes` over the data.
    """
    spark = profiles_df.sparkSession
    key_cols = ["variable", "category"]
    # Slots are numbered from 1, most frequent category first. Slot 0 is reserved for the intercept.
    order_by = (
        [F.desc("n_rows"), *key_cols] if "n_rows" in indicators_df.columns else key_cols
    )
    encoding_df = number_rows(indicators_df, order_by, "slot").select(*key_cols, "slot")
    patterns_df = scratch_table(
        _patterns(profiles_df, encoding_df, variables), "patterns"
    )
    n_rows, n_missing = patterns_df.agg(F.sum("n_rows"), F.sum("n_missing")).first()

    initial_coefs = np.append(
        math.log(n_missing / (n_rows - n_missing)), np.zeros(encoding_df.count())
    )
    coefs = _minimise_loss(_PenalisedLoss(patterns_df, max_passes), initial_coefs)
    coefficients_df = encoding_df.join(_to_coefficients_df(spark, coefs), "slot").drop(
        "slot"
    )
    return scratch_table(
        coefficients_df.union(intercept_only_model(spark, float(coefs[0]))), "model"
    )


def with_probability(df: DataFrame, model_df: DataFrame, output_col: str) -> DataFrame:
    """Add the probability predicted by a materialised model. Null and unseen categories add 0 to the log odds."""
    max_coef_by_variable = dict(
        model_df.groupBy("variable").agg(F.max("coefficient")).collect()
    )
    intercept = max_coef_by_variable.pop(None)
    effects_df = _look_up(df, model_df, sorted(max_coef_by_variable), "coefficient")
    log_odds = F.aggregate("_found", F.lit(intercept), lambda acc, coef: acc + coef)
    return effects_df.withColumn(output_col, 1 / (1 + F.exp(-log_odds))).drop("_found")


def _look_up(
    df: DataFrame, lookup_df: DataFrame, variables: Sequence[str], value_col: str
) -> DataFrame:
    """Add `_found`, an array of `value_col` for each of the row's categories found in the materialised `lookup_df`."""
    df = df.withColumn(
        "_found", F.array().cast(f"array<{dict(lookup_df.dtypes)[value_col]}>")
    )
    cardinalities = dict(lookup_df.groupBy("variable").count().collect())
    for variable in filter(cardinalities.get, variables):
        categories_df = lookup_df.filter(F.col("variable") == variable).selectExpr(
            "category AS _category", f"{value_col} AS _value"
        )
        keyed_df = df.withColumn("_category", F.col(variable).cast("string"))
        if cardinalities[variable] <= _BROADCAST_CATEGORIES:
            joined_df = keyed_df.join(F.broadcast(categories_df), "_category", "left")
        else:
            joined_df = salted_lookup(
                keyed_df,
                categories_df,
                ["_category"],
                spread_by=", ".join(variables),
                how="left",
            )
        df = joined_df.withColumn(
            "_found", F.array_append("_found", F.col("_value"))
        ).drop("_category", "_value")
    return df.withColumn("_found", F.array_compact("_found"))


def _patterns(
    profiles_df: DataFrame, encoding_df: DataFrame, variables: Sequence[str]
) -> DataFrame:
    """Sum `n_rows` and `n_missing` per set of active `slots`, sorted so that later sums are reproducible."""
    return (
        _look_up(profiles_df, encoding_df, variables, "slot")
        .groupBy(F.sort_array("_found").alias("slots"))
        .agg(F.expr("sum(n_rows) AS n_rows"), F.expr("sum(n_missing) AS n_missing"))
        .sortWithinPartitions("slots")
    )


def _to_coefficients_df(spark: SparkSession, coefs: np.ndarray) -> DataFrame:
    return spark.createDataFrame(
        pa.table({"slot": np.arange(len(coefs)), "coefficient": coefs})
    )


@dataclass(frozen=True)
class _LossEvaluation:
    """The loss at `values`, its gradient (`slopes`), and the Hessian's `diagonal` and dense leading `block`."""

    values: np.ndarray
    loss: float
    slopes: np.ndarray
    diagonal: np.ndarray
    block: np.ndarray

    def scaled(self, vector: np.ndarray) -> np.ndarray:
        """Precondition `vector` using the Hessian's dense block and remaining diagonal."""
        n_dense = len(self.block)
        return np.append(
            np.linalg.solve(self.block, vector[:n_dense]),
            vector[n_dense:] / self.diagonal[n_dense:],
        )


class _PenalisedLoss:
    """L2-penalised loss and derivatives over a materialised `patterns_df`, reduced in Spark to a few sums per slot."""

    def __init__(self, patterns_df: DataFrame, max_passes: int):
        self._patterns = patterns_df
        self._max_passes = max_passes
        self._passes = 0

    def at(self, coefs: np.ndarray) -> _LossEvaluation:
        """Evaluate the loss and its derivatives at `coefs`."""
        n_slots = len(coefs)
        n_dense = min(len(coefs), _DENSE_SLOTS)

        def accumulate_batch(sums, slots, log_odds, n_missing, n_present):
            loss_sum, gradient, diagonal, cross_terms = sums
            loss_if_missing = np.logaddexp(0, -log_odds)
            loss_if_present = np.logaddexp(0, log_odds)
            residual = n_present * np.exp(-loss_if_missing) - n_missing * np.exp(
                -loss_if_present
            )
            weight = (n_missing + n_present) * np.exp(
                -loss_if_missing - loss_if_present
            )
            loss_sum += (
                n_missing * loss_if_missing + n_present * loss_if_present
            ).sum()
            block_slots = np.minimum(slots, n_dense)
            for i, active_slots in enumerate(slots):
                np.add.at(gradient, active_slots, residual)
                np.add.at(diagonal, active_slots, weight)
                for other_slots in block_slots[:i]:
                    np.add.at(
                        cross_terms,
                        block_slots[i] * (n_dense + 1) + other_slots,
                        weight,
                    )

        loss_sum, gradient, diagonal, cross_terms = self._summed(
            accumulate_batch, coefs, [1, n_slots + 1, n_slots + 1, (n_dense + 1) ** 2]
        )
        penalty_mask = np.arange(n_slots) > 0
        diagonal, cross_terms = (
            diagonal[:n_slots] + penalty_mask,
            cross_terms.reshape(n_dense + 1, -1)[:n_dense, :n_dense],
        )
        loss = loss_sum[0] + coefs[1:] @ coefs[1:] / 2
        block = cross_terms + cross_terms.T + np.diag(diagonal[:n_dense])
        return _LossEvaluation(
            coefs, loss, gradient[:n_slots] + penalty_mask * coefs, diagonal, block
        )

    def curved(self, evaluation: _LossEvaluation, direction: np.ndarray) -> np.ndarray:
        """Compute the product of the full Hessian at `evaluation` and the vector `direction`."""
        n_slots = len(direction)
        padded_direction = np.append(direction, 0)
        if n_slots == len(evaluation.block):
            return evaluation.block @ direction

        def accumulate_batch(sums, slots, log_odds, n_missing, n_present):
            odds = np.exp(-np.abs(log_odds))
            contribution = (
                (n_missing + n_present)
                * odds
                / (1 + odds) ** 2
                * padded_direction[slots].sum(axis=0)
            )
            for active_slots in slots:
                np.add.at(sums[0], active_slots, contribution)

        (product,) = self._summed(accumulate_batch, evaluation.values, [n_slots + 1])
        return product[:n_slots] + np.append(0, direction[1:])

    def _summed(
        self,
        accumulate_batch: Callable[..., None],
        coefs: np.ndarray,
        sizes: Sequence[int],
    ) -> list[np.ndarray]:
        """Aggregate all patterns in one pass, using `accumulate_batch` to sum into arrays of the given `sizes`.

        The callback receives one column of slots per pattern, padded with a trailing dummy slot whose coefficient is 0.
        """
        if self._passes >= self._max_passes:
            raise ArithmeticError(
                f"The logistic fit did not converge in {self._max_passes} passes"
            )
        self._passes += 1
        padded_coefs = np.append(coefs, 0)
        end_offsets = np.cumsum(sizes)

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(end_offsets[-1])
            for batch in batches:
                lengths = batch["slots"].value_lengths().to_numpy()
                slots = np.full(
                    (lengths.max(initial=0) + 1, len(batch)), len(padded_coefs) - 1
                )
                slots[0] = 0
                slots[1:].T[np.arange(len(slots) - 1) < lengths[:, None]] = (
                    batch["slots"].flatten().to_numpy()
                )
                n_rows, n_missing = (
                    batch[name].to_numpy().astype(float)
                    for name in ("n_rows", "n_missing")
                )
                accumulate_batch(
                    np.split(sums, end_offsets[:-1]),
                    slots,
                    padded_coefs[slots].sum(axis=0),
                    n_missing,
                    n_rows - n_missing,
                )
            nonzero_indices = np.flatnonzero(sums)
            yield pa.record_batch(
                {"place": nonzero_indices, "term": sums[nonzero_indices]}
            )

        sparse_totals = (
            self._patterns.mapInArrow(aggregate_partition, "place long, term double")
            .groupBy("place")
            .sum("term")
            .toArrow()
        )
        totals = np.zeros(end_offsets[-1])
        totals[sparse_totals[0].to_numpy()] = sparse_totals[1].to_numpy()
        return np.split(totals, end_offsets[:-1])


def _minimise_loss(objective: _PenalisedLoss, initial_coefs: np.ndarray) -> np.ndarray:
    """Run Newton's method with backtracking line search until the expected decrease is within rounding error."""
    current = objective.at(initial_coefs)
    while True:
        step = _newton_step(objective, current)
        expected_decrease = -current.slopes @ step
        step_size = 1.0
        if expected_decrease <= _TOLERANCE * current.loss:
            return current.values + step
        while (
            not (candidate := objective.at(current.values + step_size * step)).loss
            <= current.loss - step_size * expected_decrease / 10
        ):
            step_size /= 2
        current = candidate


def _newton_step(objective: _PenalisedLoss, evaluation: _LossEvaluation) -> np.ndarray:
    """Solve for the Newton step by preconditioned conjugate gradients, tightening the tolerance near the optimum."""
    step = np.zeros_like(evaluation.values)
    residual = -evaluation.slopes
    direction = evaluation.scaled(residual)
    error = residual @ direction
    tolerance = error * np.clip(error / evaluation.loss, _TOLERANCE, 0.01)
    while error > tolerance:
        hessian_product = objective.curved(evaluation, direction)
        step_size = error / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        preconditioned = evaluation.scaled(residual)
        error, previous_error = residual @ preconditioned, error
        direction = preconditioned + error / previous_error * direction
    return step
