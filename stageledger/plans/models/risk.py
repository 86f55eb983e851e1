"""Predict the probability that a record in Parquet stays unscored, using its collection conditions as features."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageledger.defaults import CONDITIONS, RARE_CATEGORY_ROWS
from stageledger.operators.categories import category_totals
from stageledger.operators.logistic import (
    intercept_only_model,
    fit_logistic,
    with_probability,
)
from stageledger.plans.diagnostics.profiles import (
    filter_due_for_scoring,
    build_missingness_profiles,
)
from stageledger.sources.versions import VersionedFolder

# A category gets a coefficient only if its missing rate differs from the overall rate by more than this many standard
# errors. Thousands of session instances would otherwise add mostly noise. Every study gets a coefficient, with no
# limit on their number.
MIN_STANDARD_ERRORS = 3

_PART = "risk_model"


def with_holdout_flag(ledger: DataFrame) -> DataFrame:
    """Flag about 20% of rows as `held_out`: those whose `started_on` is in the first 12 seconds of a minute."""
    return ledger.withColumn(
        "held_out", F.expr("coalesce(pmod(unix_seconds(started_on), 60) < 12, false)")
    )


def train_risk_model(
    training: DataFrame,
    model_dir: str,
    variables: Sequence[str] = CONDITIONS,
    min_standard_errors: float = MIN_STANDARD_ERRORS,
) -> None:
    """Fit a ridge logistic regression to the `training` ledger rows and save it with its category encoding."""
    profiles = build_missingness_profiles(training, variables)
    base_rate = (profiles.n_missing + 1) / (profiles.n_rows + 2)
    if profiles.has_both_outcomes:
        abs_z_score = f"abs(n_missing - n_rows * {base_rate}D) / sqrt(n_rows * {base_rate * (1 - base_rate)}D)"
        indicators = category_totals(profiles.table, variables).filter(
            f"variable = 'study_id' OR n_rows > {RARE_CATEGORY_ROWS} AND {abs_z_score} > {min_standard_errors}"
        )
        model = fit_logistic(profiles.table, indicators, variables)
    else:
        model = intercept_only_model(
            training.sparkSession, math.log(base_rate / (1 - base_rate))
        )
    VersionedFolder(training.sparkSession, model_dir).publish(_PART, model)


def score_risk(ledger: DataFrame, model_dir: str) -> DataFrame:
    """Return the rows due for scoring, with `is_missing` and the `risk` predicted by the latest saved model."""
    model = VersionedFolder(ledger.sparkSession, model_dir).read(_PART)
    return with_probability(
        filter_due_for_scoring(ledger).withColumn(
            "is_missing", F.expr("1 - in_scores")
        ),
        model,
        "risk",
    )


def train_and_score_risk(ledger: DataFrame, model_dir: str) -> DataFrame:
    """Train on the non-holdout rows, then apply the saved model to both the training and holdout sets."""
    flagged_ledger = with_holdout_flag(ledger)
    train_risk_model(flagged_ledger.filter("NOT held_out"), model_dir)
    return score_risk(flagged_ledger, model_dir).select(
        "line_id", "held_out", "is_missing", "risk"
    )
