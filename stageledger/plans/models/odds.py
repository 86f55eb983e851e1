"""Adjusted odds ratios: each condition's effect on score missingness, controlling for the others."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageledger.defaults import RARE_CATEGORY_ROWS
from stageledger.operators.categories import category_totals
from stageledger.operators.logistic import intercept_only_model, fit_logistic
from stageledger.plans.diagnostics.profiles import build_missingness_profiles
from stageledger.workspace import scratch_table

COVARIATES = ("study_id", "assessment_id", "app_version", "os_version", "device_name")


def estimate_adjusted_odds_ratios(
    ledger: DataFrame, variables: Sequence[str] = COVARIATES
) -> DataFrame:
    """Estimate the `odds_ratio` of each non-rare category from one ridge logistic regression on all `variables`.

    The result is empty unless there are both scored and unscored rows.
    """
    profiles = build_missingness_profiles(ledger, variables, merged=True)
    totals = category_totals(profiles.table, variables)
    common_categories = scratch_table(
        totals.filter(f"n_rows > {RARE_CATEGORY_ROWS}"), "common-categories"
    )
    if profiles.has_both_outcomes:
        model = fit_logistic(profiles.table, common_categories, variables)
    else:
        model = intercept_only_model(ledger.sparkSession, 0.0)
    coefficients = common_categories.join(model, ["variable", "category"])
    return coefficients.withColumn("odds_ratio", F.exp("coefficient")).drop(
        "coefficient"
    )
