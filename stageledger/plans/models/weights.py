"""Nonresponse weights that make scored records representative of all completed assessments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageledger.operators.joins import salted_lookup
from stageledger.operators.raking import rake
from stageledger.plans.cohorts import filter_completed

MARGINS = ("study_id", "assessment_id", "os_name")


def compute_nonresponse_weights(
    ledger: DataFrame, margins: Sequence[str] = MARGINS, n_iterations: int = 20
) -> DataFrame:
    """Return each scored row with an untrimmed `weight`, raked to the completed-assessment totals of `margins`."""
    completed = filter_completed(ledger).dropna(subset=list(margins))
    cells = completed.groupBy(*margins).agg(
        F.expr("count(*) AS population"), F.expr("count_if(in_scores = 1) AS sampled")
    )
    scored = completed.filter("in_scores = 1").select("line_id", *margins)
    return salted_lookup(
        scored, rake(cells, margins, n_iterations), margins, spread_by="line_id"
    )
