"""Identify the collection conditions associated with missing completed assessments at each stage."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageledger.defaults import (
    CONDITIONS,
    DIAGNOSIS_START,
    P_VALUE_THRESHOLD,
    RARE_CATEGORY_ROWS,
)
from stageledger.functions.flags import percent
from stageledger.functions.labels import odds_text, format_p_value
from stageledger.operators.categories import unpivot_categories, chi_square_tests
from stageledger.operators.periods import get_max_timestamp
from stageledger.plans.cohorts import filter_completed, filter_started_between
from stageledger.sources.versions import VersionedFolder
from stageledger.stages import STUDY_STAGES
from stageledger.workspace import checkpoint

# Row filter for each stage. Excluding rows lost upstream isolates a single stage transition.
_STAGE_FILTERS = {
    "in_study_project": "true",
    "in_parquet": "in_study_project = 1",
    "in_scores": "in_parquet = 1",
}


@dataclass(frozen=True)
class DiagnosisScope:
    """Scope of a diagnosis: completed assessments started strictly between `start` and `end`.

    `end` defaults to the ledger's latest start time, truncated to whole seconds. A category is included only if it
    has more than `rare_rows` eligible rows.
    """

    start: datetime | None = DIAGNOSIS_START
    end: datetime | None = None
    stages: Sequence[str] = STUDY_STAGES
    variables: Sequence[str] = CONDITIONS
    rare_rows: int = RARE_CATEGORY_ROWS

    def __post_init__(self) -> None:
        if not self.stages or not set(self.stages) <= set(_STAGE_FILTERS):
            raise ValueError(f"stages must be some of {', '.join(_STAGE_FILTERS)}")

    def ended(self, ledger: DataFrame) -> Self:
        """Return this scope with `end` resolved. Resolving it scans the ledger, so reuse the result across analyses."""
        if self.end:
            return self
        latest_start = get_max_timestamp(ledger, "started_on")
        return replace(self, end=latest_start and latest_start.replace(microsecond=0))

    def cohort(self, ledger: DataFrame) -> DataFrame:
        """Return the completed rows within the time range."""
        return filter_started_between(
            filter_completed(ledger), self.start, self.ended(ledger).end
        )


def loss_waterfall(
    ledger: DataFrame, scope: DiagnosisScope = DiagnosisScope()
) -> DataFrame:
    """Break down the unscored assessments ('total') into the incremental loss at each stage.

    A stage's loss is a difference of totals, so it is negative when enough records skip the previous stage.
    """
    missing_counts = scope.cohort(ledger).selectExpr(
        "count(*) AS cohort_rows",
        *(f"count_if({stage} = 0) AS {stage}" for stage in STUDY_STAGES),
    )
    loss_exprs = [
        f"'{stage}', {stage} - {previous}"
        for previous, stage in zip(("0", *STUDY_STAGES), STUDY_STAGES)
    ]
    steps = missing_counts.selectExpr(
        f"stack(4, 'total', in_scores, {', '.join(loss_exprs)}) AS (step, lost)",
        "cohort_rows",
    )
    return steps.select(
        "step", "lost", percent("lost", "cohort_rows").alias("pct"), "cohort_rows"
    )


def build_missingness_contingency(
    ledger: DataFrame, scope: DiagnosisScope = DiagnosisScope(), by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_missing` and `n_present` per `stage`, `variable` and `category` in a single pass."""
    count_exprs = [
        F.expr(
            f"count_if({_STAGE_FILTERS[stage]} AND {stage} = {flag}) AS {stage}_{flag}"
        )
        for stage in scope.stages
        for flag in (0, 1)
    ]
    stack_args = ", ".join(f"'{stage}', {stage}_0, {stage}_1" for stage in scope.stages)
    return (
        unpivot_categories(scope.cohort(ledger), scope.variables, [*by, *STUDY_STAGES])
        .groupBy(*by, "variable", "category")
        .agg(*count_exprs)
        .selectExpr(
            "*",
            f"stack({len(scope.stages)}, {stack_args}) AS (stage, n_missing, n_present)",
        )
        .filter(f"n_missing + n_present > {scope.rare_rows}")
        .selectExpr(*by, "stage", "variable", "category", "n_missing", "n_present")
    )


def compute_missingness_chi_square(contingency: DataFrame) -> DataFrame:
    """Run a chi-square test of independence between missingness and each variable, per stage."""
    return chi_square_tests(contingency, ["stage", "variable"])


def diagnose_missingness(
    ledger: DataFrame,
    scope: DiagnosisScope = DiagnosisScope(),
    p_cutoff: float = P_VALUE_THRESHOLD,
) -> DataFrame:
    """Compute the `odds` of loss for every category of each variable whose `p_value` is below the cutoff.

    No multiple-testing correction is applied. The odds are null when `n_present` is 0.
    """
    contingency = checkpoint(build_missingness_contingency(ledger, scope))
    # Safe to broadcast: at most one row per stage and variable, regardless of ledger size.
    significant = F.broadcast(
        compute_missingness_chi_square(contingency).filter(F.col("p_value") < p_cutoff)
    )
    return contingency.join(significant, ["stage", "variable"]).selectExpr(
        *contingency.columns, "try_divide(n_missing, n_present) AS odds", "p_value"
    )


def with_display_text(diagnosis: DataFrame) -> DataFrame:
    """Add `odds_text` (one decimal place) and `p_text` (two significant digits)."""
    return diagnosis.withColumns(
        {"odds_text": odds_text("odds"), "p_text": format_p_value("p_value")}
    )


def publish_diagnosis(
    ledger: DataFrame,
    output_dir: str,
    scope: DiagnosisScope = DiagnosisScope(),
    p_cutoff: float = P_VALUE_THRESHOLD,
) -> DataFrame:
    """Publish 'diagnosis' (with display text) and 'losses' for the same time range, and return the diagnosis."""
    scope = scope.ended(ledger)
    output = VersionedFolder(ledger.sparkSession, output_dir)
    version = output.publish_parts(
        {
            "diagnosis": lambda: with_display_text(
                diagnose_missingness(ledger, scope, p_cutoff)
            ),
            "losses": lambda: loss_waterfall(ledger, scope),
        }
    )
    return output.read("diagnosis", [version])


def scan_missingness_by_study(
    ledger: DataFrame, scope: DiagnosisScope = DiagnosisScope()
) -> DataFrame:
    """Run the chi-square tests within each study to avoid confounding by differences between studies.

    `worst_category` has the highest missing rate, with ties broken by the smallest category value.
    """
    contingency = build_missingness_contingency(ledger, scope, by=["study_id"]).filter(
        "study_id IS NOT NULL"
    )
    worst_category = F.expr(
        "min(struct(-n_missing / (n_missing + n_present) AS rank, category)).category AS worst_category"
    )
    test_results = chi_square_tests(
        contingency, ["study_id", "stage", "variable"], worst_category
    ).filter("dof > 0")
    return test_results.selectExpr("* EXCEPT (worst_category)", "worst_category")
