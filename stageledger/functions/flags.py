"""Column expressions over the stage flags of a ledger row."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stageledger.stages import COUNT_COLUMN, DELIVERY_STAGES, STAGES


def flag_pattern(stages: Sequence[str] = STAGES) -> Column:
    """Concatenate the stage flags into a string such as '?1110', using '?' for null."""
    return F.expr(" || ".join(f"coalesce(string({stage}), '?')" for stage in stages))


def first_missing_stage() -> Column:
    """Return the first delivery stage that a row has not reached, or null if it has reached them all."""
    return F.expr(
        "CASE "
        + " ".join(f"WHEN {stage} = 0 THEN '{stage}'" for stage in DELIVERY_STAGES)
        + " END"
    )


def has_skipped_stage(stages: Sequence[str] = DELIVERY_STAGES) -> Column:
    """Return true when a row is missing from one stage but present in a later one."""
    return F.expr(
        " OR ".join(
            f"{stage} < {next_stage}" for stage, next_stage in zip(stages, stages[1:])
        )
    )


def stage_counts(condition: str = "true") -> list[Column]:
    """Build the aggregates `n_completed` through `n_scores`, counting each stage's rows that match `condition`."""
    return [
        F.expr(f"count_if(({condition}) AND {stage} = 1) AS {COUNT_COLUMN[stage]}")
        for stage in STAGES
    ]


def percent(numerator: str, denominator: str) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is 0."""
    return F.expr(f"try_divide(100D * {numerator}, {denominator})")
