"""Identify the devices, app versions and assessments associated with loss between completion and the parent export.

The ledger gets these conditions from the export, so they are missing for lost rows. They are imputed from exported
donor rows: device columns from the participant's nearest upload in time, and assessment columns from any
participant's upload of the same scheduled instance.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageledger.operators.categories import unpivot_categories, chi_square_tests
from stageledger.operators.joins import salted_lookup
from stageledger.operators.ordering import find_preceding_values
from stageledger.plans.diagnostics.missingness import DiagnosisScope
from stageledger.sources.snapshots import is_scorable
from stageledger.workspace import scratch_table

DEVICE_COLUMNS = ("app_version", "device_name", "os_name", "os_version")
ASSESSMENT_COLUMNS = ("assessment_id", "session_guid")
VARIABLES = (*DEVICE_COLUMNS, *ASSESSMENT_COLUMNS, "study_id", "client_time_zone")

_PARTICIPANT_KEY = ("study_id", "external_id")


def diagnose_upload_loss(
    full_ledger: DataFrame, scope: DiagnosisScope = DiagnosisScope()
) -> DataFrame:
    """Count unexported and exported completed assessments per category in the time range, excluding rare categories.

    `full_ledger` is a single version including its non-scorable assessments, which serve only as imputation donors.
    `odds` is null when nothing was exported, and `p_value` is null when the variable cannot be tested.
    """
    columns = (
        "line_id",
        "was_completed",
        "in_parent",
        "started_on",
        "external_id",
        "instance_guid",
        *VARIABLES,
    )
    ledger = scratch_table(
        full_ledger.selectExpr(*columns, "unix_micros(started_on) AS time"),
        "typed-ledger",
    )
    cohort = scope.cohort(ledger.filter(is_scorable()))
    imputed = impute_conditions(
        cohort.filter("in_parent = 0"), ledger.filter("in_parent = 1")
    )
    eligible_rows = cohort.filter("in_parent = 1").unionByName(
        imputed.filter(is_scorable())
    )

    counts = scratch_table(
        unpivot_categories(eligible_rows, VARIABLES, ["in_parent"])
        .groupBy("variable", "category")
        .agg(
            F.expr("count_if(in_parent = 0) AS n_missing"),
            F.expr("count_if(in_parent = 1) AS n_present"),
        )
        .filter(f"n_missing + n_present > {scope.rare_rows}"),
        "loss-counts",
    )
    # Safe to broadcast: at most one row per variable.
    test_results = F.broadcast(chi_square_tests(counts, ["variable"]))
    joined = counts.join(test_results, "variable", "left")
    return joined.selectExpr(
        *counts.columns, "try_divide(n_missing, n_present) AS odds", "p_value"
    )


def impute_conditions(lost_rows: DataFrame, donors: DataFrame) -> DataFrame:
    """Overwrite device and assessment columns with donor values, or nulls if unmatched. Lowest `line_id` wins ties."""
    devices = scratch_table(
        _find_nearest_devices(lost_rows, donors), "borrowed-devices"
    )
    with_device = salted_lookup(
        lost_rows.drop(*DEVICE_COLUMNS, *ASSESSMENT_COLUMNS),
        devices,
        [*_PARTICIPANT_KEY, "time"],
        "line_id",
        "left",
    )
    assessments = _get_first_donors(
        donors.dropna(subset=list(ASSESSMENT_COLUMNS)),
        ["instance_guid"],
        ASSESSMENT_COLUMNS,
    ).drop("line_id")
    return salted_lookup(
        scratch_table(with_device, "lost"),
        assessments,
        ["instance_guid"],
        "line_id",
        "left",
    )


def _get_first_donors(
    donors: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    first_donors = (
        donors.dropna(subset=key)
        .groupBy(*key)
        .agg(F.min(F.struct("line_id", *columns)).alias("first"))
    )
    return scratch_table(first_donors.select(*key, "first.*"), "lenders")


def _find_nearest_devices(lost_rows: DataFrame, donors: DataFrame) -> DataFrame:
    """Find the device of the nearest donor, earlier or later, for each participant and `time` in `lost_rows`.

    The forward as-of lookup is a backward lookup on negated time. Lost rows are never joined to all of their
    participant's uploads.
    """
    join_key = [*_PARTICIPANT_KEY, "time"]
    candidates = _get_first_donors(donors, join_key, DEVICE_COLUMNS)

    def explode_directions(df: DataFrame, offset: int) -> DataFrame:
        exploded = df.selectExpr(*join_key, "explode(array(1, -1)) AS direction")
        return exploded.withColumn("place", F.expr(f"direction * time + {offset}"))

    matches = find_preceding_values(
        explode_directions(lost_rows, 1),
        explode_directions(candidates, 0),
        [*_PARTICIPANT_KEY, "direction"],
        "place",
        "offered",
    )
    nearest_times = matches.dropna().selectExpr(
        *_PARTICIPANT_KEY,
        "direction * (place - 1) AS asked",
        "direction * offered AS time",
    )
    return (
        salted_lookup(
            scratch_table(nearest_times, "nearest-times"),
            candidates,
            join_key,
            spread_by="asked",
        )
        .groupBy(*_PARTICIPANT_KEY, "asked")
        .agg(
            F.min(
                F.struct(
                    F.abs(F.col("time") - F.col("asked")), "line_id", *DEVICE_COLUMNS
                )
            ).alias("nearest")
        )
        .selectExpr(
            *_PARTICIPANT_KEY,
            "asked AS time",
            *(f"nearest.{name}" for name in DEVICE_COLUMNS),
        )
    )
