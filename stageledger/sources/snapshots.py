"""Load ledger snapshots and cast their raw string columns to the typed schema used by all analyses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stageledger.defaults import FIRST_COMPARABLE_VERSION, UNSCORED_ASSESSMENTS
from stageledger.errors import UnknownVersionError
from stageledger.functions.times import parse_iso_timestamp
from stageledger.sources.schemas import (
    SNAPSHOT_TIMESTAMP_COLUMNS,
    TYPED_SNAPSHOT_SCHEMA,
    checked,
    require_columns,
)
from stageledger.sources.tables import read_table
from stageledger.stages import DELIVERY_STAGES


def is_scorable(unscored: Sequence[str] = UNSCORED_ASSESSMENTS) -> Column:
    """Return a predicate excluding `unscored` assessments. Null assessment IDs indicate lost records and are kept."""
    return ~F.coalesce(F.col("assessment_id").isin(*unscored), F.lit(False))


def cast_cells(snapshots: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Cast the flag and timestamp columns of batch or streaming snapshots, leaving other strings unchanged.

    Columns outside the snapshot schema are dropped unless listed in `extra_columns`. Casting is skipped for input
    that is already typed, so every function in this module accepts both raw and typed snapshots.
    """
    if dict(snapshots.dtypes).get("in_parent") == "int":
        require_columns(
            "The typed ledger",
            snapshots.columns,
            [*TYPED_SNAPSHOT_SCHEMA, *extra_columns],
        )
        return snapshots.selectExpr(*TYPED_SNAPSHOT_SCHEMA, *extra_columns)
    # Flags were stored as '1.0' if the column contained nulls, and as '1' otherwise.
    is_set = "IN ('1', '1.0')"
    cast_exprs = {
        stage: F.expr(f"if({stage} {is_set}, 1, 0)") for stage in DELIVERY_STAGES
    }
    cast_exprs["was_completed"] = F.expr(
        f"CASE WHEN was_completed {is_set} THEN 1 WHEN was_completed IN ('0', '0.0') THEN 0 END"
    )
    cast_exprs |= {
        name: parse_iso_timestamp(name) for name in SNAPSHOT_TIMESTAMP_COLUMNS
    }
    return (
        checked(snapshots, "ledger_snapshots")
        .withColumn(
            "event_timestamp", F.expr("coalesce(event_timestamp_x, event_timestamp)")
        )
        .withColumns(cast_exprs)
        .selectExpr(*TYPED_SNAPSHOT_SCHEMA, *extra_columns)
    )


def list_stored_versions(
    snapshots: DataFrame, first: int | None = FIRST_COMPARABLE_VERSION
) -> list[int]:
    """Return the sorted version numbers from `first` onward, or all if it is None. Each past build has one."""
    versions = (
        version
        for (version,) in snapshots.select("snapshot_version").distinct().collect()
    )
    return sorted(version for version in versions if first is None or version >= first)


def resolve_version(snapshots: DataFrame, version: int | None = None) -> int | None:
    """Check that `version` exists and return it. Defaults to the latest version, or None if there are none."""
    if version is None:
        return snapshots.selectExpr("max(snapshot_version)").collect()[0][0]
    if snapshots.filter(F.col("snapshot_version") == version).isEmpty():
        raise UnknownVersionError(f"Ledger version {version} is not stored")
    return version


def load_version(
    snapshots: DataFrame,
    version: int | None,
    unscored: Sequence[str] = UNSCORED_ASSESSMENTS,
) -> DataFrame:
    """Return the typed rows for a version from `resolve_version`, excluding `unscored` assessments."""
    return cast_cells(snapshots).filter(
        (F.col("snapshot_version") == version) & is_scorable(unscored)
    )


def load_snapshot(
    snapshots: DataFrame,
    version: int | None = None,
    unscored: Sequence[str] = UNSCORED_ASSESSMENTS,
) -> DataFrame:
    """Load one ledger version, defaulting to the latest. Raises on an unknown version or a missing column."""
    require_columns("ledger_snapshots", snapshots.columns, ["snapshot_version"])
    return load_version(snapshots, resolve_version(snapshots, version), unscored)


def load_history(
    snapshots: DataFrame,
    first: int = FIRST_COMPARABLE_VERSION,
    unscored: Sequence[str] = UNSCORED_ASSESSMENTS,
) -> DataFrame:
    """Load all versions from `first` onward, with the same casting and filtering as `load_snapshot`."""
    return cast_cells(snapshots).filter(
        (F.col("snapshot_version") >= first) & is_scorable(unscored)
    )


def read_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw, uncast rows of all ledger snapshots."""
    return read_table(spark, data_dir, "ledger_snapshots")


def read_latest_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest ledger snapshot as typed rows. This is the input to every dashboard query."""
    return load_snapshot(read_cells(spark, data_dir))
