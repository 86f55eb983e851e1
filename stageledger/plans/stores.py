"""A common read interface for ledgers from a full build, incremental merge, converted history or snapshot table."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageledger.defaults import FIRST_COMPARABLE_VERSION
from stageledger.errors import UnknownVersionError
from stageledger.plans.history.convert import TypedHistory
from stageledger.plans.history.trend import (
    TREND_PART,
    snapshot_trend,
    compute_trend_from_counts,
)
from stageledger.plans.ledger.incremental import IncrementalLedger
from stageledger.sources.ledger_csv import read_ledger_cells
from stageledger.sources.ledger_store import LedgerStore
from stageledger.sources.schemas import SNAPSHOT_STRING_COLUMNS, TABLE_SCHEMAS
from stageledger.sources.snapshots import (
    is_scorable,
    load_version,
    resolve_version,
    cast_cells,
)
from stageledger.sources.versions import VersionedFolder
from stageledger.workspace import scratch_table


@dataclass(frozen=True)
class StoredLedger:
    """One `version` of the ledger at `location`. `rows` matches the output of `load_snapshot`, plus any extra columns.

    `trend` returns the recovery trend across all versions at that location. `is_typed` is true if the rows are stored
    in a typed format and can be read without string parsing.
    """

    location: str
    version: int | None
    rows: DataFrame
    trend: Callable[[], DataFrame]
    is_typed: bool = False


def load_ledger_from_cells(
    snapshots: DataFrame,
    version: int | None = None,
    first_trend_version: int = FIRST_COMPARABLE_VERSION,
    location: str = "ledger_snapshots",
) -> StoredLedger:
    """Load one version (the latest by default) from a table of all snapshots, with either string or typed columns."""
    version = resolve_version(snapshots, version)
    trend_fn = partial(snapshot_trend, snapshots, first_trend_version)
    return StoredLedger(location, version, load_version(snapshots, version), trend_fn)


def open_ledger(
    spark: SparkSession, location: str, version: int | None = None
) -> StoredLedger:
    """Open one ledger version (the latest by default) written to `location` by a build, merge or conversion.

    Access is read-only. Raises `UnknownVersionError` if there is no such committed ledger, and `SchemaError` if the
    ledger is missing a required column.
    """
    if (store := LedgerStore(spark, location)).latest():
        return _open_built_ledger(store, store.get(version).number)
    if (incremental := IncrementalLedger(spark, location)).exists():
        if version not in (None, incremental.version()):
            raise UnknownVersionError(
                f"{location} holds only the merged version {incremental.version()}"
            )
        return _open_incremental_ledger(incremental, location)
    if (typed_history := TypedHistory(spark, location)).versions.latest():
        history = typed_history.read()
        version = resolve_version(history, version)
        trend_fn = partial(
            _load_stored_trend, typed_history.versions, typed_history.read
        )
        return StoredLedger(
            location, version, load_version(history, version), trend_fn, is_typed=True
        )
    raise UnknownVersionError(f"{location} holds no finished ledger")


def _open_built_ledger(store: LedgerStore, version: int) -> StoredLedger:
    raw_df = read_ledger_cells(
        store.spark, store.csv_folders()[version], version, all_columns=True
    )
    df = cast_cells(
        raw_df,
        [
            name
            for name in raw_df.columns
            if name not in TABLE_SCHEMAS["ledger_snapshots"]
        ],
    )
    return StoredLedger(
        store.root,
        version,
        df.filter(is_scorable()),
        partial(_load_stored_trend, store, store.cells),
    )


def _open_incremental_ledger(ledger: IncrementalLedger, location: str) -> StoredLedger:
    version = ledger.version()
    columns = {name: F.col(name).cast("string") for name in SNAPSHOT_STRING_COLUMNS}
    columns |= {
        "line_id": F.monotonically_increasing_id(),
        "snapshot_version": F.lit(version).cast("bigint"),
    }
    # Materialize so that every consumer sees the same `line_id` values.
    df = scratch_table(ledger.read().withColumns(columns), "merged-ledger")
    trend_fn = partial(snapshot_trend, df, version)
    return StoredLedger(
        location, version, df.filter(is_scorable()), trend_fn, is_typed=True
    )


def _load_stored_trend(
    store: VersionedFolder, all_rows: Callable[[], DataFrame]
) -> DataFrame:
    """Build the trend from each version's precomputed counts. Only versions without counts need a full scan."""
    versions = list(store.newest_first())
    count_paths = {
        version.number: version.part(TREND_PART)
        for version in versions
        if store.has_part(version, TREND_PART)
    }
    trends = (
        [compute_trend_from_counts(store.spark.read.parquet(*count_paths.values()))]
        if count_paths
        else []
    )
    if to_scan := [
        version.number for version in versions if version.number not in count_paths
    ]:
        trends.append(
            snapshot_trend(
                all_rows().filter(F.col("snapshot_version").isin(to_scan)), min(to_scan)
            )
        )
    return reduce(DataFrame.union, trends)
