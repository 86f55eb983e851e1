"""A delta-encoded archive of ledger versions that stores unchanged rows once and can reconstruct any version.

Nearly all rows are unchanged between versions, so only changes are stored. For each distinct row, the archive records
every version at which its count (`copies`) changes, along with its content unless the count drops to zero. Adding a
version is append-only.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stageledger.errors import UnknownVersionError, VersionConflictError
from stageledger.operators.screening import split_by_bloom_filter
from stageledger.plans.history.changes import format_version_array
from stageledger.sources.schemas import (
    SNAPSHOT_COLUMNS,
    SNAPSHOT_TIMESTAMP_COLUMNS,
    TYPED_SNAPSHOT_SCHEMA,
    to_ddl,
)
from stageledger.sources.snapshots import cast_cells
from stageledger.sources.versions import VersionedFolder
from stageledger.workspace import create_small_df

_CONTENT_SCHEMA = to_ddl(
    {name: TYPED_SNAPSHOT_SCHEMA[name] for name in SNAPSHOT_COLUMNS}
)
_CHANGES_SCHEMA = (
    f"digest binary, since bigint, copies bigint, content struct<{_CONTENT_SCHEMA}>"
)


class LedgerArchive:
    """The archive stored under `root`. A row's content is its typed columns, excluding line and version numbers."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._additions = VersionedFolder(spark, root, label="addition")

    def versions(self) -> list[int]:
        """Return the archived version numbers in ascending order."""
        return sorted(
            version for (version,) in self._read("versions", "number bigint").collect()
        )

    def add(self, cells: DataFrame, versions: Sequence[int]) -> list[int]:
        """Archive the given `versions` of `cells` (raw or typed), skipping existing ones, and return those added.

        New versions must be later than all archived versions, and are published atomically.
        """
        archived_versions = self.versions()
        new_versions = sorted(set(versions).difference(archived_versions))
        if not new_versions:
            return new_versions
        if archived_versions and new_versions[0] < archived_versions[-1]:
            raise VersionConflictError(
                f"Version {new_versions[0]} cannot be archived after version {archived_versions[-1]}"
            )
        parts = {
            "changes": lambda: self._changes(
                cast_cells(cells).filter(F.col("snapshot_version").isin(new_versions)),
                new_versions,
            ),
            "versions": lambda: create_small_df(
                self._spark, [(version,) for version in new_versions], "number bigint"
            ),
        }
        self._additions.publish_parts(parts)
        return new_versions

    def spans(self) -> DataFrame:
        """Return each distinct row with the maximal version ranges over which its number of `copies` is constant."""
        version_array = format_version_array(self.versions())
        next_change = F.lead("since").over(
            Window.partitionBy("digest").orderBy("since")
        )
        last_version = f"try_element_at({version_array}, int(coalesce(array_position({version_array}, until), 0)) - 1)"
        changes = self._read("changes", _CHANGES_SCHEMA).withColumn(
            "short_digest", F.xxhash64("digest")
        )
        # A row with a single change is valid through the latest version, so it can skip the window shuffle.
        repeated_digests = changes.groupBy("short_digest").count().filter("count > 1")
        possibly_changed, unchanged = split_by_bloom_filter(
            changes, repeated_digests, ["short_digest"]
        )
        return (
            possibly_changed.withColumn("until", next_change)
            .unionByName(unchanged, allowMissingColumns=True)
            .filter("copies > 0")
            .selectExpr(
                "since AS first_version",
                f"{last_version} AS last_version",
                "copies",
                "content.*",
            )
        )

    def contents(self, version: int) -> DataFrame:
        """Reconstruct the rows of an archived version, including duplicates."""
        if version not in self.versions():
            raise UnknownVersionError(f"Ledger version {version} is not archived")
        active_spans = self.spans().filter(
            f"{version} BETWEEN first_version AND last_version"
        )
        return active_spans.withColumn(
            "copy", F.expr("explode(sequence(1L, copies))")
        ).selectExpr(*SNAPSHOT_COLUMNS)

    def _changes(self, df: DataFrame, versions: Sequence[int]) -> DataFrame:
        """Compute the changes in each row's count across the new `versions`, starting from the last archived state."""
        transitions = f"transform({format_version_array(versions)}, (number, at) -> (number, series[at + 1], series[at]))"
        return (
            self._series(df, versions)
            .selectExpr(
                "digest", "content", f"inline({transitions}) AS (since, copies, before)"
            )
            .filter("copies != before")
            .selectExpr(
                "digest", "since", "copies", "if(copies > 0, content, NULL) AS content"
            )
        )

    def _series(self, df: DataFrame, versions: Sequence[int]) -> DataFrame:
        """Return each `digest` and `content` with a `series` of counts: the last archived count, then one per version.

        One aggregation counts all versions, so a task shuffles each distinct row once however many versions contain it.
        """
        counts = [
            F.count_if(F.col("snapshot_version") == version) for version in versions
        ]
        content = F.struct(*SNAPSHOT_COLUMNS).alias("content")
        if self._additions.latest() is None:
            # With no archived digests to match, aggregate first to avoid hashing duplicates and shuffling digests.
            aggregated = df.groupBy(*SNAPSHOT_COLUMNS).agg(
                F.array(F.lit(0), *counts).alias("series")
            )
            return aggregated.select(_hash_content(), content, "series")
        return (
            df.select(_hash_content(), content, "snapshot_version")
            .unionByName(
                self._read("changes", _CHANGES_SCHEMA).drop("content"),
                allowMissingColumns=True,
            )
            .groupBy("digest")
            .agg(
                F.expr("first(content, true) AS content"),
                F.array(F.expr("coalesce(max_by(copies, since), 0)"), *counts).alias(
                    "series"
                ),
            )
        )

    def _read(self, part: str, schema: str) -> DataFrame:
        additions = list(self._additions.newest_first())
        return (
            self._additions.read(part, additions, schema)
            if additions
            else self._spark.createDataFrame([], schema)
        )


def _hash_content() -> Column:
    values = (
        f"unix_micros({name}) AS {name}" if name in SNAPSHOT_TIMESTAMP_COLUMNS else name
        for name in SNAPSHOT_COLUMNS
    )
    return F.expr(f"unhex(sha2(to_json(struct({', '.join(values)})), 256)) AS digest")
