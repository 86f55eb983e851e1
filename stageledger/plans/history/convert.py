"""Convert the ledger's CSV history into one typed table partitioned by version, handling its schema change."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stageledger.defaults import FIRST_COMPARABLE_VERSION
from stageledger.plans.history.trend import TREND_PART, build_trend_aggregates
from stageledger.sources.ledger_csv import read_ledger_cells
from stageledger.sources.schemas import TYPED_SNAPSHOT_SCHEMA, to_ddl
from stageledger.sources.snapshots import load_history
from stageledger.sources.versions import VersionedFolder
from stageledger.workspace import run_concurrently

_PART = "rows"


class TypedHistory:
    """All ledger versions as Parquet, with the `load_snapshot` schema. Every analysis can read it directly."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self.versions = VersionedFolder(spark, root, label="snapshot_version")

    def convert(
        self, csv_dirs: Mapping[int, str], first_version: int = FIRST_COMPARABLE_VERSION
    ) -> list[int]:
        """Convert the versions missing from the table, each using its own CSV header, and return their numbers.

        Each version is committed independently, so an interrupted run loses only the versions in progress.
        """
        eligible_versions = [
            version for version in sorted(csv_dirs) if version >= first_version
        ]
        missing_versions = [
            version
            for version in eligible_versions
            if self.versions.find(version) is None
        ]
        run_concurrently(
            self._spark,
            (
                partial(self._convert, version, csv_dirs[version])
                for version in missing_versions
            ),
        )
        return missing_versions

    def read(self) -> DataFrame:
        """Read all converted versions. Filtering on `snapshot_version` enables partition pruning."""
        schema = StructType.fromDDL(to_ddl(TYPED_SNAPSHOT_SCHEMA))
        committed = list(self.versions.newest_first())
        return (
            self.versions.read(_PART, committed, schema)
            if committed
            else self._spark.createDataFrame([], schema)
        )

    def _convert(self, version: int, csv_dir: str) -> None:
        draft = self.versions.draft(version)
        typed_rows = load_history(
            read_ledger_cells(self._spark, csv_dir, version), version
        )
        stored_rows = self.versions.store(
            draft, _PART, typed_rows.drop("snapshot_version")
        )
        by_version = stored_rows.groupBy(
            F.lit(version).cast("bigint").alias("snapshot_version")
        )
        draft.write(TREND_PART, by_version.agg(*build_trend_aggregates()))
        self.versions.commit(draft)


def history_summary(history: DataFrame) -> DataFrame:
    """Compute control totals per version to reconcile a conversion with its source."""
    return history.groupBy("snapshot_version").agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(was_completed) AS n_tracked"),
        F.expr("count_if(in_scores = 1) AS n_scores"),
        F.expr("count(event_timestamp) AS n_event_times"),
        F.expr("count(DISTINCT record_id) AS n_records"),
        F.expr("max(event_timestamp) AS last_event"),
    )
