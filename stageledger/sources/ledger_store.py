"""Storage for the published ledger: numbered CSV versions, each with its lineage and control counts."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageledger.sources.ledger_csv import (
    read_ledger_cells,
    read_ledger_csv,
    read_ledger_header,
    write_ledger_csv,
)
from stageledger.sources.schemas import LEDGER_SCHEMA, require_columns
from stageledger.sources.versions import Version, VersionedFolder

_PART = "ledger"


class LedgerStore(VersionedFolder):
    """The versioned directory that ledger builds publish to and the dashboard reads from."""

    def write_ledger(self, draft: Version, sorted_df: DataFrame) -> None:
        """Write the ledger rows to an uncommitted version."""
        write_ledger_csv(sorted_df, draft.part(_PART))

    def ledger(self, version: int | None = None) -> DataFrame:
        """Read one version (the latest by default) as typed rows. Any extra columns are read as strings."""
        path = self.get(version).part(_PART)
        header = read_ledger_header(self.spark, path)
        require_columns(f"The ledger in {path}", header, LEDGER_SCHEMA)
        return read_ledger_csv(
            self.spark,
            path,
            {name: LEDGER_SCHEMA.get(name, "string") for name in header},
        )

    def csv_folders(self) -> dict[int, str]:
        """Map each committed version number to its CSV directory."""
        return {version.number: version.part(_PART) for version in self.newest_first()}

    def cells(self) -> DataFrame:
        """Read the raw string values of all committed versions into the `ledger_snapshots` schema."""
        self.get()
        version_dfs = (
            read_ledger_cells(self.spark, path, number)
            for number, path in self.csv_folders().items()
        )
        return reduce(DataFrame.union, version_dfs)

    def history(self) -> DataFrame:
        """Read all committed versions as typed rows, with a `ledger_version` column."""
        self.get()
        version_dfs = (
            self.ledger(number).select(
                *LEDGER_SCHEMA, F.lit(number).cast("bigint").alias("ledger_version")
            )
            for number in self.csv_folders()
        )
        return reduce(DataFrame.union, version_dfs)
