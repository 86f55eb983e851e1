"""Versioned output storage with the directory layout ``root/version=N/run=ID/part=NAME``.

Each run writes to its own directory and finishes by creating an empty commit marker. Readers see only committed runs,
so an interrupted run exposes no partial output and can be retried. Nothing is renamed, overwritten or deleted, which
makes this as safe on an object store as on a file system. Assumes a single writer per root.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stageledger.errors import UnknownVersionError, VersionConflictError
from stageledger.sources.filesystem import FileSystem
from stageledger.workspace import PARQUET_CODEC, run_concurrently

_COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class Version:
    """The output of one run: a set of named parts that are committed atomically."""

    number: int
    path: str
    tags: tuple[str, ...] = ()

    def part(self, name: str) -> str:
        """Return the path of the named part."""
        return f"{self.path}/part={name}"

    def write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a part as Parquet. Large partitions are split across tasks, and small ones get a single file."""
        if partition_by:
            rows = rows.hint("rebalance", *partition_by)
        rows.write.parquet(
            self.part(name), partitionBy=list(partition_by), compression=PARQUET_CODEC
        )


class VersionedFolder:
    """Versioned storage under `root`. `label` is the version partition column, and numbering starts at `first`."""

    def __init__(
        self, spark: SparkSession, root: str, label: str = "version", first: int = 1
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.label = label
        self._first = first
        self._files = FileSystem(spark, self.root)

    def find(self, number: int) -> Version | None:
        """Return the committed version with this number, or None if there is none."""
        for run_path in self._files.partitions(
            f"{self.root}/{self.label}={number}", "run"
        ).values():
            for file_name in self._files.names(run_path):
                marker, *tags = file_name.split(".")
                if marker == _COMMIT_MARKER:
                    return Version(number, run_path, tuple(tags))
        return None

    def newest_first(self) -> Iterator[Version]:
        """Iterate lazily over committed versions in descending order."""
        numbers = sorted(
            map(int, self._files.partitions(self.root, self.label)), reverse=True
        )
        return filter(None, map(self.find, numbers))

    def following(self, number: int) -> Iterator[Version]:
        """Iterate over consecutive committed versions after `number`, without listing the root directory."""
        return takewhile(bool, map(self.find, count(number + 1)))

    def has_part(self, version: Version, name: str) -> bool:
        """Return whether `version` contains the named part."""
        return f"part={name}" in self._files.names(version.path)

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return next(self.newest_first(), None)

    def get(self, number: int | None = None) -> Version:
        """Return a committed version, defaulting to the latest. Raises `UnknownVersionError` if not found."""
        version = self.latest() if number is None else self.find(number)
        if version is None:
            description = "version" if number is None else f"version {number}"
            raise UnknownVersionError(f"{self.root} holds no finished {description}")
        return version

    def draft(self, number: int | None = None) -> Version:
        """Return a draft version, defaulting to the next number. It is not visible to readers until `commit`."""
        if number is None:
            latest = self.latest()
            number = latest.number + 1 if latest else self._first
        return Version(number, f"{self.root}/{self.label}={number}/run={uuid.uuid4()}")

    def commit(self, draft: Version, tags: Sequence[str] = ()) -> Version:
        """Commit a draft, making it visible to readers. `tags` are short labels appended to the marker file name."""
        if self.find(draft.number):
            raise VersionConflictError(
                f"{self.root} already holds version {draft.number}"
            )
        self._files.touch(f"{draft.path}/{'.'.join((_COMMIT_MARKER, *tags))}")
        return replace(draft, tags=tuple(tags))

    def store(
        self,
        draft: Version,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write `rows` as a part of `draft` and read them back from storage."""
        draft.write(name, rows, partition_by)
        return self.read(name, [draft], rows.schema)

    def publish(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write and commit `rows` as the only part of the next version, and return the stored DataFrame."""
        draft = self.draft()
        stored_df = self.store(draft, name, rows, partition_by)
        self.commit(draft)
        return stored_df

    def publish_parts(
        self,
        part_builders: Mapping[str, Callable[[], DataFrame]],
        number: int | None = None,
    ) -> Version:
        """Build and write parts concurrently, then commit them as one version, defaulting to the next number."""
        draft = self.draft(number)

        def write_part(name: str) -> None:
            draft.write(name, part_builders[name]())

        run_concurrently(
            self.spark, (partial(write_part, name) for name in part_builders)
        )
        return self.commit(draft)

    def read(
        self,
        name: str,
        versions: Iterable[Version] | None = None,
        schema: StructType | str | None = None,
    ) -> DataFrame:
        """Read a Parquet part from the latest version, or from the given `versions` as a single DataFrame.

        Include the `label` partition column in `schema` to get each row's version number. `schema` is required for a
        partitioned part that may be empty, since there would be no files to infer it from.
        """
        paths = [
            version.part(name)
            for version in ([self.get()] if versions is None else versions)
        ]
        if not paths:
            raise UnknownVersionError(f"{self.root} holds no finished version")
        if schema is None and len(paths) == 1:
            return self.spark.read.parquet(*paths)
        reader = self.spark.read.option("basePath", self.root)
        if schema is None:
            return reader.parquet(*paths).drop(self.label, "run", "part")
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        quoted_columns = (
            f"`{column.replace('`', '``')}`" for column in struct_type.names
        )
        return reader.schema(struct_type).parquet(*paths).selectExpr(*quoted_columns)
