"""Log-structured tables that are updated in small incremental batches instead of being rewritten each time."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from stageledger.errors import UnknownVersionError
from stageledger.sources.versions import Version, VersionedFolder
from stageledger.workspace import run_concurrently

COMPACT_EVERY = 32

ReduceFn = Callable[[DataFrame], DataFrame]
StoreFn = Callable[[str, DataFrame], DataFrame]


class ChangeLog:
    """A change log for named tables. Batches are numbered consecutively and committed atomically across all tables.

    Each table's reducer derives its current rows from its stored changes, which include a `batch` column. Every
    `compact_every` batches, the current rows are compacted into a new snapshot. As a result, a batch usually writes
    only its own changes, reads open only a few directories, and anything older than the snapshot can be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        reducers: Mapping[str, ReduceFn],
        compact_every: int = COMPACT_EVERY,
    ):
        self.batches = VersionedFolder(spark, f"{root}/batches", label="batch")
        self._compacted = VersionedFolder(spark, f"{root}/compacted", label="batch")
        self._folds = reducers
        self._compact_every = compact_every

    def is_empty(self) -> bool:
        """Return True if no batch has been committed yet."""
        return self._compacted.latest() is None and self.batches.latest() is None

    def changes(self, table: str) -> DataFrame:
        """Return a table's latest snapshot and subsequent changes, so callers can filter them before reducing."""
        snapshots, deltas = self._live()
        scans = [
            folder.spark.read.option("basePath", folder.root).parquet(
                *(version.part(table) for version in versions)
            )
            for folder, versions in (
                (self._compacted, snapshots),
                (self.batches, deltas),
            )
            if versions
        ]
        if not scans:
            raise UnknownVersionError(f"{self.batches.root} holds no finished batch")
        return reduce(DataFrame.unionByName, scans).drop("run", "part")

    def read(self, table: str) -> DataFrame:
        """Return the current rows of a table."""
        return self._folds[table](self.changes(table)).drop("batch")

    @contextmanager
    def batch(self, batch_id: int, tags: Sequence[str] = ()) -> Iterator[StoreFn]:
        """Open a batch and commit it if the block exits without an error.

        Yields a function that writes a table's changes and returns the stored rows. Call it for every table.
        """
        draft = self.batches.draft(batch_id)
        yield partial(self.batches.store, draft)
        self.batches.commit(draft, tags)
        self._compact_if_due()

    def _compact_if_due(self) -> None:
        _, deltas = self._live()
        if len(deltas) >= self._compact_every:
            self._compacted.publish_parts(
                {table: partial(self.read, table) for table in self._folds},
                deltas[0].number,
            )

    def _live(self) -> tuple[list[Version], list[Version]]:
        """Return the latest compacted snapshot, if any, and the batches after it, newest first."""
        snapshot = self._compacted.latest()
        if snapshot is None:
            return [], list(self.batches.newest_first())
        return [snapshot], list(self.batches.following(snapshot.number))[::-1]


class AppendLog:
    """Append-only tables with batches numbered from 0. `tables` maps each name to its schema and partition columns.

    Compaction is tiered: every `compact_every` batches merge into a segment, that many segments into a larger one, and
    so on. Both read amplification (directories opened) and write amplification (rewrites per row) are logarithmic.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: Mapping[str, tuple[str, Sequence[str]]],
        compact_every: int = COMPACT_EVERY,
    ):
        self.batches = VersionedFolder(spark, f"{root}/batches", label="batch")
        self._segments = VersionedFolder(spark, f"{root}/compacted", label="batch")
        self._tables = tables
        self._compact_every = compact_every

    def read(self, table: str) -> DataFrame:
        """Return all rows of a table."""
        segment = self._segments.latest()
        latest = (
            [segment, *self.batches.following(segment.number)][-1]
            if segment
            else self.batches.get()
        )
        return self._read_range(table, 0, latest.number)

    def append(self, batch_id: int, table_dfs: Mapping[str, DataFrame]) -> None:
        """Append a batch. `table_dfs` must contain a DataFrame for every table."""
        self._publish(self.batches, batch_id, table_dfs)
        if (span := self._span(batch_id)) > 1:
            merged = {
                table: self._read_range(table, batch_id - span + 1, batch_id)
                for table in self._tables
            }
            self._publish(self._segments, batch_id, merged)

    def _span(self, batch_id: int) -> int:
        """Return the number of batches in the segment that ends at `batch_id`."""
        span = 1
        while (batch_id + 1) % (span * self._compact_every) == 0:
            span *= self._compact_every
        return span

    def _read_range(self, table: str, first_id: int, last_id: int) -> DataFrame:
        """Read an inclusive batch range, using segments where available. An interrupted run may leave one unwritten."""
        sources: dict[VersionedFolder, list[Version]] = defaultdict(list)
        while last_id >= first_id:
            segment = self._segments.find(last_id)
            sources[self._segments if segment else self.batches].append(
                segment or self.batches.get(last_id)
            )
            last_id -= self._span(last_id) if segment else 1
        schema, _ = self._tables[table]
        return reduce(
            DataFrame.union,
            (
                folder.read(table, versions, schema)
                for folder, versions in sources.items()
            ),
        )

    def _publish(
        self, folder: VersionedFolder, batch_id: int, table_dfs: Mapping[str, DataFrame]
    ) -> None:
        draft = folder.draft(batch_id)
        writes = (
            partial(draft.write, table, table_dfs[table], columns)
            for table, (_, columns) in self._tables.items()
        )
        run_concurrently(folder.spark, writes)
        folder.commit(draft)
