"""Shared file source reader and base classes for streaming jobs with exactly-once batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stageledger.sources.changelog import COMPACT_EVERY, AppendLog, ChangeLog, ReduceFn
from stageledger.sources.schemas import TABLE_SCHEMAS, to_ddl
from stageledger.sources.versions import VersionedFolder

FILES_PER_BATCH = 1_000

# Spark's default would ignore files more than a week older than the newest file.
MAX_FILE_AGE = "36500d"

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_STATE_PARTITIONS = 2


def read_stream(
    spark: SparkSession,
    inbox: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
    max_file_age: str = MAX_FILE_AGE,
) -> DataFrame:
    """Stream the Parquet files arriving in `inbox`, using the declared schema of `table`.

    Spark tracks the names of files within `max_file_age` of the newest in memory and ignores older files. The default
    is effectively unlimited. If file timestamps reflect arrival time, a value such as '7d' bounds memory usage
    without data loss.
    """
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": max_file_age}
    return (
        spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table]))
        .options(**options)
        .parquet(inbox)
    )


class StreamJob(ABC):
    """Base class for a streaming query that stores its checkpoint and tables under `root`.

    A job restarted on the same root resumes from its checkpoint. With a trigger `interval` such as '1 minute' it runs
    until stopped; without one it processes all available data and terminates.
    """

    def __init__(self, spark: SparkSession, root: str, interval: str | None = None):
        self.spark = spark
        self.root = root
        self.batches = VersionedFolder(spark, f"{root}/batches", label="batch")
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    @abstractmethod
    def start(self, *inputs: DataFrame) -> StreamingQuery:
        """Start the query. Pass streams first, then static inputs. Materialize the latter, as each batch reads them."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the result as of the latest committed batch."""

    def _start(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        def write_batch_idempotently(batch_df: DataFrame, batch_id: int) -> None:
            if self.batches.find(batch_id) is None:
                write_batch(batch_df, batch_id)
            else:
                # The job stopped after committing this batch but before Spark checkpointed it. The replayed batch
                # must still be fully evaluated so that aggregation state is committed to the state store.
                batch_df.write.format("noop").mode("append").save()

        writer = stream.writeStream.outputMode(mode).option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        return (
            writer.foreachBatch(write_batch_idempotently)
            .trigger(**self._trigger)
            .start()
        )


class RunningAggregate(StreamJob):
    """A job whose aggregate is small enough to keep in Spark's state store and write in full on every batch."""

    def __init__(self, spark: SparkSession, root: str, interval: str | None = None):
        # Spark writes a state file per shuffle partition per batch. Use an isolated session to lower the partition
        # count without affecting other jobs. Create the job's input stream with `self.spark`.
        job_session = spark.newSession()
        for key, value in (
            spark.conf.getAll | {_SHUFFLE_PARTITIONS: _STATE_PARTITIONS}
        ).items():
            if job_session.conf.get(key, None) != value:
                job_session.conf.set(key, value)
        super().__init__(job_session, root, interval)

    def read(self) -> DataFrame:
        """Read the result as of the latest committed batch."""
        return self.batches.read("rows")

    def _keep_current(self, aggregate: DataFrame) -> StreamingQuery:
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.batches.publish_parts({"rows": lambda: batch_df}, batch_id)

        return self._start(aggregate, write_batch, mode="complete")


class AppendJob(StreamJob):
    """A job that writes to append-only tables."""

    @abstractmethod
    def _layouts(self) -> Mapping[str, tuple[str, Sequence[str]]]:
        """Map each table name to its schema and partition columns."""

    @cached_property
    def _tables(self) -> AppendLog:
        return AppendLog(self.spark, self.root, self._layouts(), COMPACT_EVERY)


class UpsertJob(StreamJob):
    """A job with potentially unbounded state, persisted in changelog tables that each batch appends to."""

    @abstractmethod
    def _folds(self) -> Mapping[str, ReduceFn]:
        """Map each table name to the function that reduces its changelog to its current state."""

    @cached_property
    def _tables(self) -> ChangeLog:
        return ChangeLog(self.spark, self.root, self._folds(), COMPACT_EVERY)
