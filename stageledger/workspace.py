"""Fault-tolerant storage of intermediate results, and concurrent execution of independent jobs.

All files are stored under the shared directory configured in ``spark.checkpoint.dir``.
"""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stageledger.sources.filesystem import ScratchFolder

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 16

# Ledgers consist mostly of IDs and timestamps, which Spark's default codec compresses poorly.
PARQUET_CODEC = "zstd"

_scratch_dirs: list[ScratchFolder] = []


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions may fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="stageledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Allocate a unique scratch directory under the shared directory and return its path."""
    scratch_dir = ScratchFolder(spark, shared_folder(spark), purpose)
    _scratch_dirs.append(scratch_dir)
    return scratch_dir.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the scratch directories that this process created inside the block."""
    initial_count = len(_scratch_dirs)
    try:
        yield
    finally:
        while len(_scratch_dirs) > initial_count:
            _scratch_dirs.pop().remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a reliable checkpoint. Best when every downstream consumer reads all columns."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize `rows` as Parquet, enabling column pruning and accurate size statistics for joins."""
    path = create_scratch_dir(rows.sparkSession, purpose)
    rows.write.parquet(path, compression=PARQUET_CODEC)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Convert a few local rows, such as a fitted model, to a DataFrame of known size that needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {name: [row[i] for row in rows] for i, name in enumerate(struct.names)}
    return spark.createDataFrame(pa.table(columns), struct).coalesce(1)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
