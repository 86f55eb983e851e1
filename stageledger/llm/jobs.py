"""What the corpus jobs share: stored steps, Python tasks, and a key that tells documents apart."""

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import reduce
from importlib.util import find_spec
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stageledger.operators.joins import adaptive_skew_join
from stageledger.sources.filesystem import FileSystem, ScratchFolder
from stageledger.sources.versions import VersionedFolder
from stageledger.workspace import create_scratch_dir, shared_folder

# Ids may be null or repeated, so a document is known by its id together with a hash of its content.
KEY_COLUMNS = ("key_id", "key_tag")

# Once a table is written nothing reads its shuffle files again, and a long job would otherwise hold all of them at
# once. Small Arrow batches keep the buffers of executors and Python workers small. No result depends on either.
_CHECKPOINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

_contexts_with_package = WeakSet()
_ship_package_lock = Lock()


def document_key(*further_columns: str) -> list[Column]:
    """The columns of `KEY`, never null. Rows share them if they agree in `doc_id`, `text` and `further_columns`."""
    content = [
        part
        for name in ("text", *further_columns)
        for part in (F.isnull(name), F.col(name))
    ]
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("key_id"),
        F.xxhash64(F.isnull("doc_id"), *content).alias("key_tag"),
    ]


def sanitized_text() -> Column:
    """The `text` as valid UTF-8, and empty where it is null."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def exclude_documents(
    docs: DataFrame, unwanted: DataFrame, *further_columns: str
) -> DataFrame:
    """The rows of `docs` whose `document_key` is not in `unwanted`, whatever their other columns are called."""
    packed = docs.select(F.struct("*").alias("row"), *document_key(*further_columns))
    return adaptive_skew_join(
        packed, unwanted.select(*KEY_COLUMNS), KEY_COLUMNS, "anti"
    ).select("row.*")


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute `rows` into a table in the shared folder that outlives the job, because its result is read from it."""
    return _write_checkpoint(rows, create_scratch_dir(rows.sparkSession, purpose))


def load_or_compute(
    spark: SparkSession, root: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """The table that an earlier run finished under `root`. Without one, it is computed and kept there first."""
    folder = VersionedFolder(spark, root)
    if folder.latest() is None:
        draft = folder.draft()
        _write_checkpoint(compute(), draft.part("rows"))
        folder.commit(draft)
    return folder.read("rows")


def files_digest(*tables: DataFrame) -> str:
    """A hash of the paths, sizes and dates of the files that hold the rows of `tables`. No column is read."""
    described = (
        table.select(table.metadataColumn("_metadata").alias("file")).select("file.*")
        for table in tables
    )
    files = (
        reduce(DataFrame.union, described)
        .select("file_path", "file_size", "file_modification_time")
        .distinct()
    )
    return files.selectExpr("hex(coalesce(bit_xor(xxhash64(*)), 0))").first()[0]


class Steps(ExitStack):
    """The intermediate tables of one job. They survive lost executors, and are removed when the block ends."""

    def table(self, rows: DataFrame, purpose: str) -> DataFrame:
        """Compute `rows` once into the shared folder."""
        folder = ScratchFolder(
            rows.sparkSession, shared_folder(rows.sparkSession), purpose
        )
        self.callback(folder.remove)
        return _write_checkpoint(rows, folder.location)


def map_arrow_batches(
    rows: DataFrame, function: Callable[..., Iterator], schema: str, **arguments
) -> DataFrame:
    """Run `function(batches, **arguments)` on the Arrow batches of each partition."""
    _ship_package_to_executors(rows.sparkSession)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches, **arguments)
        # The worker lives on, and would otherwise hold its largest buffers while idle.
        pa.default_memory_pool().release_unused()

    task.__name__ = function.__name__
    return rows.mapInArrow(task, schema)


def repartition_by_group(rows: DataFrame, group: str) -> DataFrame:
    """Bring the rows of each `group` together, for `arrays.whole_groups`. The caller bounds the size of a group."""
    return rows.repartition(group).sortWithinPartitions(group)


def _write_checkpoint(rows: DataFrame, path: str) -> DataFrame:
    """Write with those of `_STEP_SETTINGS` that the session has not set itself, and read the table back."""
    spark = rows.sparkSession
    with ExitStack() as restoring:
        for key, value in _CHECKPOINT_CONF.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                restoring.callback(spark.conf.unset, key)
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def _ship_package_to_executors(spark: SparkSession) -> None:
    """Send this library to the executors, once, unless they can import it already."""
    with _ship_package_lock:
        if spark.sparkContext in _contexts_with_package:
            return
        package = Path(__file__).resolve().parents[1]
        if not _executors_have_package(spark, package.name):
            archive = io.BytesIO()
            with zipfile.ZipFile(archive, "w") as files:
                for module in sorted(package.rglob("*.py")):
                    files.writestr(
                        module.relative_to(package.parent).as_posix(),
                        module.read_bytes(),
                    )
            target = f"{ScratchFolder(spark, shared_folder(spark), package.name).location}.zip"
            store = FileSystem(spark, target)
            store.write(target, archive.getvalue())
            spark.sparkContext.addPyFile(store.uri(target))
        _contexts_with_package.add(spark.sparkContext)


def _executors_have_package(spark: SparkSession, package: str) -> bool:
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"found": [find_spec(package) is not None]})
            for _ in batches
        )

    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(look, "found boolean")
        .collect()[0]
        .found
    )
