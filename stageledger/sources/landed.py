"""Readers for raw inputs as landed by upstream systems: JSON feeds, per-study datasets and score files."""

from collections import defaultdict
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stageledger.sources.filesystem import FileSystem
from stageledger.sources.schemas import TABLE_SCHEMAS, to_ddl, require_columns
from stageledger.sources.tables import SCORE_KEY
from stageledger.workspace import run_concurrently, create_small_df

# Datasets that list a study's records, in order of preference: current layout, then legacy.
METADATA_DATASETS = ("dataset_archivemetadata_v1", "dataset_metadata")

SCORE_ID = {"record_id": SCORE_KEY}

_HEAD_LINE_COUNT = 1_000


def read_json_feed(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a JSON Lines feed with the declared schema of `table`. A malformed line fails the job.

    Raises `SchemaError` if a required key is missing from every line of a non-empty feed. Sampling the first lines is
    almost always enough; the full feed is scanned only if the sample is missing a required key.
    """
    required = TABLE_SCHEMAS[table]
    keys = spark.read.text(path).select(F.json_object_keys("value").alias("keys"))
    sample_lines = keys.take(_HEAD_LINE_COUNT)
    sample_keys = {key for line in sample_lines for key in line["keys"] or ()}
    if sample_lines and not sample_keys.issuperset(required):
        present_keys = (
            keys.select(F.explode("keys").alias("key"))
            .filter(F.col("key").isin(*required))
            .distinct()
        )
        require_columns(
            f"The {table} feed", (row.key for row in present_keys.collect()), required
        )
    return spark.read.schema(to_ddl(required)).json(path, mode="FAILFAST")


def read_study_datasets(
    spark: SparkSession, root: str, catalog: DataFrame
) -> DataFrame:
    """Read each study's current dataset, else its legacy one, from ``root/folder_id=…/dataset_name=…``.

    A study with neither is skipped. Any error in reading a dataset that exists stops the job.
    """
    fs = FileSystem(spark, root)
    dataset_paths = []
    for folder in _filter_catalog_folders(
        fs.partitions(root, "folder_id"), catalog, "parquet_folder_id"
    ):
        datasets = fs.partitions(folder, "dataset_name")
        dataset_paths += [
            datasets[name] for name in METADATA_DATASETS if name in datasets
        ][:1]
    if not dataset_paths:
        return create_small_df(spark, [], to_ddl(TABLE_SCHEMAS["parquet_records"]))

    def validate_schema(path: str) -> None:
        require_columns(
            path,
            spark.read.parquet(path, recursiveFileLookup=True).columns,
            ["recordid"],
        )

    run_concurrently(spark, (partial(validate_schema, path) for path in dataset_paths))
    # Partition layouts vary by dataset, so the two top-level partition values are parsed from each file's path.
    df = spark.read.schema("recordid string").parquet(
        *dataset_paths,
        recursiveFileLookup=True,
        ignoreCorruptFiles=False,
        ignoreMissingFiles=False,
    )
    return df.select(
        _extract_partition_value("folder_id"),
        _extract_partition_value("dataset_name"),
        "recordid",
    )


def read_score_files(
    spark: SparkSession,
    root: str,
    catalog: DataFrame,
    multi_line: bool = True,
    fields: Mapping[str, str] = SCORE_ID,
) -> DataFrame:
    """Read `file_id` and the requested `fields` as strings from the studies' score files in ``root/file_id=<id>``.

    `fields` maps output columns to CSV header names; a field missing from a file is null. Files may be compressed.
    Spark binds CSV columns by position, so files share a scan only if the requested fields are in the same positions.
    Supporting line breaks in quoted fields makes files non-splittable; disable `multi_line` only for files that are
    known to have no embedded line breaks.
    """
    fs = FileSystem(spark, root)
    folders = _filter_catalog_folders(
        fs.partitions(root, "file_id"), catalog, "score_file_id"
    )
    paths = [path for folder in folders for path in fs.data_files(folder)]
    paths_by_layout = defaultdict(list)
    for path, header in zip(
        paths, run_concurrently(spark, (partial(fs.csv_header, path) for path in paths))
    ):
        paths_by_layout[
            tuple(
                header.index(name) if name in header else None
                for name in fields.values()
            )
        ].append(path)

    scans = [
        create_small_df(
            spark, [], to_ddl(dict.fromkeys(["file_id", *fields], "string"))
        )
    ]
    for positions, layout_paths in paths_by_layout.items():
        schema = ", ".join(
            f"field_{index} string"
            for index in range(max(position or 0 for position in positions) + 1)
        )
        records = spark.read.schema(schema).csv(
            layout_paths, header=True, escape='"', multiLine=multi_line
        )
        columns = (
            F.expr("string(NULL)" if position is None else f"field_{position}")
            for position in positions
        )
        scans.append(records.select(_extract_partition_value("file_id"), *columns))
    return reduce(DataFrame.union, scans)


def _filter_catalog_folders(
    paths_by_id: Mapping[str, str], catalog: DataFrame, column: str
) -> list[str]:
    """Return the paths whose ID is in the catalog. Collects at most one row per path to the driver."""
    matched_ids = (
        catalog.select(column).filter(F.col(column).isin(*paths_by_id)).distinct()
    )
    return sorted(paths_by_id[row[column]] for row in matched_ids.collect())


def _extract_partition_value(column: str) -> Column:
    """Extract a file's innermost ``column=value`` partition value, undoing both URI and partition-name encoding."""
    encoded_value = f"regexp_extract(_metadata.file_path, '.*/{column}=([^/]*)/', 1)"
    return F.expr(
        f"url_decode(url_decode(replace({encoded_value}, '+', '%252B'))) AS {column}"
    )
