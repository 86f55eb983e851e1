"""Record listings for the stages after the parent export: each study's view, Parquet dataset and score file."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageledger.operators.filters import filter_without_pushdown
from stageledger.operators.joins import salted_lookup
from stageledger.plans.ledger.catalog import study_asset_catalog
from stageledger.sources.landed import METADATA_DATASETS
from stageledger.sources.tables import StudySources
from stageledger.stages import STUDY_STAGES
from stageledger.workspace import scratch_table

# Maps each stage to the catalog column that holds its asset id.
STAGE_ASSET = {
    "in_study_project": "view_id",
    "in_parquet": "parquet_folder_id",
    "in_scores": "score_file_id",
}

# Composite key of a record list. `dataset_name` is only set for Parquet folders.
LIST_KEY = ("stage", "asset_id", "dataset_name")


def normalize_view_listings(study_view_records: DataFrame) -> DataFrame:
    """Normalize study view rows to the common listing schema: `LIST_KEY` and `record_id`."""
    return _normalize_listings(study_view_records, "in_study_project", "view_id")


def normalize_parquet_listings(parquet_records: DataFrame) -> DataFrame:
    """Normalize Parquet dataset rows to the common listing schema."""
    return _normalize_listings(
        parquet_records, "in_parquet", "folder_id", "dataset_name", "recordid"
    )


def normalize_score_listings(score_records: DataFrame) -> DataFrame:
    """Normalize score file rows to the common listing schema."""
    return _normalize_listings(score_records, "in_scores", "file_id")


def union_listings(sources: StudySources) -> DataFrame:
    """Union the normalized listings of all three stages."""
    stage_listings = (
        normalize_view_listings(sources.study_view_records),
        normalize_parquet_listings(sources.parquet_records),
        normalize_score_listings(sources.score_records),
    )
    return reduce(DataFrame.union, stage_listings)


def resolve_study_lists(
    catalog: DataFrame, parquet_records: DataFrame | None = None
) -> DataFrame:
    """Resolve the record list to use for each study and stage, as `study_id` and `LIST_KEY`.

    A Parquet folder uses its current dataset if non-empty and falls back to the legacy one. If it has neither, or
    `parquet_records` is omitted, its `dataset_name` is null and matches no rows. The result is materialized so that
    Spark knows its size and can join it without shuffling the listings.
    """
    stack_args = ", ".join(
        f"'{stage}', {column}" for stage, column in STAGE_ASSET.items()
    )
    lists = catalog.selectExpr(
        "study_id", f"stack(3, {stack_args}) AS (stage, asset_id)"
    ).filter("asset_id IS NOT NULL")
    if parquet_records is None:
        lists = lists.withColumn("dataset_name", F.expr("string(NULL)"))
    else:
        lists = lists.join(
            _select_preferred_datasets(parquet_records), ["stage", "asset_id"], "left"
        )
    return scratch_table(lists, "lists")


def lists_of(sources: StudySources) -> DataFrame:
    """Resolve the study record lists for all three stages. See `resolve_study_lists`."""
    return resolve_study_lists(
        study_asset_catalog(sources.studies, sources.assets), sources.parquet_records
    )


def filter_with_record_id(listings: DataFrame) -> DataFrame:
    """Drop listings with a null or empty `record_id`."""
    return filter_without_pushdown(listings, "record_id != ''")


def filter_valid_listings(listings: DataFrame, lists: DataFrame) -> DataFrame:
    """Keep listings that have a record id and belong to one of `lists`. Duplicates are preserved."""
    return salted_lookup(
        filter_with_record_id(listings),
        lists,
        LIST_KEY,
        spread_by="record_id",
        how="left_semi",
        null_safe=["dataset_name"],
    )


def get_valid_listings(sources: StudySources) -> DataFrame:
    """Return the valid listings of all three stages. See `filter_valid_listings`."""
    return filter_valid_listings(union_listings(sources), lists_of(sources))


def get_stage_keys(valid_listings: DataFrame, stage: str) -> DataFrame:
    """Return one row per record in `stage`, with the stage flag and a `listings` count."""
    stage_listings = valid_listings.filter(F.col("stage") == stage)
    return stage_listings.groupBy("record_id").agg(
        F.lit(1).alias(stage), F.count("*").alias("listings")
    )


def stage_presence(valid_listings: DataFrame) -> DataFrame:
    """Return one row per record with a flag per study stage. A single aggregation avoids a join per stage."""
    return valid_listings.groupBy("record_id").agg(
        *(F.expr(f"max(int(stage = '{stage}')) AS {stage}") for stage in STUDY_STAGES)
    )


def _select_preferred_datasets(parquet_records: DataFrame) -> DataFrame:
    coalesce_args = ", ".join(
        f"if(any(dataset_name = '{name}'), '{name}', NULL)"
        for name in METADATA_DATASETS
    )
    return (
        normalize_parquet_listings(parquet_records)
        .filter(F.col("dataset_name").isin(*METADATA_DATASETS))
        .groupBy("stage", "asset_id")
        .agg(F.expr(f"coalesce({coalesce_args}) AS dataset_name"))
    )


def _normalize_listings(
    df: DataFrame,
    stage: str,
    asset_column: str,
    dataset_expr: str = "string(NULL)",
    record_column: str = "record_id",
) -> DataFrame:
    return df.selectExpr(
        f"'{stage}' AS stage",
        f"{asset_column} AS asset_id",
        f"{dataset_expr} AS dataset_name",
        f"{record_column} AS record_id",
    )
