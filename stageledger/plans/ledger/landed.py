"""Run the ledger build and its steps on raw landing zone files, in their source systems' formats."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stageledger.plans.ledger.catalog import study_asset_catalog
from stageledger.plans.ledger.listings import (
    filter_with_record_id,
    normalize_parquet_listings,
    normalize_score_listings,
    get_stage_keys,
)
from stageledger.plans.ledger.participants import (
    compute_account_status,
    build_expected_from_accounts,
)
from stageledger.sources.landed import (
    read_json_feed,
    read_score_files,
    read_study_datasets,
)
from stageledger.sources.tables import LedgerSources, read_tables
from stageledger.workspace import checkpoint, run_concurrently

FEEDS = ("participants", "participant_details", "adherence")

_TABLES = (
    "studies",
    "assets",
    "deny_list",
    "exports",
    "participant_versions",
    "study_view_records",
)


def read_feeds(spark: SparkSession, feed_dir: str) -> list[DataFrame]:
    """Read each of the `FEEDS` from its JSON Lines directory under `feed_dir`."""
    return run_concurrently(
        spark,
        (partial(read_json_feed, spark, f"{feed_dir}/{name}", name) for name in FEEDS),
    )


def read_landing_zone(
    spark: SparkSession, table_dir: str, landing_dir: str
) -> LedgerSources:
    """Read the build inputs: 'feeds', 'datasets' and 'scores' from `landing_dir`, and the rest from `table_dir`."""
    tables = dict(zip(_TABLES, read_tables(spark, table_dir, *_TABLES)))
    catalog = checkpoint(study_asset_catalog(tables["studies"], tables["assets"]))
    return LedgerSources(
        **tables,
        **dict(zip(FEEDS, read_feeds(spark, f"{landing_dir}/feeds"))),
        parquet_records=read_study_datasets(spark, f"{landing_dir}/datasets", catalog),
        score_records=read_score_files(spark, f"{landing_dir}/scores", catalog),
    )


def read_expected_from_feeds(
    feed_dir: str, studies: DataFrame, deny_list: DataFrame
) -> DataFrame:
    """Read the JSON feeds and return the work expected from consenting participants."""
    participants, details, adherence = read_feeds(studies.sparkSession, feed_dir)
    return build_expected_from_accounts(
        adherence, compute_account_status(studies, participants, details, deny_list)
    )


def read_dataset_keys(
    dataset_dir: str, studies: DataFrame, assets: DataFrame
) -> DataFrame:
    """Read all record IDs from the studies' Parquet datasets."""
    records = read_study_datasets(
        studies.sparkSession, dataset_dir, study_asset_catalog(studies, assets)
    )
    return get_stage_keys(
        filter_with_record_id(normalize_parquet_listings(records)), "in_parquet"
    )


def read_score_file_keys(
    score_dir: str, studies: DataFrame, assets: DataFrame
) -> DataFrame:
    """Read all record IDs from the studies' CSV score files."""
    records = read_score_files(
        studies.sparkSession, score_dir, study_asset_catalog(studies, assets)
    )
    return get_stage_keys(
        filter_with_record_id(normalize_score_listings(records)), "in_scores"
    )
