"""Data quality queries over a directory of source tables. Any files a job writes go to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from stageledger.plans.ledger import queries as ledger_queries
from stageledger.plans.ledger.listings import (
    union_listings,
    get_valid_listings,
    lists_of,
)
from stageledger.plans.ledger.participants import CONSENT_TABLES, compute_account_status
from stageledger.plans.ledger.reconcile import build_ledger
from stageledger.plans.ledger.uploads import UPLOAD_TABLES, last_uploads
from stageledger.plans.quality import (
    assets,
    consistency,
    identities,
    uploads,
    validation,
)
from stageledger.sources.tables import (
    LedgerSources,
    StudySources,
    read_table,
    read_tables,
)
from stageledger.workspace import create_scratch_dir


def source_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw feed rows that fail each check, and quarantine them with their failure reasons."""
    tables = read_tables(spark, data_dir, *validation.VALIDATED_TABLES)
    return validation.validate_sources(
        *tables, quarantine_dir=create_scratch_dir(spark, "quarantine")
    )


def dropped_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exported files that the build drops, with the reason and any earlier participant version to fall back to."""
    return uploads.dropped_uploads(*read_tables(spark, data_dir, *UPLOAD_TABLES))


def repeated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scheduled instances that a participant uploaded more than once, classified as retries or duplicates."""
    return uploads.find_repeated_uploads(read_table(spark, data_dir, "exports"))


def client_info_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all observed `client_info` keys, i.e. the columns that a fully flattened ledger would have."""
    return uploads.profile_client_info_keys(read_table(spark, data_dir, "exports"))


def client_info_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all `client_info` fields for each upload, including nested ones. The ledger itself keeps only six."""
    return uploads.extract_client_info_values(read_table(spark, data_dir, "exports"))


def pairing_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assessments that appear lost only because the upload's membership string prevents a match."""
    build = build_ledger(
        LedgerSources.read(spark, data_dir), consistency.PAIRING_COLUMNS
    )
    return consistency.pairing_repairs(build.ledger)


def source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assessment fields whose adherence and export values conflict. The ledger keeps only one of the two."""
    expected = ledger_queries.expected_assessments(spark, data_dir)
    return consistency.source_conflicts(
        expected, ledger_queries.delivered_uploads(spark, data_dir)
    )


def stray_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records in a study's view, dataset or score file that the export does not attribute to that study."""
    sources = StudySources.read(spark, data_dir)
    exported = last_uploads(*read_tables(spark, data_dir, *UPLOAD_TABLES))
    return consistency.stray_records(
        union_listings(sources), lists_of(sources), exported
    )


def opt_out_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported records of participants who opted out of data sharing, and the stages each one reached."""
    accounts = compute_account_status(*read_tables(spark, data_dir, *CONSENT_TABLES))
    valid_listings = get_valid_listings(StudySources.read(spark, data_dir))
    return consistency.opt_out_exposure(
        accounts, ledger_queries.delivered_uploads(spark, data_dir), valid_listings
    )


def identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of accounts linked by reused external IDs."""
    return identities.resolve_identity_groups(
        read_table(spark, data_dir, "participant_versions")
    )


def asset_tree_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset with its root, path and total subtree size."""
    return assets.build_asset_tree_paths(read_table(spark, data_dir, "assets"))


def study_setup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the views, folders and score files missing from tracked studies, with any likely misnamed match."""
    return assets.study_setup_gaps(*read_tables(spark, data_dir, "studies", "assets"))
