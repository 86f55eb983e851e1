"""Entry points that run the ledger build and its steps on a data directory. Jobs write to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from stageledger.functions.client_info import CLIENT_FIELDS, with_client_fields
from stageledger.functions.membership import first_membership, membership_count
from stageledger.plans.ledger import (
    audit,
    catalog,
    fields,
    lineage,
    listings,
    participants,
    uploads,
)
from stageledger.plans.ledger.deny_list import refresh_deny_list
from stageledger.plans.ledger.publish import publish_ledger, run_ledger_build
from stageledger.plans.ledger.reconcile import build_ledger
from stageledger.sources.ledger_store import LedgerStore
from stageledger.sources.tables import (
    LedgerSources,
    StudySources,
    parse_score_lines,
    read_table,
    read_tables,
)
from stageledger.sources.versions import VersionedFolder
from stageledger.stages import STAGES
from stageledger.workspace import create_scratch_dir


def ledger_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile expected assessments with the four delivery stages, and publish the ledger with its lineage."""
    return run_ledger_build(spark, data_dir, create_scratch_dir(spark, "ledger"))


def ledger_all_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a ledger with every source column and client key, and return each record's extra fields."""
    store = LedgerStore(spark, create_scratch_dir(spark, "ledger"))
    return fields.read_field_values(
        store,
        publish_ledger(LedgerSources.read(spark, data_dir), store, all_fields=True),
    )


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ledger build's control counts for the participants, each source and the final ledger."""
    return audit.compute_control_counts(
        build_ledger(LedgerSources.read(spark, data_dir), STAGES)
    )


def run_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record and return a ledger build's lineage: the tables, views, folders and files it reads."""
    sources = StudySources.read(spark, data_dir)
    exports, versions = read_tables(spark, data_dir, "exports", "participant_versions")
    inputs = lineage.summarize_build_inputs(
        sources, listings.lists_of(sources), exports, versions
    )
    lineage_table = VersionedFolder(spark, create_scratch_dir(spark, "lineage"))
    lineage.record_lineage(lineage_table, inputs, ledger_version=1)
    return lineage.read_lineage(lineage_table).drop("ledger_version", "code_ref")


def deny_list_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new opt-outs to the deny list and return it with the cutoff for the next run."""
    consent_tables = read_tables(spark, data_dir, *participants.CONSENT_TABLES)
    return refresh_deny_list(
        *consent_tables, root=create_scratch_dir(spark, "deny-list")
    )


def study_asset_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracked study's data view, version table, Parquet folder and score file."""
    return catalog.study_asset_catalog(
        *read_tables(spark, data_dir, "studies", "assets")
    )


def eligible_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return participants whose primary study is tracked and who have not opted out of sharing."""
    consent_tables = read_tables(spark, data_dir, *participants.CONSENT_TABLES)
    return participants.filter_eligible_participants(
        participants.compute_account_status(*consent_tables)
    )


def expected_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assessments reported by consenting participants, with a completion flag."""
    adherence, *consent_tables = read_tables(
        spark, data_dir, "adherence", *participants.CONSENT_TABLES
    )
    return participants.build_expected_from_accounts(
        adherence, participants.compute_account_status(*consent_tables)
    )


def export_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the export's epoch-millisecond and ISO 8601 columns into timestamps."""
    parsed = uploads.parse_uploads(read_table(spark, data_dir, "exports"))
    return parsed.selectExpr(
        "row_id", "uploaded_on", *uploads.EPOCH_TIMESTAMP_COLUMNS, "unreadable"
    )


def membership_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each participant version's first study id and external id, and its membership count."""
    columns = first_membership("study_memberships") | {
        "memberships": membership_count("study_memberships")
    }
    return (
        read_table(spark, data_dir, "participant_versions")
        .withColumns(columns)
        .selectExpr("row_id", *columns)
    )


def client_info_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each upload's client info (JSON or legacy text) into app, device and OS columns."""
    flattened = with_client_fields(read_table(spark, data_dir, "exports"))
    return flattened.selectExpr("row_id", "client_form", *CLIENT_FIELDS)


def latest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest upload for each record in the parent export."""
    return uploads.latest_uploads(read_table(spark, data_dir, "exports"))


def delivered_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per exported record of a tracked study, with participant and client attributes."""
    return uploads.delivered_uploads(
        *read_tables(spark, data_dir, *uploads.UPLOAD_TABLES)
    )


def study_view_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of all records in the tracked studies' data views."""
    view_listings = listings.normalize_view_listings(
        read_table(spark, data_dir, "study_view_records")
    )
    lists = listings.resolve_study_lists(study_asset_catalog(spark, data_dir))
    return listings.get_stage_keys(
        listings.filter_valid_listings(view_listings, lists), "in_study_project"
    )


def parquet_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of all records in the studies' Parquet datasets, falling back to the legacy layout."""
    records = read_table(spark, data_dir, "parquet_records")
    lists = listings.resolve_study_lists(study_asset_catalog(spark, data_dir), records)
    return listings.get_stage_keys(
        listings.filter_valid_listings(
            listings.normalize_parquet_listings(records), lists
        ),
        "in_parquet",
    )


def score_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of all scored records, parsed from per-study CSV lines with differing headers."""
    score_listings = listings.normalize_score_listings(
        parse_score_lines(read_table(spark, data_dir, "score_lines"))
    )
    lists = listings.resolve_study_lists(study_asset_catalog(spark, data_dir))
    return listings.get_stage_keys(
        listings.filter_valid_listings(score_listings, lists), "in_scores"
    )


def stage_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record in a study's view, dataset or score file, with a presence flag for each stage."""
    return listings.stage_presence(
        listings.get_valid_listings(StudySources.read(spark, data_dir))
    )
