"""Data quality checks on the parent export: dropped files, repeated uploads and `client_info` profiling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageledger.functions.client_info import with_client_values
from stageledger.operators.joins import salted_lookup
from stageledger.operators.ordering import find_preceding_values
from stageledger.plans.ledger.uploads import (
    UPLOAD_ORDER,
    VERSION_KEY,
    parse_uploads,
    build_uploader_lookup,
    with_uploader,
)
from stageledger.workspace import scratch_table


def dropped_uploads(
    exports: DataFrame, participant_versions: DataFrame, studies: DataFrame
) -> DataFrame:
    """Return the export rows that a ledger build drops, each with the first applicable `reason`.

    The reasons are 'no_record', 'superseded', 'unknown_version' and 'untracked_study'. For an unknown version,
    `fallback_version` is the participant's closest earlier version, which could be used to recover the upload.
    """
    uploads = parse_uploads(exports).selectExpr(
        "record_id", *UPLOAD_ORDER, *VERSION_KEY
    )
    # Only the few records with multiple uploads can have superseded rows.
    duplicate_records = (
        uploads.filter("record_id IS NOT NULL")
        .groupBy("record_id")
        .agg(
            F.expr(f"max(struct({', '.join(UPLOAD_ORDER)})).row_id AS kept_row"),
            F.expr("count(*) AS uploads"),
        )
        .filter("uploads > 1")
    )
    duplicate_rows = salted_lookup(
        uploads.dropna(subset="record_id"),
        duplicate_records,
        ["record_id"],
        spread_by="row_id",
    )
    superseded = scratch_table(
        duplicate_rows.filter("row_id != kept_row").select("row_id"), "superseded"
    )
    enriched = with_uploader(
        uploads, build_uploader_lookup(participant_versions, studies)
    )
    flagged = enriched.join(
        superseded.selectExpr("row_id", "'superseded' AS lost_as"), "row_id", "left"
    )
    reason_expr = "coalesce(lost_as, rejection) AS reason"
    with_reason = flagged.selectExpr("row_id", "record_id", *VERSION_KEY, reason_expr)
    dropped = scratch_table(with_reason.filter("reason IS NOT NULL"), "dropped")
    fallbacks = find_preceding_values(
        dropped.filter("reason = 'unknown_version'"),
        participant_versions,
        ["health_code"],
        "participant_version",
        "fallback_version",
    ).withColumn("reason", F.lit("unknown_version"))
    return salted_lookup(
        dropped, fallbacks, [*VERSION_KEY, "reason"], "row_id", "left"
    ).drop(*VERSION_KEY)


def find_repeated_uploads(exports: DataFrame) -> DataFrame:
    """Return the instances that a participant uploaded more than once.

    A 'retry' reuses the same record ID. A 'duplicate' has a different ID, so it is double-counted in the funnels.
    """
    return (
        parse_uploads(exports)
        .dropna(subset=["health_code", "instance_guid", "record_id"])
        .groupBy("health_code", "instance_guid")
        .agg(
            F.expr("count(*) AS uploads"),
            F.expr("count(DISTINCT record_id) AS records"),
            F.expr("if(count(DISTINCT record_id) = 1, 'retry', 'duplicate') AS kind"),
            F.expr("min(created_on) AS first_created"),
            F.expr("max(created_on) AS last_created"),
        )
        .filter("uploads > 1")
    )


def profile_client_info_keys(exports: DataFrame) -> DataFrame:
    """Return the row count, non-null count and first/last seen times per `client_info` key path, including nested ones."""
    # `client_info` is highly repetitive, so group by it first to parse each distinct value only once.
    client_info_stats = (
        parse_uploads(exports)
        .groupBy("client_info")
        .agg(
            F.expr("count(*) AS uploads"),
            F.expr("min(created_on) AS first"),
            F.expr("max(created_on) AS last"),
        )
    )
    return (
        _explode_key_paths(client_info_stats)
        .groupBy("key_path")
        .agg(
            F.expr("sum(uploads) AS row_count"),
            F.expr("sum(if(value IS NULL, 0, uploads)) AS filled_count"),
            F.expr("min(first) AS first_seen"),
            F.expr("max(last) AS last_seen"),
        )
    )


def extract_client_info_values(exports: DataFrame) -> DataFrame:
    """Flatten each upload's `client_info` into `row_id`, `key_path` and `value`, including fields the ledger omits."""
    return _explode_key_paths(exports.select("row_id", "client_info")).select(
        "row_id", "key_path", "value"
    )


def _explode_key_paths(df: DataFrame) -> DataFrame:
    """Return one row per `client_info` key except the constant 'type'. Uses `explode_outer` to avoid parsing twice."""
    entries = F.explode_outer("client_values").alias("key_path", "value")
    return with_client_values(df).select("*", entries).filter("key_path != 'type'")
