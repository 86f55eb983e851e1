"""The delivered side of the ledger: the files in the parent export, and whose they are."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageledger.functions.client_info import CLIENT_FIELDS, with_client_fields
from stageledger.functions.membership import first_membership
from stageledger.functions.times import parse_epoch_millis, parse_iso_timestamp
from stageledger.operators.joins import salted_lookup
from stageledger.operators.ordering import latest_per_key
from stageledger.plans.ledger.catalog import with_tracked_flag
from stageledger.sources.schemas import TABLE_SCHEMAS
from stageledger.workspace import scratch_table

UPLOAD_TABLES = ("exports", "participant_versions", "studies")

VERSION_KEY = ("health_code", "participant_version")

# Of a record's uploads, the one that is greatest in these columns counts.
UPLOAD_ORDER = ("upload_rank", "row_id")

EPOCH_TIMESTAMP_COLUMNS = (
    "exported_on",
    "created_on",
    "modified_on",
    "event_timestamp",
)

DELIVERED_COLUMNS = (
    *("record_id", "row_id", "study_id", "external_id", "instance_guid", *VERSION_KEY),
    *("study_memberships", "client_time_zone", "languages"),
    *("assessment_id", "assessment_guid", "assessment_revision", "schedule_guid"),
    *(
        "session_guid",
        "session_instance_guid",
        "session_instance_start_day",
        "session_start_event_id",
    ),
    *CLIENT_FIELDS,
    *(
        "uploaded_on",
        "exported_on",
        "created_on",
        "modified_on",
        "export_event_timestamp",
    ),
)

_PASSTHROUGH_COLUMNS = (
    "row_id",
    *VERSION_KEY,
    "instance_guid",
    "uploaded_on",
    "upload_rank",
)
_MAX_UPLOAD_RANK = 2**63 - 1


def parse_uploads(exports: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Export rows with their five times as timestamps, whether `uploaded_on` was `unreadable`, and `upload_rank`.

    The rank orders a record's uploads. One without a time ranks last of all, and one with unreadable text first.
    `keep` names further columns of `exports` to pass on.
    """
    times = {name: parse_epoch_millis(name) for name in EPOCH_TIMESTAMP_COLUMNS} | {
        "uploaded_on": parse_iso_timestamp("uploaded_on")
    }
    rank = f"coalesce(unix_micros(uploaded_on), if(_has_text, -{_MAX_UPLOAD_RANK}, {_MAX_UPLOAD_RANK}))"
    return (
        exports.selectExpr(
            *TABLE_SCHEMAS["exports"], *keep, "uploaded_on IS NOT NULL AS _has_text"
        )
        .withColumns(times)
        .withColumns(
            {
                "unreadable": F.expr("_has_text AND uploaded_on IS NULL"),
                "upload_rank": F.expr(rank),
            }
        )
        .drop("_has_text")
    )


def build_upload_tallies(exports: DataFrame) -> DataFrame:
    """Each export row that has a record id as a tally of one upload, for `merge_tallies`."""
    identified = parse_uploads(exports).filter("record_id IS NOT NULL")
    return identified.selectExpr("record_id", *_PASSTHROUGH_COLUMNS, "1L AS uploads")


def merge_tallies(tallies: DataFrame) -> DataFrame:
    """One tally per record: its last upload and its number of `uploads`. Merged tallies can be merged again."""
    kept = f"max_by(struct({', '.join(_PASSTHROUGH_COLUMNS)}), struct({', '.join(UPLOAD_ORDER)})) AS kept"
    merged = tallies.groupBy("record_id").agg(
        F.expr(kept), F.expr("sum(uploads) AS uploads")
    )
    return merged.select("record_id", "kept.*", "uploads")


def latest_uploads(exports: DataFrame) -> DataFrame:
    """The last upload of every record, with the number of its `uploads`."""
    return merge_tallies(build_upload_tallies(exports)).drop("upload_rank")


def get_current_versions(
    participant_versions: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Each participant version as last written, with the `study_id` and `external_id` of its first membership."""
    current = latest_per_key(participant_versions, VERSION_KEY, ["row_id"])
    described = current.selectExpr(
        *VERSION_KEY, "study_memberships", "client_time_zone", "languages", *keep
    )
    return described.withColumns(first_membership("study_memberships"))


def build_uploader_lookup(
    participant_versions: DataFrame, studies: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """The `current_versions`, with whether their study is `tracked`. They are stored, so that their size is known."""
    return scratch_table(
        with_tracked_flag(get_current_versions(participant_versions, keep), studies),
        "uploaders",
    )


def with_uploader(uploads: DataFrame, known_uploaders: DataFrame) -> DataFrame:
    """Add the columns of `uploaders` to export rows, and the `rejection` that keeps a row from being used.

    That is 'no_record', 'unknown_version' or 'untracked_study', and null for a usable row.
    """
    rejection = (
        "CASE WHEN record_id IS NULL THEN 'no_record' WHEN tracked IS NULL THEN 'unknown_version'"
        " WHEN NOT tracked THEN 'untracked_study' END"
    )
    joined = salted_lookup(
        uploads, known_uploaders, VERSION_KEY, spread_by="row_id", how="left"
    )
    return joined.withColumn("rejection", F.expr(rejection)).drop("tracked")


def deduplicate_uploads(uploads: DataFrame) -> DataFrame:
    """The last of each record's typed uploads."""
    return latest_per_key(
        uploads.filter("record_id IS NOT NULL"), ["record_id"], UPLOAD_ORDER
    )


def last_uploads(
    exports: DataFrame,
    participant_versions: DataFrame,
    studies: DataFrame,
    of_export: Sequence[str] = (),
    of_version: Sequence[str] = (),
) -> DataFrame:
    """Each record's last upload, usable or not: the `DELIVERED_COLUMNS`, its `upload_rank` and its `rejection`.

    `of_export` and `of_version` name further columns of its export row and its participant version to pass on.
    """
    typed = parse_uploads(exports, of_export).withColumnRenamed(
        "event_timestamp", "export_event_timestamp"
    )
    # Choosing the last upload after the join leaves the result partitioned by record, as the next join needs it.
    last = deduplicate_uploads(
        with_uploader(
            typed, build_uploader_lookup(participant_versions, studies, of_version)
        )
    )
    return with_client_fields(last).selectExpr(
        *DELIVERED_COLUMNS, "upload_rank", "rejection", *of_export, *of_version
    )


def filter_usable_uploads(uploads: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The rows of `last_uploads` that belong to a tracked study, with those further columns that `keep` names."""
    return uploads.filter("rejection IS NULL").selectExpr(*DELIVERED_COLUMNS, *keep)


def delivered_uploads(
    exports: DataFrame, participant_versions: DataFrame, studies: DataFrame
) -> DataFrame:
    """One typed row per record whose last upload belongs to a tracked study.

    An earlier upload never stands in for a last one that is unusable. Uploads of opt-outs are not removed.
    """
    return filter_usable_uploads(last_uploads(exports, participant_versions, studies))
