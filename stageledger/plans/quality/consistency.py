"""Cross-source consistency checks and participant consent checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageledger.operators.categories import unpivot_categories
from stageledger.operators.joins import salted_lookup, adaptive_skew_join
from stageledger.plans.ledger.listings import (
    LIST_KEY,
    filter_with_record_id,
    stage_presence,
)
from stageledger.plans.ledger.reconcile import PREFER_EXPECTED_COLUMNS, PAIR_JOIN_KEY
from stageledger.stages import STUDY_STAGES
from stageledger.workspace import scratch_table

SHARED_FIELDS = ("study_id", "assessment_guid", "client_time_zone")
PAIRING_COLUMNS = (
    "record_id",
    "was_completed",
    "in_parent",
    "user_id",
    "study_id",
    "study_memberships",
    *PAIR_JOIN_KEY,
)


def source_conflicts(expected: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return fields that differ between an upload and its matching adherence rows, with the value the ledger keeps."""
    join_key = [*PAIR_JOIN_KEY, "variable"]
    # Pre-aggregate identical adherence values so the join yields at most one non-conflicting row per upload and field.
    expected_values = (
        unpivot_categories(expected, SHARED_FIELDS, PAIR_JOIN_KEY)
        .groupBy(*join_key, F.expr("category AS expected_value"))
        .agg(F.expr("count(*) AS pairs"))
    )
    delivered = scratch_table(
        delivered.select("record_id", *PAIR_JOIN_KEY, *SHARED_FIELDS), "delivered"
    )
    delivered_values = unpivot_categories(
        delivered.dropna(subset="instance_guid"),
        SHARED_FIELDS,
        [*PAIR_JOIN_KEY, "record_id"],
    )
    prefer_expected = F.col("variable").isin(*PREFER_EXPECTED_COLUMNS)
    return (
        salted_lookup(
            delivered_values,
            expected_values,
            join_key,
            spread_by="record_id",
            null_safe=["external_id"],
        )
        .filter("expected_value != category")
        .withColumn(
            "kept_value",
            F.when(prefer_expected, F.col("expected_value")).otherwise(
                F.col("category")
            ),
        )
        .selectExpr(
            "record_id",
            "variable AS field",
            "expected_value",
            "category AS delivered_value",
            "kept_value",
            "pairs",
        )
    )


def pairing_repairs(ledger: DataFrame) -> DataFrame:
    """Match uploads that have no adherence row to assessments that the ledger shows as never exported.

    A match requires the same instance and an upload membership with the assessment's study and external ID. `cause`
    is 'stray_space' if the first membership matches, or 'later_membership' if only one that the build ignores does.
    """
    is_unmatched = (
        "instance_guid IS NOT NULL AND (was_completed IS NULL OR in_parent = 0)"
    )
    unmatched = scratch_table(ledger.filter(is_unmatched), "unpaired")
    memberships = (
        unmatched.filter("in_parent = 1")
        .selectExpr(
            "*",
            r"posexplode(split(btrim(study_memberships, '|'), r'\|')) AS (place, pair)",
        )
        .groupBy(
            "record_id",
            "instance_guid",
            F.expr("trim(split_part(pair, '=', 1)) AS study_id"),
            F.expr("nullif(trim(split_part(pair, '=', 2)), '') AS bare_id"),
        )
        .agg(F.expr("if(min(place) = 0, 'stray_space', 'later_membership') AS cause"))
    )
    assessments = unmatched.filter("in_parent = 0").selectExpr(
        *PAIR_JOIN_KEY, "study_id", "user_id", "trim(external_id) AS bare_id"
    )
    repairs = adaptive_skew_join(
        memberships, assessments.distinct(), ["instance_guid", "study_id", "bare_id"]
    )
    return repairs.select(
        "record_id", "user_id", "study_id", "external_id", "instance_guid", "cause"
    )


def stray_records(
    listings: DataFrame, study_lists: DataFrame, latest_uploads: DataFrame
) -> DataFrame:
    """Return records that a study lists but the export does not attribute to that study.

    `latest_uploads` holds the latest upload of every exported record, including rejected ones. `reason` is
    'other_study' (with `home_study` set), 'dropped_upload' or 'never_exported'.
    """
    study_lookup = study_lists.withColumnRenamed("study_id", "listed_study")
    joined = salted_lookup(
        filter_with_record_id(listings),
        study_lookup,
        LIST_KEY,
        spread_by="record_id",
        null_safe=["dataset_name"],
    )
    listed = joined.select("stage", "listed_study", "record_id").distinct()
    exported = latest_uploads.selectExpr(
        "record_id",
        "if(rejection IS NULL, 'other_study', 'dropped_upload') AS reason",
        "if(rejection IS NULL, study_id, NULL) AS home_study",
    )
    misattributed = adaptive_skew_join(listed, exported, ["record_id"], "left").filter(
        "home_study IS DISTINCT FROM listed_study"
    )
    return misattributed.fillna({"reason": "never_exported"})


def opt_out_exposure(
    accounts: DataFrame, delivered: DataFrame, valid_listings: DataFrame
) -> DataFrame:
    """Return the exported records of opted-out participants, with per-stage presence flags from `valid_listings`.

    `still_eligible` flags accounts that the build still includes: legacy accounts missing from the deny list.
    """
    opted_out = accounts.filter("denied OR no_sharing").select(
        "user_id", "study_id", "external_id", "eligible"
    )
    join_key = ["study_id", "external_id"]
    uploads = scratch_table(
        delivered.select("record_id", *join_key).dropna(), "uploads"
    )
    exposed = salted_lookup(
        uploads,
        scratch_table(opted_out, "non-sharers"),
        join_key,
        spread_by="record_id",
    )
    # Aggregate the listings to one row per record first, so repeated listings do not fan out the join.
    return adaptive_skew_join(
        exposed, stage_presence(valid_listings), ["record_id"], "left"
    ).selectExpr(
        *("user_id", "record_id", "study_id", "eligible AS still_eligible"),
        *(f"coalesce({stage}, 0) AS {stage}" for stage in STUDY_STAGES),
    )
