"""The expected side of the ledger: participant eligibility and app-reported assessments."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageledger.defaults import CONSENT_CUTOFF
from stageledger.functions.times import parse_iso_timestamp
from stageledger.operators.joins import salted_lookup
from stageledger.plans.ledger.catalog import with_tracked_flag
from stageledger.workspace import scratch_table

CONSENT_TABLES = ("studies", "participants", "participant_details", "deny_list")

_REPORTED_TIMESTAMP_COLUMNS = ("started_on", "finished_on", "event_timestamp")


def compute_account_status(
    studies: DataFrame,
    participants: DataFrame,
    participant_details: DataFrame,
    deny_list: DataFrame,
    cutoff: datetime | None = CONSENT_CUTOFF,
) -> DataFrame:
    """Return every account with its primary `study_id`, an `eligible` flag and the flags it is derived from.

    `tracked`: the primary (first) study is registered. `denied`: the account is on the deny list. `no_sharing`: its
    sharing scope is 'no_sharing'. `new_opt_out`: it is tracked, not sharing, and was created after `cutoff`. Older
    accounts rely on the deny list alone; with `cutoff=None` the sharing scope applies to every account.
    """
    accounts = participants.select(
        "user_id",
        F.expr("get(study_ids, 0) AS study_id"),
        "external_id",
        parse_iso_timestamp("created_on").alias("created_on"),
    )
    opt_outs = (
        deny_list.selectExpr("user_id", "true AS listed")
        .union(
            participant_details.filter("sharing_scope = 'no_sharing'").selectExpr(
                "user_id", "false AS listed"
            )
        )
        .groupBy("user_id")
        .agg(F.expr("any(listed) AS denied"), F.expr("any(NOT listed) AS no_sharing"))
    )
    is_after_cutoff = (
        F.lit(True)
        if cutoff is None
        else F.coalesce(F.col("created_on") > cutoff, F.lit(False))
    )
    return (
        with_tracked_flag(accounts, studies)
        .join(opt_outs, "user_id", "left")
        .fillna(False, ["denied", "no_sharing"])
        .withColumn("new_opt_out", F.expr("tracked AND no_sharing") & is_after_cutoff)
        .withColumn("eligible", F.expr("tracked AND NOT denied AND NOT new_opt_out"))
    )


def filter_eligible_participants(accounts: DataFrame) -> DataFrame:
    """Filter the output of `compute_account_status` to tracked accounts that have not opted out."""
    return accounts.filter("eligible").select("user_id", "study_id", "external_id")


def build_expected_assessments(
    adherence: DataFrame, eligible: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return typed adherence rows for eligible participants in their primary study. Duplicates are preserved.

    `was_completed` is set when an assessment has a finish time, even an unparseable one, and was not declined.
    `extra_columns` lists additional `adherence` columns to pass through.
    """
    return salted_lookup(
        adherence, eligible, ["user_id", "study_id"], spread_by="started_on"
    ).select(
        "user_id",
        "study_id",
        "external_id",
        "instance_guid",
        F.expr(
            "int(finished_on IS NOT NULL AND declined IS NOT TRUE) AS was_completed"
        ),
        "assessment_guid",
        "client_time_zone",
        "declined",
        *(
            parse_iso_timestamp(name).alias(name)
            for name in _REPORTED_TIMESTAMP_COLUMNS
        ),
        *extra_columns,
    )


def build_expected_from_accounts(
    adherence: DataFrame, accounts: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Build the expected assessments for the eligible participants in `accounts`."""
    # Materialize the participants so their size is known. Spark overestimates join output size and might otherwise
    # broadcast the adherence table instead.
    return build_expected_assessments(
        adherence,
        scratch_table(filter_eligible_participants(accounts), "eligible"),
        extra_columns,
    )
