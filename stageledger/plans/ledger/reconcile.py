"""Reconcile expected assessments with the records in the four delivery stages."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageledger.defaults import CONSENT_CUTOFF
from stageledger.operators.joins import PAIRS_PER_TASK, SALT_COLUMN, salted_full_join
from stageledger.plans.ledger import fields
from stageledger.plans.ledger.listings import (
    union_listings,
    filter_valid_listings,
    lists_of,
    stage_presence,
)
from stageledger.plans.ledger.participants import (
    compute_account_status,
    build_expected_from_accounts,
)
from stageledger.plans.ledger.uploads import delivered_uploads
from stageledger.sources.schemas import LEDGER_SCHEMA, order_ledger_columns
from stageledger.sources.tables import LedgerSources
from stageledger.stages import DELIVERY_STAGES
from stageledger.workspace import scratch_table, run_concurrently

# Participants on the same schedule share instance ids, so the join key must also identify the participant.
PAIR_JOIN_KEY = ("instance_guid", "external_id")

# Columns present on both sides are coalesced. These prefer the expected value; the rest prefer the upload's.
PREFER_EXPECTED_COLUMNS = ("study_id",)


@dataclass(frozen=True)
class LedgerBuild:
    """A ledger and the intermediate results used to compute its lineage and control counts.

    `further_fields` describes the columns outside the standard schema, and is only set for `all_fields` builds.
    """

    accounts: DataFrame
    lists: DataFrame
    expected: DataFrame
    records: DataFrame
    ledger: DataFrame
    further_fields: DataFrame | None = None


def build_accounts(
    sources: LedgerSources, consent_cutoff: datetime | None = CONSENT_CUTOFF
) -> DataFrame:
    """Compute the account status of every participant in `sources`."""
    return compute_account_status(
        sources.studies,
        sources.participants,
        sources.participant_details,
        sources.deny_list,
        consent_cutoff,
    )


def join_uploads_with_presence(delivered: DataFrame, presence: DataFrame) -> DataFrame:
    """Full outer join uploads with their stage presence flags. Flags from an unmatched side are null.

    Both sides have one row per record and are already partitioned by `record_id`. Joining them before reconciliation
    keeps the null record ids of never-exported assessments out of this join.
    """
    return delivered.selectExpr("*", "1 AS in_parent").join(
        presence, "record_id", "full"
    )


def sort_by_schedule(records: DataFrame) -> DataFrame:
    """Sort within partitions to cluster rows with the same ids, which greatly improves shuffle compression."""
    sort_columns = [
        name
        for name in ("session_guid", "assessment_guid", "instance_guid")
        if name in records.columns
    ]
    return records.sortWithinPartitions(*sort_columns)


def reconcile(
    expected: DataFrame,
    records: DataFrame,
    ordered: bool = False,
    pairs_per_task: int = PAIRS_PER_TASK,
) -> DataFrame:
    """Full outer join `expected` and `records`, producing one ledger row per matched pair or unmatched row.

    The join is null-safe on `external_id`, but a null `instance_guid` never matches. `was_completed` stays null
    (unknown) when there is no expected row. The result contains the ledger columns available in the inputs. Both
    inputs are read twice, so materialize them first. `ordered` sorts by study, then start time, with nulls last.
    """
    shared_columns = [
        name
        for name in expected.columns
        if name in records.columns and name not in PAIR_JOIN_KEY
    ]
    uploads = records.withColumnsRenamed(
        {name: f"upload_{name}" for name in shared_columns}
    )
    joined = salted_full_join(
        expected, uploads, PAIR_JOIN_KEY, ["external_id"], pairs_per_task
    )

    def resolve_column(name: str) -> str:
        if name in DELIVERY_STAGES:
            return f"coalesce({name}, 0)"
        if name not in shared_columns:
            return name
        return (
            f"coalesce({name}, upload_{name})"
            if name in PREFER_EXPECTED_COLUMNS
            else f"coalesce(upload_{name}, {name})"
        )

    output_columns = order_ledger_columns(
        name for name in joined.columns if name in (*LEDGER_SCHEMA, *fields.FIELD_MAPS)
    )
    ledger = joined.selectExpr(
        *(f"{resolve_column(name)} AS {name}" for name in output_columns), SALT_COLUMN
    )
    if ordered:
        # Break ties by hash to spread equal sort keys, such as orphans or duplicate reports, across partitions.
        tiebreaker = F.hash(
            "record_id", "user_id", "instance_guid", "finished_on", SALT_COLUMN
        )
        ledger = ledger.orderBy(
            F.asc_nulls_last("study_id"), F.asc_nulls_last("started_on"), tiebreaker
        )
    return ledger.drop(SALT_COLUMN)


def build_ledger(
    sources: LedgerSources,
    columns: Sequence[str] = tuple(LEDGER_SCHEMA),
    consent_cutoff: datetime | None = CONSENT_CUTOFF,
    ordered: bool = False,
    all_fields: bool = False,
) -> LedgerBuild:
    """Reconcile the sources into the completion ledger.

    Both sides are computed concurrently and materialized, so actions on the ledger only recompute the final join.
    Passing fewer `columns` prunes the rest from both reads and writes. With `all_fields`, the ledger has all standard
    columns plus one for every extra source column and client key.
    """
    required_columns = (
        {*LEDGER_SCHEMA, *fields.FIELD_MAPS}
        if all_fields
        else {*PAIR_JOIN_KEY, *columns}
    )

    def materialize(df: DataFrame, label: str) -> DataFrame:
        pruned = df.selectExpr(
            *(name for name in df.columns if name in required_columns)
        )
        return scratch_table(sort_by_schedule(pruned), label)

    def build_expected_side() -> tuple[DataFrame, DataFrame]:
        accounts = build_accounts(sources, consent_cutoff)
        expected = build_expected_from_accounts(
            fields.with_report_fields(sources.adherence),
            accounts,
            [fields.REPORT_FIELDS],
        )
        return accounts, materialize(expected, "expected")

    def build_delivered_side() -> tuple[DataFrame, DataFrame]:
        build_uploads = (
            fields.delivered_with_fields if all_fields else delivered_uploads
        )
        uploads_job = partial(
            build_uploads,
            sources.exports,
            sources.participant_versions,
            sources.studies,
        )
        lists, delivered = run_concurrently(
            sources.spark, [partial(lists_of, sources), uploads_job]
        )
        presence = stage_presence(filter_valid_listings(union_listings(sources), lists))
        return lists, materialize(
            join_uploads_with_presence(delivered, presence), "records"
        )

    (accounts, expected), (lists, records) = run_concurrently(
        sources.spark, [build_expected_side, build_delivered_side]
    )
    ledger = reconcile(expected, records, ordered)
    if all_fields:
        return LedgerBuild(
            accounts,
            lists,
            expected,
            records,
            *fields.flatten_field_maps(ledger, expected, records),
        )
    return LedgerBuild(accounts, lists, expected, records, ledger.selectExpr(*columns))
