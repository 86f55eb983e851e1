"""Source validation: quarantine rows that would break or distort a ledger build, along with their failure reasons."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageledger.functions.client_info import with_client_fields
from stageledger.functions.membership import first_membership
from stageledger.functions.times import is_unreadable_time
from stageledger.operators.filters import filter_without_pushdown
from stageledger.operators.joins import salted_lookup
from stageledger.plans.ledger.uploads import VERSION_KEY
from stageledger.sources.schemas import checked
from stageledger.sources.versions import VersionedFolder

VALIDATED_TABLES = ("adherence", "exports", "participants", "participant_versions")


@dataclass(frozen=True)
class _TableChecks:
    """A source table, its rows enriched with lookup columns, and named predicates that are true for invalid rows."""

    source: DataFrame
    enriched: DataFrame
    checks: Mapping[str, Column]

    def failing_rows(self) -> DataFrame:
        failed_checks = F.concat_ws(
            ",", *(F.when(predicate, name) for name, predicate in self.checks.items())
        )
        invalid_rows = filter_without_pushdown(
            self.enriched.withColumn("_failed", failed_checks), "_failed != ''"
        )
        source_columns = (f"`{name}`" for name in self.source.columns)
        return invalid_rows.selectExpr(
            *source_columns, "split(_failed, ',') AS failed_checks"
        )

    def summary(self, table: str, quarantined: DataFrame) -> DataFrame:
        count_exprs = ", ".join(
            f"'{name}', count_if(array_contains(failed_checks, '{name}'))"
            for name in self.checks
        )
        return quarantined.selectExpr(
            f"'{table}' AS source_table",
            f"stack({len(self.checks)}, {count_exprs}) AS (check_name, bad_rows)",
        ).withColumn("total_rows", self.source.selectExpr("count(*)").scalar())


def validate_sources(
    adherence: DataFrame,
    exports: DataFrame,
    participants: DataFrame,
    versions: DataFrame,
    quarantine_dir: str,
) -> DataFrame:
    """Validate the four raw feeds and return `bad_rows` and `total_rows` per `source_table` and `check_name`.

    Raises `SchemaError` on a column or type mismatch. Invalid rows are written unchanged to one quarantine table per
    source, with the names of all checks they failed in `failed_checks`.
    """
    tables = _build_checks(
        *map(checked, (adherence, exports, participants, versions), VALIDATED_TABLES)
    )
    quarantine = VersionedFolder(adherence.sparkSession, quarantine_dir)
    version = quarantine.publish_parts(
        {name: checks.failing_rows for name, checks in tables.items()}
    )
    read_failures = partial(
        quarantine.read, versions=[version], schema="failed_checks array<string>"
    )
    return reduce(
        DataFrame.union,
        (checks.summary(name, read_failures(name)) for name, checks in tables.items()),
    )


def _build_checks(
    adherence: DataFrame,
    exports: DataFrame,
    participants: DataFrame,
    versions: DataFrame,
) -> dict[str, _TableChecks]:
    accounts = participants.selectExpr("user_id", "true AS _has_account")
    last_row_ids = versions.groupBy(*VERSION_KEY).agg(
        F.max("row_id").alias("_last_row_id")
    )
    bad_time_flags = map(
        is_unreadable_time, ("started_on", "finished_on", "event_timestamp")
    )
    return {
        "adherence": _TableChecks(
            adherence,
            salted_lookup(
                adherence, accounts, ["user_id"], spread_by="started_on", how="left"
            ),
            {
                "no_instance": F.isnull("instance_guid"),
                "no_declined": F.isnull("declined"),
                "bad_time": reduce(lambda acc, flag: acc | flag, bad_time_flags),
                "unknown_user": F.isnull("_has_account"),
            },
        ),
        "exports": _TableChecks(
            exports,
            with_client_fields(
                salted_lookup(
                    exports, last_row_ids, VERSION_KEY, spread_by="row_id", how="left"
                )
            ),
            {
                "no_record": F.isnull("record_id"),
                "bad_time": is_unreadable_time("uploaded_on"),
                "bad_client_info": F.expr("client_form = 'unreadable'"),
                "unknown_version": F.isnull("_last_row_id"),
            },
        ),
        "participants": _TableChecks(
            participants,
            participants,
            {"no_study": F.expr("get(study_ids, 0) IS NULL")},
        ),
        "participant_versions": _TableChecks(
            versions,
            salted_lookup(
                versions, last_row_ids, VERSION_KEY, spread_by="row_id", how="left"
            ),
            {
                "no_membership": F.isnull(
                    first_membership("study_memberships")["study_id"]
                ),
                "repeated_version": F.expr("row_id < _last_row_id"),
            },
        ),
    }
