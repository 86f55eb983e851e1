"""Incrementally merge late-arriving uploads and adherence rows into a stored ledger without a full rebuild."""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageledger.defaults import CONSENT_CUTOFF
from stageledger.errors import VersionConflictError
from stageledger.operators.joins import salted_lookup, adaptive_skew_join
from stageledger.operators.screening import split_by_bloom_filter
from stageledger.plans.ledger.listings import get_valid_listings, stage_presence
from stageledger.plans.ledger.participants import build_expected_from_accounts
from stageledger.plans.ledger.reconcile import (
    build_accounts,
    join_uploads_with_presence,
    sort_by_schedule,
    reconcile,
)
from stageledger.plans.ledger.uploads import (
    deduplicate_uploads,
    last_uploads,
    filter_usable_uploads,
)
from stageledger.sources.changelog import COMPACT_EVERY, ChangeLog, StoreFn
from stageledger.sources.pruning import (
    clustered,
    only,
    compute_shard,
    collect_distinct_values,
)
from stageledger.sources.schemas import LEDGER_SCHEMA, TABLE_SCHEMAS
from stageledger.sources.tables import LedgerSources
from stageledger.workspace import scratch_table, run_concurrently

# Ledger rows are replaced in units: all rows that share a join key, or the single row of a record without one.
# Expected rows without a join key have no unit, since incoming data can never change them.
_PAIR_UNIT_SQL = "concat(octet_length(instance_guid), ':', instance_guid, coalesce('=' || external_id, ''))"
_RECORD_UNIT_SQL = "'record ' || record_id"

# Maps each lookup table used by a merge to its shard key. Each table is clustered by shard.
_LOOKUP_KEYS = {
    "expected": "unit",
    "uploads": "record_id",
    "unit_records": "unit",
    "presence": "record_id",
}


class IncrementalLedger:
    """A ledger stored with its join inputs to support incremental merges.

    A merge reads only the input shards affected by the incoming rows and reconciles only the affected units. It writes
    their new rows and a tombstone for their old rows, so its cost scales with the incoming data, not the ledger size.
    The result matches a full build, provided the other sources have not changed since the ledger was created.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        consent_cutoff: datetime | None = CONSENT_CUTOFF,
        compact_every: int = COMPACT_EVERY,
    ):
        reducers = dict.fromkeys(_LOOKUP_KEYS, partial(clustered, column="shard"))
        reducers |= {
            "uploads": lambda rows: clustered(deduplicate_uploads(rows), "shard"),
            "ledger": _get_active_rows,
        }
        self._spark = spark
        self._tables = ChangeLog(spark, root, reducers, compact_every)
        self._consent_cutoff = consent_cutoff

    def exists(self) -> bool:
        """Return whether the ledger has been created."""
        return not self._tables.is_empty()

    def version(self) -> int:
        """Return the current version, which starts at 1 and increments with each merge."""
        return self._tables.batches.get().number + 1

    def read(self, columns: Sequence[str] = tuple(LEDGER_SCHEMA)) -> DataFrame:
        """Read the stored ledger."""
        return self._tables.read("ledger").selectExpr(*columns)

    def create(self, sources: LedgerSources) -> None:
        """Build and store the initial ledger. Study listings are read only here and are not refreshed by merges."""
        if self.exists():
            raise VersionConflictError(
                f"{self._tables.batches.root} already holds a ledger"
            )
        with self._tables.batch(0) as store:
            tasks = [
                partial(self._store_expected, store, sources),
                partial(_store_records, store, sources),
            ]
            store("ledger", _build_insert_rows(*run_concurrently(self._spark, tasks)))

    def merge(self, incoming: LedgerSources, delivery_id: str | None = None) -> bool:
        """Merge `incoming`, whose `exports` and `adherence` contain only new rows. Return False if already merged.

        Adherence rows have no ID and their duplicates are significant, so idempotency is enforced per delivery: by
        `delivery_id` if given, otherwise by a content fingerprint.
        """
        tag = hashlib.sha256(
            (delivery_id or _compute_fingerprint(incoming)).encode()
        ).hexdigest()
        if any(tag in batch.tags for batch in self._tables.batches.newest_first()):
            return False

        pruned = filter_referenced_participants(incoming)
        with self._tables.batch(self.version(), [tag]) as store:
            empty_presence = self._tables.changes("presence").drop("batch").limit(0)
            tasks = [
                partial(self._store_expected, store, pruned),
                lambda: _store_uploads(
                    store,
                    last_uploads(
                        pruned.exports, pruned.participant_versions, pruned.studies
                    ),
                ),
                partial(_store_clustered, store, "presence", empty_presence),
            ]
            expected, uploads, _ = run_concurrently(self._spark, tasks)
            store("ledger", self._ledger_changes(expected, uploads))
        return True

    def _store_expected(self, store: StoreFn, sources: LedgerSources) -> DataFrame:
        accounts = build_accounts(sources, self._consent_cutoff)
        return _store_clustered(
            store,
            "expected",
            _with_unit(build_expected_from_accounts(sources.adherence, accounts)),
        )

    def _look_up(self, keys: DataFrame, *tables: str) -> list[DataFrame]:
        """Return the stored rows of each table that match `keys`, a materialized single-column DataFrame."""
        shards = collect_distinct_values(keys, compute_shard(*keys.columns))
        scans = (
            only(self._tables.changes(table), "shard", shards).drop("shard", "batch")
            for table in tables
        )
        # A large delivery affects every shard but only some rows in each, so prefilter with a Bloom filter.
        candidates = (split_by_bloom_filter(df, keys, keys.columns)[0] for df in scans)
        return [
            salted_lookup(df, keys, keys.columns, ", ".join(df.columns), "left_semi")
            for df in candidates
        ]

    def _ledger_changes(
        self, new_expected: DataFrame, new_uploads: DataFrame
    ) -> DataFrame:
        """Return the tombstones and replacement rows for the affected units."""
        new_ids = new_uploads.select("record_id")
        (previous_uploads,) = self._look_up(new_ids, "uploads")
        # An upload affects its record's current and previous units, and the record's own unit, which may be an orphan.
        units = scratch_table(
            _with_unit(filter_usable_uploads(previous_uploads.unionByName(new_uploads)))
            .select("unit")
            .union(new_ids.selectExpr(_RECORD_UNIT_SQL))
            .union(new_expected.select("unit").dropna())
            .distinct(),
            "units",
        )
        old_expected, unit_records = self._look_up(units, "expected", "unit_records")

        def build_records() -> DataFrame:
            ids = scratch_table(
                unit_records.select("record_id").union(new_ids).distinct(), "ids"
            )
            old_uploads, presence = self._look_up(ids, "uploads", "presence")
            joined = join_uploads_with_presence(
                filter_usable_uploads(
                    deduplicate_uploads(old_uploads.unionByName(new_uploads))
                ),
                presence,
            )
            # Exclude records that have since moved to an unaffected unit.
            return salted_lookup(
                scratch_table(_with_unit(joined), "records"),
                units,
                ["unit"],
                "record_id",
                "left_semi",
            )

        build_expected = partial(
            scratch_table, old_expected.unionByName(new_expected), "expected"
        )
        inputs = run_concurrently(self._spark, [build_expected, build_records])
        return _build_insert_rows(*inputs).unionByName(
            units.withColumn("withdraws", F.lit(True)), allowMissingColumns=True
        )


def filter_referenced_participants(incoming: LedgerSources) -> LedgerSources:
    """Keep only the accounts and participant versions referenced by the incoming rows, to avoid processing the rest."""
    users = incoming.adherence.select("user_id").distinct()
    health_codes = incoming.exports.select("health_code").distinct()
    return replace(
        incoming,
        participants=adaptive_skew_join(
            incoming.participants, users, ["user_id"], "left_semi"
        ),
        participant_details=adaptive_skew_join(
            incoming.participant_details, users, ["user_id"], "left_semi"
        ),
        participant_versions=adaptive_skew_join(
            incoming.participant_versions, health_codes, ["health_code"], "left_semi"
        ),
    )


def _store_clustered(store: StoreFn, table: str, rows: DataFrame) -> DataFrame:
    return store(
        table,
        clustered(
            rows.withColumn("shard", compute_shard(_LOOKUP_KEYS[table])), "shard"
        ),
    ).drop("shard")


def _store_uploads(store: StoreFn, uploads: DataFrame) -> DataFrame:
    """Store and return each record's latest upload, usable or not, and index the usable uploads by unit."""
    # These rows are wide and already evenly distributed. Sorting within partitions lets scans skip other shards' pages.
    sorted_uploads = uploads.withColumn(
        "shard", compute_shard(_LOOKUP_KEYS["uploads"])
    ).sortWithinPartitions("shard")
    stored = store("uploads", sorted_uploads).drop("shard")
    _store_clustered(
        store,
        "unit_records",
        _with_unit(filter_usable_uploads(stored)).select("unit", "record_id"),
    )
    return stored


def _store_records(store: StoreFn, sources: LedgerSources) -> DataFrame:
    """Store a new ledger's uploads and stage flags, and return them joined as in `join_uploads_with_presence`."""
    get_uploads = partial(
        last_uploads, sources.exports, sources.participant_versions, sources.studies
    )
    latest, presence = run_concurrently(
        sources.spark,
        [get_uploads, lambda: stage_presence(get_valid_listings(sources))],
    )
    # Both sides are already partitioned by record ID. Joining after the write would require another shuffle.
    joined = latest.selectExpr("*", "1 AS in_parent").join(
        presence, "record_id", "full"
    )
    records = scratch_table(sort_by_schedule(joined), "records")
    exported = records.filter("in_parent = 1")
    listed = records.filter("in_scores IS NOT NULL")
    writes = [
        partial(_store_uploads, store, exported.select(*latest.columns)),
        partial(_store_clustered, store, "presence", listed.select(*presence.columns)),
    ]
    run_concurrently(sources.spark, writes)
    delivered = exported.filter("rejection IS NULL").drop("upload_rank", "rejection")
    orphans = listed.filter("in_parent IS NULL OR rejection IS NOT NULL").select(
        *presence.columns
    )
    return delivered.unionByName(orphans, allowMissingColumns=True)


def _with_unit(rows: DataFrame) -> DataFrame:
    unit_sql = (
        f"coalesce({_PAIR_UNIT_SQL}, {_RECORD_UNIT_SQL})"
        if "record_id" in rows.columns
        else _PAIR_UNIT_SQL
    )
    return rows.withColumn("unit", F.expr(unit_sql))


def _build_insert_rows(expected: DataFrame, records: DataFrame) -> DataFrame:
    return _with_unit(
        reconcile(expected.drop("unit"), records.drop("unit"))
    ).withColumn("withdraws", F.lit(False))


def _get_active_rows(changes: DataFrame) -> DataFrame:
    """Return the rows whose unit has no tombstone in a later batch. Rows that cannot match one bypass the join."""
    latest_tombstones = (
        changes.filter("withdraws")
        .groupBy("unit")
        .agg(F.max("batch").alias("withdrawn_in"))
    )
    tombstones = scratch_table(latest_tombstones, "withdrawn")
    candidates, unaffected = split_by_bloom_filter(
        changes.filter("NOT withdraws AND unit IS NOT NULL"), tombstones, ["unit"]
    )
    joined = salted_lookup(
        candidates, tombstones, ["unit"], "record_id, started_on", "left"
    )
    active = joined.filter("withdrawn_in IS NULL OR withdrawn_in <= batch").drop(
        "withdrawn_in"
    )
    return active.unionByName(unaffected).unionByName(changes.filter("unit IS NULL"))


def _compute_fingerprint(incoming: LedgerSources) -> str:
    """Compute an order-independent digest of the incoming rows."""
    exports, adherence = (
        getattr(incoming, name).selectExpr(
            f"xxhash64(to_json(struct({', '.join(TABLE_SCHEMAS[name])}))) AS digest"
        )
        for name in ("exports", "adherence")
    )
    count, hash_sum = (
        exports.union(adherence)
        .selectExpr("count(*)", "sum(cast(digest AS decimal(38)))")
        .collect()[0]
    )
    return f"{count}:{hash_sum}"
