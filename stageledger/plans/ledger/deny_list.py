"""Update the deny list incrementally, so each run checks only the accounts created since the previous run."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stageledger.defaults import CONSENT_CUTOFF
from stageledger.operators.periods import get_max_timestamp
from stageledger.plans.ledger.participants import compute_account_status
from stageledger.sources.versions import VersionedFolder

_log = logging.getLogger(__name__)


def refresh_deny_list(
    studies: DataFrame,
    participants: DataFrame,
    details: DataFrame,
    seed_list: DataFrame,
    root: str,
    seed_cutoff: datetime = CONSENT_CUTOFF,
) -> DataFrame:
    """Add new opt-outs to the deny list stored under `root` and advance its cutoff.

    The first run starts from the manually maintained `seed_list` and `seed_cutoff`; IDs added to the seed later are
    also included. The list and cutoff are committed atomically, so the cutoff is never ahead of the list. Returns every
    stored `user_id` with the `next_cutoff` and its `origin`: 'new' if this run found it, otherwise 'known'.
    """
    spark = studies.sparkSession
    store = VersionedFolder(spark, root)
    known_ids = seed_list.select("user_id")
    cutoff = seed_cutoff
    if store.latest():
        stored_list, cutoff = read_deny_list(store)
        known_ids = known_ids.union(stored_list.select("user_id"))

    accounts = compute_account_status(studies, participants, details, known_ids, cutoff)
    next_cutoff = max(
        cutoff, get_max_timestamp(accounts.filter("tracked"), "created_on") or cutoff
    )
    refreshed = (
        known_ids.withColumn("is_known", F.lit(True))
        .union(
            accounts.filter("new_opt_out").selectExpr("user_id", "false AS is_known")
        )
        .groupBy("user_id")
        .agg(F.expr("if(any(is_known), 'known', 'new') AS origin"))
    )

    metrics = Observation()
    draft = store.draft()
    draft.write(
        "deny_list",
        refreshed.observe(metrics, F.expr("count_if(origin = 'new') AS new")),
    )
    draft.write(
        "cutoff",
        spark.range(1, numPartitions=1).select(F.lit(next_cutoff).alias("cutoff")),
    )
    version = store.commit(draft)
    _log.info(
        "Deny list %d has %d new opt-outs and runs to %s",
        version.number,
        metrics.get["new"],
        next_cutoff,
    )
    return store.read("deny_list", [version], refreshed.schema).withColumn(
        "next_cutoff", F.lit(next_cutoff)
    )


def read_deny_list(store: VersionedFolder) -> tuple[DataFrame, datetime]:
    """Return the latest stored deny list and the account creation cutoff that it covers."""
    latest = [store.get()]
    return store.read("deny_list", latest), get_max_timestamp(
        store.read("cutoff", latest), "cutoff"
    )
