"""The ledger job: build the ledger from the source tables and publish it as the next version."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stageledger.defaults import CODE_REF, CONSENT_CUTOFF
from stageledger.functions.flags import stage_counts
from stageledger.plans.history.trend import TREND_PART, build_trend_aggregates
from stageledger.plans.ledger.audit import (
    build_ledger_aggregates,
    compute_source_counts,
)
from stageledger.plans.ledger.fields import FIELDS_PART
from stageledger.plans.ledger.lineage import summarize_build_inputs, write_lineage
from stageledger.plans.ledger.reconcile import build_ledger
from stageledger.sources.ledger_store import LedgerStore
from stageledger.sources.schemas import to_ddl
from stageledger.sources.tables import LedgerSources
from stageledger.workspace import checkpoint, run_concurrently, create_small_df

_log = logging.getLogger(__name__)


def run_ledger_build(
    spark: SparkSession, source_dir: str, store_dir: str, code_ref: str = CODE_REF
) -> DataFrame:
    """Validate the tables in `source_dir`, publish the ledger to `store_dir`, and return the published rows."""
    store = LedgerStore(spark, store_dir)
    return store.ledger(
        publish_ledger(LedgerSources.read(spark, source_dir), store, code_ref)
    )


def publish_ledger(
    sources: LedgerSources,
    store: LedgerStore,
    code_ref: str = CODE_REF,
    consent_cutoff: datetime | None = CONSENT_CUTOFF,
    all_fields: bool = False,
) -> int:
    """Build and publish the ledger with its lineage and control counts (part 'audit'); return the version number.

    All parts are committed atomically. A run that fails before the commit is invisible to readers, and the next run
    reuses its version number. `all_fields` retains every extra source column and client key.
    """
    build = build_ledger(
        sources, consent_cutoff=consent_cutoff, ordered=True, all_fields=all_fields
    )
    draft = store.draft()
    audit_metrics = Observation()
    trend_metrics = Observation()

    def write_ledger_rows() -> None:
        store.write_ledger(
            draft,
            build.ledger.observe(audit_metrics, *build_ledger_aggregates()).observe(
                trend_metrics, *build_trend_aggregates()
            ),
        )

    def write_input_lineage() -> None:
        inputs = summarize_build_inputs(
            sources, build.lists, sources.exports, sources.participant_versions
        )
        write_lineage(draft, inputs, code_ref)

    *_, counts = run_concurrently(
        sources.spark,
        [
            write_ledger_rows,
            write_input_lineage,
            lambda: checkpoint(compute_source_counts(build)),
        ],
    )
    counts = counts.withColumns(
        {name: F.expr(f"{count}L") for name, count in audit_metrics.get.items()}
    )
    trend_values = {"snapshot_version": draft.number, **trend_metrics.get}
    trend_row = create_small_df(
        sources.spark,
        [list(trend_values.values())],
        to_ddl(dict.fromkeys(trend_values, "bigint")),
    )
    parts = {"audit": counts, TREND_PART: trend_row} | (
        {FIELDS_PART: build.further_fields} if all_fields else {}
    )
    run_concurrently(
        sources.spark, (partial(draft.write, *part) for part in parts.items())
    )
    store.commit(draft)
    if _log.isEnabledFor(logging.INFO):
        _log.info(
            "Published ledger version %d: %s", draft.number, counts.first().asDict()
        )
    return draft.number


def count_rows_by_version(store: LedgerStore) -> DataFrame:
    """Return the total and per-stage row counts for each committed version."""
    counts = (
        store.history()
        .groupBy("ledger_version")
        .agg(F.count("*").alias("row_count"), *stage_counts())
    )
    version_numbers = F.lit(sorted(store.csv_folders())).cast("array<bigint>")
    committed_versions = store.spark.tvf.explode(version_numbers).toDF("ledger_version")
    return committed_versions.join(counts, "ledger_version", "left").fillna(0)
