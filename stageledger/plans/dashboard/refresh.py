"""Dashboard refresh job: compute all panels from the stored ledger and publish them atomically."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageledger.defaults import CODE_REF
from stageledger.plans.dashboard import availability, delays, funnels, usage
from stageledger.plans.dashboard.studies import (
    get_last_scored_by_study,
    participant_session_matrix,
    presence_timeline,
)
from stageledger.plans.diagnostics import missingness
from stageledger.plans.stores import StoredLedger, load_ledger_from_cells
from stageledger.sources.schemas import TYPED_SNAPSHOT_SCHEMA
from stageledger.sources.tables import read_tables
from stageledger.sources.versions import VersionedFolder
from stageledger.workspace import scratch_table, run_concurrently

MANIFEST = "manifest"

_UNUSED_COLUMNS = (
    "record_id",
    "instance_guid",
    "study_memberships",
    "event_timestamp",
    "modified_on",
)

# A panel's control total is the sum of the first of these columns present in its schema.
_CONTROL_TOTAL_COLUMNS = (
    "n",
    "n_completed",
    "n_missing",
    "lost",
    "in_scores",
    "users",
    "active_users",
)


def run_dashboard_refresh(
    spark: SparkSession, ledger_dir: str, output_dir: str, code_ref: str = CODE_REF
) -> DataFrame:
    """Refresh the dashboard in `output_dir` from the `ledger_snapshots` and `studies` tables in `ledger_dir`."""
    snapshots, studies = read_tables(spark, ledger_dir, "ledger_snapshots", "studies")
    return refresh_dashboard(
        load_ledger_from_cells(snapshots, location=ledger_dir),
        studies,
        output_dir,
        code_ref,
    )


def refresh_dashboard(
    stored_ledger: StoredLedger | DataFrame,
    studies: DataFrame,
    output_dir: str,
    code_ref: str = CODE_REF,
) -> DataFrame:
    """Publish one table per panel, superseding the previous refresh, and return the manifest.

    `stored_ledger` is either the result of `open_ledger` or a DataFrame of all versions, of which the latest is used.
    All panels except the trend use that single version. The manifest lists each `panel` with its `snapshot_version`,
    `row_count`, `store` and `code_ref`. Readers use `read_panel` and see the previous refresh until this one commits.
    """
    spark = studies.sparkSession
    if isinstance(stored_ledger, DataFrame):
        stored_ledger = load_ledger_from_cells(stored_ledger)
    ledger = stored_ledger.rows.selectExpr(
        *(name for name in TYPED_SNAPSHOT_SCHEMA if name not in _UNUSED_COLUMNS)
    )
    if not stored_ledger.is_typed:
        # Materialize so that string columns are cast once rather than once per panel.
        ledger = scratch_table(ledger, "typed-ledger")
    scope = missingness.DiagnosisScope().ended(ledger)
    panel_builders = {
        "completion_funnel": lambda: funnels.completion_funnel(ledger),
        "recent_week_funnels": lambda: funnels.build_recent_weekly_funnels(ledger),
        "last_scored_by_study": lambda: get_last_scored_by_study(ledger, studies),
        "weekly_availability": lambda: availability.weekly_availability(ledger),
        "snapshot_trend": stored_ledger.trend,
        "loss_waterfall": lambda: missingness.loss_waterfall(ledger, scope),
        "missingness_diagnosis": lambda: missingness.diagnose_missingness(
            ledger, scope
        ),
        "presence_timeline": lambda: presence_timeline(ledger, studies),
        "participant_session_matrix": lambda: participant_session_matrix(ledger),
        "weekly_delay_medians": lambda: delays.weekly_delay_medians(
            delays.delay_counts(ledger, weekly=True)
        ),
        "version_share_matrix": lambda: usage.version_share_matrix(
            usage.weekly_version_share(ledger)
        ),
        "current_version_mix": lambda: usage.get_current_version_mix(
            usage.weekly_version_share(ledger)
        ),
        "monthly_active_users": lambda: usage.monthly_active_users(ledger),
    }

    output = VersionedFolder(spark, output_dir)
    draft = output.draft()

    def write_panel(name: str, build_panel: Callable[[], DataFrame]) -> DataFrame:
        return output.store(draft, name, build_panel()).selectExpr(
            f"'{name}' AS panel", "count(*) AS row_count"
        )

    row_counts = reduce(
        DataFrame.union,
        run_concurrently(
            spark, (partial(write_panel, *item) for item in panel_builders.items())
        ),
    )
    manifest = row_counts.select(
        "panel",
        F.lit(stored_ledger.version).cast("bigint").alias("snapshot_version"),
        "row_count",
        F.lit(stored_ledger.location).alias("store"),
        F.lit(code_ref).alias("code_ref"),
    )
    draft.write(MANIFEST, manifest.hint("rebalance"))
    return output.read(MANIFEST, [output.commit(draft)], manifest.schema)


def read_panel(spark: SparkSession, output_dir: str, panel_name: str) -> DataFrame:
    """Read a table from the latest committed refresh or report in `output_dir`."""
    return VersionedFolder(spark, output_dir).read(panel_name)


def compute_panel_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the `row_count` and control `total` of each published `panel`, for reconciling two dashboards."""
    output = VersionedFolder(spark, output_dir)
    latest = [output.get()]

    def summarize_panel(name: str) -> DataFrame:
        panel = output.read(name, latest)
        total_expr = next(
            (
                f"coalesce(sum({column}), 0)"
                for column in _CONTROL_TOTAL_COLUMNS
                if column in panel.columns
            ),
            "NULL",
        )
        return panel.selectExpr(
            f"'{name}' AS panel",
            "count(*) AS row_count",
            f"bigint({total_expr}) AS total",
        )

    panel_names = [row.panel for row in output.read(MANIFEST, latest).collect()]
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, (partial(summarize_panel, name) for name in panel_names)
        ),
    )
