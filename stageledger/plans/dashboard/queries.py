"""Entry points that run the dashboard and its panels on a data directory. Jobs write to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from stageledger.plans.dashboard import availability, delays, funnels, studies, usage
from stageledger.plans.dashboard.refresh import run_dashboard_refresh
from stageledger.plans.dashboard.report import REPORT_COLUMNS, publish_report
from stageledger.plans.ledger.publish import publish_ledger
from stageledger.plans.ledger.reconcile import build_ledger
from stageledger.sources.ledger_store import LedgerStore
from stageledger.sources.snapshots import is_scorable, read_latest_ledger
from stageledger.sources.tables import LedgerSources, read_table
from stageledger.workspace import create_scratch_dir


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the data for every dashboard panel and return the panel names with their row counts."""
    return run_dashboard_refresh(
        spark, data_dir, create_scratch_dir(spark, "dashboard")
    ).drop("store", "code_ref")


def adherence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ledger and report its stage intersections, availability and delays."""
    sources = LedgerSources.read(spark, data_dir)
    ledger = build_ledger(sources, REPORT_COLUMNS).ledger
    return publish_report(ledger, sources.studies, create_scratch_dir(spark, "report"))


def sources_to_funnel(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run both jobs end to end: build and publish the ledger, read its latest version, and return the funnel."""
    store = LedgerStore(spark, store_dir or create_scratch_dir(spark, "ledger"))
    publish_ledger(LedgerSources.read(spark, data_dir), store)
    return funnels.completion_funnel(store.ledger().filter(is_scorable())).drop(
        "caption"
    )


def completion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time count at each stage as a percentage of completed assessments."""
    return funnels.completion_funnel(read_latest_ledger(spark, data_dir))


def weekly_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funnel for each calendar week."""
    return funnels.weekly_funnel(read_latest_ledger(spark, data_dir))


def recent_week_funnels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled funnels for the latest week in the data and the preceding week."""
    return funnels.build_recent_weekly_funnels(read_latest_ledger(spark, data_dir))


def funnel_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funnel by study, assessment, operating system and month, with all subtotals for drill-down."""
    return funnels.funnel_cube(read_latest_ledger(spark, data_dir))


def instance_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funnel for each study, deduplicated by scheduled instance."""
    return funnels.build_instance_funnel(read_latest_ledger(spark, data_dir))


def weekly_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly counts of completed assessments and the percentage available at each stage."""
    return availability.weekly_availability(read_latest_ledger(spark, data_dir))


def availability_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return availability at each stage, grouped separately by assessment, study and operating system."""
    return availability.availability_by_dimension(read_latest_ledger(spark, data_dir))


def stage_intersections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows for each observed combination of the five stage flags."""
    return availability.stage_intersections(read_latest_ledger(spark, data_dir))


def record_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's assessment duration and its upload, export and storage delays."""
    return delays.record_delays(read_latest_ledger(spark, data_dir))


def delay_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact overall median of each delay."""
    return delays.delay_medians(
        delays.delay_counts(read_latest_ledger(spark, data_dir))
    )


def weekly_delay_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact weekly median of each delay."""
    return delays.weekly_delay_medians(
        delays.delay_counts(read_latest_ledger(spark, data_dir), weekly=True)
    )


def delay_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a kernel density estimate of each delay, evaluated at 200 points."""
    return delays.delay_density(
        delays.delay_counts(read_latest_ledger(spark, data_dir))
    )


def weekly_version_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app version's user count and share per week and operating system."""
    return usage.weekly_version_share(read_latest_ledger(spark, data_dir))


def version_share_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the dense matrix of shares by week and app version, and publish it in wide format."""
    matrix = usage.version_share_matrix(weekly_version_share(spark, data_dir))
    usage.publish_version_share_table(
        matrix, output_dir or create_scratch_dir(spark, "version-shares")
    )
    return matrix


def current_version_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Android and iPhone app version shares for the latest week, as integer percentages."""
    return usage.get_current_version_mix(weekly_version_share(spark, data_dir))


def app_upgrade_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return participants' app version transitions per operating system."""
    return usage.compute_app_upgrade_paths(read_latest_ledger(spark, data_dir))


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct active participants per calendar month."""
    return usage.monthly_active_users(read_latest_ledger(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for cohorts defined by first active month."""
    return usage.build_retention_cohorts(read_latest_ledger(spark, data_dir))


def last_scored_by_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finish time of each study's latest scored assessment."""
    return studies.get_last_scored_by_study(
        read_latest_ledger(spark, data_dir), read_table(spark, data_dir, "studies")
    )


def presence_timeline(
    spark: SparkSession, data_dir: str, study: str | None = None
) -> DataFrame:
    """Return ledger rows with their stage flags, ranked by study and start time and optionally filtered to `study`."""
    return studies.presence_timeline(
        read_latest_ledger(spark, data_dir),
        read_table(spark, data_dir, "studies"),
        study,
    )


def participant_session_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records at each stage per study, participant and session."""
    return studies.participant_session_matrix(read_latest_ledger(spark, data_dir))


def study_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each tracked study: participants, scoring rate, highest-loss stage, median delay and latest activity."""
    return studies.build_study_scorecard(
        read_latest_ledger(spark, data_dir), read_table(spark, data_dir, "studies")
    )


def session_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the session instances whose completed assessments are all scored, per study and session."""
    return studies.compute_session_completeness(read_latest_ledger(spark, data_dir))
