"""Study-level dashboard panels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageledger.functions.flags import first_missing_stage, percent, stage_counts
from stageledger.functions.times import utc_day
from stageledger.operators.distributions import exact_medians
from stageledger.operators.joins import salted_lookup, adaptive_skew_join
from stageledger.operators.ordering import number_rows
from stageledger.operators.reshape import pivot_wide
from stageledger.plans.cohorts import filter_completed
from stageledger.plans.dashboard.delays import with_delays
from stageledger.stages import COUNT_COLUMN, DELIVERY_STAGES, STAGES
from stageledger.workspace import checkpoint, scratch_table

_MATRIX_KEY = ("study_id", "external_id", "session_guid")

# Each study's participants are hashed into this many shards to limit skew when joining them to its sessions.
_PARTICIPANT_SHARDS = 256


def build_study_labels(studies: DataFrame) -> DataFrame:
    """Return one `study_name` and `study_label` ('name(project)') per registered study, taking the minimum of each."""
    return studies.groupBy("study_id").agg(
        F.expr("min(study_name) AS study_name"),
        F.expr("min(study_name || '(' || project_id || ')') AS study_label"),
    )


def get_last_scored_by_study(ledger: DataFrame, studies: DataFrame) -> DataFrame:
    """Return the finish time of the latest scored assessment for each registered study."""
    last_scored = (
        ledger.filter("in_scores = 1")
        .groupBy("study_id")
        .agg(F.expr("max(finished_on) AS last_finished_on"))
    )
    return build_study_labels(studies).drop("study_label").join(last_scored, "study_id")


def presence_timeline(
    ledger: DataFrame, studies: DataFrame, study: str | None = None
) -> DataFrame:
    """Build the presence heatmap data: every row with its stage flags, ranked by study and start time.

    If `study` is given, only its rows are read and sorted, and both ranks are relative to that study.
    """
    if study is not None:
        ledger = ledger.filter(F.col("study_id") == study)
    sort_cols = [
        F.asc_nulls_last("study_id"),
        F.asc_nulls_last("started_on"),
        "line_id",
    ]
    ranked = number_rows(
        ledger.selectExpr("line_id", "study_id", "started_on", *STAGES),
        sort_cols,
        "overall_rank",
    )
    # A study's rows are contiguous, so an offset gives the per-study rank and avoids a window over large studies.
    study_offsets = ranked.groupBy("study_id").agg(
        F.expr("min(overall_rank) AS first_rank")
    )
    study_lookup = scratch_table(
        study_offsets.join(build_study_labels(studies), "study_id", "left"),
        "study-starts",
    )
    return (
        salted_lookup(
            ranked,
            study_lookup,
            ["study_id"],
            spread_by="line_id",
            null_safe=["study_id"],
        )
        .withColumns(
            {
                "study_rank": F.expr("overall_rank - first_rank + 1"),
                "started_day": utc_day("started_on"),
            }
        )
        .selectExpr(
            "line_id",
            "study_id",
            "study_label",
            "overall_rank",
            "study_rank",
            "started_day",
            *STAGES,
        )
    )


def participant_session_matrix(ledger: DataFrame) -> DataFrame:
    """Return stage counts for every participant-session pair in each study, zero-filling pairs with no records."""
    session_counts = scratch_table(_count_stages_by_session(ledger), "session-counts")
    participants = session_counts.selectExpr(
        "study_id",
        "external_id",
        f"pmod(hash(external_id), {_PARTICIPANT_SHARDS}) AS shard",
    ).distinct()
    sessions = session_counts.select("study_id", "session_guid").distinct()
    replicated_sessions = adaptive_skew_join(
        sessions, participants.select("study_id", "shard").distinct(), ["study_id"]
    )
    all_pairs = adaptive_skew_join(
        participants, replicated_sessions, ["study_id", "shard"]
    ).drop("shard")
    return adaptive_skew_join(all_pairs, session_counts, _MATRIX_KEY, "left").fillna(0)


def pivot_participant_sessions(
    ledger: DataFrame, study: str, stage: str = "in_study_project"
) -> DataFrame:
    """Pivot a study's record counts at `stage` to one row per participant and one column per session."""
    session_counts = checkpoint(
        _count_stages_by_session(ledger.filter(F.col("study_id") == study))
    )
    return pivot_wide(
        session_counts, "external_id", ["session_guid"], COUNT_COLUMN[stage]
    )


def compute_session_completeness(ledger: DataFrame) -> DataFrame:
    """Count `sittings` per study and session by whether all, some or none of their completed assessments are scored.

    A sitting is one participant's instance of a session. Analyses that combine assessments need fully scored sittings.
    Unexported rows have no session IDs, so these are filled from any exported row of the same scheduled instance.
    `unplaced` counts completed rows that still lack a participant or session instance; their session may be null.
    """
    session_cols = ["session_guid", "session_instance_guid"]
    known_sessions = (
        ledger.dropna(subset=["instance_guid", *session_cols])
        .groupBy("instance_guid")
        .agg(F.min(F.struct(*session_cols)))
    )
    completed = filter_completed(ledger).select(
        "line_id",
        "study_id",
        "external_id",
        "instance_guid",
        *session_cols,
        "in_scores",
    )
    session_lookup = scratch_table(
        known_sessions.toDF("instance_guid", "lent"), "instance-sessions"
    )
    session_instances = (
        salted_lookup(
            completed,
            session_lookup,
            ["instance_guid"],
            spread_by="line_id",
            how="left",
        )
        .withColumns({name: F.coalesce(name, f"lent.{name}") for name in session_cols})
        .groupBy("study_id", "external_id", *session_cols)
        .agg(
            F.expr("min(in_scores) AS all_scored"),
            F.expr("max(in_scores) AS any_scored"),
            F.expr("count(*) AS n"),
        )
        .withColumn("placed", F.concat("external_id", *session_cols).isNotNull())
    )
    session_counts = session_instances.groupBy("study_id", "session_guid").agg(
        F.expr("count_if(placed) AS sittings"),
        F.expr("count_if(placed AND all_scored = 1) AS fully_scored"),
        F.expr("count_if(placed AND all_scored < any_scored) AS partly_scored"),
        F.expr("count_if(placed AND any_scored = 0) AS unscored"),
        F.expr("sum(if(placed, 0, n)) AS unplaced"),
    )
    return session_counts.withColumn(
        "pct_fully_scored", percent("fully_scored", "sittings")
    )


def build_study_scorecard(ledger: DataFrame, studies: DataFrame) -> DataFrame:
    """Summarize each registered study: participants, scoring rate, highest-loss stage, median delay, latest activity."""
    predicates = {
        "n_completed": "was_completed = 1",
        "n_scored": "was_completed = 1 AND in_scores = 1",
    }
    predicates |= {
        stage: f"was_completed = 1 AND in_scores = 0 AND stuck_at = '{stage}'"
        for stage in DELIVERY_STAGES
    }
    per_participant = (
        ledger.withColumn("stuck_at", first_missing_stage())
        .groupBy("study_id", "external_id")
        .agg(
            F.expr("max(started_on) AS started_on"),
            *(
                F.expr(f"count_if({predicate}) AS {name}")
                for name, predicate in predicates.items()
            ),
        )
    )
    per_study = per_participant.groupBy("study_id").agg(
        F.expr("count(external_id) AS participants"),
        F.expr("max(started_on) AS last_started_on"),
        *(F.expr(f"sum({name}) AS {name}") for name in predicates),
    )
    max_loss_expr = f"nullif(greatest({', '.join(DELIVERY_STAGES)}), 0)"
    worst_stage_expr = (
        f"CASE {max_loss_expr} "
        + " ".join(f"WHEN {stage} THEN '{stage}'" for stage in DELIVERY_STAGES)
        + " END"
    )
    return (
        studies.select("study_id")
        .distinct()
        .join(per_study, "study_id", "left")
        .fillna(0)
        .join(
            exact_medians(with_delays(ledger), ["study_id"], "store_s"),
            "study_id",
            "left",
        )
        .withColumn("pct_scored", percent("n_scored", "n_completed"))
        .selectExpr(
            *("study_id", "participants", "n_completed", "n_scored", "pct_scored"),
            f"{worst_stage_expr} AS worst_stage",
            "median AS median_store_s",
            "last_started_on",
        )
    )


def _count_stages_by_session(ledger: DataFrame) -> DataFrame:
    return (
        ledger.dropna(subset=list(_MATRIX_KEY))
        .groupBy(*_MATRIX_KEY)
        .agg(*stage_counts())
    )
