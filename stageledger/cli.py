"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from stageledger import defaults
from stageledger.errors import SchemaError, UnknownVersionError, VersionConflictError
from stageledger.plans.dashboard.refresh import refresh_dashboard
from stageledger.plans.dashboard.report import publish_report
from stageledger.plans.dashboard.studies import (
    pivot_participant_sessions,
    presence_timeline,
)
from stageledger.plans.diagnostics.missingness import DiagnosisScope, publish_diagnosis
from stageledger.plans.diagnostics.worklist import publish_worklist
from stageledger.plans.history.archive import LedgerArchive
from stageledger.plans.history.convert import TypedHistory, history_summary
from stageledger.plans.history.trend import snapshot_trend
from stageledger.plans.ledger.deny_list import read_deny_list, refresh_deny_list
from stageledger.plans.ledger.incremental import IncrementalLedger
from stageledger.plans.ledger.landed import read_landing_zone
from stageledger.plans.ledger.participants import CONSENT_TABLES
from stageledger.plans.ledger.publish import publish_ledger
from stageledger.plans.ledger.scores import load_score_table
from stageledger.plans.quality.validation import VALIDATED_TABLES, validate_sources
from stageledger.plans.stores import StoredLedger, load_ledger_from_cells, open_ledger
from stageledger.registry import QUERIES
from stageledger.session import build_session
from stageledger.sources.ledger_csv import find_csv_versions
from stageledger.sources.ledger_store import LedgerStore
from stageledger.sources.schemas import require_columns
from stageledger.sources.snapshots import (
    read_cells,
    resolve_version,
    list_stored_versions,
)
from stageledger.sources.tables import LedgerSources, has_table, read_table, read_tables
from stageledger.sources.versions import VersionedFolder
from stageledger.stages import STAGES, STUDY_STAGES
from stageledger.streaming.job import MAX_FILE_AGE
from stageledger.streaming.launch import STREAMS
from stageledger.workspace import scratch_scope

Arguments = argparse.Namespace

_MAX_DISPLAY_ROWS = 40


def _build(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build the ledger and publish it as the next version."""
    if args.landing:
        sources = read_landing_zone(spark, args.tables, args.landing)
    else:
        sources = LedgerSources.read(spark, args.tables)
    sources, cutoff = _apply_deny_list(sources, args)
    last_history_version = (
        resolve_version(read_cells(spark, args.tables))
        if _has_ledger_history(spark, args)
        else None
    )
    store = LedgerStore(spark, args.output, first=(last_history_version or 0) + 1)
    publish_ledger(sources, store, args.code_ref, cutoff, args.all_fields)
    return store.read("audit")


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge late-arriving exports and adherence rows into a stored ledger, created from the tables on the first run."""
    sources, cutoff = _apply_deny_list(LedgerSources.read(spark, args.tables), args)
    ledger = IncrementalLedger(spark, args.output, cutoff)
    if not ledger.exists():
        ledger.create(sources)
    exports_df, adherence_df = read_tables(spark, args.arrivals, "exports", "adherence")
    was_merged = ledger.merge(
        replace(sources, exports=exports_df, adherence=adherence_df)
    )
    print(
        "Merged."
        if was_merged
        else "These arrivals were merged before; nothing changed."
    )


def _deny_list(spark: SparkSession, args: Arguments) -> DataFrame:
    """Add new opt-outs to the stored deny list and show them."""
    tables = read_tables(spark, args.tables, *CONSENT_TABLES)
    return refresh_deny_list(*tables, root=args.output).filter("origin = 'new'")


def _validate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate the raw feeds and quarantine invalid rows."""
    return validate_sources(
        *read_tables(spark, args.tables, *VALIDATED_TABLES), quarantine_dir=args.output
    )


def _report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the adherence report for the latest built ledger."""
    ledger_df = LedgerStore(spark, args.store).ledger()
    return publish_report(
        ledger_df, read_table(spark, args.tables, "studies"), args.output
    )


def _dashboard(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish all dashboard panels."""
    studies_df = read_table(spark, args.tables, "studies")
    return refresh_dashboard(
        _load_stored_ledger(spark, args), studies_df, args.output, args.code_ref
    )


def _diagnose(spark: SparkSession, args: Arguments) -> DataFrame:
    """Find the collection conditions associated with missing data."""
    ledger_df = _load_ledger_df(spark, args)
    variables = list(dict.fromkeys([*defaults.CONDITIONS, *args.variable]))
    require_columns("The ledger", ledger_df.columns, variables)
    scope = DiagnosisScope(args.start, args.end, args.stage or STUDY_STAGES, variables)
    diagnosis_df = publish_diagnosis(ledger_df, args.output, scope, args.p_cutoff)
    VersionedFolder(spark, args.output).read("losses").show()
    return diagnosis_df.orderBy("p_value", "stage", "variable", "category").drop(
        "odds", "p_value"
    )


def _sessions(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show one study's records per participant and session."""
    return pivot_participant_sessions(
        _load_ledger_df(spark, args), args.study, args.stage
    ).orderBy("external_id")


def _presence(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show one study's rows and their stage flags in chronological order."""
    timeline_df = presence_timeline(
        _load_ledger_df(spark, args),
        read_table(spark, args.tables, "studies"),
        args.study,
    )
    return timeline_df.orderBy("study_rank").drop("overall_rank")


def _scores(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the studies' score files into one typed table."""
    return load_score_table(
        args.files, *read_tables(spark, args.tables, "studies", "assets"), args.output
    )


def _archive(spark: SparkSession, args: Arguments) -> None:
    """Archive new ledger versions, storing unchanged rows only once."""
    cells_df = (
        LedgerStore(spark, args.store).cells()
        if args.store
        else read_cells(spark, args.tables)
    )
    added_versions = LedgerArchive(spark, args.output).add(
        cells_df, list_stored_versions(cells_df, first=None)
    )
    print(f"Archived versions: {', '.join(map(str, added_versions)) or 'none'}.")


def _worklist(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the worklist of unscored records by stage and study."""
    return (
        publish_worklist(_load_ledger_df(spark, args), args.output)
        .groupBy("first_missing")
        .count()
    )


def _convert_history(spark: SparkSession, args: Arguments) -> DataFrame:
    """Convert the CSV versions of the ledger into one typed table."""
    history = TypedHistory(spark, args.output)
    csv_folders = LedgerStore(spark, args.csv).csv_folders() or find_csv_versions(
        spark, args.csv
    )
    history.convert(csv_folders, args.first_version)
    return history_summary(history.read()).orderBy("snapshot_version")


def _stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Start or resume a streaming job."""
    stream_config = STREAMS[args.name]
    job = stream_config.job(spark, args.output, args.interval)
    stream_config.start(
        job, args.inbox, args.tables, max_file_age=args.max_file_age
    ).awaitTermination()
    return job.read()


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run one of the queries shown by 'list'."""
    result_df = QUERIES[args.name](spark, args.tables)
    return (
        VersionedFolder(spark, args.output).publish(args.name, result_df)
        if args.output
        else result_df
    )


def _has_ledger_history(spark: SparkSession, args: Arguments) -> bool:
    """Return whether the input tables include ledger snapshots, whose version numbering 'build' continues."""
    return has_table(spark, args.tables, "ledger_snapshots")


def _apply_deny_list(
    sources: LedgerSources, args: Arguments
) -> tuple[LedgerSources, datetime]:
    """Return the sources and consent cutoff, applying the stored deny list if one is specified."""
    if not args.deny_list:
        return sources, defaults.CONSENT_CUTOFF
    stored_df, cutoff = read_deny_list(VersionedFolder(sources.spark, args.deny_list))
    return (
        replace(
            sources,
            deny_list=sources.deny_list.select("user_id").union(
                stored_df.select("user_id")
            ),
        ),
        cutoff,
    )


def _load_stored_ledger(spark: SparkSession, args: Arguments) -> StoredLedger:
    """Load the requested ledger version. Versions published by 'build' follow those in the input tables."""
    if not args.store:
        return load_ledger_from_cells(
            read_cells(spark, args.tables), args.version, location=args.tables
        )
    first_built_version = min(
        LedgerStore(spark, args.store).csv_folders(), default=None
    )
    if first_built_version is None or not _has_ledger_history(spark, args):
        return open_ledger(spark, args.store, args.version)

    history_df = read_cells(spark, args.tables).filter(
        f"snapshot_version < {first_built_version}"
    )
    is_historical = args.version is not None and args.version < first_built_version
    built_ledger = open_ledger(
        spark, args.store, None if is_historical else args.version
    )
    ledger = (
        load_ledger_from_cells(history_df, args.version, location=args.tables)
        if is_historical
        else built_ledger
    )
    return replace(
        ledger, trend=lambda: snapshot_trend(history_df).union(built_ledger.trend())
    )


def _load_ledger_df(spark: SparkSession, args: Arguments) -> DataFrame:
    return _load_stored_ledger(spark, args).rows


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stageledger", description="Completeness analytics for a staged pipeline."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")
    shared_options = {
        "--tables": {
            "required": True,
            "help": "folder with the input tables, NAME.parquet each",
        },
        "--output": {
            "required": True,
            "help": "folder that keeps the versions of the result",
        },
        "--store": {
            "help": "read the ledger that 'build', 'merge' or 'convert-history' stored here"
        },
        "--deny-list": {
            "help": "also apply the list and cutoff that 'deny-list' stored here"
        },
        "--study": {"required": True, "help": "the study's id"},
        "--version": {"type": int, "help": "ledger version (default: the latest)"},
        "--code-ref": {
            "default": defaults.CODE_REF,
            "help": "the code's revision, to store with the result",
        },
    }

    def add_command(
        name: str, handler: Callable[..., DataFrame | None], *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **shared_options[option])
        return subparser

    build = add_command(
        "build", _build, "--tables", "--output", "--code-ref", "--deny-list"
    )
    build.add_argument(
        "--landing",
        help="read feeds, datasets and score files from here instead of from tables",
    )
    build.add_argument(
        "--all-fields",
        action="store_true",
        help="keep every further source column and client key",
    )
    merge = add_command("merge", _merge, "--tables", "--output", "--deny-list")
    merge.add_argument(
        "--arrivals",
        required=True,
        help="folder with the late exports and adherence tables",
    )
    add_command("deny-list", _deny_list, "--tables", "--output")
    add_command("validate", _validate, "--tables", "--output")
    report = add_command("report", _report, "--tables", "--output")
    report.add_argument(
        "--store", required=True, help="the folder that 'build' published into"
    )
    add_command(
        "dashboard",
        _dashboard,
        "--tables",
        "--output",
        "--store",
        "--version",
        "--code-ref",
    )

    diagnose = add_command(
        "diagnose", _diagnose, "--tables", "--output", "--store", "--version"
    )
    diagnose.add_argument(
        "--start",
        type=_parse_timestamp,
        default=defaults.DIAGNOSIS_START,
        help="ISO time, UTC by default",
    )
    diagnose.add_argument(
        "--end",
        type=_parse_timestamp,
        help="ISO time (default: the latest start in the ledger)",
    )
    diagnose.add_argument(
        "--stage",
        choices=STUDY_STAGES,
        action="append",
        help="may be repeated (default: all)",
    )
    diagnose.add_argument("--p-cutoff", type=float, default=defaults.P_VALUE_THRESHOLD)
    diagnose.add_argument(
        "--variable",
        action="append",
        default=[],
        help="a further column to test; may be repeated",
    )
    add_command("presence", _presence, "--tables", "--store", "--version", "--study")
    sessions = add_command(
        "sessions", _sessions, "--tables", "--store", "--version", "--study"
    )
    sessions.add_argument("--stage", choices=STAGES, default="in_study_project")
    add_command("worklist", _worklist, "--tables", "--output", "--store", "--version")

    scores = add_command("scores", _scores, "--tables", "--output")
    scores.add_argument(
        "--files",
        required=True,
        help="folder with a file_id=… folder of CSV files per score file",
    )
    archive = add_command("archive", _archive, "--tables", "--output")
    archive.add_argument(
        "--store",
        help="archive the versions that 'build' published here, not those in the tables",
    )
    convert = add_command("convert-history", _convert_history, "--output")
    convert.add_argument(
        "--csv",
        required=True,
        help="a ledger store, or a folder of version=N folders of CSV files",
    )
    convert.add_argument(
        "--first-version", type=int, default=defaults.FIRST_COMPARABLE_VERSION
    )
    stream = add_command("stream", _stream, "--tables", "--output")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--inbox",
        required=True,
        help="folder with a subfolder of arriving files per table",
    )
    stream.add_argument(
        "--interval",
        help="such as '1 minute' (default: work off what has arrived, then end)",
    )
    stream.add_argument(
        "--max-file-age",
        default=MAX_FILE_AGE,
        help="such as '7d': forget and skip older files",
    )
    query = add_command("query", _query, "--tables")
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument(
        "--output", help="store the result as the next version in this folder"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command, show the first rows of its result, and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28}{inspect.getdoc(query)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("stageledger").setLevel(logging.INFO)
    spark = spark or build_session(f"stageledger {args.command}")
    try:
        with scratch_scope():
            result_df = args.run(spark, args)
            if result_df is not None:
                result_df.show(_MAX_DISPLAY_ROWS, truncate=False)
    except (SchemaError, UnknownVersionError, VersionConflictError) as error:
        print(f"stageledger: {error}", file=sys.stderr)
        return 1
    return 0
