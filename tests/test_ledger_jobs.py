"""Tests for ledger job outputs, failure recovery and idempotency."""

import csv
import gzip
import random
import re
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from stageledger.errors import SchemaError, VersionConflictError
from stageledger.plans.diagnostics.missingness import (
    DiagnosisScope,
    diagnose_missingness,
)
from stageledger.plans.ledger.deny_list import refresh_deny_list
from stageledger.plans.ledger.fields import read_field_values
from stageledger.plans.ledger.incremental import (
    IncrementalLedger,
    filter_referenced_participants,
)
from stageledger.plans.ledger.lineage import read_lineage, record_lineage
from stageledger.plans.ledger.participants import CONSENT_TABLES, compute_account_status
from stageledger.plans.ledger.publish import (
    publish_ledger,
    run_ledger_build,
    count_rows_by_version,
)
from stageledger.plans.ledger.reconcile import build_ledger, reconcile
from stageledger.plans.quality.validation import VALIDATED_TABLES, validate_sources
from stageledger.plans.stores import open_ledger
from stageledger.sources.ledger_store import LedgerStore
from stageledger.sources.schemas import LEADING_COLUMNS, LEDGER_SCHEMA, TABLE_SCHEMAS
from stageledger.sources.tables import LedgerSources, read_tables
from stageledger.sources.versions import VersionedFolder
from tests import made_up_tables
from tests.support import (
    NO_COALESCE_CONF,
    assert_same_rows,
    run_reference_sql,
    read_file_contents,
    make_df,
    settings,
    collect_tuples,
)


class FailingStore(LedgerStore):
    """Store that simulates a partial write by failing the last task, which holds the null study_id rows."""

    def write_ledger(self, draft, sorted_df):
        super().write_ledger(
            draft,
            sorted_df.withColumn(
                "study_id", F.expr("coalesce(study_id, raise_error('lost'))")
            ),
        )


def test_build_writes_sorted_version_with_lineage_and_audit_counts(
    spark, awkward_dir, tmp_path
):
    with settings(spark, NO_COALESCE_CONF):
        run_ledger_build(spark, awkward_dir, str(tmp_path), code_ref="abc123")
    store = LedgerStore(spark, str(tmp_path))

    sort_keys = []
    for path in sorted(Path(store.csv_folders()[1]).glob("*.csv.gz")):
        with gzip.open(path, "rt", newline="", encoding="utf-8") as csv_file:
            reader = csv.DictReader(csv_file)
            assert reader.fieldnames == [
                *LEADING_COLUMNS,
                *sorted(reader.fieldnames[len(LEADING_COLUMNS) :]),
            ]
            sort_keys += [
                [(not row[name], row[name]) for name in ("study_id", "started_on")]
                for row in reader
            ]
    assert sort_keys and sort_keys == sorted(sort_keys)

    lineage = read_lineage(store)
    assert collect_tuples(lineage.select("ledger_version", "code_ref").distinct()) == [
        (1, "abc123")
    ]
    assert_same_rows(
        lineage.drop("ledger_version", "code_ref"),
        run_reference_sql("run_lineage", awkward_dir),
    )
    assert_same_rows(store.read("audit"), run_reference_sql("run_audit", awkward_dir))


def test_failed_publish_is_not_visible_and_can_be_retried(spark, awkward_dir, tmp_path):
    sources = LedgerSources.read(spark, awkward_dir)
    store = LedgerStore(spark, str(tmp_path))
    publish_ledger(
        replace(sources, exports=sources.exports.filter("row_id < 500")), store
    )
    first_version = read_file_contents(tmp_path / "version=1")

    with settings(spark, NO_COALESCE_CONF), pytest.raises(Exception, match="lost"):
        publish_ledger(sources, FailingStore(spark, str(tmp_path)))
    assert read_file_contents(tmp_path / "version=2")
    assert [row.ledger_version for row in count_rows_by_version(store).collect()] == [1]

    assert publish_ledger(sources, store) == 2
    assert_same_rows(store.ledger(), run_reference_sql("ledger_build", awkward_dir))
    assert read_file_contents(tmp_path / "version=1") == first_version
    assert sorted(
        collect_tuples(
            read_lineage(store).filter("input_id = 'exports'").select("ledger_version")
        )
    ) == [(1,), (2,)]


def test_missing_column_fails_build_before_any_write(spark, tmp_path, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setitem(
            TABLE_SCHEMAS, "score_lines", {"file_id": "string", "csv_line": "string"}
        )
        tables_dir = made_up_tables.write({}, tmp_path / "tables")
    with pytest.raises(SchemaError, match="csv_header"):
        run_ledger_build(spark, tables_dir, str(tmp_path / "store"))
    assert not (tmp_path / "store").exists()


def test_salting_hot_keys_does_not_change_ledger(spark, awkward_dir):
    build = build_ledger(LedgerSources.read(spark, awkward_dir))
    assert_same_rows(
        reconcile(build.expected, build.records, pairs_per_task=3),
        run_reference_sql("ledger_build", awkward_dir),
    )


def test_incremental_merges_match_full_build(spark, salted, awkward_dir, tmp_path):
    sources = LedgerSources.read(spark, awkward_dir)
    rows = made_up_tables.generate_edge_case_rows(seed=1)
    shuffled = {
        name: random.Random(1).sample(rows[name], len(rows[name]))
        for name in ("exports", "adherence")
    }
    initial_batch, *batches = (
        replace(
            sources,
            **{
                name: make_df(spark, TABLE_SCHEMAS[name], table[row_slice])
                for name, table in shuffled.items()
            }
        )
        for row_slice in (slice(200, None), slice(20), slice(20, 180), slice(180, 200))
    )
    ledger = IncrementalLedger(spark, str(tmp_path), compact_every=2)
    ledger.create(initial_batch)
    assert all(map(ledger.merge, batches))
    assert_same_rows(ledger.read(), run_reference_sql("ledger_build", awkward_dir))

    files_before = read_file_contents(tmp_path)
    assert not ledger.merge(
        replace(batches[0], adherence=batches[0].adherence.orderBy("started_on"))
    )
    with pytest.raises(VersionConflictError):
        ledger.create(initial_batch)
    assert read_file_contents(tmp_path) == files_before


def test_merge_reads_only_affected_shards_and_skips_record_listings(
    spark, awkward_dir, tmp_path, monkeypatch, capsys
):
    sources = LedgerSources.read(spark, awkward_dir)
    ledger = IncrementalLedger(spark, str(tmp_path))
    is_late = (
        F.col("row_id")
        == run_reference_sql("delivered_uploads", awkward_dir)["row_id"]
        .sort()[0]
        .as_py()
    )
    ledger.create(replace(sources, exports=sources.exports.filter(~is_late)))

    def explain_and_write(writer, path, write=DataFrameWriter.parquet, **options):
        writer._df.explain("formatted")
        write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    late_batch = replace(
        sources,
        exports=sources.exports.filter(is_late),
        adherence=sources.adherence.limit(0),
    )
    ledger.merge(
        replace(
            late_batch,
            study_view_records=None,
            parquet_records=None,
            score_records=None,
        )
    )
    scans = re.findall(
        r"/batch=0/run=[^/]*/part=(\w+)\]\n(?:PartitionFilters.*\n)?(.*)",
        capsys.readouterr().out,
    )
    assert {table for table, _ in scans} == {
        "expected",
        "uploads",
        "unit_records",
        "presence",
    }
    assert all(
        re.search(r"PushedFilters:.*(In|EqualTo)\(shard,", filters)
        for _, filters in scans
    )
    assert_same_rows(ledger.read(), run_reference_sql("ledger_build", awkward_dir))


def test_new_columns_and_client_keys_are_stored_and_can_be_diagnosed(
    spark, sample_dir, tmp_path
):
    sources = LedgerSources.read(spark, sample_dir)
    store = LedgerStore(spark, str(tmp_path))
    # Add synthetic fields: one that identifies unscored records, and several whose names would collide.
    is_scored = F.col("record_id").isin(
        run_reference_sql("score_keys", sample_dir)["record_id"].to_pylist()
    )
    json_prefix = '{"net":{"kind":"5G"},"timeZone":"x","a":1,"A":[true],'
    exports = sources.exports.withColumn(
        "client_info", F.regexp_replace("client_info", r"^\{", json_prefix)
    )
    exports = exports.withColumn("CDN.edge", F.when(is_scored, "good").otherwise("bad"))
    adherence = sources.adherence.withColumn("seen_at", F.timestamp_seconds(F.lit(1)))
    publish_ledger(
        replace(sources, exports=exports, adherence=adherence), store, all_fields=True
    )

    ledger = store.ledger()
    assert ledger.columns == [
        *LEADING_COLUMNS,
        *sorted(ledger.columns[len(LEADING_COLUMNS) :]),
    ]
    assert_same_rows(
        ledger.select(*LEDGER_SCHEMA), run_reference_sql("ledger_build", sample_dir)
    )
    assert set(
        collect_tuples(
            read_field_values(store).select("source", "field", "field_value")
        )
    ) >= {
        *(
            ("client", "net.kind", "5G"),
            ("client", "timeZone", "x"),
            ("client", "a", "1"),
            ("client", "A", "[true]"),
        ),
        *(
            ("exports", "CDN.edge", "bad"),
            ("adherence", "seen_at", "1970-01-01 00:00:01.000000+00:00"),
        ),
    }
    scope = DiagnosisScope(
        stages=["in_scores"], variables=["exports_cdn_edge", "client_net_kind"]
    )
    odds = diagnose_missingness(open_ledger(spark, str(tmp_path)).rows, scope).select(
        "variable", "category", "odds"
    )
    assert set(collect_tuples(odds)) == {
        ("exports_cdn_edge", "bad", None),
        ("exports_cdn_edge", "good", 0),
    }


def test_record_lineage_is_idempotent_per_version(spark, tmp_path):
    table = VersionedFolder(spark, str(tmp_path))
    for version in (4, 4, 5):
        record_lineage(table, spark.range(1), version, "abc123")
    assert sorted(collect_tuples(read_lineage(table))) == [
        (0, 4, "abc123"),
        (0, 5, "abc123"),
    ]


def test_second_deny_list_refresh_keeps_same_entries(spark, awkward_dir, tmp_path):
    *tables, seed = read_tables(spark, awkward_dir, *CONSENT_TABLES)
    first = refresh_deny_list(*tables, seed, str(tmp_path))
    assert not first.filter("origin = 'new'").isEmpty()
    second = refresh_deny_list(*tables, seed.limit(0), str(tmp_path))
    assert_same_rows(second, first.withColumn("origin", F.lit("known")))


def test_sharing_scope_applies_to_old_accounts_without_cutoff(spark, awkward_dir):
    tables = read_tables(spark, awkward_dir, *CONSENT_TABLES)
    assert (
        not compute_account_status(*tables).filter("eligible AND no_sharing").isEmpty()
    )
    assert (
        compute_account_status(*tables, cutoff=None)
        .filter("eligible AND no_sharing")
        .isEmpty()
    )


def test_quarantined_rows_are_unchanged_and_list_failed_checks(
    spark, awkward_dir, tmp_path
):
    tables = read_tables(spark, awkward_dir, *VALIDATED_TABLES)
    validate_sources(*tables, str(tmp_path))
    quarantine = VersionedFolder(spark, str(tmp_path))
    for name, source in zip(VALIDATED_TABLES, tables):
        assert quarantine.read(name).drop("failed_checks").exceptAll(source).isEmpty()
    no_record_df = quarantine.read("exports").filter(
        "array_contains(failed_checks, 'no_record')"
    )
    assert_same_rows(
        no_record_df.drop("failed_checks"), tables[1].filter("record_id IS NULL")
    )


def test_participant_filter_keeps_only_those_referenced_by_batch(spark, tmp_path):
    accounts = [{"user_id": name} for name in ("late", "late", "other", None)]
    tables = {
        "participants": accounts,
        "participant_details": accounts,
        "participant_versions": [
            {"row_id": 1, "health_code": "late"},
            {"row_id": 2, "health_code": "other"},
        ],
        "adherence": [{"user_id": "late"}] * 3 + [{"user_id": None}],
        "exports": [
            {"row_id": 1, "health_code": "late"},
            {"row_id": 2, "health_code": "late"},
        ],
    }
    filtered = filter_referenced_participants(
        LedgerSources.read(spark, made_up_tables.write(tables, tmp_path))
    )
    for table in (filtered.participants, filtered.participant_details):
        assert collect_tuples(table.select("user_id")) == [("late",)] * 2
    assert collect_tuples(filtered.participant_versions.select("row_id")) == [(1,)]
