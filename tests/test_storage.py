"""Tests for versioned folders, change logs, ledger CSV serialization and the shared scratch folder."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from stageledger.errors import UnknownVersionError, VersionConflictError
from stageledger.sources.changelog import AppendLog, ChangeLog
from stageledger.sources.ledger_csv import read_ledger_csv, write_ledger_csv
from stageledger.sources.pruning import clustered, only
from stageledger.sources.schemas import LEDGER_SCHEMA
from stageledger.sources.versions import VersionedFolder
from stageledger.workspace import scratch_scope, scratch_table, shared_folder
from tests.made_up_tables import EDGE_CASE_STRINGS
from tests.support import assert_same_rows, make_df, collect_tuples, utc


def test_readers_see_only_committed_versions(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(UnknownVersionError):
        folder.get()
    folder.publish("rows", spark.range(1))
    uncommitted_draft = folder.draft()
    uncommitted_draft.write("rows", spark.range(2))
    assert (folder.get().number, folder.read("rows").count()) == (1, 1)

    folder.publish("rows", spark.range(3))
    assert (folder.get().number, folder.read("rows").count()) == (2, 3)
    with pytest.raises(VersionConflictError):
        folder.commit(uncommitted_draft)


def test_change_log_merges_compacts_and_rejects_duplicate_batches(spark, tmp_path):
    log = ChangeLog(
        spark,
        str(tmp_path),
        {"sums": lambda df: df.groupBy("id").agg(F.sum("n").alias("n"))},
        2,
    )
    for batch_id in range(5):
        with log.batch(batch_id) as write_changes:
            write_changes(
                "sums", spark.range(batch_id + 1).withColumn("n", F.expr("1L"))
            )
    with pytest.raises(VersionConflictError), log.batch(4) as write_changes:
        write_changes("sums", spark.range(1).withColumn("n", F.expr("1L")))
    assert sorted(collect_tuples(log.read("sums"))) == [
        (0, 5),
        (1, 4),
        (2, 3),
        (3, 2),
        (4, 1),
    ]
    assert {row.batch for row in log.changes("sums").collect()} == {3, 4}


def test_append_log_uses_tiered_compaction(spark, tmp_path):
    log = AppendLog(
        spark, str(tmp_path), {"rows": ("id bigint, odd int", ["odd"])}, compact_every=2
    )
    for batch_id in range(7):
        log.append(
            batch_id,
            {
                "rows": spark.range(batch_id, batch_id + 1).withColumn(
                    "odd", F.lit(batch_id % 2)
                )
            },
        )
    result_df = log.read("rows")
    assert sorted(collect_tuples(result_df)) == [
        (batch_id, batch_id % 2) for batch_id in range(7)
    ]
    batch_dirs = {
        re.search(r"\w+/batch=\d+", file)[0] for file in result_df.inputFiles()
    }
    assert batch_dirs == {"compacted/batch=3", "compacted/batch=5", "batches/batch=6"}


def test_filter_on_clustered_column_enables_data_skipping(spark, tmp_path):
    clustered_df = clustered(
        spark.range(200_000).withColumn("shard", F.expr("int(id % 1000)")), "shard"
    )
    clustered_df.write.option("parquet.block.size", 16_384).parquet(
        str(tmp_path / "rows")
    )
    filtered_df = only(
        spark.read.parquet(str(tmp_path / "rows")),
        "shard",
        [*range(10), *range(990, 1_000)],
    )
    assert len(filtered_df.collect()) == 4_000
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 10_000


def test_csv_round_trip_preserves_edge_case_strings_and_timestamps(spark, tmp_path):
    # Synthetic edge cases for CSV writing and parsing.
    strings = [
        *EDGE_CASE_STRINGS,
        '"',
        '""',
        "\r",
        "\n",
        " ",
        "\t",
        "\\N",
        '\\"',
        "a\x00b",
        "\x00",
    ]
    strings += ["\ufeffx", "record_id", "é" * 9_000]
    timestamps = [
        utc("0001-01-01"),
        utc("1582-10-10"),
        utc("2023-11-05 08:30:00.000001"),
        utc("9999-12-31 23:59:59"),
    ]
    rows = [
        {"record_id": text, "languages": text, "user_id": text, "in_parent": 0}
        for text in strings
    ]
    rows += [
        {"started_on": timestamp, "declined": True, "assessment_revision": -(2**63)}
        for timestamp in timestamps
    ]
    ledger_df = make_df(spark, LEDGER_SCHEMA, rows * 2)
    write_ledger_csv(ledger_df, str(tmp_path / "csv"))
    assert_same_rows(read_ledger_csv(spark, str(tmp_path / "csv")), ledger_df)


def test_scratch_scope_cleans_up_only_its_own_tables(spark, tmp_path):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("stageledger.workspace.shared_folder", lambda _: str(tmp_path))
        scratch_table(spark.range(1), "earlier")
        with scratch_scope():
            scratch_table(spark.range(1), "inside")
            assert len(list(tmp_path.iterdir())) == 2
    assert [path.name.partition("-")[0] for path in tmp_path.iterdir()] == ["earlier"]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_mock_cluster_session(checkpoint_dir):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        )

    assert (
        shared_folder(make_mock_cluster_session("hdfs:///shared/")) == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_mock_cluster_session(None))


def test_ledger_csv_is_compressed(spark, tmp_path):
    ledger_df = make_df(
        spark,
        LEDGER_SCHEMA,
        [
            {"record_id": str(number), "study_id": "sleep study"}
            for number in range(2_000)
        ],
    )
    write_ledger_csv(ledger_df, str(tmp_path / "csv"))
    uncompressed_size = (
        spark.read.text(str(tmp_path / "csv")).agg(F.sum(F.length("value"))).first()[0]
    )
    assert (
        sum(file.stat().st_size for file in (tmp_path / "csv").glob("part-*"))
        < uncompressed_size / 4
    )
