"""Tests for reading tables, landing zone files and stored ledger versions. All test data is synthetic."""

import gzip
import json
from datetime import date
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from stageledger.errors import SchemaError, UnknownVersionError
from stageledger.plans.history.convert import TypedHistory, history_summary
from stageledger.plans.ledger.landed import read_score_file_keys, read_landing_zone
from stageledger.plans.ledger.reconcile import build_ledger
from stageledger.plans.ledger.scores import load_score_table
from stageledger.sources.landed import (
    METADATA_DATASETS,
    read_json_feed,
    read_score_files,
    read_study_datasets,
)
from stageledger.sources.ledger_csv import find_csv_versions
from stageledger.sources.schemas import checked
from stageledger.sources.snapshots import load_snapshot, read_cells
from stageledger.sources.tables import read_table
from stageledger.workspace import create_small_df
from tests import made_up_tables
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    read_file_contents,
    collect_tuples,
)

CURRENT, LEGACY = METADATA_DATASETS


def write_file(path: Path, content: str | pa.Table) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    if isinstance(content, str):
        path.write_text(content, encoding="utf-8")
    else:
        pq.write_table(content, path)


def test_schema_errors_report_missing_and_mistyped_columns(spark, empty_dir):
    with pytest.raises(SchemaError, match="no exports table"):
        read_table(spark, f"{empty_dir}/elsewhere", "exports")
    exports_df = read_table(spark, empty_dir, "exports")
    with pytest.raises(SchemaError, match="exports lacks .*record_id, row_id"):
        checked(exports_df.drop("row_id", "record_id"), "exports")
    with pytest.raises(SchemaError, match="created_on is string, not bigint"):
        checked(
            exports_df.withColumn("created_on", exports_df.created_on.cast("string")),
            "exports",
        )


def test_read_table_upcasts_integers_to_declared_type(spark, awkward_dir, tmp_path):
    exports_df = read_table(spark, awkward_dir, "exports")
    exports_df.withColumn("row_id", exports_df.row_id.cast("int")).write.parquet(
        str(tmp_path / "exports.parquet")
    )
    assert_same_rows(read_table(spark, str(tmp_path), "exports"), exports_df)


def test_json_feed_allows_omitted_nulls_but_rejects_missing_column(spark, tmp_path):
    lines = [json.dumps({"user_id": f"u{n}"}) for n in range(1_500)]
    write_file(tmp_path / "a.json", "\n".join(lines))
    with pytest.raises(SchemaError, match="sharing_scope"):
        read_json_feed(spark, str(tmp_path), "participant_details")
    write_file(
        tmp_path / "a.json",
        "\n".join([*lines, '{"user_id": "last", "sharing_scope": null}']),
    )
    assert read_json_feed(spark, str(tmp_path), "participant_details").count() == 1_501


def test_datasets_fall_back_to_legacy_per_study_and_propagate_read_errors(
    spark, tmp_path
):
    datasets_by_folder = {
        "both": [CURRENT, LEGACY],
        "old": [LEGACY],
        "neither": ["other"],
        "untracked": [CURRENT],
    }
    for folder_id, datasets in datasets_by_folder.items():
        for name in datasets:
            path = (
                tmp_path
                / f"folder_id={folder_id}"
                / f"dataset_name={name}"
                / f"{folder_id}=1"
                / "rows.parquet"
            )
            write_file(path, pa.table({"recordid": ["r"]}))
    tracked_folders = ("both", "old", "neither", "absent", None)
    catalog_df = create_small_df(
        spark, [(name,) for name in tracked_folders], "parquet_folder_id string"
    )
    records_df = read_study_datasets(spark, str(tmp_path), catalog_df)
    assert sorted(collect_tuples(records_df)) == [
        ("both", CURRENT, "r"),
        ("old", LEGACY, "r"),
    ]

    current_dataset_path = (
        tmp_path / "folder_id=old" / f"dataset_name={CURRENT}" / "rows.parquet"
    )
    write_file(current_dataset_path, pa.table({"id": ["r"]}))
    with pytest.raises(SchemaError, match="recordid"):
        read_study_datasets(spark, str(tmp_path), catalog_df)
    write_file(current_dataset_path, "corrupted on purpose")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_study_datasets(spark, str(tmp_path), catalog_df).collect()


def test_each_score_file_is_parsed_with_its_own_header(spark, tmp_path):
    csv_by_file_id = {
        "first": "\ufeffrecordid,score\nr1,5\n",
        "last": '"note","recordid"\r\n"a, ""b""\nc",r2\r\nshort\r\n',
        "keyless": "id,score\nr3,5\n",
        "untracked": "recordid\nr4\n",
    }
    for file_id, text in csv_by_file_id.items():
        write_file(tmp_path / f"file_id={file_id}" / "scores.csv", text)
    catalog_df = create_small_df(
        spark, [("first",), ("last",), ("keyless",), (None,)], "score_file_id string"
    )
    records_df = read_score_files(spark, str(tmp_path), catalog_df, multi_line=True)
    assert set(collect_tuples(records_df)) == {
        ("first", "r1"),
        ("last", "r2"),
        ("last", None),
        ("keyless", None),
    }


def test_score_files_with_quoted_line_breaks_and_compression(
    spark, awkward_dir, tmp_path
):
    made_up_tables.write_landing_files(
        made_up_tables.generate_edge_case_rows(seed=1) | {"score_lines": []}, tmp_path
    )
    file_id = (
        run_reference_sql("study_asset_catalog", awkward_dir)["score_file_id"]
        .drop_null()
        .sort()[0]
        .as_py()
    )
    partition_dir = tmp_path / "scores" / f"file_id={quote(file_id, safe='')}"
    write_file(
        partition_dir / "a.csv",
        'remark,recordid,score\n"line one\nline two, more",r1,1.5\n" x ",r1,NaN\nno id,,2\n',
    )
    csv_text = '"two\nlines",scored_on,"recordid"\nx,2023-02-28,r2\nx,2023-02-30,r3\nx,2023,r4\n'
    (partition_dir / "b.csv.gz").write_bytes(gzip.compress(csv_text.encode()))

    inputs = str(tmp_path / "scores"), *(
        read_table(spark, awkward_dir, name) for name in ("studies", "assets")
    )
    assert sorted(collect_tuples(read_score_file_keys(*inputs))) == [
        ("r1", 1, 2),
        ("r2", 1, 1),
        ("r3", 1, 1),
        ("r4", 1, 1),
    ]
    ledger_df = build_ledger(
        read_landing_zone(spark, awkward_dir, str(tmp_path)), ["record_id", "in_scores"]
    ).ledger
    assert set(collect_tuples(ledger_df.filter("in_scores = 1"))) == {
        (f"r{number}", 1) for number in range(1, 5)
    }
    assert set(
        collect_tuples(
            load_score_table(*inputs, str(tmp_path / "table")).drop(
                "file_id", "assessment_id"
            )
        )
    ) == {
        ("r1", 1.5, None, "line one\nline two, more"),
        ("r1", None, None, " x "),
        ("r2", None, date(2023, 2, 28), None),
        ("r3", None, None, None),
        ("r4", None, None, None),
    }


def test_ledger_from_landing_zone_matches_ledger_from_tables(
    spark, awkward_dir, tmp_path
):
    made_up_tables.write_landing_files(
        made_up_tables.generate_edge_case_rows(seed=1), tmp_path
    )
    sources = read_landing_zone(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        build_ledger(sources).ledger, run_reference_sql("ledger_build", awkward_dir)
    )


def test_load_snapshot_returns_requested_version_and_rejects_invalid_input(
    spark, awkward_dir
):
    cells_df = read_cells(spark, awkward_dir)
    assert collect_tuples(
        load_snapshot(cells_df, 7).select("snapshot_version").distinct()
    ) == [(7,)]
    with pytest.raises(UnknownVersionError, match="version 8"):
        load_snapshot(cells_df, 8)
    with pytest.raises(SchemaError, match="in_scores"):
        load_snapshot(cells_df.drop("in_scores"))


def test_history_conversion_handles_schema_drift_and_resumes_after_failure(
    spark, sample_dir, tmp_path
):
    snapshots = pq.read_table(f"{sample_dir}/ledger_snapshots.parquet")
    for version in snapshots["snapshot_version"].unique().to_pylist():
        snapshot = snapshots.filter(
            pc.field("snapshot_version") == version
        ).drop_columns(["line_id", "snapshot_version"])
        populated_columns = [
            name
            for name in snapshot.column_names
            if snapshot[name].null_count < snapshot.num_rows
        ]
        version_dir = tmp_path / "csv" / f"version={version}"
        version_dir.mkdir(parents=True)
        pyarrow.csv.write_csv(
            snapshot.select(sorted(populated_columns, reverse=version % 2)),
            version_dir / "all.csv",
        )
    version_dirs = find_csv_versions(spark, str(tmp_path / "csv"))
    history = TypedHistory(spark, str(tmp_path / "typed"))

    write_file(tmp_path / "broken" / "all.csv", "record_id,in_scores\nr1,1\n")
    with pytest.raises(SchemaError, match="version 9"):
        history.convert({**version_dirs, 9: str(tmp_path / "broken")})
    files_before_resume = read_file_contents(tmp_path / "typed")
    assert history.convert(version_dirs) == [9]
    assert history.convert(version_dirs) == []
    assert files_before_resume.items() <= read_file_contents(tmp_path / "typed").items()
    assert_same_rows(
        history.read().drop("line_id"),
        run_reference_sql("snapshot_history", sample_dir).drop_columns("line_id"),
    )
    assert_same_rows(
        history_summary(history.read()),
        run_reference_sql("history_summary", sample_dir),
    )
