"""Test the corpus pipeline on synthetic documents designed to exercise every stage."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stageledger.llm.jobs import Steps, stored
from stageledger.workspace import create_small_df
from tests.llm.support import (
    to_multiset,
    make_documents_df,
    apply_random_edits,
    random_text,
)
from tests.llm.test_toxicity import make_toxic_text, make_labels_df

QUESTION = random_text("question", 40)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    make_labels_df(
        spark, [(doc_id, int(doc_id < 30)) for doc_id in range(120)]
    ).write.parquet(f"{tmp_path}/labels.parquet")
    create_small_df(spark, [(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_only_expected_rows(spark, folder):
    toxic_rows = [
        (doc_id, make_toxic_text(doc_id), "en", "a") for doc_id in (*range(30), 500)
    ]
    clean_rows = [
        (doc_id, random_text(doc_id, 120), "en", "abc"[doc_id % 3])
        for doc_id in range(30, 120)
    ]
    clean_rows += [
        (200, None, None, None),
        (None, random_text("unnamed", 50), None, "a"),
    ]
    duplicate_rows = [
        clean_rows[0],
        (300, clean_rows[1][1], "en", "b"),
        (301, apply_random_edits(clean_rows[2][1], 1, 1), "en", "c"),
    ]
    duplicate_rows += [(302, "", "en", "a")]
    contaminated_rows = [(400, f"{random_text(400, 80)} {QUESTION}", "en", "a")]
    docs_df = make_documents_df(
        spark, toxic_rows + clean_rows + duplicate_rows + contaminated_rows
    ).withColumn("doc_id", F.col("doc_id").cast("int"))

    results = []
    for name, stage in corpus_pipeline.STAGES:
        results.append(
            stored(stage(spark, results[-1] if results else docs_df, folder), name)
        )
    assert all(result_df.dtypes == docs_df.dtypes for result_df in results[:-1])
    *filtered, mixed = (
        to_multiset(result_df, "doc_id", "text", "lang", "source")
        for result_df in results[:-1]
    )
    assert filtered == [
        Counter(clean_rows + duplicate_rows + contaminated_rows),
        Counter(clean_rows + contaminated_rows),
        Counter(clean_rows),
    ]

    word_counts = Counter()
    for _, text, _, source in mixed.elements():
        word_counts[source] += len(text.split())
    assert set(mixed) <= set(clean_rows)
    assert word_counts == pytest.approx(
        {source: 10_850 * weight / 8 for source, weight in zip("abc", (5, 2, 1))},
        abs=61,
    )
    assert to_multiset(results[-1], "doc_id") == to_multiset(results[-2], "doc_id")


def test_pipeline_handles_empty_corpus(spark, folder):
    make_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    result_df = corpus_pipeline.run(spark, folder)
    assert (
        result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result_df.isEmpty()
    )


def test_resumes_after_failure_and_restarts_when_inputs_change(
    spark, folder, tmp_path, monkeypatch
):
    make_documents_df(spark, [random_text(seed, 5) for seed in range(6)]).write.parquet(
        f"{folder}/documents.parquet"
    )
    started_stages, pending_failures = [], ["second"]

    def make_drop_stage(name: str, doc_id: int):
        def stage(spark, docs_df, sf_dir):
            started_stages.append(name)
            if name in pending_failures:
                return docs_df.withColumn(
                    "text",
                    F.raise_error(f"stopped {pending_failures.pop()}").cast("string"),
                )
            return docs_df.filter(F.col("doc_id") != doc_id)

        return name, stage

    def run_and_collect_ids(output_name: str) -> list[int]:
        result_df = corpus_pipeline.run_resumably(
            spark, folder, str(tmp_path / output_name), str(tmp_path / "work")
        )
        return sorted(
            doc_id for (doc_id,) in to_multiset(result_df, "doc_id").elements()
        )

    stages = [
        make_drop_stage("first", 1),
        make_drop_stage("second", 2),
        corpus_pipeline.STAGES[-1],
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(Exception, match="stopped second"):
        run_and_collect_ids("tokens")
    (tmp_path / "tokens").mkdir()
    (tmp_path / "tokens" / "shard-of-a-stopped-run.bin").write_bytes(b"\x01\x00")
    assert run_and_collect_ids("tokens") == [0, 3, 4, 5] and started_stages == [
        "first",
        "second",
        "second",
    ]

    make_documents_df(spark, [(9, "a late document")]).write.parquet(
        f"{folder}/documents.parquet", mode="append"
    )
    assert run_and_collect_ids("more tokens") == [0, 3, 4, 5, 9] and started_stages[
        3:
    ] == ["first", "second"]


def test_cleans_up_intermediate_tables_on_failure(spark):
    with pytest.raises(ZeroDivisionError), Steps() as checkpoints:
        intermediate_df = checkpoints.table(spark.range(3), "passing")
        result_df = stored(intermediate_df, "result")
        files = intermediate_df.inputFiles()
        raise ZeroDivisionError
    assert files and not any(Path(urlparse(file).path).exists() for file in files)
    assert result_df.count() == 3
