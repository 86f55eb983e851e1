"""Build binary token files from raw documents: filter toxicity, deduplicate, decontaminate, mix, and tokenize.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `labels` and `benchmark` tables. All stages
except the last return rows of `docs` with every input column preserved. Null text is treated as empty, a null id,
language or source is treated as a regular value, and empty input produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stageledger.llm import settings
from stageledger.llm.decontamination import drop_contaminated
from stageledger.llm.jobs import Steps, files_digest, load_or_compute, stored
from stageledger.llm.mixing import mix_documents
from stageledger.llm.near_duplicates import drop_near_duplicates
from stageledger.llm.queries import read, training_labels, write_and_summarize_tokens
from stageledger.llm.toxicity import drop_toxic
from stageledger.session import build_session
from stageledger.workspace import scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    return drop_toxic(docs, training_labels(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def remove_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with text from a benchmark item."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to each source's target share of words, preserving their ids."""
    return mix_documents(docs, settings.SOURCE_WEIGHTS)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_dir: str | None = None
) -> DataFrame:
    """Write the token files, including repeated documents, and return each row's location, length and checksum."""
    return write_and_summarize_tokens(docs, token_dir)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_quotes),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, checkpointing each result to Parquet.

    Token files go to `token_dir` (default: a new path in the shared directory). Intermediate results are discarded.
    """
    *preprocessing_stages, (write_stage_name, write_stage) = STAGES
    docs = read(spark, sf_dir, "documents")
    with Steps() as checkpoints:
        for name, stage in preprocessing_stages:
            docs = checkpoints.table(stage(spark, docs, sf_dir), name)
        return stored(write_stage(spark, docs, sf_dir, token_dir), write_stage_name)


def run_resumably(
    spark: SparkSession, sf_dir: str, token_dir: str, work_dir: str
) -> DataFrame:
    """Like `run`, but keep checkpoints in `work_dir` so an interrupted run resumes after its last completed stage.

    Checkpoints are keyed by a digest of the input files, so changed inputs trigger a full rerun. Use a new
    `work_dir` after changing the settings.
    """
    *preprocessing_stages, (_, write_stage) = STAGES
    docs, *reference_dfs = (
        read(spark, sf_dir, table) for table in ("documents", "labels", "benchmark")
    )
    checkpoint_dir = f"{work_dir}/inputs-{files_digest(docs, *reference_dfs)}"
    for name, stage in preprocessing_stages:
        with scratch_scope():
            docs = load_or_compute(
                spark, f"{checkpoint_dir}/{name}", partial(stage, spark, docs, sf_dir)
            )
    return write_stage(spark, docs, sf_dir, token_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="From raw documents to binary token files."
    )
    parser.add_argument(
        "--tables",
        required=True,
        help="folder with the documents, labels and benchmark tables",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the token files"
    )
    parser.add_argument(
        "--work",
        help="keep every stage's result here, and go on from those that are finished",
    )
    args = parser.parse_args()
    run_pipeline = partial(run_resumably, work_dir=args.work) if args.work else run
    with scratch_scope():
        summary_df = run_pipeline(
            build_session("corpus pipeline"), args.tables, args.output
        )
        summary_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
