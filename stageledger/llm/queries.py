"""Queries that run each corpus operator with its production settings on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageledger.llm import settings
from stageledger.llm.decontamination import flag_contaminated
from stageledger.llm.licenses import scan_licenses
from stageledger.llm.mixing import plan_mix
from stageledger.llm.near_duplicates import near_duplicate_classes
from stageledger.llm.neighbours import nearest_neighbours
from stageledger.llm.suffix_array import remove_repeated_bytes
from stageledger.llm.suffix_trees import remove_repeated_words
from stageledger.llm.token_files import read_token_files, write_token_files
from stageledger.llm.toxicity import is_held_out, score_toxicity
from stageledger.llm.url_filter import filter_urls
from stageledger.workspace import create_scratch_dir, create_small_df


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from `sf_dir`."""
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the labels, excluding the held-out fold."""
    return read(spark, sf_dir, "labels").filter(~is_held_out())


def write_and_summarize_tokens(
    docs: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Write `docs` as token files, by default to shared scratch space, then read back and summarize each document."""
    output_dir = output_dir or create_scratch_dir(docs.sparkSession, "token-files")
    write_token_files(
        docs, output_dir, settings.get_vocabulary_path(), settings.END_OF_DOCUMENT_ID
    )
    tokens_df = read_token_files(docs.sparkSession, output_dir, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page's URL using the rules, falling back to the character models."""
    rules_df = create_small_df(
        spark, settings.URL_RULES, "verdict string, host string, path string"
    )
    return filter_urls(read(spark, sf_dir, "pages"), rules_df)


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document."""
    return scan_licenses(read(spark, sf_dir, "documents"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix."""
    plan_df = plan_mix(read(spark, sf_dir, "documents"), settings.SOURCE_WEIGHTS)
    return plan_df.select(
        "row.doc_id", "size", "source_size", "target", "taken", "copies"
    )


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the offset, length and checksum of each document in the binary token files."""
    return write_and_summarize_tokens(read(spark, sf_dir, "documents"))


def duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to its cluster of exact and near duplicates."""
    return near_duplicate_classes(read(spark, sf_dir, "documents"))


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document after removing all 200-byte substrings that occur more than once."""
    return remove_repeated_bytes(read(spark, sf_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def repeated_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document after removing all 35-word sequences that occur more than once."""
    return remove_repeated_words(read(spark, sf_dir, "documents")).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept, 256) AS kept_sha256"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity. `predicted` uses a 0.5 threshold and `rejected` a per-language threshold."""
    scored_df = score_toxicity(
        read(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the nearest neighbours of every twentieth vector among all embeddings."""
    vectors_df = read(spark, sf_dir, "embeddings")
    return nearest_neighbours(
        vectors_df,
        vectors_df.filter(F.col("vec_id") % settings.QUERY_STRIDE == 0),
        settings.NUM_NEIGHBOURS,
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that are contaminated with benchmark text."""
    return flag_contaminated(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark")
    )
