"""CLI for the corpus operators. Each command reads a Parquet table, so commands can be chained."""

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from stageledger.llm.decontamination import drop_contaminated
from stageledger.llm.licenses import scan_licenses
from stageledger.llm.mixing import mix_documents
from stageledger.llm.near_duplicates import NearDuplicateConfig, drop_near_duplicates
from stageledger.llm.neighbours import nearest_neighbours
from stageledger.llm.suffix_array import remove_repeated_bytes
from stageledger.llm.suffix_trees import remove_repeated_words
from stageledger.llm.token_files import write_token_files
from stageledger.llm.toxicity import drop_toxic
from stageledger.llm.url_filter import filter_urls
from stageledger.session import build_session
from stageledger.sources.filesystem import FileSystem
from stageledger.workspace import scratch_scope

# Options whose value is the path to an additional Parquet table.
_TABLE_OPTIONS = {"rules", "labels", "benchmark", "queries"}


def _parse_similarity(text: str) -> NearDuplicateConfig:
    return NearDuplicateConfig(similarity=float(text))


def _parse_weights(text: str) -> dict[str, float]:
    return {
        source: float(weight)
        for source, weight in (pair.rsplit("=", 1) for pair in text.split(","))
    }


def _build_parser() -> argparse.ArgumentParser:
    """Build the parser. Options map to operator parameters, and omitted options use the operator's defaults."""
    parser = argparse.ArgumentParser(
        prog="stageledger.llm", description="Prepare text for training language models."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, operator: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=help_text,
            description=help_text,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(operator=operator)
        subparser.add_argument("--input", required=True, help="a Parquet table")
        subparser.add_argument("--output", required=True, help="a new or empty folder")
        return subparser

    urls_parser = add_command(
        "urls", filter_urls, "Allow or block the URL of every page."
    )
    urls_parser.add_argument(
        "--rules", required=True, help="a table of verdict, host and path"
    )
    urls_parser.add_argument(
        "--block-above",
        type=float,
        help="the chance above which a URL without a rule is blocked",
    )
    licenses_parser = add_command(
        "licenses", scan_licenses, "List the licenses that each document mentions."
    )
    licenses_parser.add_argument(
        "--containment",
        type=float,
        help="the share of a notice's words that a block must hold",
    )
    toxicity_parser = add_command(
        "toxicity", drop_toxic, "Keep the documents that are not toxic."
    )
    toxicity_parser.add_argument(
        "--labels", required=True, help="a table of doc_id and toxic, to learn from"
    )
    dedup_parser = add_command(
        "near-duplicates",
        drop_near_duplicates,
        "Keep one document of each group of near copies.",
    )
    dedup_parser.add_argument(
        "--similarity", type=_parse_similarity, dest="nearness", metavar="SIMILARITY"
    )
    for unit, operator in (
        ("bytes", remove_repeated_bytes),
        ("words", remove_repeated_words),
    ):
        repeats_parser = add_command(
            f"repeated-{unit}",
            operator,
            f"Cut out the sequences of {unit} that occur twice.",
        )
        repeats_parser.add_argument(
            "--window", type=int, help=f"the least number of {unit} in a repeat"
        )
    decontaminate_parser = add_command(
        "decontaminate",
        drop_contaminated,
        "Keep the documents that quote no benchmark item.",
    )
    decontaminate_parser.add_argument(
        "--benchmark", required=True, help="a table of item_id and text"
    )
    decontaminate_parser.add_argument(
        "--error-rate",
        type=float,
        help="the share of a quote's characters that may be edited",
    )
    mix_parser = add_command(
        "mix",
        mix_documents,
        "Leave out or repeat documents until each source has its share.",
    )
    mix_parser.add_argument(
        "--weights",
        required=True,
        type=_parse_weights,
        help="such as web=5,books=2; other sources get none",
    )
    mix_parser.add_argument(
        "--budget",
        type=float,
        help="the words of the mix, as a multiple of the input's",
    )
    mix_parser.add_argument(
        "--max-repeats", type=int, help="how often a document may be taken"
    )
    tokens_parser = add_command(
        "tokens", write_token_files, "Write the documents as binary files of token ids."
    )
    tokens_parser.add_argument(
        "--tokenizer-file", required=True, help="a vocabulary of the tokenizers library"
    )
    tokens_parser.add_argument(
        "--end-id", required=True, type=int, help="the id that ends each document"
    )
    neighbours_parser = add_command(
        "neighbours", nearest_neighbours, "Find the nearest embeddings to each query."
    )
    neighbours_parser.add_argument(
        "--queries", required=True, help="a table of vec_id and embedding"
    )
    neighbours_parser.add_argument(
        "-k", required=True, type=int, help="the number of neighbours"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code. Fail fast if the output directory is not empty."""
    options = vars(_build_parser().parse_args(argv))
    command, operator, input_path, output_path = map(
        options.pop, ("command", "operator", "input", "output")
    )
    spark = spark or build_session(f"stageledger.llm {command}")
    if FileSystem(spark, output_path).names(output_path):
        print(f"stageledger.llm: {output_path} is not empty", file=sys.stderr)
        return 1

    options |= {
        option: spark.read.parquet(options[option])
        for option in _TABLE_OPTIONS & options.keys()
    }
    with scratch_scope():
        if operator is write_token_files:
            operator(spark.read.parquet(input_path), output_path, **options)
        else:
            operator(spark.read.parquet(input_path), **options).write.parquet(
                output_path, mode="append", compression="zstd"
            )
    return 0
