"""Test the corpus operator CLI on synthetic documents."""

import inspect

import pytest

from stageledger.llm import cli
from stageledger.llm.decontamination import drop_contaminated, find_quotes
from stageledger.llm.settings import get_vocabulary_path
from stageledger.llm.token_files import read_token_files
from stageledger.workspace import create_small_df
from tests.llm.support import to_multiset, make_documents_df, random_text


@pytest.mark.parametrize(
    "line",
    [
        "urls --rules r --block-above 0.7",
        "licenses --containment 0.8",
        "toxicity --labels l",
        "near-duplicates --similarity 0.9",
        "repeated-bytes --window 50",
        "repeated-words --window 10",
        "decontaminate --benchmark b --error-rate 0.05",
        "mix --weights a=1,b=2 --budget 0.5 --max-repeats 2",
        "tokens --tokenizer-file t --end-id 2",
        "neighbours --queries q -k 3",
    ],
)
def test_cli_options_match_operator_parameters(line):
    options = vars(
        cli._build_parser().parse_args([*line.split(), "--input", "i", "--output", "o"])
    )
    forwarded_options = options.keys() - {"command", "operator", "input", "output"}
    target_func = (
        find_quotes if options["operator"] is drop_contaminated else options["operator"]
    )
    assert (
        forwarded_options
        and forwarded_options <= inspect.signature(target_func).parameters.keys()
    )


def test_commands_chain_and_refuse_to_overwrite_output(spark, tmp_path, capsys):
    question = random_text("question", 30)
    create_small_df(spark, [(1, question)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark"
    )
    rows = [
        (1, random_text(1, 20), "en", "web"),
        (2, question, "en", "web"),
        (3, random_text(3, 20), "en", "books"),
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/raw")

    def run_cli(input_name: str, output_name: str, *args: str) -> int:
        return cli.main(
            [
                *args,
                "--input",
                f"{tmp_path}/{input_name}",
                "--output",
                f"{tmp_path}/{output_name}",
            ],
            spark,
        )

    assert (
        run_cli("raw", "clean", "decontaminate", "--benchmark", f"{tmp_path}/benchmark")
        == 0
    )
    assert run_cli("clean", "mixed", "mix", "--weights", "web=1") == 0
    assert (
        run_cli(
            "mixed",
            "tokens",
            "tokens",
            "--tokenizer-file",
            get_vocabulary_path(),
            "--end-id",
            "2",
        )
        == 0
    )
    assert to_multiset(read_token_files(spark, f"{tmp_path}/tokens"), "doc_id") == {
        (1,): 2
    }
    assert (
        run_cli("raw", "clean", "licenses") == 1
        and "is not empty" in capsys.readouterr().err
    )
