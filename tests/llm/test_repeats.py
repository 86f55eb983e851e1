"""Test removal of repeated byte and word sequences against brute force."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stageledger.llm import queries
from stageledger.llm.jobs import Steps
from stageledger.llm.repeats import RepeatSearchConfig
from stageledger.llm.suffix_array import (
    build_lcp_array,
    remove_repeated_bytes,
    sort_suffixes,
)
from stageledger.llm.suffix_trees import (
    find_internal_nodes,
    partition_by_prefix,
    remove_repeated_words,
)
from stageledger.llm.texts import WordSequences
from stageledger.workspace import create_small_df
from tests.llm.support import (
    to_multiset,
    run_reference_sql,
    make_documents_df,
    apply_random_edits,
    random_text,
)
from tests.support import assert_same_rows, collect_tuples


def remove_repeats_brute_force(rows, window, by_word):
    """Yield each row's ID, length, number of removed bytes or words, removed spans and remaining content."""
    texts = [
        tuple(raw.split()) if by_word else raw
        for raw in ((text or "").encode() for _, text in rows)
    ]
    window_counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - window + 1):
            if window_counts[text[start : start + window]] > 1:
                removed_mask[start : start + window] = True
        runs = (
            list(run)
            for is_removed, run in groupby(
                range(len(text)), removed_mask.tolist().__getitem__
            )
            if is_removed
        )
        remaining = [
            unit
            for unit, is_removed in zip(text, removed_mask.tolist())
            if not is_removed
        ]
        spans = tuple((run[0], run[-1] + 1) for run in runs)
        yield doc_id, len(text), int(removed_mask.sum()), spans, (
            b" ".join(remaining).decode() if by_word else bytes(remaining)
        )


def assert_matches_brute_force(spark, rows, window, by_word, **options):
    remove_repeats = remove_repeated_words if by_word else remove_repeated_bytes
    actual = collect_tuples(
        remove_repeats(make_documents_df(spark, rows), window, **options)
    )
    normalized = (
        (*fields, tuple((span["start"], span["end"]) for span in spans), remaining)
        for *fields, spans, remaining in actual
    )
    assert Counter(normalized) == Counter(
        remove_repeats_brute_force(rows, window, by_word)
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 97, 255]), min_size=6, max_size=80),
    st.integers(1, 6),
    st.randoms(),
)
def test_two_stage_sort_orders_any_subset_of_suffixes(values, depth, rng):
    text = bytes(values)
    starts = sorted(
        rng.sample(range(len(text) - depth + 1), rng.randint(1, len(text) - depth + 1))
    )
    sorted_starts = sort_suffixes(
        np.frombuffer(text, np.uint8), np.array(starts), depth
    )
    prefixes = [text[start : start + depth] for start in sorted_starts]
    assert sorted(sorted_starts) == starts and prefixes == sorted(prefixes)

    expected_lcp = [
        max(n for n in range(depth + 1) if a[:n] == b[:n])
        for a, b in zip(prefixes, prefixes[1:])
    ]
    assert (
        build_lcp_array(np.frombuffer(text, np.uint8), sorted_starts, depth).tolist()
        == expected_lcp
    )


def test_finds_internal_nodes_of_banana_suffix_tree():
    # Sorted suffixes: a, ana, anana, banana, na, nana.
    assert sorted(zip(*find_internal_nodes(np.array([1, 3, 0, 0, 2]), 1))) == [
        (1, 0, 3),
        (2, 4, 2),
        (3, 1, 2),
    ]


def test_extends_prefixes_only_until_partitions_fit_group_size(spark):
    contents = [f"left the same {i} end" for i in range(6)] + [
        "x the other a b",
        "x the other c d",
    ]
    contents += ["x rare a b c", "x rare d e f"]
    segments_df = create_small_df(
        spark,
        [(text.encode(), 1, 5) for text in contents],
        "content binary, pivot int, length int",
    )
    with Steps() as checkpoints:
        subtree_sizes = to_multiset(
            partition_by_prefix(
                segments_df,
                RepeatSearchConfig(WordSequences, 5, 4, group_size=2),
                checkpoints,
            ),
            "subtree",
        )
    assert sorted(subtree_sizes.values()) == [1] * 6 + [2, 2]


@pytest.mark.parametrize("by_word", [False, True])
def test_edge_cases_and_skewed_anchors(spark, like_a_cluster, by_word):
    rng = random.Random(1)
    boilerplate = random_text("boilerplate", 14)
    texts = [
        None,
        "",
        " \t\n",
        "short",
        "ab " * 60,
        "é" * 90,
        "once\x0bupon\x0ca\r\ntime\u00a0there was a b c d e f",
    ]
    texts += [
        "once upon a  time\u00a0there was a b c d e f",
        "Once upon a time there was a b c d e f",
    ]
    texts += [
        f"{random_text(i, i % 7)} {boilerplate} {random_text(i % 5, 6)}"
        for i in range(40)
    ]
    texts += [
        apply_random_edits(random_text("original", 80), seed, 3) for seed in range(6)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(30)]
    rows = list(enumerate(texts))
    rows += [
        (None, random_text("unnamed", 30)),
        (None, None),
        (3, random_text("same id", 30)),
    ] + [(900, random_text("twin", 30))] * 8
    # Two halves of a text that appears in full elsewhere: windows must not cross document boundaries.
    rows += [
        (901, "p q r s t u"),
        (902, " v w x y z 0"),
        (903, "p q r s t u v w x y z 0"),
    ]
    assert_matches_brute_force(spark, rows, 9 if by_word else 20, by_word, group_size=3)


@pytest.mark.parametrize("by_word", [False, True])
def test_text_spanning_multiple_chunks(spark, by_word):
    words = [f"w{i}" for i in range(280_000 if by_word else 45_000)]
    boundary = 1 << 18 if by_word else 39_036
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[boundary - 60 : boundary + 60])),
        (3, " ".join(words[-35:])),
    ]
    assert_matches_brute_force(spark, rows, 35 if by_word else 200, by_word)


def test_long_run_of_identical_bytes_is_removed_as_one_span(spark):
    result_df = remove_repeated_bytes(
        make_documents_df(spark, ["<" + "a" * 1_000_000 + ">"])
    )
    assert collect_tuples(result_df) == [
        (0, 1_000_002, 1_000_000, [{"start": 1, "end": 1_000_001}], b"<>")
    ]


@pytest.mark.parametrize("by_word", [False, True])
def test_empty_input(spark, by_word):
    assert_matches_brute_force(spark, [], 10, by_word)


def test_word_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.repeated_words(spark, sample_dir),
        run_reference_sql("repeated_words", sample_dir),
    )


def test_byte_query_matches_brute_force(spark, sample_dir):
    rows = collect_tuples(
        pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    reference_rows = remove_repeats_brute_force(rows, 200, by_word=False)
    expected = (
        (*fields, len(spans), hashlib.sha256(remaining).hexdigest())
        for *fields, spans, remaining in reference_rows
    )
    assert to_multiset(queries.repeated_bytes(spark, sample_dir)) == Counter(expected)
