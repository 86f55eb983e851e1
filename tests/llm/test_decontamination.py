"""Test benchmark contamination detection against brute-force edit distance at every offset."""

import random
from collections import Counter

import numpy as np
import pytest

from stageledger.llm import qgram_filter
from stageledger.llm.decontamination import drop_contaminated, flag_contaminated
from stageledger.workspace import create_small_df
from tests.llm.support import (
    to_multiset,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)


def min_substring_edit_distance(passage: str, text: str) -> int:
    positions = np.arange(len(text) + 1)
    text_chars = np.array(list(text), "U1")
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        next_costs = np.append(
            costs[0] + 1, np.minimum(costs[:-1] + (text_chars != char), costs[1:] + 1)
        )
        costs = np.minimum.accumulate(next_costs - positions) + positions
    return int(costs.min())


def min_edit_ratio(item: str, text: str, min_length: int) -> float:
    """Return the minimum edit ratio over substrings of `item`, using unbanded alignment at every start and length."""
    min_length = min(min_length, len(item))
    positions = np.arange(len(text) + 1)
    text_chars = np.array(list(text), "U1")
    item_chars = np.array(list(item), "U1")
    costs = np.zeros((len(item) + 1, len(text) + 1), int)
    ratios = []
    for length in range(1, len(item) + 1):
        next_costs = costs[:-1] + 1
        next_costs[:, 1:] = np.minimum(
            next_costs[:, 1:],
            costs[:-1, :-1] + (text_chars != item_chars[length - 1 :, None]),
        )
        costs = np.minimum.accumulate(next_costs - positions, axis=1) + positions
        ratios.append(costs.min() / length)
    return min(ratios[min_length - 1 :])


def add_typos(text: str, rng: random.Random, num_typos: int) -> str:
    for _ in range(num_typos):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "x" + text[pos]]) + text[pos + 1 :]
    return text


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "item_id long, text string")
    )


@pytest.mark.parametrize("in_small_steps", [False, True])
def test_qgram_filter_finds_all_matches_within_edit_budget(monkeypatch, in_small_steps):
    if in_small_steps:
        for name, value in (
            ("_POSITIONS_AT_ONCE", 300),
            ("_HITS_AT_ONCE", 100),
            ("_BANDS_AT_ONCE", 500),
        ):
            monkeypatch.setattr(qgram_filter, name, value)
    rng = random.Random(2)

    def random_letters(count):
        return "".join(rng.choices("abcdé", k=count))

    passages = [random_letters(length) for length in (4, 9, 20, 30, 41, 60, 75)] + [
        "ab" * 15
    ]
    texts = [
        "",
        "ab" * 40,
        passages[5][:30],
        passages[5][30:],
        passages[6][5:],
        passages[6][:-7],
        passages[6][:-8],
    ]
    for _ in range(150):
        noisy_copy = add_typos(rng.choice(passages[2:]), rng, rng.randrange(10))
        texts.append(
            random_letters(rng.choice([0, 50]))
            + noisy_copy
            + random_letters(rng.choice([0, 50]))
        )

    actual = {}
    for text_ids, passage_ids, edits in qgram_filter.PassageIndex(
        passages, 4, 0.1
    ).search(texts):
        for *pair, distance in zip(
            text_ids.tolist(), passage_ids.tolist(), edits.tolist()
        ):
            actual[tuple(pair)] = min(distance, actual.get(tuple(pair), distance))
    distances = {
        (t, p): min_substring_edit_distance(passage, text)
        for t, text in enumerate(texts)
        for p, passage in enumerate(passages)
    }
    assert actual == {
        pair: edits
        for pair, edits in distances.items()
        if edits <= len(passages[pair[1]]) // 10
    }


def test_flags_quotes_across_multiple_scans_and_keeps_clean_documents(
    spark, like_a_cluster
):
    question = random_text("question", 25)
    essay = random_text("essay", 300)
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, question),
            (1, question),
            (2, question),
            (3, essay),
            (4, None),
            (5, "yes"),
            (6, ""),
        ],
    )
    # Synthetic quotes: exact, uppercase with different punctuation, with typos, partial, and at the end of a long text.
    contaminated_rows = [
        (1, f"{random_text(1, 50)} {question}"),
        (2, question.upper().replace(" ", ",\n")),
    ]
    contaminated_rows += [
        (3, add_typos(question, random.Random(1), 8)),
        (None, essay[500:900]),
    ]
    contaminated_rows += [(5, f"{random_text(5, 80_000)} {question}")] * 2
    clean_rows = [
        (1, random_text("same id", 40)),
        (6, None),
        (7, ""),
        (8, "yes"),
        (9, question[:70]),
        (None, random_text(10, 200)),
    ]
    docs_df = make_documents_df(spark, contaminated_rows + clean_rows)

    flagged_df = flag_contaminated(docs_df, benchmark_df, passages_per_scan=8)
    expected = [
        (doc_id, True, 2, 1) if doc_id else (None, True, 1, 3)
        for doc_id, _ in contaminated_rows
    ]
    expected += [(doc_id, False, 0, None) for doc_id, _ in clean_rows]
    assert to_multiset(
        flagged_df, "doc_id", "contaminated", "n_items", "closest_item"
    ) == Counter(expected)

    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and to_multiset(
        clean_df, "doc_id", "text"
    ) == Counter(clean_rows)


def test_excerpts_are_found_at_every_offset(spark):
    items = [
        (length, random_text(length, length).replace(" ", "")[:length])
        for length in (100, 190, 260, 401, 900)
    ]
    # Synthetic quotes of exactly the minimum length, plus truncated ones that exceed the edit budget by one character.
    excerpts = [
        (item_id, text[start : start + 100])
        for item_id, text in items
        for start in range(len(text) - 99)
    ]
    rows = [
        (doc_id, f"{random_text(1, 5)} {text} {random_text(2, 5)}")
        for doc_id, (_, text) in enumerate(excerpts)
    ]
    rows += [(-1, text[:89]) for _, text in excerpts]

    expected = [
        (doc_id, True, 1, item_id, 1.0) for doc_id, (item_id, _) in enumerate(excerpts)
    ]
    expected += [(-1, False, 0, None, 0.0)] * len(excerpts)
    assert to_multiset(
        flag_contaminated(
            make_documents_df(spark, rows), make_benchmark_df(spark, items)
        )
    ) == Counter(expected)


def test_edit_budget_scales_with_excerpt_length(spark):
    item = random_text("item", 200).replace(" ", "")[:700]
    # Synthetic 150-character quotes, corrupted in the middle so that no 100-character window is within the edit budget.
    texts = [
        item[start : start + 68] + "0" * 15 + item[start + 83 : start + 150]
        for start in range(len(item) - 149)
    ]
    flagged_df = flag_contaminated(
        make_documents_df(spark, texts), make_benchmark_df(spark, [(1, item)])
    )
    assert to_multiset(flagged_df, "contaminated", "similarity") == {
        (True, 0.9): len(texts)
    }


@pytest.mark.parametrize("in_small_steps", [False, True])
def test_min_edit_ratio_matches_brute_force(monkeypatch, in_small_steps):
    if in_small_steps:
        for name, value in (
            ("_POSITIONS_AT_ONCE", 300),
            ("_HITS_AT_ONCE", 100),
            ("_BANDS_AT_ONCE", 50),
        ):
            monkeypatch.setattr(qgram_filter, name, value)
    rng = random.Random(3)

    def random_letters(count):
        return "".join(rng.choices("abcdé", k=count))

    passages = [random_letters(length) for length in (25, 30, 45, 70, 110)] + [
        "ab" * 25
    ]
    # Synthetic excerpts with typos, plus a passage's prefix and suffix in adjacent texts.
    texts = ["", "ab" * 14, passages[4][:40], passages[4][70:]]
    for _ in range(150):
        passage = rng.choice(passages)
        start = rng.randrange(len(passage) - 24)
        noisy_copy = add_typos(
            passage[start : start + rng.randint(25, 90)], rng, rng.randrange(8)
        )
        texts.append(
            random_letters(rng.choice([0, 20]))
            + noisy_copy
            + random_letters(rng.choice([0, 20]))
        )

    index = qgram_filter.PassageIndex(passages, 4, 0.1, 30)
    actual = {}
    for text_ids, passage_ids, edits in index.search(texts):
        for *pair, ratio in zip(
            text_ids.tolist(),
            passage_ids.tolist(),
            edits / index.least_lengths[passage_ids],
        ):
            actual[tuple(pair)] = min(ratio, actual.get(tuple(pair), ratio))
    ratios = {
        (t, p): min_edit_ratio(item, text, 30)
        for t, text in enumerate(texts)
        for p, item in enumerate(passages)
    }
    assert actual == pytest.approx(
        {pair: ratio for pair, ratio in ratios.items() if ratio <= 0.1}
    )


def test_empty_inputs(spark):
    assert to_multiset(
        flag_contaminated(
            make_documents_df(spark, ["text"]), make_benchmark_df(spark, [])
        )
    ) == {(0, False, 0, None, 0.0): 1}
    assert flag_contaminated(
        make_documents_df(spark, []),
        make_benchmark_df(spark, [(1, random_text(1, 30))]),
    ).isEmpty()
