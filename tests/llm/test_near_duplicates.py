"""Test near-duplicate clustering against brute-force pairwise alignment."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stageledger.llm import near_duplicates, order_minhash
from stageledger.llm.arrays import mix64
from stageledger.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.support import (
    to_multiset,
    make_documents_df,
    apply_random_edits,
    random_text,
)
from tests.support import count_shuffled_rows

SEQUENCES = st.lists(st.integers(0, 5), min_size=1, max_size=70)


def similarity(left, right) -> float:
    lcs_row = [0] * (len(right) + 1)
    for left_item in left:
        prev_row = lcs_row[:]
        for j, right_item in enumerate(right):
            lcs_row[j + 1] = (
                prev_row[j] + 1
                if left_item == right_item
                else max(prev_row[j + 1], lcs_row[j])
            )
    return lcs_row[-1] / (len(left) + len(right) - lcs_row[-1])


def shingles(text: str) -> list[tuple]:
    return list(zip(*(text.split()[offset:] for offset in range(5))))


@settings(deadline=None, database=None)
@given(SEQUENCES, SEQUENCES)
def test_banded_alignment_is_exact_and_bitmap_gives_upper_bound(left, right):
    expected = similarity(left, right)
    sequences = [mix64(np.array(values, np.uint64)) for values in (left, right)]
    assert order_minhash.are_similar(
        *sequences, expected
    ) and not order_minhash.are_similar(*sequences, expected + 1e-4)

    bitmaps = [
        order_minhash.parity_bitmap(order_minhash.label_occurrences(sequence))
        for sequence in sequences
    ]
    lengths = np.array([len(left), len(right)])
    indices = np.arange(2)
    assert (
        order_minhash.similarity_upper_bounds(bitmaps, lengths, indices, indices)[0, 1]
        >= expected - 1e-12
    )


def test_alignment_is_exact_for_long_sequence_with_moved_block():
    sequence = mix64(np.arange(270_000, dtype=np.uint64))
    assert order_minhash.are_similar(sequence, np.roll(sequence, 30_000), 0.8)
    assert not order_minhash.are_similar(sequence, np.roll(sequence, 30_001), 0.8)


def test_upper_bounds_stay_tight_across_bitmap_sizes():
    sequences = [
        mix64(np.arange(start, end, dtype=np.uint64))
        for start, end in ((0, 500), (0, 530), (150, 680))
    ]
    bitmaps = list(map(order_minhash.parity_bitmap, sequences))
    indices = np.arange(3)
    upper_bounds = order_minhash.similarity_upper_bounds(
        bitmaps, np.array([500, 530, 530]), indices, indices
    )
    assert (
        len(bitmaps[0]) < len(bitmaps[1])
        and upper_bounds[0, 1] >= 500 / 530
        and 350 / 680 <= upper_bounds[0, 2] < 0.7
    )


def test_sketches_depend_on_shingle_order():
    multipliers = mix64(np.arange(600, dtype=np.uint64)) | 1
    (sequence,) = order_minhash.shingle_sequences(pa.array([random_text(1, 300)]), 5)

    def collision_rate(other):
        sketches = (
            order_minhash.order_sketches(mix64(hashes), multipliers, 4)
            for hashes in (sequence, other)
        )
        return np.equal(*sketches).mean()

    assert collision_rate(sequence[::-1]) == 0
    assert abs(collision_rate(sequence[:266]) - (266 / 296) ** 4) < 0.07


def test_classes_match_connected_components_of_similar_pairs(spark, like_a_cluster):
    texts = [
        apply_random_edits(random_text("hub", 120), seed, seed % 5)
        for seed in range(36)
    ]
    texts += [
        apply_random_edits(random_text(group, 70), seed, seed % 3)
        for group in range(8)
        for seed in range(3)
    ]
    chain = [random_text("chain", 100)]
    for seed in range(8):
        chain.append(apply_random_edits(chain[-1], seed, 1))
    texts += chain + [
        f"{random_text('shared', 60)} {random_text(f'own {i}', 12)}" for i in range(10)
    ]

    class_ids = list(range(len(texts)))
    for (left_id, left), (right_id, right) in combinations(
        enumerate(map(shingles, texts)), 2
    ):
        if set(left) & set(right) and similarity(left, right) >= 0.8:
            min_id, max_id = sorted([class_ids[left_id], class_ids[right_id]])
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    assert 20 < len(set(class_ids)) < 70

    classes_df = near_duplicate_classes(
        make_documents_df(spark, texts), NearDuplicateConfig(block_size=3)
    )
    assert to_multiset(classes_df) == Counter(
        (doc_id, class_id, class_id != doc_id)
        for doc_id, class_id in enumerate(class_ids)
    )


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    texts = [
        f"{random_text('boilerplate', 100)} {random_text(i, 30)}" for i in range(300)
    ]
    texts += [apply_random_edits(texts[i], i, 1) for i in range(5)]
    max_bucket_sizes = []
    original_crossing_tiles = near_duplicates._crossing_tiles

    def crossing_tiles_spy(unresolved_df, config):
        max_bucket_sizes.append(unresolved_df.agg(F.max("members")).first()[0])
        return original_crossing_tiles(unresolved_df, config)

    monkeypatch.setattr(near_duplicates, "_crossing_tiles", crossing_tiles_spy)
    duplicates_df = near_duplicate_classes(
        make_documents_df(spark, texts), NearDuplicateConfig(block_size=4)
    ).filter("is_duplicate")
    assert to_multiset(duplicates_df, "doc_id", "class_id") == Counter(
        (300 + i, i) for i in range(5)
    )
    assert max_bucket_sizes[0] <= 16


def test_keeps_one_row_per_class_for_edge_cases(spark):
    first = random_text("first", 60)
    second = random_text("second", 60)
    long_text = random_text("long", 120_000)
    unique_rows = [
        (0, None),
        (2, "?!"),
        (3, "..."),
        (4, "Two words"),
        (6, "words two"),
        (7, f"{first} {second}"),
    ]
    unique_rows += [
        (8, f"{second} {first}"),
        (8, random_text("same id", 30)),
        (None, random_text("unnamed", 30)),
        (10, long_text),
    ]
    duplicate_rows = [
        (1, ""),
        (5, "two, WORDS!"),
        (None, f"{first} {second}"),
        (11, apply_random_edits(long_text, 1, 200)),
    ]
    docs_df = make_documents_df(
        spark, unique_rows + duplicate_rows + [unique_rows[3]] * 3
    )

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and to_multiset(
        deduplicated_df, "doc_id", "text"
    ) == Counter(unique_rows)
    duplicates_df = near_duplicate_classes(docs_df).filter("is_duplicate")
    assert to_multiset(duplicates_df, "doc_id", "class_id") == Counter(
        [(1, 0), (5, 4), (None, 7), (11, 10)]
    )


def test_avoids_shuffle_when_few_duplicates_are_dropped(spark, tmp_path):
    texts = [random_text(seed, 60) for seed in range(6)]
    make_documents_df(spark, texts + texts[:2]).write.parquet(
        str(tmp_path / "documents")
    )
    deduplicated_df = drop_near_duplicates(
        spark.read.parquet(str(tmp_path / "documents"))
    )
    assert to_multiset(deduplicated_df, "doc_id", "text") == Counter(enumerate(texts))
    assert (
        "hashpartitioning"
        not in deduplicated_df._jdf.queryExecution().executedPlan().toString()
    )


def test_tie_breaking_for_same_id_and_text_is_order_independent(spark, like_a_cluster):
    rows = [(1, "the same text", "en", source) for source in "bca"] + [
        (2, "the same text", "en", "a")
    ]
    for ordered_rows in (rows, rows[::-1]):
        assert to_multiset(
            drop_near_duplicates(make_documents_df(spark, ordered_rows)),
            "doc_id",
            "source",
        ) == {(1, "a"): 1}


def test_deduplication_does_not_shuffle_retained_texts(spark, like_a_cluster, tmp_path):
    make_documents_df(
        spark, [random_text(i % 40, 30) for i in range(43)]
    ).write.parquet(str(tmp_path / "docs"))
    deduplicated_df = drop_near_duplicates(spark.read.parquet(str(tmp_path / "docs")))
    assert count_shuffled_rows(deduplicated_df, "text") == 3
    assert to_multiset(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id in range(40)
    )
