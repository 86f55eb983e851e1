"""Test source mixing against hand-computed targets, and check how closely the sampling thresholds meet them."""

import random
from collections import Counter

import pytest

from stageledger.llm.mixing import mix_documents, plan_mix
from tests.llm.support import to_multiset, make_documents_df
from tests.support import to_pandas


def test_caps_targets_at_three_repeats_and_redistributes_excess(spark):
    sizes = {"B": 2, "a": 10, "é": 60, None: 28, "z": 0}
    rows = [
        (doc_id, "w\x0b" * size or None, None, source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    plan = to_pandas(plan_mix(make_documents_df(spark, rows), (5, 2, 1)))
    # Weights: B=5, a=2, z=1, é=5, null=2. B is capped at 6 and z at 0, leaving 94 words for a total weight of 9.
    expected = {"B": 6, "a": 2 * 94 / 9, "z": 0, "é": 5 * 94 / 9, None: 2 * 94 / 9}
    assert dict(zip(plan["source"], plan["target"])) == pytest.approx(expected)
    assert dict(zip(plan["source"], plan["taken"])) == {
        "B": 6,
        "a": 20,
        "z": 0,
        "é": 60,
        None: 28,
    }


def test_samples_meet_budgets_and_are_nested_despite_many_duplicates(
    spark, like_a_cluster
):
    rng = random.Random(5)
    rows = [
        (doc_id, "w " * rng.randrange(9), None, rng.choice(["hot"] * 8 + ["b", None]))
        for doc_id in range(9_000)
    ]
    rows += [(None, "the same row", None, "alike")] * 4_500 + [
        (1, "unwanted", None, "other")
    ]
    plan = plan_mix(
        make_documents_df(spark, rows),
        {"hot": 3, "b": 1, None: 2, "alike": 1},
        budgets=[0.2, 0.7, 1.5],
    )
    plan = to_pandas(plan.selectExpr("row.doc_id", "* EXCEPT (row)"))

    totals = plan.groupby(["source", "budget"], dropna=False).agg(
        {"taken": "sum", "target": "first"}
    )
    assert ((totals["taken"] - totals["target"]).abs() <= 4.5).all()
    total_words = plan["size"].sum() / 3
    assert totals.groupby("budget")["target"].sum().tolist() == pytest.approx(
        [0.2 * total_words, 0.7 * total_words, 1.5 * total_words]
    )
    assert (
        plan["copies"].max() == 3
        and plan.query("source == 'other'")["copies"].max() == 0
    )
    copies_by_budget = plan.query("source not in ('alike', 'other')").pivot(
        index="doc_id", columns="budget", values="copies"
    )
    assert (copies_by_budget[0.2] <= copies_by_budget[0.7]).all() and (
        copies_by_budget[0.7] <= copies_by_budget[1.5]
    ).all()


def test_mix_replicates_full_rows_regardless_of_partitioning(spark):
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, "w " * (doc_id % 7), "en", f"s{doc_id % 3}")
            for doc_id in range(200)
        ],
    )
    mixed_df = mix_documents(docs_df.repartition(5), (5, 2, 1))
    expected_copies = {
        (row.row.doc_id,): row.copies for row in plan_mix(docs_df, (5, 2, 1)).collect()
    }
    assert mixed_df.columns == docs_df.columns and to_multiset(
        mixed_df, "doc_id"
    ) == +Counter(expected_copies)


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert plan_mix(make_documents_df(spark, []), (1,)).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        plan_mix(make_documents_df(spark, []), {"a": -1})
