"""Tests for the toxicity classifier, including held-out evaluation and threshold calibration."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stageledger.llm import queries
from stageledger.llm.text_cnn import TextCnn, to_embedding_indices
from stageledger.llm.toxicity import (
    TrainingConfig,
    calibrate_thresholds,
    drop_toxic,
    fit_network,
    score_toxicity,
)
from stageledger.workspace import create_small_df
from tests.llm.support import to_multiset, make_documents_df, random_text
from tests.support import to_pandas, collect_tuples

# Made-up insults.
INSULTS = ("grobnik", "vexling", "snarfhead", "plonkwit")


def make_toxic_text(seed: int, num_words: int = 40) -> str:
    first_insult, second_insult = random.Random(seed).sample(INSULTS, 2)
    return f"{random_text(seed, num_words)} {first_insult.title()}! {random_text(f'{seed} end', 3)} {second_insult}"


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, toxic int")


def test_gradients_match_finite_differences():
    examples = list(
        to_embedding_indices(
            pa.array([random_text(1, 9), random_text(2, 5), "one", ""])
        )
    )
    labels = np.array([1, 0, 1, 0])
    model, rng = TextCnn(), np.random.default_rng(0)
    model.table[:-1] = rng.normal(0, 0.5, model.table[:-1].shape)
    model.weights[:] = rng.normal(0, 0.5, model.weights.shape)
    (row_indices, row_grads), *dense_grads = model.gradients(examples, labels)
    embedding_grad = np.zeros_like(model.table)
    np.add.at(embedding_grad, row_indices, row_grads)
    embedding_grad[-1] = 0

    def compute_loss():
        scores = np.array([model.score(example) for example in examples])
        return -np.log(np.where(labels == 1, scores, 1 - scores)).mean()

    for param, grad in zip(
        (model.table, model.filters, model.weights, model.bias),
        (embedding_grad, *dense_grads),
    ):
        index = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        base_loss = compute_loss()
        param[index] += 1e-3
        assert (compute_loss() - base_loss) / 1e-3 == pytest.approx(
            grad[index], rel=0.03
        )


def test_wide_filters_learn_toxic_phrase_of_benign_words():
    rng = random.Random(1)
    filler = random_text("filler", 12).split()
    phrases = ["lost get", "get lost"] * 150
    texts = [
        " ".join([*rng.choices(filler, k=5), phrase, *rng.choices(filler, k=5)])
        for phrase in phrases
    ]
    examples = list(to_embedding_indices(pa.array(texts)))
    labels = np.arange(300) % 2
    model = TextCnn()
    model.fit(examples[:200], labels[:200], steps=300)
    assert [round(model.score(example)) for example in examples[200:]] == labels[
        200:
    ].tolist()


def test_distinguishes_single_insult_from_multiple_scattered_insults():
    rng = random.Random(4)
    filler = random_text("filler", 30).split()

    def make_text(num_insults: int) -> str:
        words = rng.choices(filler, k=80)
        for position in rng.sample(range(0, 80, 10), num_insults):
            words[position] = rng.choice(INSULTS)
        return " ".join(words)

    insult_counts = np.tile([0, 0, 1, 4], 100)
    examples = list(
        to_embedding_indices(pa.array(map(make_text, insult_counts.tolist())))
    )
    labels = (insult_counts > 1).astype(int)
    model = TextCnn()
    model.fit(examples[:300], labels[:300], steps=300)
    assert [round(model.score(example)) for example in examples[300:]] == labels[
        300:
    ].tolist()


def test_chunked_pooling_preserves_score_and_gradients(monkeypatch):
    (example,), model, rng = (
        to_embedding_indices(pa.array([random_text(1, 200)])),
        TextCnn(),
        np.random.default_rng(0),
    )
    model.table[:-1] = rng.normal(0, 0.5, model.table[:-1].shape)
    model.weights[:] = rng.normal(0, 0.1, model.weights.shape)
    expected_score = model.score(example)
    expected_grads = model.gradients([example], np.ones(1))[1]
    monkeypatch.setattr("stageledger.llm.text_cnn._WORDS_AT_ONCE", 3)
    assert model.score(example) == pytest.approx(expected_score, rel=1e-4)
    np.testing.assert_allclose(
        model.gradients([example], np.ones(1))[1], expected_grads, atol=1e-5
    )


def test_calibrated_thresholds_minimize_errors_per_language(spark):
    rows = [
        ("de", 0.61, 0),
        ("de", 0.712, 0),
        ("de", 0.9, 1),
        ("en", 0.1, 0),
        ("en", 1.0, 1),
        ("fr", 0.8, 0),
    ]
    rows += [(None, 0.05, 0), (None, 0.302, 1), (None, 0.33, 1), (None, 0.4, 0)]
    thresholds_df = calibrate_thresholds(
        create_small_df(spark, rows, "lang string, score double, toxic int")
    )
    assert dict(collect_tuples(thresholds_df)) == {"de": 0.715, "en": 0.5, None: 0.3}


def test_drop_toxic_scores_full_text_of_unlabelled_and_edge_case_rows(
    spark, like_a_cluster
):
    labelled_rows = [
        (n, make_toxic_text(n) if n % 4 == 0 else random_text(n, 40), "en")
        for n in range(120)
    ]
    labels_df = make_labels_df(
        spark,
        [(n, int(n % 4 == 0)) for n in range(120)]
        + [(0, 0), (1, None), (None, 1), (999, 1)],
    )
    toxic_rows = [
        (200, make_toxic_text(200, 70_000), "en"),
        (None, make_toxic_text(201), None),
    ] + [(202, make_toxic_text(202), "xx")] * 2
    clean_rows = [
        (202, random_text("same id", 40), "xx"),
        (203, None, None),
        (204, "", "en"),
        (None, random_text(205, 70_000), "en"),
    ]
    docs_df = make_documents_df(spark, labelled_rows + toxic_rows + clean_rows)

    filtered_df = drop_toxic(docs_df, labels_df)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df, "doc_id", "text", "lang") == Counter(
        [row for row in labelled_rows if row[0] % 4] + clean_rows
    )


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    sampled_labels = []
    monkeypatch.setattr(
        TextCnn, "fit", lambda self, texts, labels, steps: sampled_labels.extend(labels)
    )
    docs_df = make_documents_df(
        spark,
        [f"{n:010}" for n in range(20)] + [f"{n:040}" for n in range(20)] + ["x" * 200],
    )
    fit_network(
        docs_df,
        make_labels_df(spark, [(n, int(n >= 20)) for n in range(41)]),
        TrainingConfig(7, bytes_per_label=130),
    )
    assert Counter(sampled_labels) == {0: 7, 1: 3}


def test_rejects_nothing_without_labels_for_both_classes(spark):
    scored_df = score_toxicity(
        make_documents_df(spark, [make_toxic_text(1), None]), make_labels_df(spark, [])
    )
    assert to_multiset(
        scored_df.selectExpr("score > 0 AND score < 0.5", "threshold", "rejected")
    ) == {(True, 0.5, False): 2}


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels_pdf = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    scored_pdf = to_pandas(queries.toxicity_scores(spark, sample_dir))
    assert (
        scored_pdf["held_out"]
        == [
            zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored_pdf["doc_id"]
        ]
    ).all()
    held_out_pdf = scored_pdf[scored_pdf["held_out"]].merge(labels_pdf)
    toxic_scores, clean_scores = (
        held_out_pdf["score"][held_out_pdf["toxic"] == label].to_numpy()
        for label in (1, 0)
    )
    assert (held_out_pdf["predicted"] == held_out_pdf["toxic"]).mean() > 0.93 and (
        toxic_scores[:, None] > clean_scores
    ).mean() > 0.95

    labels_pdf.loc[labels_pdf["doc_id"].isin(held_out_pdf["doc_id"]), "toxic"] ^= 1
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert to_multiset(queries.toxicity_scores(spark, str(tmp_path))) == Counter(
        scored_pdf.itertuples(index=False, name=None)
    )
