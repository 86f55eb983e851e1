"""Test nearest neighbour search against brute force."""

import numpy as np
import pyarrow as pa
import pytest

from stageledger.llm.centroid_graph import CentroidGraph, fit_balanced_centroids
from stageledger.llm.neighbours import nearest_neighbours
from stageledger.llm.posting_lists import IndexConfig, Router, ShardLayout
from stageledger.workspace import create_small_df
from tests.llm.support import with_conflicting_columns
from tests.support import to_pandas, collect_tuples


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "vec_id long, embedding array<float>")
    )


def make_clustered_vectors(count: int, dimensions: int) -> np.ndarray:
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, dimensions))
    return (
        centres[rng.zipf(1.5, count) % 20] + rng.normal(0, 0.4, (count, dimensions))
    ).astype(np.float32)


def test_graph_finds_nearest_centroid_and_clusters_are_balanced():
    points = make_clustered_vectors(8_000, 12)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    centroids = fit_balanced_centroids(points, 250, np.random.default_rng(0))
    expected_ids = (points @ centroids.T).argmax(axis=1)
    actual_ids, distances = CentroidGraph(centroids).nearest(points, 16)
    assert (actual_ids[:, 0] == expected_ids).mean() > 0.98 and (
        np.diff(distances) >= 0
    ).all()
    assert np.bincount(expected_ids).max() < 3 * 8_000 / 250


def test_only_boundary_vectors_are_assigned_to_multiple_posting_lists():
    router = Router(
        CentroidGraph(np.array([[1, 0, 0], [0, 1, 0], [-1, 0, 0]], np.float32)), 2, 5.0
    )
    row_indices, list_ids = router.lists_of_vectors(
        pa.array([[5.0, 0.0], [3.5, 3.57]]), IndexConfig()
    )
    assert list(zip(row_indices, list_ids)) == [(0, 0), (1, 1), (1, 0)]


def test_small_posting_lists_share_a_shard_and_large_ones_are_split(spark):
    shard_layout = ShardLayout(np.array([0, 30, 30, 100, 350]), 100)
    expected = {(0, 0), (2, 0), (3, 1), (3, 2), (3, 3)}
    assert set(zip(*shard_layout.of_lists(np.arange(4)))) == expected
    postings_df = create_small_df(
        spark, list(enumerate([0] * 30 + [2] * 70 + [3] * 250)), "id long, list int"
    )
    assert (
        set(collect_tuples(shard_layout.assign(postings_df).select("list", "shard")))
        == expected
    )


def test_recall_with_varying_norms_and_many_duplicates(spark, like_a_cluster):
    matrix = make_clustered_vectors(3_000, 16) * np.random.default_rng(1).uniform(
        0.3, 2, (3_000, 1)
    ).astype(np.float32)
    matrix[::3] = matrix[0]
    vectors_df = make_embeddings_df(spark, list(enumerate(matrix.tolist())))
    config = IndexConfig(list_size=32, shard_size=40)
    actual = to_pandas(
        nearest_neighbours(
            vectors_df, vectors_df.where("vec_id % 5 = 0"), 10, layout=config
        )
    )

    scores = matrix[::5].astype(float) @ matrix.astype(float).T
    scores[np.arange(600), np.arange(0, 3_000, 5)] = -np.inf
    exact_top_k = np.argsort(-scores.round(9), axis=1, kind="stable")[:, :10]
    actual = actual.sort_values(["query_id", "rank"])
    assert actual["rank"].tolist() == list(range(1, 11)) * 600
    assert actual.equals(
        actual.sort_values(
            ["query_id", "score", "vec_id"], ascending=[True, False, True]
        )
    )
    np.testing.assert_allclose(
        actual["score"], scores[actual["query_id"] // 5, actual["vec_id"]], rtol=1e-12
    )
    recall = (
        (actual["vec_id"].to_numpy().reshape(600, 10, 1) == exact_top_k[:, None])
        .any(axis=2)
        .mean()
    )
    assert recall >= 0.9 and actual["sample_recall"].iloc[0] == pytest.approx(
        recall, abs=0.04
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    nan, infinity = float("nan"), float("inf")
    rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (3, [2.0]),
        (4, [-1.0, 5.0]),
        (4, [-3.0, 0.0]),
    ]
    rows += [
        (5, None),
        (6, []),
        (7, [0.0, 0.0]),
        (8, [1.0, None]),
        (9, [nan, 1.0]),
        (10, [-infinity, 1.0]),
    ]
    vectors_df = make_embeddings_df(spark, [*rows, (None, [9.0, 9.0])])
    neighbours_df = nearest_neighbours(
        vectors_df,
        vectors_df.where("vec_id = 1 OR vec_id > 4"),
        20,
        layout=IndexConfig(list_size=1),
    )
    assert sorted(collect_tuples(neighbours_df)) == [
        (1, 1, 2, 2.0, 1.0),
        (1, 2, 3, 2.0, 1.0),
        (1, 3, 4, -1.0, 1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_result_is_empty_without_candidates(spark, rows):
    assert nearest_neighbours(
        make_embeddings_df(spark, rows), make_embeddings_df(spark, rows), 3
    ).isEmpty()
