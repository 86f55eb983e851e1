"""Balanced clustering of unit vectors and an in-memory graph for approximate nearest-centroid search."""

import math

import numpy as np

_KMEANS_ITERATIONS = 6
_NEAREST_NEIGHBOUR_EDGES = 16
_CELLS_PER_CHUNK = 1 << 22


def fit_balanced_centroids(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit unit-norm centroids for `num_clusters` equal-sized clusters using recursive bisecting k-means.

    Dense regions get more centroids, and centroids from the same branch are adjacent in the result.
    """
    if num_clusters == 1:
        centroid = points.mean(axis=0, keepdims=True)
        return centroid / norm if (norm := np.linalg.norm(centroid)) > 0 else points[:1]
    split_index = len(points) * (num_clusters // 2) // num_clusters
    direction = rng.standard_normal(points.shape[1], np.float32)
    for _ in range(_KMEANS_ITERATIONS):
        order = np.argpartition(points @ direction, split_index)
        left = points[order[:split_index]]
        right = points[order[split_index:]]
        direction = right.mean(axis=0) - left.mean(axis=0)
    splits = ((left, num_clusters // 2), (right, num_clusters - num_clusters // 2))
    return np.vstack(
        [
            fit_balanced_centroids(subset, num_subclusters, rng)
            for subset, num_subclusters in splits
        ]
    )


class CentroidGraph:
    """Nearest-neighbour graph of centroids, with skip links at offsets 1, 4, 16, ... to keep every node reachable.

    All distances are squared Euclidean.
    """

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        num_nodes = len(centroids)
        k = min(_NEAREST_NEIGHBOUR_EDGES + 1, num_nodes)
        chunks = np.array_split(
            centroids, math.ceil(num_nodes * num_nodes / _CELLS_PER_CHUNK)
        )
        knn_links = np.vstack(
            [
                np.argpartition(-chunk @ centroids.T, k - 1)[:, :k].copy()
                for chunk in chunks
            ]
        )
        skip_links = (
            np.arange(num_nodes)[:, None]
            + 4 ** np.arange((num_nodes.bit_length() + 1) // 2)
        ) % num_nodes
        self._links = np.hstack([knn_links, skip_links]).astype(np.int32)
        self._entries = np.arange(0, num_nodes, math.isqrt(num_nodes), dtype=np.int32)

    def nearest(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and distances of each point's top `beam_width` centroids by beam search, nearest first."""
        beam_width = min(beam_width, len(self.centroids))
        cells_per_point = (
            len(self.centroids)
            + math.ceil(beam_width / 8) * self._links.shape[1] * points.shape[1]
        )
        chunks = np.array_split(
            points, max(math.ceil(len(points) * cells_per_point / _CELLS_PER_CHUNK), 1)
        )
        nearest_ids, distances = zip(
            *(self._search(chunk, beam_width) for chunk in chunks)
        )
        return np.vstack(nearest_ids), np.vstack(distances)

    def _search(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a batched beam search, expanding the nearest unexpanded nodes, one eighth of the beam per step."""
        visited = np.zeros((len(points), len(self.centroids)), bool)
        nearest_ids = np.zeros((len(points), beam_width), np.int32)
        distances = np.full((len(points), beam_width), np.inf, np.float32)
        unexpanded = np.zeros((len(points), beam_width), bool)
        active = np.arange(len(points))
        candidates = np.tile(self._entries, (len(points), 1))
        while active.size:
            is_new = ~visited[active[:, None], candidates]
            is_new[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
            point_ids = active[np.nonzero(is_new)[0]]
            centroid_ids = candidates[is_new]
            visited[point_ids, centroid_ids] = True
            candidate_distances = np.full(candidates.shape, np.inf, np.float32)
            candidate_distances[is_new] = np.maximum(
                2
                - 2
                * np.einsum(
                    "ij,ij->i", points[point_ids], self.centroids[centroid_ids]
                ),
                1e-6,
            )

            top_k = np.argsort(
                np.hstack([distances[active], candidate_distances]),
                axis=1,
                kind="stable",
            )[:, :beam_width]
            for beam_state, updates in (
                (nearest_ids, candidates),
                (distances, candidate_distances),
                (unexpanded, is_new),
            ):
                beam_state[active] = np.take_along_axis(
                    np.hstack([beam_state[active], updates]), top_k, axis=1
                )

            active = active[unexpanded[active].any(axis=1)]
            to_expand = np.argsort(~unexpanded[active], axis=1, kind="stable")[
                :, : math.ceil(beam_width / 8)
            ]
            unexpanded[active[:, None], to_expand] = False
            neighbours = self._links[nearest_ids[active[:, None], to_expand]]
            candidates = np.sort(
                neighbours.reshape(
                    len(active), neighbours.shape[1] * neighbours.shape[2]
                ),
                axis=1,
            )
        return nearest_ids, distances
