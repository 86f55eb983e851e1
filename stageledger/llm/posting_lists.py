"""Balanced posting-list index for maximum inner product search, based on Chen et al., "SPANN" (2021).

Vectors are augmented with an extra dimension that equalizes their norms, so maximizing inner product is equivalent to
minimizing distance. Only the centroids and their graph are held in memory; the posting lists are stored as a table.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageledger.llm.arrays import lengths_to_offsets, concat_ranges
from stageledger.llm.centroid_graph import CentroidGraph, fit_balanced_centroids
from stageledger.llm.jobs import Steps, map_arrow_batches
from stageledger.workspace import create_small_df

_SHARDS_PER_CORE = 8
_VECTORS_PER_CHUNK = 1_024


@dataclass(frozen=True)
class IndexConfig:
    """Parameters for building and sharding the index.

    One centroid is fitted per `list_size` vectors, using `sample_per_list` sampled vectors per centroid. Only the
    sample is collected to the driver. It is capped at `sample_values` components, which also bounds the size of the
    broadcast centroids. Each vector is assigned to up to `replicas` lists whose centroids are within `closure` times
    the distance to its nearest centroid. Lists are searched in equal-sized shards of at most `shard_size` postings
    and `shard_values` components.
    """

    list_size: int = 128
    sample_per_list: int = 32
    sample_values: int = 1 << 23
    replicas: int = 4
    closure: float = 1.5
    shard_size: int = 1 << 15
    shard_values: int = 1 << 21
    seed: int = 0


@dataclass(frozen=True)
class Router:
    """Routes vectors and queries to posting lists. `longest` is the maximum norm of the indexed vectors."""

    graph: CentroidGraph
    dimensions: int
    longest: float

    def lists_of_vectors(
        self, vectors: pa.Array, layout: IndexConfig
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign vectors to posting lists, returning parallel arrays of row indices and list ids.

        A list is skipped if its centroid is closer to an already selected centroid than to the vector.
        """
        points = augment_to_unit_norm(as_matrix(vectors, self.dimensions), self.longest)
        nearest = self.graph.nearest(points, 4 * layout.replicas)
        list_ids, distances = (values[:, : 2 * layout.replicas] for values in nearest)
        centroids = self.graph.centroids[list_ids]
        centroid_distances = 2 - 2 * centroids @ centroids.transpose(0, 2, 1)
        is_selected = distances <= layout.closure * distances[:, :1]
        for rank in range(1, list_ids.shape[1]):
            is_redundant = (
                is_selected[:, :rank]
                & (centroid_distances[:, rank, :rank] < distances[:, rank, None])
            ).any(axis=1)
            is_selected[:, rank] &= ~is_redundant & (
                is_selected[:, :rank].sum(axis=1) < layout.replicas
            )
        return np.nonzero(is_selected)[0], list_ids[is_selected]

    def lists_of_queries(
        self, queries: pa.Array, probes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's `probes` nearest list ids and their distance ratios relative to the nearest list."""
        matrix = as_matrix(queries, self.dimensions)
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        points = augment_to_unit_norm(
            matrix / np.linalg.norm(matrix, axis=1, keepdims=True), 1.0
        )
        list_ids, distances = self.graph.nearest(points, probes)
        return list_ids, distances / distances[:, :1]


@dataclass(frozen=True)
class ShardLayout:
    """Maps posting lists to shards by concatenating them in centroid order and splitting every `size` postings.

    List `i` occupies offsets `bounds[i]` up to `bounds[i + 1]`. Short neighbouring lists therefore share a shard,
    while a long list spans several.
    """

    bounds: np.ndarray
    size: int

    def of_lists(self, list_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of indices into `list_ids` and the shards each list spans, omitting empty lists."""
        starts = self.bounds[list_ids]
        ends = self.bounds[list_ids + 1]
        shard_counts = np.where(
            starts < ends, (ends - 1) // self.size - starts // self.size + 1, 0
        )
        return np.repeat(np.arange(len(list_ids)), shard_counts), concat_ranges(
            starts // self.size, shard_counts
        )

    def assign(self, postings: DataFrame) -> DataFrame:
        """Add a `shard` column to `postings`. Broadcasts one row per list; `IndexConfig` bounds the list count."""
        rows = list(
            zip(
                range(len(self.bounds)),
                self.bounds.tolist(),
                np.diff(self.bounds).tolist(),
            )
        )
        list_ranges = create_small_df(
            postings.sparkSession, rows, "list int, start long, entries long"
        )
        shard_expr = f"(start + pmod(xxhash64(id), entries)) DIV {self.size} AS shard"
        return postings.join(F.broadcast(list_ranges), "list").selectExpr(
            *postings.columns, shard_expr
        )


@dataclass(frozen=True)
class PostingLists:
    """A sharded vector index. `postings` has the columns `list`, `id`, `vector` and `shard`."""

    router: Broadcast
    postings: DataFrame
    shards: ShardLayout


def build_posting_lists(
    vectors: DataFrame, dimensions: int, layout: IndexConfig, checkpoints: Steps
) -> PostingLists:
    """Index every row of `vectors` (`id`, `vector`), which must be materialized and non-empty."""
    norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    row_count, max_norm = vectors.agg(F.count("*"), F.max(norm)).first()
    max_lists = max(layout.sample_values // (dimensions * layout.sample_per_list), 1)
    num_lists = min(math.ceil(row_count / layout.list_size), max_lists)

    sample = hash_sample(
        vectors, row_count, num_lists * layout.sample_per_list, layout.seed
    )
    points = augment_to_unit_norm(
        as_matrix(sample["vector"].combine_chunks(), dimensions), max_norm
    )
    centroids = fit_balanced_centroids(
        points, min(num_lists, len(points)), np.random.default_rng(layout.seed)
    )
    router = vectors.sparkSession.sparkContext.broadcast(
        Router(CentroidGraph(centroids), dimensions, max_norm)
    )

    schema = f"list int, id long, vector {dict(vectors.dtypes)['vector']}"
    postings = checkpoints.table(
        map_arrow_batches(vectors, _post, schema, router=router, layout=layout),
        "postings",
    )
    shards = _plan_shards(postings, len(centroids), dimensions, layout)
    return PostingLists(router, shards.assign(postings), shards)


def _plan_shards(
    postings: DataFrame, num_lists: int, dimensions: int, layout: IndexConfig
) -> ShardLayout:
    """Choose the largest shard size within the configured limits that still keeps every core busy."""
    list_sizes = dict(postings.groupBy("list").count().collect())
    offsets = lengths_to_offsets(
        np.array([list_sizes.get(list_id, 0) for list_id in range(num_lists)])
    )
    target_size = int(offsets[-1]) // (
        _SHARDS_PER_CORE * postings.sparkSession.sparkContext.defaultParallelism
    )
    return ShardLayout(
        offsets,
        min(
            max(target_size, layout.list_size),
            layout.shard_size,
            layout.shard_values // dimensions or 1,
        ),
    )


def hash_sample(
    vectors: DataFrame, row_count: int, sample_size: int, seed: int
) -> pa.Table:
    """Collect up to `sample_size` of the `row_count` input rows, choosing those with the smallest hashes.

    A prefilter reduces the input to a small multiple of `sample_size` before sorting.
    """
    hash_fraction = F.pmod(F.xxhash64(F.lit(seed), "id", "vector"), F.lit(1 << 53)) / (
        1 << 53
    )
    candidates = vectors.filter(hash_fraction < (2 * sample_size + 64) / row_count)
    return candidates.orderBy(hash_fraction).limit(sample_size).toArrow()


def as_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padding shorter vectors."""
    matrix = np.zeros((len(vectors), dimensions))
    matrix[
        np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    ] = vectors.flatten().to_numpy()
    return matrix


def augment_to_unit_norm(matrix: np.ndarray, max_norm: float) -> np.ndarray:
    """Divide each row by `max_norm` and append a component that brings it to unit norm."""
    scaled = matrix / max_norm
    extra_component = np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0))
    return np.column_stack([scaled, extra_component]).astype(np.float32)


def _post(
    batches: Iterator[pa.RecordBatch], router: Broadcast, layout: IndexConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _VECTORS_PER_CHUNK):
            chunk = batch.slice(start, _VECTORS_PER_CHUNK)
            rows, list_ids = router.value.lists_of_vectors(chunk["vector"], layout)
            yield chunk.take(rows).add_column(0, "list", pa.array(list_ids))
