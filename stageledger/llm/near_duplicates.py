"""Cluster near-duplicate documents using Order MinHash and banded alignment.

Exact duplicates are collapsed up front. Texts that share a sketch form candidate pairs, and a duplicate class is a
connected component of the pairs verified by alignment. Aligning every candidate pair is quadratic in the bucket size,
so the same components are computed in two passes instead:

1. Split each bucket into blocks and align only a spanning forest of the most promising pairs.
2. In buckets that still span multiple components, compare the texts outside the largest component against the whole
   bucket in tiles. Prefilter with a similarity upper bound (no false negatives) and align the remaining pairs.
   Boilerplate can skew a bucket with otherwise dissimilar texts, so these are first pruned by counting shingles,
   which takes linear time and drops no true matches.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageledger.llm import order_minhash
from stageledger.llm.arrays import (
    group_slices,
    mix64,
    rebatch_by_bytes,
    rebatch_by_group,
)
from stageledger.llm.jobs import Steps, map_arrow_batches, stored, sanitized_text
from stageledger.operators.components import connected_components
from stageledger.operators.joins import salted_lookup, adaptive_skew_join
from stageledger.operators.screening import split_by_bloom_filter

_PAIR_SCHEMA = "one long, other long"
_SKETCH_SCHEMA = (
    "doc_id long, digest binary, length long, bitmap binary, buckets array<long>"
)
_MEMBERS_PER_BATCH = 4_096
_EDGES_PER_TASK = 1_000_000

# Above this many blocks outside a bucket's largest component, counting shingles is cheaper than prefiltering pairs.
_LARGE_BUCKET_BLOCKS = 4


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and tuning parameters for near-duplicate detection.

    Texts are lowercased, stripped of ASCII punctuation and split into shingles of `shingle_words` words. A pair
    matches if it reaches `similarity`, as defined in `order_minhash`. Each sketch holds `picks` shingles, and the
    number of sketches is chosen so that a pair at the threshold shares none with probability `miss_rate`. Tasks
    compare blocks of about `block_size` texts; this setting does not affect the results.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    picks: int = 4
    miss_rate: float = 1e-5
    block_size: int = 256

    def __post_init__(self):
        if not (0 < self.similarity < 1 and 0 < self.miss_rate < 1):
            raise ValueError("similarity and miss_rate must lie between 0 and 1")

    @property
    def sketches(self) -> int:
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-(self.similarity**self.picks))
        )


def near_duplicate_classes(
    docs: DataFrame, nearness: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return a `class_id` and an `is_duplicate` flag for each row of `docs` (`doc_id`, `text`).

    The class id is the minimum `doc_id` in the class, or null if all ids are null. Every row is flagged as a duplicate
    except the row with that id and identical copies of that row. Null text is treated as empty, and a text with no
    words matches only its exact duplicates. Rows that share an id are classified independently by their text. Other
    columns are ignored.
    """
    return _assign_duplicate_classes(docs, nearness).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, nearness: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep exactly one row per class from `near_duplicate_classes`: the one with the minimum id, with all columns.

    Only rows that might be dropped are joined against the duplicate keys; the rest avoid the shuffle. If multiple
    rows share a retained id and text, only those rows are grouped to pick one.
    """
    keys = ["doc_id", "digest"]
    key_counts = (
        _assign_duplicate_classes(docs, nearness).groupBy(*keys, "is_duplicate").count()
    )
    duplicate_keys = stored(
        key_counts.filter("is_duplicate OR count > 1").drop("count"), "surplus"
    )
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"), _text_digest(), F.struct("*").alias("row")
    )
    candidates, non_candidates = split_by_bloom_filter(
        keyed_docs, duplicate_keys, ["doc_id"], stored
    )
    deduped = non_candidates.union(
        adaptive_skew_join(
            candidates, duplicate_keys.select(*keys), keys, "anti", null_safe=["doc_id"]
        )
    )

    tied_keys = duplicate_keys.filter("NOT is_duplicate").select(*keys)
    if not tied_keys.isEmpty():
        tied_rows = adaptive_skew_join(
            candidates,
            stored(tied_keys, "repeated"),
            keys,
            "semi",
            null_safe=["doc_id"],
        )
        first_row = F.min_by(
            "row", F.to_json(F.col("row").withField("text", F.isnull("row.text")))
        )
        deduped = deduped.union(tied_rows.groupBy(*keys).agg(first_row))
    return deduped.select("row.*")


def _text_digest() -> Column:
    return F.unhex(
        F.substring(F.sha2(F.coalesce("text", F.lit("")), 256), 1, 32)
    ).alias("digest")


def _assign_duplicate_classes(
    docs: DataFrame, nearness: NearDuplicateConfig
) -> DataFrame:
    """Compute and materialize the `near_duplicate_classes` output, including each text's `digest`."""
    texts = docs.select(F.col("doc_id").cast("long"), _text_digest(), sanitized_text())
    with Steps() as steps:
        sketches = steps.table(
            map_arrow_batches(texts, _sketch, _SKETCH_SCHEMA, nearness=nearness),
            "sketches",
        )
        distinct_sketches = sketches.drop("doc_id").dropDuplicates(["digest"])
        nodes = steps.table(
            distinct_sketches.withColumn("node", F.monotonically_increasing_id()),
            "nodes",
        )
        roots = _find_duplicate_components(nodes, texts, nearness, steps)

        digest_roots = _with_roots(nodes.select("node", "digest"), roots).drop("node")
        doc_roots = steps.table(
            salted_lookup(
                sketches.select("doc_id", "digest"), digest_roots, ["digest"], "doc_id"
            ),
            "rooted",
        )
        canonical_doc = F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest")).alias(
            "leader"
        )
        classes = salted_lookup(
            doc_roots, doc_roots.groupBy("root").agg(canonical_doc), ["root"], "doc_id"
        ).selectExpr(
            "doc_id",
            "digest",
            "leader.doc_id AS class_id",
            "NOT (doc_id <=> leader.doc_id AND digest = leader.digest) AS is_duplicate",
        )
        return stored(classes, "classes")


def _find_duplicate_components(
    nodes: DataFrame, texts: DataFrame, nearness: NearDuplicateConfig, steps: Steps
) -> DataFrame:
    """Map each non-root `node` to its `root`, the minimum node id in its connected component."""
    memberships = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        memberships.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
    )
    buckets = steps.table(
        salted_lookup(memberships, shared_buckets, ["bucket"], "node"), "buckets"
    )
    # This is the only shuffle of all texts. Both passes need only the texts that share a bucket.
    candidate_nodes = nodes.drop("buckets").join(
        buckets.select("node").distinct(), "node"
    )
    candidates = steps.table(
        texts.drop("doc_id").dropDuplicates(["digest"]).join(candidate_nodes, "digest"),
        "suspects",
    )

    forest_pairs = steps.table(
        _generate_candidate_pairs(
            _split_buckets_into_tiles(buckets, nearness),
            _spanning_tree_pairs,
            candidates,
            nearness,
        ),
        "pairs",
    )
    roots = _components_from_edges(
        _verify_candidate_pairs(forest_pairs, candidates, nearness),
        forest_pairs.count(),
    )
    unresolved = _find_unresolved_buckets(_with_roots(buckets, roots), steps)
    is_large_bucket = F.col("outsiders") > _LARGE_BUCKET_BLOCKS * nearness.block_size
    if not unresolved.filter(is_large_bucket).isEmpty():
        pruned_buckets = _prune_dissimilar_nodes(
            unresolved.filter(is_large_bucket), candidates, nearness, steps
        )
        unresolved = _find_unresolved_buckets(
            unresolved.filter(~is_large_bucket).unionByName(pruned_buckets), steps
        )
    remaining_pairs = steps.table(
        _generate_candidate_pairs(
            _crossing_tiles(unresolved, nearness),
            _prefiltered_pairs,
            candidates,
            nearness,
        ),
        "pairs",
    )
    if remaining_pairs.isEmpty():
        return roots
    return _components_from_edges(
        roots.union(_verify_candidate_pairs(remaining_pairs, candidates, nearness)),
        roots.count() + remaining_pairs.count(),
    )


def _components_from_edges(edges: DataFrame, max_edges: int) -> DataFrame:
    """Compute connected components, repartitioning first since edges are far smaller than texts and need fewer tasks."""
    return connected_components(edges.repartition(max_edges // _EDGES_PER_TASK + 1))


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _split_buckets_into_tiles(
    buckets: DataFrame, nearness: NearDuplicateConfig
) -> DataFrame:
    """Split each bucket into blocks and assign each block a `tile` id.

    Most texts hash to the same relative position in every bucket, so the spanning forests overlap and few distinct
    pairs need alignment. One in sixteen is rehashed per bucket to connect the blocks of a large group.
    """
    position = "pmod(xxhash64(node, if(pmod(hash(node), 16) = 0, bucket, 0)), 4294967296) / 4294967296"
    tile = F.expr(
        f"xxhash64(bucket, floor({position} * ceil(members / {nearness.block_size}))) AS tile"
    )
    return buckets.select(tile, "node")


def _find_unresolved_buckets(memberships: DataFrame, steps: Steps) -> DataFrame:
    """Return the rows of buckets that span multiple components.

    Adds `members` (bucket size), `largest` (root of the largest component) and `outsiders` (node count outside it).
    """
    bucket_stats = (
        memberships.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.expr("sum(count) AS members"), F.expr("max(struct(count, root)) AS most")
        )
        .selectExpr(
            "bucket",
            "members",
            "most.root AS largest",
            "members - most.count AS outsiders",
        )
        .filter("outsiders > 0")
    )
    return steps.table(
        salted_lookup(
            memberships.select("bucket", "node", "root"),
            bucket_stats,
            ["bucket"],
            "node",
        ),
        "unsettled",
    )


def _prune_dissimilar_nodes(
    large_buckets: DataFrame,
    candidates: DataFrame,
    nearness: NearDuplicateConfig,
    steps: Steps,
) -> DataFrame:
    """Drop nodes that have too many unique shingles to match any other node in `large_buckets`."""
    texts = candidates.select("node", "length", "text").join(
        large_buckets.select("node").distinct(), "node"
    )
    dissimilar_nodes = (
        map_arrow_batches(
            texts,
            _shingle_rows,
            "shingle long, node long, length long",
            nearness=nearness,
        )
        .groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            F.min("node").alias("node"),
            F.min("length").alias("length"),
        )
        .filter("holders = 1")
        .groupBy("node", "length")
        .count()
        .filter(
            (F.col("length") - F.col("count")) / F.col("length") < nearness.similarity
        )
    )
    return large_buckets.join(
        steps.table(dissimilar_nodes.select("node"), "loners"), "node", "anti"
    )


def _crossing_tiles(unsettled: DataFrame, nearness: NearDuplicateConfig) -> DataFrame:
    """Build tiles covering every pair of nodes that share a bucket but belong to different components."""
    axis_sizes = {"height": F.col("outsiders"), "width": F.col("members")}
    with_grid = unsettled.withColumns(
        {name: F.ceil(size / nearness.block_size) for name, size in axis_sizes.items()}
    )
    # Replicate nodes outside the largest component across their grid row (probe side), and all nodes down their
    # grid column (build side).
    probe_tiles = "transform(sequence(0L, width - 1), x -> (xxhash64(bucket, pmod(hash(node), height), x), true))"
    build_tiles = "transform(sequence(0L, height - 1), y -> (xxhash64(bucket, y, pmod(hash(node), width)), false))"
    tile_expr = f"inline(concat({build_tiles}, if(root = largest, array(), {probe_tiles}))) AS (tile, asks)"
    return with_grid.selectExpr(tile_expr, "node", "root")


def _generate_candidate_pairs(
    tiles: DataFrame,
    pair_generator: Callable,
    candidates: DataFrame,
    nearness: NearDuplicateConfig,
) -> DataFrame:
    """Run `pair_generator` over the tiles and return the distinct candidate pairs."""
    with_bitmaps = tiles.join(candidates.select("node", "length", "bitmap"), "node")
    # Tile sizes vary from two rows to two blocks. Range partitioning balances rows across tasks; hashing would not.
    by_tile = with_bitmaps.repartitionByRange("tile").sortWithinPartitions(
        "tile", "node"
    )
    return map_arrow_batches(
        by_tile, pair_generator, _PAIR_SCHEMA, similarity=nearness.similarity
    ).distinct()


def _verify_candidate_pairs(
    pairs: DataFrame, candidates: DataFrame, nearness: NearDuplicateConfig
) -> DataFrame:
    """Return the pairs that meet the similarity threshold. Salting spreads high-degree nodes across tasks."""
    endpoints = pairs.selectExpr(
        "one",
        "other",
        "explode(array(one, other)) AS node",
        "xxhash64(one, other) AS pair",
    )
    text_pairs = (
        salted_lookup(endpoints, candidates.select("node", "text"), ["node"], "pair")
        .groupBy("one", "other")
        .agg(F.min("text").alias("text"), F.max("text").alias("partner"))
    )
    return map_arrow_batches(
        text_pairs, _similar_pairs, _PAIR_SCHEMA, nearness=nearness
    )


def _sketch(
    batches: Iterator[pa.RecordBatch], nearness: NearDuplicateConfig
) -> Iterator[pa.RecordBatch]:
    multipliers = mix64(np.arange(nearness.sketches, dtype=np.uint64)) | 1
    for batch in rebatch_by_bytes(batches, "text", 1 << 20):
        sequences = order_minhash.shingle_sequences(
            batch["text"], nearness.shingle_words
        )
        labelled = list(map(order_minhash.label_occurrences, sequences))
        sketches = [
            order_minhash.order_sketches(shingles, multipliers, nearness.picks).view(
                np.int64
            )
            for shingles in labelled
        ]
        columns = {
            "doc_id": batch["doc_id"],
            "digest": batch["digest"],
            "length": list(map(len, labelled)),
            "bitmap": list(map(order_minhash.parity_bitmap, labelled)),
            "buckets": sketches,
        }
        yield pa.record_batch(columns)


def _shingle_rows(
    batches: Iterator[pa.RecordBatch], nearness: NearDuplicateConfig
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text"):
        sequences = order_minhash.shingle_sequences(
            batch["text"], nearness.shingle_words
        )
        labelled = np.concatenate(list(map(order_minhash.label_occurrences, sequences)))
        exploded = batch.select(["node", "length"]).take(
            np.repeat(np.arange(len(batch)), batch["length"])
        )
        yield exploded.add_column(0, "shingle", pa.array(labelled.view(np.int64)))


def _spanning_tree_pairs(
    batches: Iterator[pa.RecordBatch], similarity: float
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "tile", _MEMBERS_PER_BATCH):
        nodes = batch["node"].to_numpy()
        lengths = batch["length"].to_numpy()
        bitmaps = batch["bitmap"].to_pylist()
        pairs = []
        for tile in group_slices(batch["tile"].to_numpy()):
            indices = np.arange(tile.stop - tile.start)
            upper_bounds = order_minhash.similarity_upper_bounds(
                bitmaps[tile], lengths[tile], indices, indices
            )
            edges = _maximum_spanning_tree(upper_bounds)
            pairs.append(
                nodes[tile][edges[upper_bounds[edges[:, 0], edges[:, 1]] >= similarity]]
            )
        yield _to_pair_batch(pairs)


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return the edges of a maximum spanning tree using Prim's algorithm."""
    unvisited = np.ones(len(weights), bool)
    best_weight = np.full(len(weights), -np.inf)
    parent = np.zeros(len(weights), np.int64)
    current = 0
    for _ in range(len(weights) - 1):
        unvisited[current], best_weight[current] = False, -np.inf
        improved = unvisited & (weights[current] > best_weight)
        best_weight[improved], parent[improved] = weights[current, improved], current
        current = best_weight.argmax()
    return np.column_stack([np.arange(1, len(weights)), parent[1:]])


def _prefiltered_pairs(
    batches: Iterator[pa.RecordBatch], similarity: float
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "tile", _MEMBERS_PER_BATCH):
        nodes, roots, lengths = (
            batch[name].to_numpy() for name in ("node", "root", "length")
        )
        is_probe = batch["asks"].to_numpy(zero_copy_only=False)
        bitmaps = batch["bitmap"].to_pylist()
        pairs = []
        for tile in group_slices(batch["tile"].to_numpy()):
            rows = np.flatnonzero(is_probe[tile])
            columns = np.flatnonzero(~is_probe[tile])
            upper_bounds = order_minhash.similarity_upper_bounds(
                bitmaps[tile], lengths[tile], rows, columns
            )
            row_idx, col_idx = np.nonzero(
                (upper_bounds >= similarity)
                & (roots[tile][rows, None] != roots[tile][columns])
            )
            pairs.append(
                nodes[tile][np.column_stack([rows[row_idx], columns[col_idx]])]
            )
        yield _to_pair_batch(pairs)


def _to_pair_batch(pairs: list[np.ndarray]) -> pa.RecordBatch:
    stacked = np.vstack(pairs)
    return pa.record_batch({"one": stacked.min(axis=1), "other": stacked.max(axis=1)})


def _similar_pairs(
    batches: Iterator[pa.RecordBatch], nearness: NearDuplicateConfig
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text"):
        sequences = (
            order_minhash.shingle_sequences(batch[name], nearness.shingle_words)
            for name in ("text", "partner")
        )
        is_similar = [
            order_minhash.are_similar(left, right, nearness.similarity)
            for left, right in zip(*sequences)
        ]
        yield batch.select(["one", "other"]).filter(is_similar)
