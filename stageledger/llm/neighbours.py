"""Approximate nearest neighbour search by inner product over balanced posting lists.

Each query probes the lists whose centroid distance is within a given ratio of the nearest centroid's. The ratio is
tuned against brute-force results on a sample of the queries, and recall is then measured on a held-out sample.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stageledger.llm.arrays import positions_in_runs, run_offsets, rebatch_by_group
from stageledger.llm.jobs import Steps, repartition_by_group, map_arrow_batches, stored
from stageledger.llm.posting_lists import (
    IndexConfig,
    PostingLists,
    ShardLayout,
    as_matrix,
    build_posting_lists,
    hash_sample,
)
from stageledger.operators.joins import adaptive_skew_join
from stageledger.workspace import create_small_df

_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"
_RESULT_SCHEMA = (
    "query_id long, rank int, vec_id long, score double, sample_recall double"
)
_MIN_PROBES = 8
_ROWS_PER_BATCH = 8_192
_SCORES_PER_CHUNK = 1 << 20
_MAX_BUFFERED_RESULTS = 1 << 19

ScoredCandidates = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class PruningConfig:
    """Limits a query to its `probes` nearest lists, skipping any beyond `ratio` times the distance to the nearest."""

    probes: int
    ratio: float


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    sample_queries: int = 256,
    layout: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Return the approximate top `k` vectors by inner product for each query.

    Both inputs need `vec_id` and `embedding` columns. The output has `query_id`, a 1-based `rank`, `vec_id` and
    `score`, the double-precision inner product of the original vectors. Ties are broken by the smaller id, and a
    query never matches its own id. A query returns fewer than `k` rows only if there are fewer than `k` candidates.
    Pruning is tuned to reach `recall` on up to `sample_queries` queries. `sample_recall` is the recall against brute
    force on up to `sample_queries` held-out queries, or on the tuning sample if none remain.

    Rows are skipped if the id is null, or the vector is null, zero or has a null or non-finite component. Shorter
    vectors are zero-padded. Duplicate rows count once, and an id with multiple vectors is returned once with its
    best score. Other columns are ignored.
    """
    with Steps() as checkpoints:
        vectors = checkpoints.table(
            _limit_duplicate_vectors(_filter_valid_vectors(vectors), k), "vectors"
        )
        queries = checkpoints.table(
            _filter_valid_vectors(queries).distinct(), "queries"
        )
        query_count = queries.count()
        if query_count == 0 or vectors.isEmpty():
            return create_small_df(vectors.sparkSession, [], _RESULT_SCHEMA)
        dimensions = vectors.union(queries).agg(F.max(F.size("vector"))).first()[0]
        index = build_posting_lists(vectors, dimensions, layout, checkpoints)

        sample = (
            hash_sample(queries, query_count, 2 * sample_queries, layout.seed)
            .combine_chunks()
            .to_batches()[0]
        )
        exact_results = map_arrow_batches(
            vectors,
            _scan_all,
            _CANDIDATE_SCHEMA,
            sample=sample,
            dimensions=dimensions,
            k=k,
        )
        ground_truth = checkpoints.table(
            _rank_top_k(exact_results, k).select("query_id", "vec_id"),
            "true-neighbours",
        )
        pruning = _tune_pruning(index, sample[:sample_queries], ground_truth, recall)

        results = _search_with_expansion(index, queries, pruning, k, checkpoints)
        eval_sample = (
            sample[sample_queries:] if len(sample) > sample_queries else sample
        )
        sample_recall = _compute_recall(
            results,
            ground_truth.where(F.col("query_id").isin(eval_sample["id"].to_pylist())),
        )
        return stored(
            results.withColumn("sample_recall", F.lit(sample_recall)), "neighbours"
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_float32 = dict(df.dtypes)["embedding"] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    return df.select(
        F.col("vec_id").cast("long").alias("id"), vector.alias("vector")
    ).where(
        "id IS NOT NULL AND exists(vector, x -> x != 0) AND forall(vector, x -> abs(x) < double('inf'))"
    )


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the `k + 1` smallest ids per distinct vector. Smaller ids win ties, so no others can appear in a result."""
    rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    return (
        vectors.distinct()
        .withColumn("place", rank)
        .where(F.col("place") <= k + 1)
        .drop("place")
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    best_scores = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    return best_scores.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _compute_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    expected_count = ground_truth.count()
    return (
        results.join(F.broadcast(ground_truth), ["query_id", "vec_id"], "semi").count()
        / expected_count
        if expected_count
        else 1.0
    )


def _tune_pruning(
    index: PostingLists, sample: pa.RecordBatch, ground_truth: DataFrame, recall: float
) -> PruningConfig:
    """Find the smallest probe count, then the smallest distance ratio, that reaches `recall` on the sample."""
    sample_truth = ground_truth.where(
        F.col("query_id").isin(sample["id"].to_pylist())
    ).withColumnRenamed("vec_id", "id")
    neighbour_postings = (
        index.postings.join(F.broadcast(sample_truth), "id")
        .select("query_id", "id", "list")
        .toArrow()
        .to_pandas()
    )
    row_by_query_id = {
        query_id: row for row, query_id in enumerate(sample["id"].to_pylist())
    }
    rows = np.array(
        [row_by_query_id[query_id] for query_id in neighbour_postings["query_id"]],
        np.int64,
    )

    router, probes = index.router.value, _MIN_PROBES
    while len(neighbour_postings):
        list_ids, ratios = router.lists_of_queries(sample["vector"], probes)
        ratio_by_list = np.full(
            (len(sample), len(router.graph.centroids)), np.inf, np.float32
        )
        np.put_along_axis(ratio_by_list, list_ids, ratios, axis=1)
        required_ratios = (
            neighbour_postings.assign(
                ratio=ratio_by_list[rows, neighbour_postings["list"]]
            )
            .groupby(["query_id", "id"])["ratio"]
            .min()
        )
        ratio = float(np.quantile(required_ratios, recall, method="higher"))
        if math.isfinite(ratio):
            return PruningConfig(probes, ratio)
        probes += probes // 2
    return PruningConfig(probes, math.inf)


def _search_with_expansion(
    index: PostingLists,
    queries: DataFrame,
    pruning: PruningConfig,
    k: int,
    checkpoints: Steps,
) -> DataFrame:
    """Search the index, retrying with more probes for queries that return fewer than `k` results."""
    results = checkpoints.table(
        _search(index, queries, pruning, k, checkpoints), "found"
    )
    if pruning.probes >= len(index.router.value.graph.centroids) and math.isinf(
        pruning.ratio
    ):
        return results
    complete_ids = results.where(F.col("rank") == k).select("query_id")
    incomplete_queries = checkpoints.table(
        queries.join(complete_ids.toDF("id"), "id", "anti"), "short-queries"
    )
    if incomplete_queries.isEmpty():
        return results
    retry_results = _search_with_expansion(
        index,
        incomplete_queries,
        PruningConfig(4 * pruning.probes, math.inf),
        k,
        checkpoints,
    )
    return results.join(complete_ids, "query_id", "semi").union(retry_results)


def _search(
    index: PostingLists,
    queries: DataFrame,
    pruning: PruningConfig,
    k: int,
    checkpoints: Steps,
) -> DataFrame:
    """Run one search pass, co-locating each shard with each block of its queries in a tile.

    A query is sent to a shard only once, regardless of how many lists it probes there.
    """
    schema = f"id long, vector {dict(queries.dtypes)['vector']}, shard long, lists array<int>"
    routed = map_arrow_batches(
        queries,
        _route,
        schema,
        router=index.router,
        shards=index.shards,
        pruning=pruning,
    )
    shard_queries = checkpoints.table(routed, "visits")
    block_counts = checkpoints.table(
        shard_queries.groupBy("shard").agg(
            F.ceil(F.count("*") / index.shards.size).alias("blocks")
        ),
        "grid",
    )

    posting_blocks = adaptive_skew_join(
        index.postings, block_counts, ["shard"]
    ).selectExpr(
        "id",
        "vector",
        "shard",
        "array(list) AS lists",
        "explode(sequence(0L, blocks - 1)) AS block",
        "false AS asks",
    )
    query_blocks = adaptive_skew_join(
        shard_queries, block_counts, ["shard"]
    ).selectExpr(
        "id",
        "vector",
        "shard",
        "lists",
        "pmod(hash(id), blocks) AS block",
        "true AS asks",
    )
    tiles = posting_blocks.union(query_blocks).selectExpr(
        "xxhash64(shard, block) AS tile", "lists", "asks", "id", "vector"
    )
    dimensions = index.router.value.dimensions
    return _rank_top_k(
        map_arrow_batches(
            repartition_by_group(tiles, "tile"),
            _scan_tiles,
            _CANDIDATE_SCHEMA,
            dimensions=dimensions,
            k=k,
        ),
        k,
    )


def _route(
    batches: Iterator[pa.RecordBatch],
    router: Broadcast,
    shards: ShardLayout,
    pruning: PruningConfig,
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and target `shard`, with the `lists` to probe in that shard."""
    chunk_size = max(8 * _ROWS_PER_BATCH // pruning.probes, 1)
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            list_ids, ratios = router.value.lists_of_queries(
                chunk["vector"], pruning.probes
            )
            is_probed = ratios <= pruning.ratio
            probe_idx, shard_ids = shards.of_lists(list_ids[is_probed])
            rows = np.nonzero(is_probed)[0][probe_idx]
            list_ids = list_ids[is_probed][probe_idx]
            # Keep copies of the same query adjacent so they compress well.
            order = np.lexsort([shard_ids, rows])
            rows = rows[order]
            list_ids = list_ids[order]
            shard_ids = shard_ids[order]
            offsets = run_offsets(rows, shard_ids)
            routed = chunk.take(rows[offsets[:-1]]).append_column(
                "shard", pa.array(shard_ids[offsets[:-1]])
            )
            yield routed.append_column(
                "lists", pa.ListArray.from_arrays(offsets.astype(np.int32), list_ids)
            )


def _scan_tiles(
    batches: Iterator[pa.RecordBatch], dimensions: int, k: int
) -> Iterator[pa.RecordBatch]:
    def score_blocks() -> Iterator[ScoredCandidates]:
        for batch in rebatch_by_group(batches, "tile", _ROWS_PER_BATCH):
            ids = batch["id"].to_numpy()
            matrix = as_matrix(batch["vector"], dimensions)
            for query_rows, posting_rows in _iter_list_blocks(batch):
                yield _score_block_candidates(
                    ids[query_rows],
                    matrix[query_rows],
                    ids[posting_rows],
                    matrix[posting_rows],
                    k,
                )

    return _merge_top_k(score_blocks(), k)


def _iter_list_blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query and posting row indices for each list in each tile, splitting the queries into bounded chunks."""
    tiles = batch["tile"].to_numpy()
    is_query = batch["asks"].to_numpy(zero_copy_only=False)
    list_ids = batch["lists"].flatten().to_numpy()
    order = np.argsort(list_ids, kind="stable")
    rows = np.repeat(
        np.arange(len(batch)), pc.list_value_length(batch["lists"]).to_numpy()
    )[order]
    for start, end in pairwise(run_offsets(list_ids[order], tiles[rows]).tolist()):
        group_rows = rows[start:end]
        query_rows, posting_rows = (
            group_rows[is_query[group_rows]],
            group_rows[~is_query[group_rows]],
        )
        if posting_rows.size:
            chunk_size = max(_SCORES_PER_CHUNK // posting_rows.size, 1)
            yield from (
                (query_rows[i : i + chunk_size], posting_rows)
                for i in range(0, query_rows.size, chunk_size)
            )


def _scan_all(
    batches: Iterator[pa.RecordBatch], sample: pa.RecordBatch, dimensions: int, k: int
) -> Iterator[pa.RecordBatch]:
    query_block = sample["id"].to_numpy(), as_matrix(sample["vector"], dimensions)
    blocks = (
        (batch["id"].to_numpy(), as_matrix(batch["vector"], dimensions))
        for batch in batches
        if len(batch)
    )
    return _merge_top_k(
        (_score_block_candidates(*query_block, *block, k) for block in blocks), k
    )


def _score_block_candidates(
    query_ids: np.ndarray,
    queries: np.ndarray,
    vec_ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> ScoredCandidates:
    """Score every query-vector pair in a block that could be in the query's top `k`.

    Rounding in a matrix product varies by position, so the product is only used to shortlist candidates. Final
    scores are accumulated one dimension at a time so that identical vectors tie exactly.
    """
    approx_scores = queries @ vectors.T
    is_self_match = query_ids[:, None] == vec_ids
    approx_scores[is_self_match] = -np.inf
    shortlist_size = min(k + len(vec_ids) - len(np.unique(vec_ids)), len(vec_ids))
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    rows, columns = np.nonzero(
        (
            approx_scores
            >= (
                np.partition(approx_scores, -shortlist_size)[:, -shortlist_size]
                - tolerance
            )[:, None]
        )
        & ~is_self_match
    )
    scores = np.zeros(len(rows))
    for query_values, vector_values in zip(queries.T.copy(), vectors.T.copy()):
        scores += query_values.take(rows) * vector_values.take(columns)
    return query_ids[rows], vec_ids[columns], scores


def _merge_top_k(
    results: Iterable[ScoredCandidates], k: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each query's top `k` within the task, using a bounded buffer, to reduce shuffle size."""
    buffer, buffered_rows = [], 0
    for candidates in results:
        buffer.append(candidates)
        buffered_rows += len(candidates[0])
        if buffered_rows > _MAX_BUFFERED_RESULTS:
            buffer = [_select_top_k(buffer, k)]
            buffered_rows = len(buffer[0][0])
            if 2 * buffered_rows > _MAX_BUFFERED_RESULTS:
                yield pa.record_batch(
                    list(buffer.pop()), ["query_id", "vec_id", "score"]
                )
                buffered_rows = 0
    if buffer:
        yield pa.record_batch(
            list(_select_top_k(buffer, k)), ["query_id", "vec_id", "score"]
        )


def _select_top_k(chunks: list[ScoredCandidates], k: int) -> ScoredCandidates:
    query_ids, vec_ids, scores = map(np.concatenate, zip(*chunks))
    order = np.lexsort([-scores, vec_ids, query_ids])
    order = order[run_offsets(query_ids[order], vec_ids[order])[:-1]]
    order = order[np.lexsort([-scores[order], query_ids[order]])]
    order = order[positions_in_runs(query_ids[order]) < k]
    return query_ids[order], vec_ids[order], scores[order]
