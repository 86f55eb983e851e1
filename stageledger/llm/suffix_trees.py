"""Remove repeated word sequences using a suffix tree built as prefix-partitioned subtrees.

As in Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree Construction for Very Long Strings" (2011), a
prefix is extended until the suffixes that start with it fit in memory, and each such group forms one subtree. The tree
is sparse: it only indexes suffixes that start at an anchor (see `repeats`), and every repeated window contains one.
A sufficiently deep internal node is a right-maximal string shared by several suffixes. Extending it to the left for
as long as two of its leaves match gives a maximal repeat.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageledger.llm.arrays import (
    common_prefix_lengths,
    concat_ranges,
    argsort_rows,
    rebatch_by_group,
)
from stageledger.llm.jobs import Steps, repartition_by_group, map_arrow_batches
from stageledger.llm.repeats import (
    SEGMENT_SPAN_SCHEMA,
    RepeatSearchConfig,
    to_segment_span_batch,
    remove_repeats,
)
from stageledger.llm.texts import WordSequences
from stageledger.operators.joins import adaptive_skew_join


def remove_repeated_words(
    docs: DataFrame, window: int = 35, group_size: int = 1_000
) -> DataFrame:
    """Remove from `docs` (`doc_id`, `text`) every sequence of `window` consecutive words that occurs more than once.

    Words are split on ASCII whitespace without normalization, and windows never cross documents. Repeats within a
    document count, even if they overlap, and all occurrences are removed. Returns, for every row, `doc_id`, `n_words`,
    `n_removed`, the maximal removed `spans` (`start` inclusive, `end` exclusive) and the space-joined `kept` words.

    Null text has no words. Each row is a separate document, so duplicate rows count as repeats, and rows with a null
    or duplicate id get their own results. Other columns are ignored. `group_size` caps the number of distinct suffixes
    per subtree and does not affect results.
    """
    deduplicated_df = remove_repeats(
        docs, _find_repeats, WordSequences, window, group_size
    )
    return deduplicated_df.withColumnRenamed("n_units", "n_words").withColumn(
        "kept", F.col("kept").cast("string")
    )


def partition_by_prefix(
    pieces: DataFrame, search: RepeatSearchConfig, steps: Steps
) -> DataFrame:
    """Add a `subtree` key: the hash of each suffix's shortest prefix shared by at most `group_size` segments.

    Prefix lengths double up to the full anchor, which is known to meet the limit. All are counted in one pass.
    """
    suffix = F.expr("substring_index(string(content), ' ', pivot - length)")

    def hash_prefix(num_words: int) -> Column:
        return F.xxhash64(F.substring_index("suffix", " ", num_words))

    pieces = pieces.withColumn(
        "suffix", F.substring_index(suffix, " ", search.anchor_length)
    )
    prefix_lengths = [1 << power for power in range(search.anchor_length.bit_length())]
    prefix_counts_df = (
        pieces.select(F.posexplode(F.array(*map(hash_prefix, prefix_lengths))))
        .groupBy("pos", "col")
        .count()
    )
    skewed_prefixes_df = prefix_counts_df.filter(
        F.col("count") > search.group_size
    ).selectExpr("col AS subtree", "pos AS level")
    skewed_prefixes_df = steps.table(skewed_prefixes_df, "large-prefixes")

    assigned_df = pieces.withColumn("subtree", hash_prefix(1))
    for level in range(
        skewed_prefixes_df.agg(F.coalesce(F.max("level") + 1, F.lit(0))).first()[0]
    ):
        refined_key = F.when(F.col("level").isNull(), F.col("subtree")).otherwise(
            hash_prefix(2 * prefix_lengths[level])
        )
        joined_df = adaptive_skew_join(
            assigned_df,
            skewed_prefixes_df.filter(F.col("level") == level),
            ["subtree"],
            "left",
        )
        assigned_df = joined_df.withColumn("subtree", refined_key).drop("level")
    return assigned_df.drop("suffix")


def find_internal_nodes(
    lcp: np.ndarray, min_depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the depth, first leaf and leaf count of every internal node with a depth of at least `min_depth`.

    Leaves are sorted, and `lcp[i]` is the longest common prefix length, in words, of leaf `i` and the next. A node of
    depth `d` is a maximal run of leaves that share their first `d` words, where some pair shares exactly `d`.
    """
    nodes = [np.empty((3, 0), np.int64)]
    for depth in np.unique(lcp[lcp >= min_depth]):
        run_bounds = np.flatnonzero(np.concatenate([[True], lcp < depth, [True]]))
        runs = np.unique(
            np.searchsorted(run_bounds, np.flatnonzero(lcp == depth), "right") - 1
        )
        nodes.append(
            np.stack(
                [
                    np.full(len(runs), depth),
                    run_bounds[runs],
                    run_bounds[runs + 1] - run_bounds[runs],
                ]
            )
        )
    return tuple(np.hstack(nodes))


class _LeafPaths:
    """The word sequence of each leaf: `lengths` words read from `starts` in the given `direction`."""

    def __init__(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        direction: int,
    ):
        offsets = np.arange(lengths.max() + 1)
        words = symbols.take(starts[:, None] + direction * offsets, mode="clip")
        self._words = np.where(offsets < lengths[:, None], words, 0)
        self._lengths = lengths
        self.order = argsort_rows(self._words)

    def shared(self, leaves: np.ndarray) -> np.ndarray:
        """Return the common prefix length, in words, of each adjacent pair of `leaves`."""
        words = self._words[leaves]
        return np.minimum(
            common_prefix_lengths(words[:-1], words[1:]), self._lengths[leaves[1:]]
        )


def _find_repeats(
    pieces: DataFrame, search: RepeatSearchConfig, steps: Steps
) -> DataFrame:
    partitioned_df = repartition_by_group(
        partition_by_prefix(pieces, search, steps), "subtree"
    )
    return map_arrow_batches(
        partitioned_df, _repeats_by_subtree, SEGMENT_SPAN_SCHEMA, search=search
    )


def _repeats_by_subtree(
    batches: Iterator[pa.RecordBatch], search: RepeatSearchConfig
) -> Iterator[pa.RecordBatch]:
    """Build the subtrees, batching small ones together, and yield maximal repeats at least one window long."""
    for segments in rebatch_by_group(batches, "subtree", search.group_size):
        words = WordSequences.of(segments["content"])
        symbols = words.symbols()
        rows = np.repeat(np.arange(len(segments)), segments["copies"].to_numpy())
        pivots = segments["pivot"].to_numpy()[rows]
        right_paths = _LeafPaths(
            symbols,
            words.bounds[rows] + pivots,
            np.diff(words.bounds)[rows] - pivots,
            1,
        )
        left_paths = _LeafPaths(symbols, words.bounds[rows] + pivots - 1, pivots, -1)
        depths, first_leaves, leaf_counts = find_internal_nodes(
            right_paths.shared(right_paths.order), search.anchor_length
        )

        # With a node's leaves sorted by left context, each leaf's longest left match is with an adjacent leaf.
        nodes = np.repeat(np.arange(len(leaf_counts)), leaf_counts)
        leaves = right_paths.order[concat_ranges(first_leaves, leaf_counts)]
        leaves = leaves[np.lexsort([np.argsort(left_paths.order)[leaves], nodes])]
        left_lcp = np.zeros(len(leaves) + 1, np.int64)
        left_lcp[1:-1] = np.where(nodes[1:] == nodes[:-1], left_paths.shared(leaves), 0)
        starts = pivots[leaves] - np.maximum(left_lcp[:-1], left_lcp[1:])
        ends = pivots[leaves] + depths[nodes]

        meets_min_length = ends - starts >= search.window
        yield to_segment_span_batch(
            segments,
            rows[leaves[meets_min_length]],
            starts[meets_min_length],
            ends[meets_min_length],
        )
