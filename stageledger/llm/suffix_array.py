"""Remove repeated byte strings using suffix arrays built with a two-stage sort.

As in Itoh and Tanaka, "An Efficient Method for in Memory Construction of Suffix Arrays" (1999), only S-type suffixes
(those smaller than their successors) are sorted by comparison. One scan of the buckets induces the order of the
remaining L-type suffixes. Identical substrings are then adjacent and can be found from the longest common prefix (LCP)
array. The `repeats` module co-locates potentially matching segments of the corpus in one task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from stageledger.llm.arrays import (
    common_prefix_lengths,
    group_slices,
    concat_ranges,
    get_string_buffers,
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
from stageledger.llm.texts import ByteSequences

_SUFFIX_PAIRS_PER_CHUNK = 1 << 12


def remove_repeated_bytes(
    docs: DataFrame, window: int = 200, group_size: int = 1_000
) -> DataFrame:
    """Remove from `docs` (`doc_id`, `text`) every substring of `window` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes, and substrings never cross documents. Repeats within a document count, even if
    they overlap, and all occurrences are removed. Returns, for every row, `doc_id`, `n_bytes`, `n_removed`, the maximal
    removed `spans` (`start` inclusive, `end` exclusive) and the `kept` bytes, which may split a multi-byte character.

    Null text is treated as empty. Each row is a separate document, so duplicate rows count as repeats, and rows with a
    null or duplicate id get their own results. Other columns are ignored. A task sorts the suffixes of `group_size`
    segments at a time, each shorter than two windows; `group_size` does not affect results.
    """
    return remove_repeats(
        docs, _find_repeats, ByteSequences, window, group_size
    ).withColumnRenamed("n_units", "n_bytes")


def sort_suffixes(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first `depth` bytes. `starts` must be distinct and at least `depth` bytes from the end."""
    # The padding begins with an S-type suffix, so every run of L-type suffixes is followed by one.
    text = np.concatenate([data, np.zeros(1, np.uint8), np.full(depth, 255, np.uint8)])
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_type = np.repeat(
        text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)
    )

    # An L-type suffix is induced from its successor, so include all successors up to the first S-type suffix.
    is_requested = np.zeros(len(is_s_type), bool)
    is_requested[starts] = True
    is_included = is_requested.copy()
    frontier = starts
    while frontier.size:
        successors = frontier[~is_s_type[frontier]] + 1
        frontier = successors[~is_included[successors]]
        is_included[frontier] = True

    s_suffixes = np.flatnonzero(is_included & is_s_type)
    s_suffixes = s_suffixes[argsort_rows(sliding_window_view(text, depth)[s_suffixes])]
    order = _induced_sort(text, s_suffixes, is_included & ~is_s_type)
    return order[is_requested[order]]


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix length of each adjacent pair in `suffix_array`, capped at `depth`."""
    windows = sliding_window_view(data, depth)
    chunks = (
        windows[suffix_array[start : start + _SUFFIX_PAIRS_PER_CHUNK + 1]]
        for start in range(0, len(suffix_array), _SUFFIX_PAIRS_PER_CHUNK)
    )
    return np.concatenate(
        [common_prefix_lengths(chunk[:-1], chunk[1:]) for chunk in chunks]
    )


def _induced_sort(
    text: np.ndarray, s_suffixes: np.ndarray, is_induced: np.ndarray
) -> np.ndarray:
    """Merge the L-type suffixes into the sorted S-type suffixes in one scan of the first-byte buckets.

    Within a bucket, L-type suffixes precede S-type suffixes and are ordered by their successors, which the scan has
    already visited.
    """
    queues: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []

    def append_and_induce(suffixes: np.ndarray) -> None:
        order.append(suffixes)
        predecessors = suffixes[is_induced[suffixes - 1]] - 1
        predecessors = predecessors[np.argsort(text[predecessors], kind="stable")]
        buckets = text[predecessors]
        for run in group_slices(buckets):
            queues[buckets[run.start]].append(predecessors[run])

    bucket_bounds = np.searchsorted(text[s_suffixes], np.arange(257))
    for byte in np.flatnonzero(np.bincount(text)):
        while queues[byte]:
            pending, queues[byte] = queues[byte], []
            append_and_induce(np.concatenate(pending))
        append_and_induce(s_suffixes[bucket_bounds[byte] : bucket_bounds[byte + 1]])
    return np.concatenate(order)


def _find_repeats(pieces: DataFrame, search: RepeatSearchConfig, _: Steps) -> DataFrame:
    partitioned_df = repartition_by_group(pieces.drop("length", "pivot"), "anchor")
    return map_arrow_batches(
        partitioned_df, _repeats_by_suffix_array, SEGMENT_SPAN_SCHEMA, search=search
    )


def _repeats_by_suffix_array(
    batches: Iterator[pa.RecordBatch], search: RepeatSearchConfig
) -> Iterator[pa.RecordBatch]:
    window = search.window
    for segments in rebatch_by_group(batches, "anchor", search.group_size):
        data, bounds = get_string_buffers(segments["content"])
        suffix_array = sort_suffixes(
            data, concat_ranges(bounds[:-1], np.diff(bounds) - window + 1), window
        )
        rows = np.repeat(np.arange(len(segments), dtype=np.int32), np.diff(bounds))[
            suffix_array
        ]

        substring_ids = np.concatenate(
            [[0], np.cumsum(build_lcp_array(data, suffix_array, window) < window)]
        )
        is_repeated = (
            np.bincount(substring_ids, segments["copies"].to_numpy()[rows])[
                substring_ids
            ]
            > 1
        )
        starts = suffix_array[is_repeated] - bounds[rows[is_repeated]]
        yield to_segment_span_batch(
            segments, rows[is_repeated], starts, starts + window
        )
