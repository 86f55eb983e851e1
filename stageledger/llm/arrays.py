"""Array utilities for Python workers: size-limited batching, ragged arrays and hashing."""

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_HASH_BASE = 0x9E3779B97F4A7C15
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_SLICE_BYTES = 48


def chunk_ranges_by_cost(costs: np.ndarray, max_cost: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges covering all items. Each costs at most `max_cost` or contains a single item."""
    cumulative_costs = lengths_to_offsets(costs)
    start = 0
    while start < len(costs):
        end = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_costs, cumulative_costs[start] + max_cost, "right"
                )
            )
            - 1,
        )
        yield start, end
        start = end


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = 1 << 18
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `target_bytes` of the non-null `column` so they fit in the CPU cache."""
    for batch in batches:
        for start, end in chunk_ranges_by_cost(
            pc.binary_length(batch[column]).to_numpy() + 64, target_bytes
        ):
            yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], column: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by an integer `column` into batches of about `target_rows` without splitting groups."""
    buffered = None
    for batch in batches:
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        offsets = run_offsets(buffered[column].to_numpy())
        emitted_rows = 0
        for start, end in list(chunk_ranges_by_cost(np.diff(offsets), target_rows))[
            :-1
        ]:
            emitted_rows = offsets[end]
            yield buffered.slice(offsets[start], emitted_rows - offsets[start])
        buffered = buffered.slice(emitted_rows)
    if buffered is not None and buffered.num_rows:
        yield buffered


def group_slices(keys: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of equal `keys`."""
    return (slice(start, end) for start, end in pairwise(run_offsets(keys).tolist()))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal `keys`, followed by the total row count."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def positions_in_runs(keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal keys."""
    offsets = run_offsets(keys)
    return np.arange(len(keys)) - np.repeat(offsets[:-1], np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans per group. Return `(group_ids, starts, ends)` sorted by group and start."""
    group_offsets = group_ids.astype(np.int64) << 32
    starts = np.sort(group_offsets + starts)
    ends = np.sort(group_offsets + ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of an array of non-null strings."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def argsort_rows(matrix: np.ndarray) -> np.ndarray:
    """Return the indices that sort a matrix's rows lexicographically by their raw bytes."""
    row_bytes = matrix.shape[1] * matrix.itemsize
    rows = pa.Array.from_buffers(
        pa.binary(row_bytes),
        len(matrix),
        [None, pa.py_buffer(np.ascontiguousarray(matrix))],
    )
    return pc.sort_indices(rows).to_numpy().astype(np.int64)


def common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length for each pair of corresponding rows in `left` and `right`."""
    mismatches = left != right
    first_mismatch = mismatches.argmax(axis=1)
    return np.where(
        mismatches[np.arange(len(first_mismatch)), first_mismatch],
        first_mismatch,
        left.shape[1],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values + _HASH_BASE
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte slice of `data`. Short slices are hashed in vectorized 8-byte steps."""
    words = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    hashes = mix64(
        lengths.astype(np.uint64) * _HASH_BASE
        ^ words[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
    )
    pending = np.flatnonzero((lengths > 8) & (lengths <= _SHORT_SLICE_BYTES))
    for offset in range(8, _SHORT_SLICE_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        chunks = (
            words[starts[pending] + offset]
            & _BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunks)
        pending = pending[remaining_bytes > 8]

    long_indices = np.flatnonzero(lengths > _SHORT_SLICE_BYTES)
    view = memoryview(data)
    spans = zip(
        starts[long_indices].tolist(),
        (starts[long_indices] + lengths[long_indices]).tolist(),
    )
    hashes[long_indices] = np.fromiter(
        (xxh3_64_intdigest(view[start:end]) for start, end in spans),
        np.uint64,
        len(long_indices),
    )
    return hashes


def hash_ngrams(symbols: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a polynomial rolling hash of each n-gram of unsigned `symbols`. The high bits are the best mixed."""
    num_ngrams = max(len(symbols) - ngram_size + 1, 0)
    powers, inverse_powers = _hash_base_powers(max(len(symbols), 1 << 18).bit_length())
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers[: len(symbols)], out=prefix_sums[1:])
    return (prefix_sums[ngram_size:] - prefix_sums[:num_ngrams]) * inverse_powers[
        :num_ngrams
    ]


@lru_cache(maxsize=1)
def _hash_base_powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the powers of the hash base for exponents 1, 2, 3, ... and 0, -1, -2, ..., modulo 2 ** 64."""
    powers, inverse_powers = (
        np.cumprod(np.full(1 << bits, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
    return powers, inverse_powers * _HASH_BASE
