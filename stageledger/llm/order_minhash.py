"""Order MinHash sketching and banded alignment for shingle sequences.

The similarity of two sequences of `n` and `m` shingles is ``c / (n + m - c)``, where `c` is the number of matches in
their best alignment. This equals Jaccard similarity if the shared shingles are in the same order, and is lower if not.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from stageledger.llm.arrays import hash_ngrams, mix64, positions_in_runs
from stageledger.llm.texts import WordSequences

_HASHES_PER_CHUNK = 1 << 21
_MIN_BAND_SLACK = 16


def shingle_sequences(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's shingle hashes, one per window of `shingle_size` normalized words.

    A shorter text yields a single hash of all its words, and a text with no words yields a single hash of its bytes.
    """
    words = WordSequences.plain(texts)
    symbols = words.symbols()
    shingles = hash_ngrams(symbols, shingle_size)
    for row, (start, end) in enumerate(pairwise(words.bounds.tolist())):
        if end - start >= shingle_size:
            yield shingles[start : end - shingle_size + 1]
        else:
            hash_input = symbols[start:end].tobytes() or texts[row].as_py().encode()
            yield np.array([xxh3_64_intdigest(hash_input)], np.uint64)


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence index so that repeated shingles become distinct."""
    order = np.argsort(shingles, kind="stable")
    occurrences = np.empty(len(shingles), np.uint64)
    occurrences[order] = positions_in_runs(shingles[order])
    return mix64(shingles + occurrences)


def order_sketches(
    labelled: np.ndarray, multipliers: np.ndarray, sketch_size: int
) -> np.ndarray:
    """Compute Order MinHash sketches (Marçais et al., "Locality-sensitive hashing for the edit distance", 2019).

    Each odd multiplier defines a permutation. Its sketch hashes the `sketch_size` smallest labelled shingles under
    that permutation, in their original text order.
    """
    sketch_size = min(sketch_size, len(labelled))
    chunk_size = max(_HASHES_PER_CHUNK // len(labelled), 1)
    chunks = (
        multipliers[start : start + chunk_size, None] * labelled
        for start in range(0, len(multipliers), chunk_size)
    )
    positions = np.vstack(
        [
            np.sort(np.argpartition(chunk, sketch_size - 1)[:, :sketch_size])
            for chunk in chunks
        ]
    )
    return (
        mix64(labelled[positions] + np.arange(sketch_size, dtype=np.uint64)).sum(axis=1)
        * multipliers
    )


def parity_bitmap(labelled: np.ndarray) -> bytes:
    """Build a parity bitmap with two to four bits per shingle, where each shingle toggles one bit.

    Shared shingles cancel out, so the Hamming distance between two bitmaps is a lower bound on the number of
    unmatched shingles in an alignment. This still holds after XOR-folding the longer bitmap to the shorter's length.
    """
    num_bits = max(256, 2 << (len(labelled) - 1).bit_length())
    flip_counts = np.bincount(
        (labelled & num_bits - 1).view(np.int64), minlength=num_bits
    )
    return np.packbits(flip_counts.astype(np.uint8) & 1).tobytes()


def similarity_upper_bounds(
    bitmaps: Sequence[bytes], lengths: np.ndarray, rows: np.ndarray, columns: np.ndarray
):
    """Return a matrix of similarity upper bounds between the sequences indexed by `rows` and `columns`."""
    words = [np.frombuffer(bitmap, np.uint64) for bitmap in bitmaps]
    sizes = np.fromiter(map(len, words), np.int64)
    min_unmatched = np.abs(lengths[rows, None] - lengths[columns])
    for size in np.unique(sizes).tolist():
        # When bitmap sizes differ by more than 2x, the difference in sequence length alone gives a good bound.
        is_comparable = (sizes == size) | (sizes == 2 * size)
        folded = np.stack(
            [
                np.bitwise_xor.reduce(words[row].reshape(-1, size))
                for row in np.flatnonzero(is_comparable)
            ]
        )
        folded_idx = np.cumsum(is_comparable) - 1
        col_idx = np.flatnonzero(is_comparable[columns])
        col_bitmaps = folded[folded_idx[columns[col_idx]]]
        for row in np.flatnonzero(is_comparable[rows]):
            hamming_distances = np.bitwise_count(
                col_bitmaps ^ folded[folded_idx[rows[row]]]
            ).sum(axis=1, dtype=np.int64)
            min_unmatched[row, col_idx] = np.maximum(
                min_unmatched[row, col_idx], hamming_distances
            )
    total_lengths = lengths[rows, None] + lengths[columns]
    return (total_lengths - min_unmatched) / (total_lengths + min_unmatched)


def are_similar(left: np.ndarray, right: np.ndarray, threshold: float) -> bool:
    """Check whether two shingle sequences meet the similarity `threshold` by banded alignment. The result is exact."""
    min_matches = math.ceil(
        (len(left) + len(right)) * threshold / (1 + threshold) - 1e-9
    )
    # Drop shingles missing from the other side (never matched), then trim the common prefix and suffix (always matched).
    shorter, longer = sorted(
        [left[_is_in(left, right)], right[_is_in(right, left)]], key=len
    )
    for _ in range(2):
        prefix_len = int(np.argmax(np.append(shorter != longer[: len(shorter)], True)))
        shorter = shorter[prefix_len:][::-1]
        longer = longer[prefix_len:][::-1]
        min_matches = min_matches - prefix_len

    max_slack = len(shorter) - max(min_matches, 0)
    slack = _MIN_BAND_SLACK
    while max_slack >= 0:
        if _count_banded_matches(shorter, longer, min(slack, max_slack)) >= min_matches:
            return True
        if slack >= max_slack:
            break
        slack *= 16
    return False


def _is_in(values: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    lookup = np.sort(lookup)
    return lookup.take(np.searchsorted(lookup, values), mode="clip") == values


def _count_banded_matches(shorter: np.ndarray, longer: np.ndarray, slack: int) -> int:
    """Return the longest common subsequence length within a band extending `slack` beyond the two corner diagonals.

    Only matching cells in the band are visited (Hunt and Szymanski, 1977), so a wide band, such as one needed for a
    moved book chapter, costs little more than a narrow one.
    """
    rows = np.arange(len(shorter))
    stride = len(longer) + 1
    base_keys = (
        np.unique(np.concatenate([shorter, longer]), return_inverse=True)[1] * stride
    )
    position_keys = np.sort(base_keys[len(shorter) :] + np.arange(len(longer)))
    band_limits = (
        np.maximum(rows - slack, 0),
        np.minimum(rows + stride - len(shorter) + slack, len(longer)),
    )
    starts, ends = (
        np.searchsorted(position_keys, base_keys[rows] + limit) for limit in band_limits
    )

    # For each match count, track the smallest column at which an alignment reaches it.
    columns = position_keys % stride
    min_columns = np.full(len(shorter), len(longer))
    for start, end in zip(starts[starts < ends].tolist(), ends[starts < ends].tolist()):
        match_columns = columns[start:end]
        np.minimum.at(
            min_columns, min_columns.searchsorted(match_columns), match_columns
        )
    return int(min_columns.searchsorted(len(longer)))
