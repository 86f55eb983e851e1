"""Elias-Fano encoding of a sorted sequence, with random access.

Encoding `n` values less than `u` takes about ``2.5 + log2(u / n)`` bits per value. The low bits are packed
contiguously. Value `i` sets bit ``i + (value >> low_bits)`` in a bit vector, so its high bits can be recovered from the
position of the `i`-th set bit.
"""

import struct
from dataclasses import dataclass
from typing import BinaryIO, Self

import numpy as np

_HEADER = struct.Struct("<III")
_ONES_PER_SAMPLE = 128


@dataclass(frozen=True)
class EliasFano:
    """An Elias-Fano encoded sequence.

    `samples` stores the position of every 128th set bit in `high`, used as starting points for select queries.
    """

    count: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> Self:
        """Encode a non-decreasing sequence of fewer than 2 ** 30 unsigned integers."""
        values = values.astype(np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("Elias-Fano values must be sorted")
        count = len(values)
        low_bits = max(
            (int(values.max(initial=0)) // max(count, 1)).bit_length() - 1, 0
        )
        bits = np.unpackbits(
            values.astype("<u8").view(np.uint8).reshape(count, 8),
            axis=1,
            bitorder="little",
        )
        set_positions = (values >> low_bits).astype(np.int64) + np.arange(count)
        high = np.zeros(set_positions.max(initial=0) + 1, np.uint8)
        high[set_positions] = 1
        return cls(
            count,
            low_bits,
            _pack_bits(bits[:, :low_bits].ravel()),
            _pack_bits(high),
            set_positions[::_ONES_PER_SAMPLE],
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> Self:
        """Deserialize the output of `to_bytes`, leaving the stream positioned immediately after it."""
        count, low_bits, num_high_words = _HEADER.unpack(stream.read(_HEADER.size))
        low = np.frombuffer(stream.read(8 * (count * low_bits // 64 + 1)), "<u8")
        high = np.frombuffer(stream.read(8 * num_high_words), "<u8")
        return cls(
            count,
            low_bits,
            low,
            high,
            np.frombuffer(stream.read(4 * -(-count // _ONES_PER_SAMPLE)), "<u4"),
        )

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(self.count, self.low_bits, len(self.high))
        return (
            header
            + self.low.tobytes()
            + self.high.tobytes()
            + self.samples.astype("<u4").tobytes()
        )

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at `indices` without decoding the rest of the sequence."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError(f"There are only {self.count} values")
        word_indices, bit_offsets = np.divmod(
            indices.astype(np.uint64) * self.low_bits, 64
        )
        next_word_bits = (
            self.low.take(word_indices.astype(np.int64) + 1, mode="clip")
            << 1
            << 63 - bit_offsets
        )
        low = (self.low[word_indices] >> bit_offsets | next_word_bits) & (
            1 << self.low_bits
        ) - 1
        return (self._select(indices) - indices).astype(
            np.uint64
        ) << self.low_bits | low

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the positions in `high` of the set bits with the given zero-based `ranks`."""
        sample_indices, remaining = np.divmod(ranks, _ONES_PER_SAMPLE)
        word_indices, bit_offsets = np.divmod(
            self.samples[sample_indices].astype(np.uint64), 64
        )
        bits = self.high[word_indices] >> bit_offsets << bit_offsets
        while (to_advance := np.flatnonzero(remaining >= np.bitwise_count(bits))).size:
            remaining[to_advance] -= np.bitwise_count(bits[to_advance])
            word_indices[to_advance] += 1
            bits[to_advance] = self.high[word_indices[to_advance]]

        positions = word_indices.astype(np.int64) * 64
        for half_width in (32, 16, 8, 4, 2, 1):
            lower_popcount = np.bitwise_count(bits & (1 << half_width) - 1)
            in_upper_half = remaining >= lower_popcount
            remaining[in_upper_half] -= lower_popcount[in_upper_half]
            bits[in_upper_half] >>= half_width
            positions[in_upper_half] += half_width
        return positions


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little").view(
        "<u8"
    )
