"""Byte-level and word-level views of a batch of texts, backed by flat arrays."""

import string
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stageledger.llm.arrays import hash_slices, mix64, get_string_buffers

# Words are delimited by ASCII whitespace. Normalized words also exclude ASCII punctuation and uppercase letters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NORMALIZED_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_BYTE_SYMBOLS = mix64(np.arange(256, dtype=np.uint64))
_NORMALIZATION_TABLE = bytes(
    (
        byte
        if byte > 127 or chr(byte) in string.ascii_lowercase + string.digits
        else ord(" ")
    )
    for byte in range(256)
)


class ByteSequences:
    """A batch of texts as byte sequences. Text `i` spans elements `bounds[i]` to `bounds[i + 1]` (exclusive)."""

    separator = b""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        return cls(*get_string_buffers(texts))

    def symbols(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each element in `[start, end)`."""
        return _BYTE_SYMBOLS.take(self.data[start:end])

    def excerpt(self, start: int, end: int) -> bytes:
        """Join the elements in `[start, end)` with the separator. The range must be non-empty and within one text."""
        return self.data[start:end].tobytes()


class WordSequences(ByteSequences):
    """A batch of texts as sequences of words matching `WORD_PATTERN`."""

    separator = b" "

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        is_word_byte = (data != 32) & ((data < 9) | (data > 13))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        super().__init__(data, np.searchsorted(self.starts, bounds))

    @classmethod
    def plain(cls, texts: pa.Array) -> Self:
        """Build normalized word sequences by lowercasing and treating ASCII punctuation as whitespace."""
        data, bounds = get_string_buffers(pc.utf8_lower(texts))
        return cls(
            np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8),
            bounds,
        )

    def symbols(self, start: int = 0, end: int | None = None) -> np.ndarray:
        return hash_slices(
            self.data,
            self.starts[start:end],
            self.ends[start:end] - self.starts[start:end],
        )

    def stems(self, length: int) -> np.ndarray:
        """Return a 64-bit hash of the first `length` bytes of each word."""
        return hash_slices(
            self.data, self.starts, np.minimum(self.ends - self.starts, length)
        )

    def excerpt(self, start: int, end: int) -> bytes:
        return b" ".join(
            super().excerpt(self.starts[start], self.ends[end - 1]).split()
        )


def normalize_texts(texts: pa.Array) -> list[str]:
    """Return each text as its normalized words joined by single spaces."""
    lowercased = (
        pc.utf8_lower(texts).cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    return [
        b" ".join(text.translate(_NORMALIZATION_TABLE).split()).decode()
        for text in lowercased
    ]
