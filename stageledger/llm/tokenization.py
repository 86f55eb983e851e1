"""Tokenize batches of texts with `tokenizers`, caching token ids per word to avoid repeated encoding."""

from functools import lru_cache
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stageledger.llm.arrays import lengths_to_offsets, hash_slices, get_string_buffers

# Cache limit per Python worker, about 800,000 words. Once full, uncached words are re-encoded in every batch.
_WORD_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 200

_MARKER = "~"
_PROBE_TEXT = (
    " It's  a\ttest,\r\n12 of \u0301e\x0b\x0cÜber-naïve ΟΔΟΣ 语言 ... (x) 's \n\n"
)


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    If the tokenizer discards whitespace and never merges across it, a text's ids are the concatenated ids of its
    words. In that case each word is encoded once and cached, which is several times faster.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe_ids, self._mark, *ids_per_word = self._ids(
            [_PROBE_TEXT, _MARKER, *_PROBE_TEXT.split()]
        )
        self._is_wordwise = probe_ids == list(chain.from_iterable(ids_per_word))
        self._known = _WordCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. `texts` must not contain nulls."""
        if not self._is_wordwise:
            return _flatten(self._ids(texts.to_pylist()))
        words = pc.ascii_split_whitespace(texts)
        dict_array = words.flatten().dictionary_encode()
        packed = self._known.look_up(dict_array.dictionary)
        cache_misses = dict_array.dictionary.filter(packed.is_null())
        encoded = pa.array(
            self._encode_words(cache_misses.to_numpy(zero_copy_only=False).tolist()),
            pa.binary(),
        )
        self._known.add(cache_misses, encoded)
        packed = pc.replace_with_mask(packed, packed.is_null(), encoded).cast(
            pa.large_binary()
        )
        data, offsets = get_string_buffers(packed.take(dict_array.indices))
        return data.view(np.uint32), offsets[words.offsets.to_numpy()] // 4

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Return the packed token ids of each word.

        Each batch is encoded as one marker-delimited string. Falls back to encoding words separately if the result
        cannot be split on the marker, for example when a word also produces the marker's token id.
        """
        packed = []
        for batch in batched(words, _WORDS_PER_CALL):
            ids = np.array(self._ids([f" {_MARKER} ".join(batch)])[0], np.uint32)
            marker_positions = (
                np.flatnonzero(ids == self._mark[0]).tolist()
                if len(self._mark) == 1
                else []
            )
            if len(marker_positions) == len(batch) - 1:
                data = ids.tobytes()
                packed += [
                    data[4 * pos + 4 : 4 * end]
                    for pos, end in pairwise([-1, *marker_positions, len(ids)])
                ]
            else:
                packed += [
                    np.array(token_ids, np.uint32).tobytes()
                    for token_ids in self._ids(list(batch))
                ]
        return packed

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


class _WordCache:
    """Maps words to packed token ids using flat arrays, which take a quarter of the memory of a dict."""

    def __init__(self):
        self._words = pa.array([""], pa.string())
        self._packed = pa.array([b""], pa.binary())
        self._sorted_hashes = _hash_words(self._words)
        self._rows = np.zeros(1, np.int32)

    def look_up(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word, or null on a cache miss."""
        rows = self._rows.take(
            np.searchsorted(self._sorted_hashes, _hash_words(words)), mode="clip"
        )
        return self._packed.take(
            pc.if_else(pc.equal(self._words.take(rows), words), rows, None)
        )

    def add(self, words: pa.Array, packed: pa.Array) -> None:
        if (
            sum(array.nbytes for array in (self._words, self._packed, words, packed))
            > _WORD_CACHE_BYTES
        ):
            return
        hashes = _hash_words(words)
        order = np.argsort(hashes)
        insert_positions = np.searchsorted(self._sorted_hashes, hashes[order])
        self._sorted_hashes = np.insert(
            self._sorted_hashes, insert_positions, hashes[order]
        )
        self._rows = np.insert(self._rows, insert_positions, len(self._words) + order)
        self._words = pa.concat_arrays([self._words, words.cast(pa.string())])
        self._packed = pa.concat_arrays([self._packed, packed])


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return this Python worker's encoder, so that its word cache is reused across tasks."""
    return Encoder(definition)


def _hash_words(words: pa.Array) -> np.ndarray:
    data, offsets = get_string_buffers(words)
    return hash_slices(data, offsets[:-1], np.diff(offsets))


def _flatten(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(id_lists), np.uint32), lengths_to_offsets(
        np.fromiter(map(len, id_lists), np.int64)
    )
