"""Find all approximate matches of passage substrings in a set of texts, within a maximum edit distance.

By the q-gram lemma, a match of `m` characters with `e` edits preserves at least ``m - q + 1 - q * e`` q-grams,
and these lie on at most ``e + 1`` adjacent diagonals. Counting shared q-grams in overlapping diagonal bands therefore
has no false negatives (Rasmussen et al., "Efficient q-Gram Filters for Finding All epsilon-Matches over a Given
Length", 2006). Only bands that reach this threshold are verified: a local alignment finds candidate end positions in
the passage, then a backward alignment from each end position computes the edit distance of every substring.
"""

from collections.abc import Iterator

import numpy as np

from stageledger.llm.arrays import (
    lengths_to_offsets,
    chunk_ranges_by_cost,
    hash_ngrams,
    concat_ranges,
)

_POSITIONS_AT_ONCE = 1 << 17
_HITS_AT_ONCE = 1 << 20
_BANDS_AT_ONCE = 1 << 11
_PASSAGE_SHIFT = 36
# High enough that the local alignment score decreases over unrelated text. Does not affect results.
_EDIT_PENALTY = 3


class PassageIndex:
    """A q-gram index over `passages`, which must have at least `q` characters each and contain no NUL.

    A match covers at least `min_length` consecutive characters of a passage, or all of a shorter passage. Its edit
    budget is `error_rate` times its length, capped so that at least one q-gram stays intact. Substrings of twice
    `min_length` or more need not be searched, since one of their halves has an equal or lower error rate.
    """

    def __init__(
        self, passages: list[str], q: int, error_rate: float, min_length: int = 100
    ):
        self._q = q
        self._characters = _code_points("".join(passages))
        self.lengths = np.fromiter(map(len, passages), np.int64)
        self.least_lengths = np.minimum(self.lengths, min_length)
        self._starts = lengths_to_offsets(self.lengths)[:-1]

        max_lengths = np.minimum(self.lengths, 2 * min_length - 1)
        sizes = np.arange(max_lengths.max() + 1)
        self._budget_by_size = np.minimum(
            (sizes * error_rate + 1e-9).astype(np.int64), sizes // q - 1
        )
        self._budgets = self._budget_by_size[max_lengths]

        def min_over_match_lengths(values_by_size: np.ndarray) -> np.ndarray:
            return np.append(
                values_by_size[:min_length],
                np.minimum.accumulate(values_by_size[min_length:]),
            )[max_lengths]

        self._least_hits = min_over_match_lengths(
            sizes - q + 1 - q * self._budget_by_size
        )
        self._least_scores = min_over_match_lengths(
            sizes - _EDIT_PENALTY * self._budget_by_size
        )
        self._most_edits = int(self._budgets.max())
        self._band = 3 * self._most_edits + 1
        self._reach = int(self.lengths.max()) + self._band

        positions = concat_ranges(self._starts, self.lengths - q + 1)
        gram_hashes = hash_ngrams(self._characters, q)[positions]
        order = np.argsort(gram_hashes)
        self._grams = gram_hashes[order]
        self._passage_of = np.repeat(
            np.arange(len(passages), dtype=np.int32), self.lengths - q + 1
        )[order]
        self._offset_of = (positions[order] - self._starts[self._passage_of]).astype(
            np.int32
        )
        # Bucket the sorted entries by the high bits of their hash for direct lookup.
        slot_bits = min(len(gram_hashes).bit_length() + 4, 23)
        self._slot_shift = 64 - slot_bits
        slot_sizes = np.bincount(
            (self._grams >> self._slot_shift).view(np.int64), minlength=1 << slot_bits
        )
        self._slot_bounds = lengths_to_offsets(slot_sizes).astype(np.int32)
        self._slot_used = slot_sizes > 0

    def search(
        self, texts: list[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield arrays of text index, passage index and edit distance. A pair's results include its best match.

        Distances are scaled to the passage's entry in `least_lengths`, so matches of any length are comparable.
        """
        separator = "\0" * 2 * self._band
        padding = "\0" * 2 * self._reach
        joined = _code_points(padding + separator.join(texts) + padding)
        text_bounds = (
            len(padding)
            - self._band
            + lengths_to_offsets(
                np.fromiter(map(len, texts), np.int64) + len(separator)
            )
        )
        for passage_ids, diagonals in self._candidates(joined):
            yield from self._copies(joined, text_bounds, passage_ids, diagonals)

    def _candidates(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the passage index and first diagonal of each band that meets the hit threshold, in bounded batches."""
        buffer = np.empty((2, 0), np.int64)
        for passage_ids, diagonals in self._hits(text):
            buffer = np.hstack([buffer, self._full_bands(passage_ids, diagonals)])
            while buffer.shape[1] > _BANDS_AT_ONCE:
                yield buffer[:, :_BANDS_AT_ONCE]
                buffer = buffer[:, _BANDS_AT_ONCE:]
        yield buffer

    def _hits(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the passage index and diagonal of each shared q-gram, for text chunks that overlap by `_reach`."""
        for chunk_start in range(0, len(text), _POSITIONS_AT_ONCE):
            gram_hashes = hash_ngrams(
                text[chunk_start : chunk_start + _POSITIONS_AT_ONCE + self._reach],
                self._q,
            )
            slots = (gram_hashes >> self._slot_shift).view(np.int64)
            positions = np.flatnonzero(self._slot_used.take(slots))
            starts = self._slot_bounds.take(slots[positions])
            counts = self._slot_bounds.take(slots[positions] + 1) - starts
            for low, high in chunk_ranges_by_cost(counts, _HITS_AT_ONCE):
                batch = slice(
                    low, np.searchsorted(positions, positions[high - 1] + self._reach)
                )
                entries = concat_ranges(starts[batch], counts[batch])
                hit_positions = np.repeat(positions[batch], counts[batch])
                matches = np.flatnonzero(
                    self._grams.take(entries) == gram_hashes.take(hit_positions)
                )
                entries = entries.take(matches)
                hit_positions = hit_positions.take(matches)
                yield self._passage_of.take(
                    entries
                ), chunk_start + hit_positions - self._offset_of.take(entries)

    def _full_bands(self, passage_ids: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
        """Return the bands that meet the hit threshold.

        Hits are counted over the ``e + 1`` diagonals starting at each hit, and those that qualify are grouped into bins
        of that width. A band is a bin plus `e` diagonals per side, as a match may drift either way from its lowest hit.
        """
        hits = np.sort((passage_ids.astype(np.int64) << _PASSAGE_SHIFT) + diagonals)
        passage_ids = hits >> _PASSAGE_SHIFT
        last_indices = np.arange(len(hits)) + self._least_hits.take(passage_ids) - 1
        has_enough_hits = (last_indices < len(hits)) & (
            hits.take(last_indices, mode="clip") - hits
            <= self._budgets.take(passage_ids)
        )
        passage_ids, diagonals = np.divmod(hits[has_enough_hits], 1 << _PASSAGE_SHIFT)
        bins = np.unique(
            hits[has_enough_hits] - diagonals % (self._budgets[passage_ids] + 1)
        )
        passage_ids, diagonals = np.divmod(bins, 1 << _PASSAGE_SHIFT)
        return np.stack([passage_ids, diagonals - self._budgets[passage_ids]])

    def _copies(
        self,
        text: np.ndarray,
        text_bounds: np.ndarray,
        passage_ids: np.ndarray,
        diagonals: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Verify candidate bands and yield their matches for `search`. One band may span several short texts."""
        min_lengths = self.least_lengths[passage_ids]
        is_candidate_end = (
            self._local_scores(text, passage_ids, diagonals, _EDIT_PENALTY)
            >= self._least_scores[passage_ids]
        )
        is_candidate_end &= np.arange(len(is_candidate_end))[:, None] >= min_lengths
        has_candidate = is_candidate_end.any(axis=0)
        passage_ids = passage_ids[has_candidate]
        diagonals = diagonals[has_candidate]
        min_lengths = min_lengths[has_candidate]
        ends, bands = np.nonzero(is_candidate_end[:, has_candidate])
        text_ids = (
            np.searchsorted(
                text_bounds, diagonals[bands] + ends + self._band // 2, "right"
            )
            - 1
        )
        pair_keys = text_ids * len(self.lengths) + passage_ids[bands]

        # This penalty rules out edits, so the scores are exact match lengths. An exact match cannot be improved on.
        exact_lengths = self._local_scores(text, passage_ids, diagonals, self._reach)
        exact_pair_keys = np.unique(
            pair_keys[exact_lengths[ends, bands] >= min_lengths[bands]]
        )
        yield *np.divmod(exact_pair_keys, len(self.lengths)), np.zeros(
            len(exact_pair_keys)
        )

        pending = np.flatnonzero(~np.isin(pair_keys, exact_pair_keys))
        for batch_start in range(0, len(pending), _BANDS_AT_ONCE):
            batch = pending[batch_start : batch_start + _BANDS_AT_ONCE]
            distances = self._closest_stretches(
                text, passage_ids[bands[batch]], diagonals[bands[batch]], ends[batch]
            )
            is_match = np.isfinite(distances)
            yield text_ids[batch[is_match]], passage_ids[
                bands[batch[is_match]]
            ], distances[is_match]

    def _local_scores(
        self,
        text: np.ndarray,
        passage_ids: np.ndarray,
        diagonals: np.ndarray,
        penalty: int,
    ) -> np.ndarray:
        """Return the best local alignment score (length minus `penalty` per edit) by passage end position and band."""
        order = np.argsort(-self.lengths[passage_ids])
        lengths = self.lengths[passage_ids[order]]
        num_rows = int(lengths.max(initial=0))
        offsets = np.arange(num_rows + self._band)[:, None]
        passage_chars = self._characters.take(
            self._starts[passage_ids[order]] + offsets[:num_rows], mode="clip"
        )
        text_chars = text.take(diagonals[order] + offsets)

        costs = self._no_costs(len(passage_ids), penalty)
        scores = np.zeros((num_rows + 1, len(passage_ids)), costs.dtype)
        scores[1:] = np.iinfo(costs.dtype).min
        for row in range(num_rows):
            num_active = np.count_nonzero(lengths > row)
            mismatches = (
                text_chars[row : row + self._band, :num_active]
                != passage_chars[row, :num_active]
            )
            costs = self._advance(costs[:, :num_active], mismatches, penalty) - 1
            np.minimum(costs, np.zeros_like(costs), out=costs)
            scores[row + 1, order[:num_active]] = -costs.min(axis=0)
        return scores

    def _closest_stretches(
        self,
        text: np.ndarray,
        passage_ids: np.ndarray,
        diagonals: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Return the minimum scaled edit distance per end position in its band, or infinity if none is within budget."""
        min_lengths = self.least_lengths[passage_ids]
        num_rows = min(int(ends.max()), len(self._budget_by_size) - 1)
        reverse_offsets = ends - 1 - np.arange(num_rows + self._band)[:, None]
        passage_chars = self._characters.take(
            self._starts[passage_ids] + reverse_offsets[:num_rows], mode="clip"
        )
        text_chars = text.take(
            diagonals + self._band - 1 + reverse_offsets, mode="clip"
        )

        costs = self._no_costs(len(passage_ids), 1)
        min_distances = np.full(len(passage_ids), np.inf)
        for row in range(num_rows):
            costs = self._advance(
                costs, text_chars[row : row + self._band] != passage_chars[row], 1
            )
            size, distances = row + 1, costs.min(axis=0)
            is_valid = (
                (min_lengths <= size)
                & (size <= ends)
                & (distances <= self._budget_by_size[size])
            )
            np.minimum(
                min_distances,
                distances * min_lengths / size,
                out=min_distances,
                where=is_valid,
            )
        return min_distances

    def _no_costs(self, num_bands: int, penalty: int) -> np.ndarray:
        """Return a zeroed cost matrix by diagonal and band, in the smallest dtype that no alignment overflows."""
        return np.zeros(
            (self._band, num_bands),
            np.min_scalar_type(-self._reach - penalty * (self._band + 1)),
        )

    def _advance(
        self, costs: np.ndarray, mismatches: np.ndarray, penalty: int
    ) -> np.ndarray:
        """Return the costs by diagonal and band after aligning the next character of each passage."""
        next_costs = costs + mismatches * costs.dtype.type(penalty)
        np.minimum(next_costs[:-1], costs[1:] + penalty, out=next_costs[:-1])
        # Insertion gaps of length 1, 2, 4, ... combine to cover every gap length within the edit budget.
        for gap in (1 << bit for bit in range(self._most_edits.bit_length())):
            np.minimum(
                next_costs[gap:],
                next_costs[:-gap] + gap * penalty,
                out=next_costs[gap:],
            )
        return next_costs


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
