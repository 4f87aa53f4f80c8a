"""Run-length Burrows-Wheeler transform (BWT) index over one block of passages (Gagie, Navarro and Prezza, 2020).

Only the BWT runs and the suffix array samples at both ends of each run are stored, so more repetitive passages
give a smaller index. Matching statistics are computed in a backward streaming pass, as in Boucher et al. (2021).
"""

from __future__ import annotations

import numpy as np

from tunelake.llm.arrays import sliding_uint64, counts_to_offsets

_END_MARKER = -1


def suffix_array(ranks: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence of positive integers by generalized prefix doubling."""
    size, prefix_len = len(ranks), 1
    position_bits = size.bit_length()
    positions = np.arange(size)
    while True:
        rank_bits = int(ranks.max()).bit_length()
        ranks_per_key = max(2, (63 - position_bits) // rank_bits)
        keys = ranks.copy()
        for offset in range(prefix_len, ranks_per_key * prefix_len, prefix_len):
            keys <<= rank_bits
            keys[: max(size - offset, 0)] |= ranks[offset:]
        if ranks_per_key * rank_bits + position_bits <= 63:
            keys = np.sort(keys << position_bits | positions)
            order = keys & (1 << position_bits) - 1
            keys = keys >> position_bits
        else:
            order = np.argsort(keys)
            keys = keys[order]
        sorted_ranks = np.cumsum(np.concatenate([[True], keys[1:] != keys[:-1]]))
        if sorted_ranks[-1] == size:
            return order
        ranks = np.empty_like(ranks)
        prefix_len = ranks_per_key * prefix_len
        ranks[order] = sorted_ranks


class RunIndex:
    """Run-length BWT index of concatenated passages, each terminated by an end marker that never matches."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self._lengths = np.diff(offsets)
        self._ends = offsets[1:] + np.arange(len(self._lengths))
        self._text = np.insert(data, offsets[1:], 0)
        symbols = self._text.astype(np.int16)
        symbols[self._ends] = _END_MARKER
        ranks = symbols + np.int64(len(self._ends) + 1)
        ranks[self._ends] = np.arange(1, len(self._ends) + 1)
        order = suffix_array(ranks)
        bwt = symbols[order - 1]
        is_run_start = np.concatenate([[True], bwt[1:] != bwt[:-1]]) | (
            bwt == _END_MARKER
        )
        self.first_rows = np.flatnonzero(is_run_start)
        self.last_rows = np.append(self.first_rows[1:], len(order)) - 1
        self.heads = bwt[self.first_rows]
        self.first_samples, self.last_samples = (
            order[self.first_rows],
            order[self.last_rows],
        )

    def _common_lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length for each pair of positions, capped at the passage ends."""
        remaining = np.repeat(self._ends, self._lengths + 1) - np.arange(
            len(self._text)
        )
        limits = np.minimum(remaining[left], remaining[right])
        words = sliding_uint64(self._text).copy()
        lcp = np.zeros(len(left), np.int64)
        pairs = np.arange(len(left))
        while len(pairs):
            diff_bits = words[left] ^ words[right]
            lcp[pairs] += np.bitwise_count(~diff_bits & diff_bits - np.uint64(1)) >> 3
            active = np.flatnonzero((diff_bits == 0) & (lcp[pairs] < limits[pairs]))
            pairs = pairs[active]
            left = left[active] + 8
            right = right[active] + 8
        return np.minimum(lcp, limits)

    def _backward_steps(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each run's LF-mapping offset and the LCPs of its mapped first and last rows with adjacent rows."""
        order = np.argsort(self.heads, kind="stable")
        lf_offsets, lcp_above, lcp_below = np.zeros((3, len(order)), np.int64)
        lf_offsets[order] = (
            counts_to_offsets((self.last_rows - self.first_rows + 1)[order])[:-1]
            - self.first_rows[order]
        )
        heads = self.heads[order]
        same_head_idx = np.flatnonzero(
            (heads[1:] == heads[:-1]) & (heads[1:] != _END_MARKER)
        )
        upper = order[same_head_idx]
        lower = order[same_head_idx + 1]
        lcp_below[upper] = lcp_above[lower] = 1 + self._common_lengths(
            self.last_samples[upper], self.first_samples[lower]
        )
        return lf_offsets, lcp_above, lcp_below

    def matching_statistics(self) -> np.ndarray:
        """Return, for each byte, the length of the longest substring starting there that occurs elsewhere in the block.

        All passages are scanned backwards in one vectorized pass. Inside a run, the LCPs with the rows above and
        below grow by one. At a run boundary they are reset to lengths derived from the suffix array samples.
        """
        lf_offsets, run_lcp_above, run_lcp_below = self._backward_steps()
        row_to_run = np.repeat(
            np.arange(len(lf_offsets), dtype=np.int32),
            self.last_rows - self.first_rows + 1,
        )
        rows = np.argsort(-self._lengths, kind="stable")
        positions, (lcp_above, lcp_below) = np.cumsum(self._lengths)[rows], np.zeros(
            (2, len(rows)), np.int64
        )
        match_lengths = np.zeros(self._lengths.sum(), np.int64)
        active_counts = np.searchsorted(
            -self._lengths[rows], -np.arange(self._lengths.max())
        )
        for count in active_counts.tolist():
            rows = rows[:count]
            positions = positions[:count] - 1
            run_idx = row_to_run[rows].astype(np.int64)
            lcp_above = np.where(
                rows == self.first_rows[run_idx],
                run_lcp_above[run_idx],
                lcp_above[:count] + 1,
            )
            lcp_below = np.where(
                rows == self.last_rows[run_idx],
                run_lcp_below[run_idx],
                lcp_below[:count] + 1,
            )
            rows = rows + lf_offsets[run_idx]
            match_lengths[positions] = np.maximum(lcp_above, lcp_below)
        return match_lengths
