"""A suffix array over word IDs, with vectorised search for many patterns at once."""

from dataclasses import dataclass

import numpy as np

# Maximum number of word comparisons held in memory at a time.
COMPARISONS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SuffixArray:
    """Word IDs (`words`) and the start positions of their sorted suffixes (`order`).

    Every text in `words` must end in a unique sentinel ID, and every query text must end in an ID
    absent from `words`. This prevents matches from crossing text boundaries.
    """

    words: np.ndarray
    order: np.ndarray

    @classmethod
    def build(cls, words: np.ndarray) -> "SuffixArray":
        """Build the array by prefix doubling; each pass sorts only the suffixes still tied."""
        order = np.arange(len(words))
        rank = np.empty(len(words), np.int64)
        tied, keys, prefix_len = order.copy(), words, 1
        while len(tied):
            sort_idx = np.argsort(keys)
            order[tied] = suffixes = order[tied][sort_idx]
            keys = keys[sort_idx]
            is_run_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
            rank[suffixes] = np.maximum.accumulate(tied * is_run_start[:-1])
            still_tied = ~(is_run_start[:-1] & is_run_start[1:])
            tied = tied[still_tied]
            suffixes = suffixes[still_tied]
            keys = rank[suffixes] * len(words) + rank[suffixes + prefix_len]
            prefix_len *= 2
        return cls(words, order)

    def longest_matches(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and position in `words` of each query suffix's longest prefix match."""
        starts = np.arange(len(query))
        insertion_idx, low_lcp, high_lcp = self._bisect(
            query, starts, len(query) - starts, False
        )
        neighbour = np.clip(
            insertion_idx - (low_lcp >= high_lcp), 0, len(self.order) - 1
        )
        return np.maximum(low_lcp, high_lcp), self.order[neighbour]

    def occurrences(
        self, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each slice of `query`, return the range of `order` whose suffixes start with it."""
        lower_bound = self._bisect(query, starts, lengths, False)[0]
        return lower_bound, self._bisect(query, starts, lengths, True)[0]

    def _bisect(
        self,
        query: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        bisect_right: bool,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Binary-search `order` for each pattern's insertion point.

        Also return the longest common prefix (LCP) lengths with its two neighbouring suffixes.
        """
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        low_lcp = np.zeros_like(starts)
        high_lcp = np.zeros_like(starts)
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            suffix = self.order[mid]
            start = starts[active]
            length = lengths[active]
            min_lcp = np.minimum(low_lcp[active], high_lcp[active])
            lcp = min_lcp + self._common_run(
                query, suffix + min_lcp, start + min_lcp, length - min_lcp
            )
            is_lower = self.words[suffix + lcp] < query[start + lcp]
            go_right = np.where(lcp == length, bisect_right, is_lower)
            low[active[go_right]], low_lcp[active[go_right]] = (
                mid[go_right] + 1,
                lcp[go_right],
            )
            high[active[~go_right]], high_lcp[active[~go_right]] = (
                mid[~go_right],
                lcp[~go_right],
            )
        return low, low_lcp, high_lcp

    def _common_run(
        self,
        query: np.ndarray,
        suffix_pos: np.ndarray,
        query_pos: np.ndarray,
        limits: np.ndarray,
    ) -> np.ndarray:
        """Return the LCP lengths of `words` and `query` at the given positions, up to `limits`."""
        lcp = np.zeros_like(suffix_pos)
        active = np.arange(len(suffix_pos))
        width = 2
        while len(active):
            offsets = lcp[active, None] + np.arange(width)
            suffix_words = self.words.take(
                suffix_pos[active, None] + offsets, mode="clip"
            )
            mismatches = suffix_words != query.take(
                query_pos[active, None] + offsets, mode="clip"
            )
            has_mismatch = mismatches.any(axis=1)
            lcp[active] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
            active = active[~has_mismatch & (lcp[active] < limits[active])]
            width = max(1, min(4 * width, COMPARISONS_PER_BATCH // max(len(active), 1)))
        return np.minimum(lcp, limits)
