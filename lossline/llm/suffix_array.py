"""Suffix array over one shard of training text, with vectorized binary search for test suffixes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from lossline.llm.arrays import concat_ranges, run_bounds

NOT_FOUND = -1
OCCURRENCES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SuffixArray:
    """Suffix array over ``symbols``. ``order`` holds the start positions of the lexicographically sorted suffixes."""

    symbols: np.ndarray
    order: np.ndarray

    @classmethod
    def build(cls, symbols: np.ndarray) -> SuffixArray:
        """Build the array by prefix doubling, re-sorting only the suffixes that are still tied.

        Symbol values must be less than the text length, and the last symbol must be unique.
        """
        size = len(symbols)
        ranks = symbols.copy()
        prefix_length = 1
        order = np.arange(size)
        unresolved_idx = np.arange(size)
        while len(unresolved_idx):
            tied = order[unresolved_idx]
            keys = (
                ranks[tied] * size + ranks[np.minimum(tied + prefix_length, size - 1)]
            )
            sort_idx = np.argsort(keys)
            order[unresolved_idx] = tied = tied[sort_idx]
            bounds = run_bounds(keys[sort_idx])
            sizes = np.diff(bounds)
            ranks[tied] = np.repeat(unresolved_idx[bounds[:-1]], sizes)
            unresolved_idx = unresolved_idx[np.repeat(sizes > 1, sizes)]
            prefix_length = 2 * prefix_length
        return cls(symbols, order)

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Find each target's lower bound at offset ``depth``, among suffixes that share their first ``depth`` symbols."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            is_below = self.symbols[self.order[middle] + depth] < targets[active]
            low[active[is_below]], high[active[~is_below]] = (
                middle[is_below] + 1,
                middle[~is_below],
            )
            active = active[low[active] < high[active]]
        return low

    def _beginnings(
        self, test: np.ndarray, starts: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> Iterator[tuple]:
        """Yield batches of (test positions, training positions) for the left-maximal matches in the given ranges."""
        sizes = high - low
        for first, end in pairwise(
            run_bounds(np.cumsum(sizes) // OCCURRENCES_PER_BATCH)
        ):
            test_positions = np.repeat(starts[first:end], sizes[first:end])
            train_positions = self.order[
                concat_ranges(low[first:end], sizes[first:end])
            ]
            is_left_maximal = (
                test[test_positions - 1] != self.symbols[train_positions - 1]
            )
            yield test_positions[is_left_maximal], train_positions[is_left_maximal]

    def longest_matches(self, test: np.ndarray, min_lengths: np.ndarray) -> np.ndarray:
        """Return the (test position, training position, length) of every maximal exact match.

        Each text in ``test`` is terminated by ``NOT_FOUND``, which also represents symbols missing from the shard. A
        match that starts at test position ``i`` is reported if it has at least ``min_lengths[i]`` symbols.
        """
        starts = np.flatnonzero(test != NOT_FOUND)
        depth = 0
        matches = [np.empty((3, 0), np.int64)]
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        while len(starts):
            targets = test[starts + depth]
            next_low = self._bisect(low, high, depth, targets)
            next_high = self._bisect(next_low, high, depth, targets + 1)
            # Prune a suffix if the preceding suffix covers all of its occurrences, since none can be left-maximal.
            is_candidate = np.ones(len(starts), bool)
            is_candidate[1:] = (np.diff(starts) != 1) | (
                (high - low)[1:] != (next_high - next_low)[:-1]
            )
            is_long_enough = is_candidate & (depth >= min_lengths[starts])
            for first, end in ((low, next_low), (next_high, high)):
                ended_idx = np.flatnonzero(is_long_enough & (first < end))
                for test_positions, train_positions in self._beginnings(
                    test, starts[ended_idx], first[ended_idx], end[ended_idx]
                ):
                    matches.append(
                        np.stack(
                            [
                                test_positions,
                                train_positions,
                                np.full_like(train_positions, depth),
                            ]
                        )
                    )
            can_extend = is_candidate & (next_low < next_high)
            starts = starts[can_extend]
            low = next_low[can_extend]
            high = next_high[can_extend]
            depth = depth + 1
        return np.concatenate(matches, axis=1)
