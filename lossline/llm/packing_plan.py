"""Build a bin-packing plan from a histogram of chunk lengths.

The cost depends on the sequence capacity, not on the number of chunks: each combination of lengths is applied in
bulk, as many times as the remaining counts allow.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from math import comb
from typing import NamedTuple

import numpy as np

MAX_COMBINATION_SIZE = 3


class Pattern(NamedTuple):
    """A combination of chunk ``lengths`` used for ``times`` sequences."""

    lengths: tuple[int, ...]
    times: int


class SubsetSumIndex:
    """Subset-sum index of the remaining chunks: ``ways[k][s]`` counts the k-tuples of their lengths that sum to s."""

    def __init__(self, counts: np.ndarray) -> None:
        self.left = counts.copy()
        self.ways = [(np.arange(len(counts)) == 0).astype(np.int64)]
        for _ in range(MAX_COMBINATION_SIZE):
            self.ways.append(np.convolve(self.ways[-1], counts > 0)[: len(counts)])

    def take(self, lengths: Counter) -> Pattern:
        """Apply a combination as many times as the counts allow, and remove exhausted lengths from the index."""
        n_sequences = min(
            int(self.left[length]) // copies for length, copies in lengths.items()
        )
        for length, copies in lengths.items():
            self.left[length] -= copies * n_sequences
            if not self.left[length]:
                for size in range(1, len(self.ways)):
                    for multiplicity in range(1, size + 1):
                        tuple_counts = self.ways[size][multiplicity * length :]
                        tuple_counts -= (
                            comb(size, multiplicity)
                            * self.ways[size - multiplicity][: len(tuple_counts)]
                        )
        return Pattern(tuple(sorted(lengths.elements(), reverse=True)), n_sequences)

    def completed(
        self, selected: Counter, target_sum: int, size: int
    ) -> Counter | None:
        """Return ``selected`` plus ``size`` more chunks whose lengths sum to ``target_sum``, or None if none do.

        Lengths with the most remaining chunks are tried first, to keep more distinct lengths for later sequences.
        """
        if not self.ways[size][target_sum]:
            return None
        if not size:
            return selected
        candidates = np.flatnonzero(
            self.ways[1][: target_sum + 1] * self.ways[size - 1][target_sum::-1]
        )
        for length in candidates[
            np.argsort(-self.left[candidates], kind="stable")
        ].tolist():
            if self.left[length] > selected[length]:
                if solution := self.completed(
                    selected + Counter([length]), target_sum - length, size - 1
                ):
                    return solution
        return None

    def longest_spare(self, selected: Counter) -> int:
        """Return the largest length still available after excluding the ``selected`` chunks, or 0 if there is none."""
        return next(
            (
                int(n)
                for n in np.flatnonzero(self.left)[::-1]
                if self.left[n] > selected[n]
            ),
            0,
        )


def _find_exact_fit(
    index: SubsetSumIndex, first_length: int, capacity: int
) -> Counter | None:
    """Find an exact fit with ``first_length``, greedily adding the longest chunks until three could fill the rest."""
    selected, free_space = Counter([first_length]), capacity - first_length
    while (
        0
        < (longest := index.longest_spare(selected)) * MAX_COMBINATION_SIZE
        < free_space
    ):
        selected[longest] += 1
        free_space -= longest
    solutions = (
        index.completed(selected, free_space, size)
        for size in range(MAX_COMBINATION_SIZE + 1)
    )
    return next(filter(None, solutions), None)


def best_fit(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Pack by best-fit decreasing: assign each chunk, longest first, to the fullest sequence that can hold it."""
    bins: list[tuple[int, Pattern]] = []
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            position = bisect_left(bins, (length,))
            free_space, (packed_lengths, n_available) = (
                bins.pop(position)
                if position < len(bins)
                else (capacity, ((), remaining))
            )
            copies = min(free_space // length, remaining)
            n_sequences = min(n_available, remaining // copies)
            insort(
                bins,
                (
                    free_space - copies * length,
                    Pattern(packed_lengths + (length,) * copies, n_sequences),
                ),
            )
            if packed_lengths and n_sequences < n_available:
                insort(
                    bins,
                    (free_space, Pattern(packed_lengths, n_available - n_sequences)),
                )
            remaining -= copies * n_sequences
    return [pattern for _, pattern in bins]


def plan_patterns(counts: np.ndarray) -> Iterator[Pattern]:
    """Yield patterns that pack ``counts[n]`` chunks of each length ``n`` into sequences of ``len(counts) - 1`` tokens.

    Lengths are processed in descending order, and each is completed to an exact fit with up to three other chunks
    for as long as possible. Chunks with no exact fit fall back to best-fit decreasing.
    """
    capacity = len(counts) - 1
    index = SubsetSumIndex(counts)
    residual = np.zeros_like(counts)
    for length in np.flatnonzero(counts)[::-1].tolist():
        while index.left[length]:
            if exact_fit := _find_exact_fit(index, length, capacity):
                yield index.take(exact_fit)
            else:
                residual[length] = index.take(Counter([length])).times
    yield from best_fit(residual, capacity)
