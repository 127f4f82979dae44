"""Prefix filtering for set similarity with k-wise signatures (after Wang, Xiao, Qin, Wang, Zhang and Ishikawa, 2016).

Tokens are sorted by ascending frequency and bucketed into frequency classes. A rare token is a signature on its own.
In a frequent class, tokens are hashed into groups, and any combination of k tokens from one group is a signature.

A set that shares no signature with a prefix contains at most k - 1 tokens from each of the prefix's groups. The
number of tokens it must be missing is the prefix's *coverage*. The prefix is extended until its coverage exceeds
what a similar set can be missing, so similar sets always share a signature. The coverage before their first common
signature also bounds their overlap, which gives each signature a *reach*: the maximum size of a matching set.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

from lossline.llm.arrays import (
    ODD_MULTIPLIER,
    sizes_to_offsets,
    mix,
    segment_ids,
    concat_ranges,
    ranks_in_runs,
    run_sums,
)

# Minimum document frequencies at which a token is indexed in pairs and in triples, respectively.
CLASS_BOUNDS = (32, 1024)
TOKENS_PER_GROUP = 8


def _group_count(sizes: np.ndarray) -> np.ndarray:
    """Return a power-of-two group count that scales with set size, limiting the tokens and combinations per group."""
    return 1 << np.log2(np.maximum(sizes // TOKENS_PER_GROUP, 1)).astype(np.int64)


def _build_prefix_signatures(
    tokens: np.ndarray,
    rows: np.ndarray,
    arities: np.ndarray,
    groups: np.ndarray,
    slack: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return (row, signature, prior coverage) for prefixes with coverage ``slack + 1``, and a mask of rows below it.

    Tokens must be sorted by row, then by the global token order.
    """
    bucket_ids = (rows * (groups.max(initial=0) + 1) + groups) * (
        arities.max(initial=0) + 1
    ) + arities
    order = np.argsort(bucket_ids, kind="stable")
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(bucket_ids))
    rank_in_bucket = ranks_in_runs(bucket_ids[order])

    adds_coverage = rank_in_bucket[inverse_order] >= arities - 1
    bounds = np.searchsorted(rows, np.arange(len(slack) + 1))
    cumulative_coverage = sizes_to_offsets(adds_coverage)
    prior_coverage = cumulative_coverage[:-1] - cumulative_coverage[bounds[rows]]
    last = np.flatnonzero(adds_coverage & (prior_coverage <= slack[rows]))

    results = [np.empty((3, 0), np.int64)]
    hashes = tokens[last]
    first = inverse_order[last]
    n_remaining = arities[last] - 1
    while len(last):
        is_complete = n_remaining == 0
        results.append(
            np.stack(
                [
                    rows[last[is_complete]],
                    hashes[is_complete],
                    prior_coverage[last[is_complete]],
                ]
            )
        )
        n_candidates = np.where(is_complete, 0, rank_in_bucket[first])
        parents = segment_ids(n_candidates)
        first = concat_ranges(first - n_candidates, n_candidates)
        hashes = mix(hashes[parents] * ODD_MULTIPLIER + tokens[order[first]])
        last = last[parents]
        n_remaining = n_remaining[parents] - 1
    return np.concatenate(results, axis=1), run_sums(adds_coverage, bounds) <= slack


def signatures(
    tokens: np.ndarray,
    frequencies: np.ndarray,
    n_shared: np.ndarray,
    sizes: np.ndarray,
    threshold: Fraction,
    class_bounds: Sequence[int] = CLASS_BOUNDS,
) -> np.ndarray:
    """Return the distinct (row, signature, reach) entries for a batch of sets, sorted by row.

    For each set, ``tokens`` holds the ``n_shared`` tokens that also occur in other sets, in the global token order.
    Tokens unique to a set sort first in that order and count toward coverage without being indexed.
    """
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    rows = segment_ids(n_shared)
    slack = n_shared - min_overlap
    arities = 1 + np.searchsorted(class_bounds, frequencies, "right")

    # Pairs match using the smaller set's group count, so emit signatures for every group count a match could have.
    results = []
    needs_fallback = np.zeros(len(sizes), bool)
    n_groups = _group_count(sizes)
    min_groups = _group_count(min_overlap)
    while (is_active := n_groups >= min_groups).any():
        mask = is_active[rows]
        prefix_entries, lacks_coverage = _build_prefix_signatures(
            tokens[mask],
            rows[mask],
            arities[mask],
            tokens[mask] % n_groups[rows[mask]],
            slack,
        )
        results.append(prefix_entries)
        needs_fallback |= is_active & lacks_coverage
        n_groups = n_groups // 2
    # Fall back to single-token signatures for sets too small to reach the required coverage with combinations.
    mask = needs_fallback[rows]
    results.append(
        _build_prefix_signatures(
            tokens[mask],
            rows[mask],
            np.ones_like(rows[mask]),
            np.zeros_like(rows[mask]),
            slack,
        )[0]
    )

    entries = np.concatenate(results, axis=1)
    entries = entries[:, np.lexsort(entries[::-1])]
    row, signature, prior_coverage = entries[
        :, np.diff(entries[:2], prepend=-1).any(axis=0)
    ]
    max_overlap = n_shared[row] - prior_coverage
    max_match_size = (
        max_overlap
        * (threshold.numerator + threshold.denominator)
        // threshold.numerator
        - sizes[row]
    )
    return np.stack([row, signature, max_match_size])
