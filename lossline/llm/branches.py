"""Probabilistic suffix tree contexts that grow with the corpus, so are stored in a table rather than broadcast.

A *branch* is a :class:`Contexts` node extended by one preceding symbol, plus all longer contexts with that suffix.
Its *branch key* (the ``home`` column) is ``node * n_symbols + symbol``. The suffix is too infrequent to be a node, so
all occurrences of a branch fit in one shard, where its contexts are identified by 64-bit hashes.

Each state multiplies its parent's probability for a symbol by some factor. The table stores the costs of those
factors, which are added to the symbol's cost at the node. A branch is always read in full, so it is stored as one row.
Each token follows at most one branch, so there is at most one row per ``min_count`` tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from lossline.llm import parcels
from lossline.llm.arrays import mix, run_bounds
from lossline.llm.contexts import (
    DISCOUNT,
    END,
    COST_UNIT,
    Contexts,
    divergence_terms,
    to_cost_units,
    lookup,
)
from lossline.llm.grouping import Batches
from lossline.llm.parcels import PARCELS_SCHEMA, Chunks, pack, assign_shards
from lossline.llm.vocabulary import CODEC, SYMBOL_BLOCK_BYTES, decode_binary_column
from lossline.llm.words import iter_text_blocks
from lossline.runtime.scratch import scratch_path, scratch_scope, stage, write_and_read

BRANCHES_SCHEMA = "home bigint, keys array<bigint>, costs array<bigint>"
STORED, WANTED = range(2)


def _iter_branch_keys(
    contexts: Contexts, symbols: np.ndarray, positions: np.ndarray, max_depth: int
) -> Iterator[list[np.ndarray]]:
    """Scan backwards, yielding per depth the positions that exit the broadcast tree, the depth and the branch keys."""
    nodes = np.zeros_like(positions)
    for depth in range(max_depth):
        # Before the first text, the negative index wraps around to the end of the last text.
        preceding = symbols[positions - depth - 1]
        branch_keys = nodes * contexts.n_symbols + preceding
        in_text = preceding != END
        nodes = (
            contexts.children.get_indexer(branch_keys)
            if depth
            else np.where(preceding < contexts.n_held, preceding + 1, -1)
        )
        unmatched = np.flatnonzero(in_text & (nodes < 0))
        matched = np.flatnonzero(in_text & (nodes > 0))
        yield [
            positions[unmatched],
            np.full(len(unmatched), depth),
            branch_keys[unmatched],
        ]
        positions = positions[matched]
        nodes = nodes[matched]


def extract_context_windows(
    contexts: Contexts,
    symbols: np.ndarray,
    positions: np.ndarray,
    max_depth: int,
    key_filter: Callable[[np.ndarray], np.ndarray] | None = None,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the ``positions`` that follow a branch and their context windows, sorted by branch key.

    A window holds the branch key, the symbol, and the symbols preceding the branch in reverse order, padded with
    ``END`` beyond the text or ``max_depth``. Branch keys rejected by ``key_filter`` are excluded.
    """
    positions, depths, branch_keys = map(
        np.concatenate,
        zip(
            [positions[:0]] * 3,
            *_iter_branch_keys(contexts, symbols, positions, max_depth),
        ),
    )
    selected = (
        np.flatnonzero(key_filter(branch_keys))
        if key_filter
        else np.arange(len(branch_keys))
    )
    selected = selected[np.argsort(branch_keys[selected])]
    positions = positions[selected]
    depths = depths[selected]
    fields = [branch_keys[selected], symbols[positions]]
    preceding = symbols[positions - depths - 1]
    for step in range(2, max_depth + 1):
        in_context = (preceding != END) & (depths + step <= max_depth)
        preceding = np.where(
            in_context, symbols.take(positions - depths - step, mode="wrap"), END
        )
        fields.append(preceding)
    return positions, fields


def _iter_context_levels(
    branch_keys: np.ndarray, preceding: Sequence[np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each level's window indices, context hashes and parent hashes (0 if the parent is a broadcast node)."""
    rows = np.arange(len(branch_keys))
    hashes = mix(branch_keys)
    yield rows, hashes, np.zeros_like(hashes)
    for symbols in preceding:
        in_context = symbols[rows] != END
        rows = rows[in_context]
        parent_hashes = hashes[in_context]
        hashes = mix(parent_hashes + symbols[rows])
        yield rows, hashes, parent_hashes


def _hash_transitions(context_hashes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return mix(context_hashes + ~symbols)


def _node_transition_keys(
    contexts: Contexts, branch_keys: np.ndarray, symbols: np.ndarray
) -> np.ndarray:
    return branch_keys - branch_keys % contexts.n_symbols + symbols


def _emit_pass_windows(
    nodes: Broadcast[Contexts],
    depth: int,
    n_shards: int,
    waves: int,
    wave: int,
    texts: Batches,
) -> Batches:
    """Emit the context windows for the branch keys in pass ``wave``. Passes and shards use different hash bits.

    The last two symbols of a branch (or its only symbol) determine the pass, so each position is scanned only once.
    """
    contexts = nodes.value
    for block in iter_text_blocks(texts, SYMBOL_BLOCK_BYTES):
        symbols = decode_binary_column(block["text"])
        preceding = np.roll(symbols, 1)
        suffix_keys = preceding * contexts.n_symbols + np.roll(symbols, 2) * (
            preceding < contexts.n_held
        )
        positions = np.flatnonzero(
            (mix(suffix_keys) >> 48).astype(np.uint16) % waves == wave
        )
        _, records = extract_context_windows(contexts, symbols, positions, depth)
        yield pack(assign_shards(records[0], n_shards), records)


def _count_transitions(
    nodes: Broadcast[Contexts], min_count: int, n_shards: int, chunks: Chunks
) -> Iterator[pa.RecordBatch]:
    """Count the repeated transitions of contexts that occur at least ``min_count`` times.

    Each transition is routed to a shard that has the node counts needed to smooth it.
    """
    contexts, (branch_keys, symbols, *preceding) = nodes.value, parcels.gather(chunks)
    for level, (rows, hashes, parent_hashes) in enumerate(
        _iter_context_levels(branch_keys, preceding)
    ):
        context_ids = pd.factorize(hashes)[0]
        totals = np.bincount(context_ids)[context_ids]
        idx = np.flatnonzero(totals >= min_count)
        _, first_idx, counts = np.unique(
            _hash_transitions(hashes[idx], symbols[rows[idx]]),
            return_index=True,
            return_counts=True,
        )
        idx = idx[first_idx[counts > DISCOUNT]]
        counts = counts[counts > DISCOUNT]
        discounted_totals = np.bincount(context_ids[idx], counts - DISCOUNT).astype(
            np.int64
        )[context_ids[idx]]
        branch_key = branch_keys[rows[idx]]
        symbol = symbols[rows[idx]]
        keys = _node_transition_keys(contexts, branch_key, symbol)
        # Frequent transitions are available on every shard, so partition them by branch key to avoid skew.
        is_broadcast = (keys < contexts.n_symbols) | (
            contexts.keys.get_indexer(keys) >= 0
        )
        shards = assign_shards(
            np.where(is_broadcast, branch_key, contexts.homes(keys)), n_shards
        )
        yield pack(
            shards,
            [
                branch_key,
                symbol,
                np.full(len(idx), level),
                hashes[idx],
                parent_hashes[idx],
                counts,
                totals[idx],
                discounted_totals,
            ],
            WANTED,
        )


def _smooth_transitions(
    nodes: Broadcast[Contexts], n_shards: int, chunks: Chunks
) -> Iterator[pa.RecordBatch]:
    """Compute each transition's divergence term and cost relative to backoff, then partition by branch key."""
    contexts, (node_counts, remaining) = nodes.value, parcels.split_kind(
        chunks, STORED, 2
    )
    (
        branch_keys,
        symbols,
        levels,
        hashes,
        parent_hashes,
        counts,
        totals,
        discounted_totals,
    ), _ = parcels.split_kind(remaining, WANTED, 8)
    parent_probs = contexts.probabilities(
        _node_transition_keys(contexts, branch_keys, symbols), lookup(*node_counts)
    )
    parent_idx = pd.Index(_hash_transitions(hashes, symbols)).get_indexer(
        _hash_transitions(parent_hashes, symbols)
    )
    probs = np.zeros(len(branch_keys))
    backoff = 1 - discounted_totals / totals
    for level in np.unique(levels):
        idx = np.flatnonzero(levels == level)
        if level:
            parent_probs[idx] = probs[parent_idx[idx]]
        probs[idx] = (counts[idx] - DISCOUNT) / totals[idx] + backoff[
            idx
        ] * parent_probs[idx]
    terms = divergence_terms(probs, parent_probs, backoff)
    costs = to_cost_units(probs / parent_probs) - to_cost_units(backoff)
    yield pack(
        assign_shards(branch_keys, n_shards),
        [
            branch_keys,
            symbols,
            hashes,
            parent_hashes,
            totals,
            discounted_totals,
            terms,
            costs,
        ],
    )


def _prune_contexts(min_divergence: float, chunks: Chunks) -> Iterator[pa.RecordBatch]:
    """Emit one row of costs per branch, keeping contexts that meet ``min_divergence`` and their in-branch suffixes."""
    (
        branch_keys,
        symbols,
        hashes,
        parent_hashes,
        totals,
        discounted_totals,
        terms,
        costs,
    ) = parcels.gather(chunks)
    unique_hashes, first_idx, context_ids = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    backoff = 1 - discounted_totals[first_idx] / totals[first_idx]
    parent_idx = pd.Index(unique_hashes).get_indexer(parent_hashes[first_idx])
    gains = totals[first_idx] * (
        backoff * np.log(backoff) + np.bincount(context_ids, terms) * COST_UNIT
    )
    context_mask = np.zeros(len(unique_hashes), bool)
    frontier = np.flatnonzero(gains >= min_divergence)
    while len(frontier):
        context_mask[frontier] = True
        frontier = parent_idx[frontier][parent_idx[frontier] >= 0]
    row_mask = context_mask[context_ids]
    states = (
        branch_keys[first_idx[context_mask]],
        unique_hashes[context_mask],
        to_cost_units(backoff[context_mask]),
    )
    entries = np.concatenate(
        [
            states,
            (
                branch_keys[row_mask],
                _hash_transitions(hashes[row_mask], symbols[row_mask]),
                costs[row_mask],
            ),
        ],
        axis=1,
    )
    branch_keys, *fields = entries.take(np.argsort(entries[0]), axis=1)
    bounds = run_bounds(branch_keys).astype(np.int32)
    list_columns = [pa.ListArray.from_arrays(bounds, field) for field in fields]
    yield pa.record_batch(
        [branch_keys[bounds[:-1]], *list_columns], ["home", "keys", "costs"]
    )


def build_branches(
    nodes: Broadcast[Contexts],
    encoded: DataFrame,
    node_counts: DataFrame,
    n_shards: int,
    max_depth: int,
    min_count: int,
    min_divergence: float,
    waves: int,
) -> DataFrame:
    """Build and store one row per branch with retained states, including their repeated transitions.

    ``node_counts`` uses ``PARCELS_SCHEMA``. The context windows of the ``encoded`` texts are counted in ``waves``
    passes, each covering a disjoint set of branches.
    """
    spark = encoded.sparkSession
    path = scratch_path(encoded.sparkSession, "branches")
    shards_per_pass = parcels.shard_count(
        spark, n_shards * parcels.RECORDS_PER_SHARD // waves
    )

    def run_count_pass(wave: int) -> DataFrame:
        windows = encoded.mapInArrow(
            partial(_emit_pass_windows, nodes, max_depth, shards_per_pass, waves, wave),
            PARCELS_SCHEMA,
        )
        return stage(
            parcels.map_shards(
                windows,
                shards_per_pass,
                partial(_count_transitions, nodes, min_count, n_shards),
                PARCELS_SCHEMA,
            ),
            CODEC,
        )

    with scratch_scope(spark):
        all_counts = reduce(
            DataFrame.union, map(run_count_pass, range(waves)), node_counts
        )
        smoothed = parcels.map_shards(
            all_counts,
            n_shards,
            partial(_smooth_transitions, nodes, n_shards),
            PARCELS_SCHEMA,
        )
        pruned = parcels.map_shards(
            smoothed,
            n_shards,
            partial(_prune_contexts, min_divergence),
            BRANCHES_SCHEMA,
        )
        return write_and_read(pruned, path, CODEC)


def compute_extra_costs(
    fields: Sequence[np.ndarray], lookup_costs: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return each symbol's cost at the longest matching state minus its cost at the node.

    ``fields`` holds the windows returned by :func:`extract_context_windows`.
    """
    branch_keys, symbols, *preceding = fields
    costs = np.zeros_like(branch_keys)
    for rows, hashes, _ in _iter_context_levels(branch_keys, preceding):
        costs[rows] += lookup_costs(hashes) + lookup_costs(
            _hash_transitions(hashes, symbols[rows])
        )
    return costs
