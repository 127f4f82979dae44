"""The nodes of a probabilistic suffix tree: the bounded-size part of the model that every task keeps in memory.

*Symbols* are the end-of-text marker, one class for all rare words, and the remaining words by descending frequency.
Node 0 is the empty context; every other node is a frequent n-gram of symbols. A *transition* from a node to a symbol
has the key ``node * n_symbols + symbol``, and a node is identified by the key of the transition that completes it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from lossline.llm.words import WHITESPACE_TRANSLATION, TokenizedTexts

END, RARE, FIRST_WORD = 0, 1, 2
WORD_FLAG = -(2**63)
PSEUDO_COUNT = 0.5
DISCOUNT = 1
# Log probabilities are summed as integer multiples of this unit, so the result does not depend on summation order.
COST_UNIT = 2.0**-32


def to_cost_units(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(-np.log10(probabilities) / COST_UNIT).astype(np.int64)


def divergence_terms(
    probs: np.ndarray, parent_probs: np.ndarray, backoff: np.ndarray
) -> np.ndarray:
    """Return each stored transition's KL divergence term, less that of ``backoff * parent_probs``, in cost units."""
    terms = probs * np.log(probs / parent_probs) - backoff * parent_probs * np.log(
        backoff
    )
    return np.rint(terms / COST_UNIT).astype(np.int64)


def word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word keys and per-text offsets. The keys are negative, so they never collide with transition keys."""
    words = TokenizedTexts.split(texts, WHITESPACE_TRANSLATION)
    return words.hashes() | WORD_FLAG, words.bounds


def lookup(keys: np.ndarray, counts: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps keys to their counts, or to 0 for unknown keys."""
    index = pd.Index(keys)
    padded_counts = np.append(counts, 0)
    return lambda query_keys: padded_counts[index.get_indexer(query_keys)]


@dataclass(frozen=True)
class Contexts:
    """Suffix tree nodes, with their ``keys``, training ``counts`` and ``parents`` (the n-gram minus its first symbol).

    ``backoff`` is the probability mass a node reserves for its parent's distribution, and ``retained`` flags the
    nodes that are states of the tree. ``words`` holds the words that have their own node. Symbols with equal counts
    are run-length encoded: ``root`` is the unigram probability of each symbol in a run, and ``run_ends`` holds the
    end offset of each run.
    """

    words: pd.Index
    root: np.ndarray
    run_ends: np.ndarray
    keys: pd.Index
    counts: np.ndarray
    parents: np.ndarray
    backoff: np.ndarray | None = None
    retained: np.ndarray | None = None

    @classmethod
    def of_words(
        cls,
        words: np.ndarray,
        counts: np.ndarray,
        run_lengths: np.ndarray,
        n_texts: int,
        n_tokens: int,
        n_types: int,
    ) -> Contexts:
        """Build the root and a node for each of the first symbols: end-of-text, the rare class and ``words``.

        ``counts`` is in descending order, and ``run_lengths`` gives the number of words with each count, among all
        words that have a symbol. The rare class also holds the probability mass of unseen words.
        """
        run_counts = np.concatenate(
            [[n_texts, n_tokens - n_texts - counts @ run_lengths], counts]
        )
        type_counts = np.ones(len(run_counts))
        type_counts[RARE] = max(n_types - run_lengths.sum(), 1)
        root_probs = (run_counts + PSEUDO_COUNT * type_counts) / (
            n_tokens + PSEUDO_COUNT * (n_types + 1)
        )
        keys = np.arange(-1, FIRST_WORD + len(words))
        run_ends = np.cumsum(np.append([1, 1], run_lengths))
        node_counts = np.append(
            n_tokens, run_counts[np.searchsorted(run_ends, keys[1:], "right")]
        )
        return cls(
            pd.Index(words),
            root_probs,
            run_ends,
            pd.Index(keys),
            node_counts,
            np.zeros_like(keys),
        )

    @property
    def n_symbols(self) -> int:
        return int(self.run_ends[-1])

    @property
    def n_held(self) -> int:
        """The number of leading symbols that have their own unigram node."""
        return FIRST_WORD + len(self.words)

    @cached_property
    def children(self) -> pd.Index:
        """The nodes indexed by ``parent * n_symbols + first symbol``, for backward traversal."""
        first_symbols = self.keys.to_numpy().copy()
        while (has_context := first_symbols >= self.n_symbols).any():
            first_symbols[has_context] = self.keys.to_numpy()[
                first_symbols[has_context] // self.n_symbols
            ]
        return pd.Index(self.parents * self.n_symbols + first_symbols)

    def alone(self, symbols: np.ndarray) -> np.ndarray:
        """Return the unigram (empty-context) probabilities of ``symbols``."""
        return self.root[np.searchsorted(self.run_ends, symbols, "right")]

    def extended(self, keys: np.ndarray, counts: np.ndarray) -> Contexts:
        """Return a copy with new nodes for the given frequent transitions from the deepest nodes."""
        parents = np.append(self.parents, self.keys.get_indexer(self.shortened(keys)))
        keys = self.keys.append(pd.Index(keys))
        counts = np.append(self.counts, counts)
        return replace(self, keys=keys, counts=counts, parents=parents)

    def walk(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For depth 1, 2, ... indefinitely, yield the positions that follow a node of that depth, and those nodes."""
        positions = np.arange(len(symbols))
        nodes = np.where(symbols < self.n_held, symbols + 1, -1)
        while True:
            active = np.flatnonzero((nodes > 0) & (symbols[positions] != END))
            positions = positions[active] + 1
            nodes = nodes[active]
            yield positions, nodes
            # An n-gram can be frequent only if its suffix is, so the next position must also follow a node.
            candidates = np.flatnonzero(np.diff(positions) == 1)
            positions = positions[candidates]
            nodes = nodes[candidates]
            nodes = self.keys.get_indexer(nodes * self.n_symbols + symbols[positions])

    def transitions(self, symbols: np.ndarray) -> np.ndarray:
        """Return the key of the transition to each symbol from the longest preceding context that is a state."""
        states = np.zeros_like(symbols)
        for positions, nodes in self.walk(symbols):
            is_state = self.retained[nodes]
            if not is_state.any():
                break
            states[positions[is_state]] = nodes[is_state]
        return states * self.n_symbols + symbols

    def shortened(self, keys: np.ndarray) -> np.ndarray:
        """Return the backoff transitions: those to the same symbols from the parent contexts."""
        nodes, symbols = np.divmod(keys, self.n_symbols)
        return self.parents[nodes] * self.n_symbols + symbols

    def homes(self, keys: np.ndarray) -> np.ndarray:
        """Return shard keys: a word maps to itself, and a transition to its shortest infrequent suffix.

        Every count needed to smooth a transition is then either on a node or in the same shard, and no shard key
        is frequent.
        """
        shard_keys = keys.copy()
        active = np.flatnonzero(keys >= 0)
        while len(active):
            backoff_keys = self.shortened(shard_keys[active])
            has_context = backoff_keys >= self.n_symbols
            active = active[has_context]
            backoff_keys = backoff_keys[has_context]
            is_infrequent = self.keys.get_indexer(backoff_keys) < 0
            active = active[is_infrequent]
            shard_keys[active] = backoff_keys[is_infrequent]
        return shard_keys

    def probabilities(
        self, keys: np.ndarray, get_counts: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return transition probabilities with an absolute discount of one, interpolated with the parent context."""
        probs = np.empty(len(keys))
        has_context = keys >= self.n_symbols
        ngram_idx = np.flatnonzero(has_context)
        unigram_idx = np.flatnonzero(~has_context)
        probs[unigram_idx] = self.alone(keys[unigram_idx])
        if len(ngram_idx):
            keys = keys[ngram_idx]
            nodes = keys // self.n_symbols
            target_nodes = self.keys.get_indexer(keys)
            counts = np.where(
                target_nodes < 0, get_counts(keys), self.counts[target_nodes]
            )
            parent_probs = self.probabilities(self.shortened(keys), get_counts)
            probs[ngram_idx] = (
                np.maximum(counts - DISCOUNT, 0) / self.counts[nodes]
                + self.backoff[nodes] * parent_probs
            )
        return probs

    def retaining(self, nodes: np.ndarray) -> Contexts:
        """Return a copy whose states are ``nodes`` and all their suffixes."""
        retained = np.zeros(len(self.keys), bool)
        while len(nodes):
            retained[nodes] = True
            nodes = self.parents[nodes[nodes > 0]]
        return replace(self, retained=retained)
