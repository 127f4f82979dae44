"""Weighted acyclic automata that map word sequences to counts.

Each automaton is deterministic, and a sequence's weight is the weight of its final state. Construction from sorted
sequences follows Daciuk, Mihov, Watson and Watson (2000): a sequence adds arcs only after its common prefix with the
previous sequence, and equivalent states are merged. Each step is vectorised over all sequences at one depth.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lossline.llm.arrays import (
    ODD_MULTIPLIER,
    sizes_to_offsets,
    to_list_array,
    mix,
    segment_ids,
    concat_ranges,
    run_bounds,
    run_sums,
)

# Padding for short sequences. Sorts before every label and, as an index, selects a lookup table's trailing sentinel.
END = -1


def _sort_keys(labels: np.ndarray, n_symbols: int) -> np.ndarray:
    """Encode each sequence as an integer sort key that preserves lexicographic order."""
    keys = np.zeros(labels.shape[1], np.int64)
    n_keys = 1
    for column in labels + 1:
        is_used = np.zeros(n_symbols + 1, bool)
        is_used[column] = True
        ranks = np.cumsum(is_used) - 1
        n_used = int(is_used.sum())
        if n_keys * n_used >= 2**63:
            distinct, keys = np.unique(keys, return_inverse=True)
            n_keys = len(distinct)
        keys = keys * n_used + ranks[column]
        n_keys = n_keys * n_used
    return keys


@dataclass(frozen=True)
class WeightedPaths:
    """Weighted sequences. ``labels[d, i]`` is the index in ``symbols`` of word ``d`` of sequence ``i``, or ``END``."""

    symbols: pa.Array
    labels: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.weights)

    def __getitem__(self, rows: slice | np.ndarray) -> WeightedPaths:
        return WeightedPaths(self.symbols, self.labels[:, rows], self.weights[rows])

    def summed(self) -> WeightedPaths:
        """Return the distinct sequences with summed weights, sorted by the byte order of their words."""
        encoded = self.symbols.dictionary_encode()
        symbol_order = pc.sort_indices(encoded.dictionary).to_numpy()
        ranks = np.empty(len(symbol_order), np.int32)
        ranks[symbol_order] = np.arange(len(symbol_order))
        labels = np.append(ranks[encoded.indices.to_numpy()], np.int32(END))[
            self.labels
        ]
        keys = _sort_keys(labels, len(ranks))
        order = np.argsort(keys)
        bounds = run_bounds(keys[order])
        distinct = labels.take(order[bounds[:-1]], axis=1)
        return WeightedPaths(
            encoded.dictionary.take(symbol_order),
            distinct,
            run_sums(self.weights[order], bounds),
        )

    def departures(self) -> np.ndarray:
        """Return a mask of the depths at which each sequence's prefix differs from the previous sequence's."""
        is_new_prefix = np.ones(self.labels.shape, bool)
        is_new_prefix[:, 1:] = self.labels[:, 1:] != self.labels[:, :-1]
        for previous_level, level in zip(is_new_prefix, is_new_prefix[1:]):
            level |= previous_level
        return is_new_prefix

    def with_prefixes(self) -> WeightedPaths:
        """Expand sorted sequences into all their prefixes, in sorted order, summing the weights per prefix."""
        is_new_prefix = self.departures()
        totals = np.zeros(self.labels.shape, np.int64)
        for starts, level_totals in zip(map(np.flatnonzero, is_new_prefix), totals):
            level_totals[starts] = run_sums(self.weights, np.append(starts, len(self)))
        rows, depths = np.nonzero((is_new_prefix & (self.labels != END)).T)
        labels = np.where(
            np.arange(len(is_new_prefix))[:, None] <= depths,
            self.labels.take(rows, axis=1),
            END,
        )
        return WeightedPaths(self.symbols, labels, totals[depths, rows])

    def position(self, words: Sequence[str]) -> int:
        """Return the leftmost insertion index of ``words`` in the sorted sequences."""

        def decode_row(row: int) -> list[str]:
            return [
                self.symbols[label].as_py()
                for label in self.labels[:, row].tolist()
                if label != END
            ]

        return bisect_left(range(len(self)), list(words), key=decode_row)

    def as_lists(self) -> pa.ListArray:
        is_label = self.labels.T != END
        return to_list_array(
            self.symbols.take(self.labels.T[is_label]),
            sizes_to_offsets(is_label.sum(axis=1)),
        )


def union(parts: Iterable[WeightedPaths]) -> WeightedPaths:
    """Merge the sequences of all parts in sorted order, summing the weights of duplicates."""
    symbols, labels, weights = zip(
        *((part.symbols, part.labels, part.weights) for part in parts)
    )
    offsets = sizes_to_offsets(list(map(len, symbols))).tolist()
    shifted = [
        np.where(part_labels == END, END, part_labels + offset)
        for part_labels, offset in zip(labels, offsets)
    ]
    return WeightedPaths(
        pa.concat_arrays(symbols),
        np.concatenate(shifted, axis=1),
        np.concatenate(weights),
    ).summed()


def _find_equivalent_states(
    finals: np.ndarray, bounds: np.ndarray, arcs: np.ndarray
) -> np.ndarray:
    """Map each state to a canonical state with the same final weight and arcs, checking for hash collisions."""
    states = np.arange(len(finals))
    degrees = np.diff(bounds)
    hash_ids = (
        pa.array(run_sums(mix(arcs + 1), bounds) + finals * ODD_MULTIPLIER)
        .dictionary_encode()
        .indices.to_numpy()
    )
    state_by_hash = np.empty_like(states)
    state_by_hash[hash_ids] = states
    canonical = state_by_hash[hash_ids]
    canonical = np.where(
        (finals == finals[canonical]) & (degrees == degrees[canonical]),
        canonical,
        states,
    )
    return np.where(
        run_sums(arcs != arcs[concat_ranges(bounds[canonical], degrees)], bounds) == 0,
        canonical,
        states,
    )


@dataclass(frozen=True)
class Transducer:
    """An automaton stored as a final weight and out-degree per state, and a label and target per arc.

    ``symbols`` is sorted. Arcs are grouped by source state and sorted by label. The last state is the start state.
    """

    symbols: pa.Array
    finals: np.ndarray
    degrees: np.ndarray
    labels: np.ndarray
    targets: np.ndarray

    @classmethod
    def from_sorted(cls, paths: WeightedPaths) -> Transducer:
        """Build an automaton from distinct sorted sequences, merging equivalent states only within each depth."""
        is_label = paths.labels != END
        adds_arc = paths.departures() & is_label
        lengths = is_label.sum(axis=0)
        child_rows, labels, targets = np.empty((3, 0), np.int64)
        layers, n_states = [], 0
        for depth in range(len(adds_arc), 0, -1):
            rows = np.flatnonzero(adds_arc[depth - 1])
            finals = np.where(lengths[rows] == depth, paths.weights[rows], 0)
            bounds = np.searchsorted(child_rows, np.append(rows, len(paths)))
            canonical = _find_equivalent_states(finals, bounds, labels << 32 | targets)
            degrees = np.diff(bounds)
            is_canonical = canonical == np.arange(len(rows))
            arc_mask = np.repeat(is_canonical, degrees)
            layers.append(
                (
                    finals[is_canonical],
                    degrees[is_canonical],
                    labels[arc_mask],
                    targets[arc_mask],
                )
            )
            child_rows = rows
            labels = paths.labels[depth - 1, rows].astype(np.int64)
            targets = n_states + np.cumsum(is_canonical)[canonical] - 1
            n_states = n_states + is_canonical.sum()
        finals, degrees, labels, targets = map(
            np.concatenate, zip(*layers, ([0], [len(labels)], labels, targets))
        )
        used_labels, labels = np.unique(labels, return_inverse=True)
        return cls(paths.symbols.take(used_labels), finals, degrees, labels, targets)

    def paths(self, depth: int) -> WeightedPaths:
        """Return the sequences of up to ``depth`` words with non-zero weight, shortest first."""
        arc_offsets = sizes_to_offsets(self.degrees)
        states = np.array([len(self.finals) - 1])
        prefixes = np.full((depth, 1), END, np.int32)
        labels = []
        weights = []
        for position in range(depth):
            arcs = concat_ranges(arc_offsets[states], self.degrees[states])
            prefixes = np.repeat(prefixes, self.degrees[states], axis=1)
            prefixes[position], states = self.labels[arcs], self.targets[arcs]
            accepted = np.flatnonzero(self.finals[states])
            labels.append(prefixes.take(accepted, axis=1))
            weights.append(self.finals[states[accepted]])
        return WeightedPaths(
            self.symbols, np.concatenate(labels, axis=1), np.concatenate(weights)
        )

    @cached_property
    def _arc_keys(self) -> np.ndarray:
        return segment_ids(self.degrees) << 32 | self.labels

    def compose(self, sequences: pa.ListArray) -> np.ndarray:
        """Compose each sequence's linear acceptor with this automaton and return its weight, or 0 if not accepted."""
        labels = (
            pc.index_in(sequences.flatten(), self.symbols)
            .fill_null(len(self.symbols))
            .to_numpy()
        )
        lengths = pc.list_value_length(sequences).to_numpy()
        starts = sizes_to_offsets(lengths)
        weights = np.zeros(len(lengths), np.int64)
        rows = np.flatnonzero(lengths if len(self.labels) else [])
        states = np.full(len(rows), len(self.finals) - 1)
        for position in range(lengths.max(initial=0)):
            keys = states << 32 | labels[starts[rows] + position]
            arcs = np.searchsorted(self._arc_keys, keys, "right") - 1
            has_arc = self._arc_keys[arcs] == keys
            rows = rows[has_arc]
            states = self.targets[arcs[has_arc]]
            is_complete = lengths[rows] == position + 1
            weights[rows[is_complete]] = self.finals[states[is_complete]]
            rows = rows[~is_complete]
            states = states[~is_complete]
        return weights

    def to_bytes(self) -> bytes:
        """Serialise to a compressed Arrow IPC stream containing a single row of list columns."""
        int_arrays = (self.finals, self.degrees, self.labels, self.targets)
        downcast = [
            values.astype(np.min_scalar_type(values.max(initial=0)))
            for values in int_arrays
        ]
        columns = [
            to_list_array(values, np.array([0, len(values)]))
            for values in (self.symbols, *downcast)
        ]
        batch = pa.record_batch(columns, [field.name for field in fields(self)])
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        return sink.getvalue().to_pybytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> Transducer:
        batch = pa.ipc.open_stream(
            data, options=pa.ipc.IpcReadOptions(use_threads=False)
        ).read_next_batch()
        symbols, *int_arrays = (column.flatten() for column in batch.columns)
        return cls(
            symbols, *(values.to_numpy().astype(np.int64) for values in int_arrays)
        )
