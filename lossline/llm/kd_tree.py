"""Balanced kd-tree for low-dimensional points, used for spatial partitioning and per-task nearest-neighbour search."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from lossline.llm.arrays import concat_ranges

LEAF_POINTS = 64
FIRST_BATCH, LARGEST_BATCH = 32, 4096


def squared_lengths(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors).sum(axis=-1)


def _squared_distances_to_boxes(
    points: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    return squared_lengths(points - np.clip(points, lows, highs))


@dataclass(frozen=True)
class Regions:
    """A partition of the space into nested boxes. Node 1 is the root; node ``n`` splits into ``2n`` and ``2n + 1``."""

    depth: int
    axes: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, n_leaves: int) -> tuple[Regions, list[np.ndarray]]:
        """Recursively split the points at the median of their highest-variance axis.

        Stops once there are at least ``n_leaves`` leaves, or another split would create an empty leaf. Returns the
        regions and the row indices of each leaf.
        """
        depth = min(
            max(n_leaves - 1, 0).bit_length(), max(len(points), 1).bit_length() - 1
        )
        lows = np.full((2 << depth, points.shape[1]), -np.inf)
        regions = cls(depth, np.zeros(1 << depth, np.intp), lows, -lows)
        node_rows = {1: np.arange(len(points))}
        for node in range(1, 1 << depth):
            rows = node_rows.pop(node)
            children = [2 * node, 2 * node + 1]
            axis = points[rows].var(axis=0).argmax()
            mid = len(rows) // 2
            rows = rows[np.argpartition(points[rows, axis], mid)]
            regions.axes[node], lows[children], regions.highs[children] = (
                axis,
                lows[node],
                regions.highs[node],
            )
            regions.highs[children[0], axis] = lows[children[1], axis] = points[
                rows[mid], axis
            ]
            node_rows.update(zip(children, (rows[:mid], rows[mid:])))
        return regions, list(node_rows.values())

    @property
    def n_leaves(self) -> int:
        return 1 << self.depth

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based index of the leaf containing each point."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.intp)
        for _ in range(self.depth):
            axes = self.axes[nodes]
            nodes = 2 * nodes + (points[rows, axes] >= self.highs[2 * nodes, axes])
        return nodes - self.n_leaves

    def leaves_within(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of point and leaf indices for all leaves within each point's search radius."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.intp)
        for _ in range(self.depth):
            rows = np.repeat(rows, 2)
            nodes = (2 * nodes[:, None] + [0, 1]).ravel()
            in_range = (
                _squared_distances_to_boxes(
                    points[rows], self.lows[nodes], self.highs[nodes]
                )
                <= squared_radii[rows]
            )
            rows, nodes = rows[in_range], nodes[in_range]
        return rows, nodes - self.n_leaves


class KdTree:
    """A non-empty set of points stored in leaf order, with a minimum bounding box for each leaf."""

    def __init__(self, points: np.ndarray) -> None:
        _, leaves = Regions.fit(points, len(points) // LEAF_POINTS)
        self.rows = np.concatenate(leaves)
        self.sizes = np.array(list(map(len, leaves)))
        self.points, self.starts = points[self.rows], np.cumsum(self.sizes) - self.sizes
        self.lows, self.highs = (
            ufunc.reduceat(self.points, self.starts)
            for ufunc in (np.minimum, np.maximum)
        )

    def nearest_first(
        self, point: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all row indices and their squared distances from ``point``, nearest first, in growing batches.

        Leaves are scanned lazily. A row is buffered until no unvisited leaf can contain a closer one.
        """
        leaf_distances = _squared_distances_to_boxes(point, self.lows, self.highs)
        unvisited = np.argsort(leaf_distances)
        n_to_scan = 1
        batch_size = FIRST_BATCH
        pending = np.empty(0, np.intp)
        distances = np.empty(0)
        while len(unvisited):
            leaves = unvisited[:n_to_scan]
            unvisited = unvisited[n_to_scan:]
            n_to_scan = 4 * n_to_scan
            new_indices = concat_ranges(self.starts[leaves], self.sizes[leaves])
            pending = np.concatenate([pending, new_indices])
            distances = np.concatenate(
                [distances, squared_lengths(self.points[new_indices] - point)]
            )
            is_ready = distances <= (
                leaf_distances[unvisited[0]] if len(unvisited) else np.inf
            )
            ready = np.flatnonzero(is_ready)[np.argsort(distances[is_ready])]
            while len(ready):
                yield self.rows[pending[ready[:batch_size]]], distances[
                    ready[:batch_size]
                ]
                ready = ready[batch_size:]
                batch_size = min(2 * batch_size, LARGEST_BATCH)
            pending = pending[~is_ready]
            distances = distances[~is_ready]
