"""Additive decision tree ensembles and their Parquet storage format.

The table has one row per tree with an array of nodes, root first. A split node evaluates ``input < split_at`` or
``input = level`` and branches to ``yes_pos`` if true, otherwise to ``no_pos``; null inputs always go to ``no_pos``.
Leaf nodes store their value in ``leaf``. ``cover`` is the number of training rows that reached a node.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import exp, negative

from lossline.models.inputs import ModelInputs
from lossline.runtime.bounded import from_records, collect_records
from lossline.sources import schemas
from lossline.sources.tables import read_table

MAX_NODES = 2_000_000
# Masks use one bit per leaf. Mask tables only pay off for large batches and are read in cache-sized chunks.
MASK_BITS, MAX_MASKS = 64, 4_000_000
MIN_MASKED_RECORDS, MASKS_AT_ONCE = 4096, 1 << 15

Node = dict[str, Any]


class Tree(NamedTuple):
    """A decision tree stored as per-node arrays. All splits test ``low <= input < high``; a leaf points to itself."""

    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    children: np.ndarray  # per node: child indices of the false and true branches
    value: np.ndarray
    cover: np.ndarray
    depth: int

    @classmethod
    def of_leaves(cls, size: int = 1) -> Tree:
        self_loops = np.repeat(np.arange(size), 2).reshape(size, 2)
        return cls(
            np.zeros(size, np.intp),
            *np.zeros((2, size)),
            self_loops,
            *np.zeros((2, size)),
            0,
        )

    @property
    def size(self) -> int:
        return len(self.feature)

    def is_leaf(self, node: int) -> bool:
        return self.children[node, 0] == node

    def split(
        self, nodes: np.ndarray, feature: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> Tree:
        """Return a tree one level deeper, with each leaf in ``nodes`` split in two on the given condition."""
        expanded = Tree.of_leaves(self.size + 2 * len(nodes))._replace(
            depth=self.depth + bool(len(nodes))
        )
        for old, new in zip(self[:-1], expanded[:-1]):
            new[: self.size] = old
        expanded.feature[nodes], expanded.low[nodes], expanded.high[nodes] = (
            feature,
            low,
            high,
        )
        expanded.children[nodes] = np.arange(self.size, expanded.size).reshape(-1, 2)
        return expanded

    def leaves(self, matrix: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each record reaches."""
        n_records = matrix.shape[1]
        record_idx, node = np.arange(n_records), 0
        offsets = self.feature * n_records
        flat = matrix.ravel()
        children = self.children.ravel()
        for _ in range(self.depth):
            value = flat.take(offsets.take(node) + record_idx)
            node = children.take(
                node
                + node
                + ((value >= self.low.take(node)) & (value < self.high.take(node)))
            )
        return node if self.depth else np.zeros(n_records, np.intp)

    @classmethod
    def from_nodes(cls, nodes: Sequence[Node], inputs: ModelInputs) -> Tree:
        tree = cls.of_leaves(len(nodes))
        depth = 0
        names = inputs.names
        queue = [(0, 0)]
        for position, depth in queue:
            node = nodes[position]
            tree.cover[position] = node["cover"]
            if node["feature"] is None:
                tree.value[position] = node["leaf"]
                continue
            if len(queue) > len(nodes):
                raise ValueError("The stored nodes do not form a tree.")
            code = (
                None
                if node["level"] is None
                else inputs.levels[node["feature"]].index(node["level"])
            )
            tree.feature[position] = names.index(node["feature"])
            tree.low[position], tree.high[position] = (
                (-np.inf, node["split_at"]) if code is None else (code, code + 1)
            )
            tree.children[position] = node["no_pos"], node["yes_pos"]
            queue += [(node["no_pos"], depth + 1), (node["yes_pos"], depth + 1)]
        return tree._replace(depth=depth)

    def test_of(self, node: int, inputs: ModelInputs) -> tuple[str, str | None]:
        """Return a split node's feature name and categorical level (``None`` for a numeric split)."""
        name = inputs.names[self.feature[node]]
        return name, (
            inputs.levels[name][int(self.low[node])] if name in inputs.levels else None
        )

    def to_nodes(self, inputs: ModelInputs) -> list[Node]:
        def serialise_node(node: int) -> Node:
            if self.is_leaf(node):
                return {"leaf": self.value[node]}
            name, level = self.test_of(node, inputs)
            condition = (
                {"split_at": self.high[node]} if level is None else {"level": level}
            )
            return {
                "feature": name,
                **condition,
                "no_pos": self.children[node, 0],
                "yes_pos": self.children[node, 1],
            }

        return [
            serialise_node(node) | {"cover": self.cover[node]}
            for node in range(self.size)
        ]


def sum_leaf_values(trees: Sequence[Tree], matrix: np.ndarray) -> np.ndarray:
    return sum(
        (tree.value.take(tree.leaves(matrix)) for tree in trees),
        np.zeros(matrix.shape[1]),
    )


def _leaf_masks(tree: Tree) -> tuple[list[int], list[tuple[int, int, int]]]:
    """Return the leaves in bit order and each split with its branch masks. Both are empty for an oversized tree."""
    leaves = []
    splits = []
    children = tree.children.tolist()

    def build_subtree_mask(node: int) -> int:
        if children[node][0] == node:
            leaves.append(node)
            return 1 << (len(leaves) - 1)
        no, yes = map(build_subtree_mask, children[node])
        splits.append((node, no, yes))
        return no | yes

    return (
        (leaves, splits)
        if tree.size < 2 * MASK_BITS and build_subtree_mask(0) < 1 << MASK_BITS
        else ([], [])
    )


class _MaskTables(NamedTuple):
    """Per-feature bitmasks of unreachable leaves, indexed by interval between ``cuts`` and by tree."""

    cuts: dict[int, np.ndarray]
    ruled_out: dict[int, np.ndarray]
    values: np.ndarray  # leaf values, indexed by tree and bit
    too_large: set[int]


@dataclass(frozen=True)
class QuickScorer:
    """An exact equivalent of :func:`sum_leaf_values` for scoring many large batches (after Lucchese et al., 2015).

    One bitmask lookup per feature eliminates unreachable leaves across all trees, leaving one exit leaf per tree.
    Falls back to traversal for trees with more than ``MASK_BITS`` leaves and models whose tables would be too large.
    """

    trees: Sequence[Tree]

    @cached_property
    def _tables(self) -> _MaskTables | None:
        values = np.zeros((len(self.trees), MASK_BITS))
        too_large = set()
        by_feature = {}
        for tree_id, tree in enumerate(self.trees):
            (leaves, splits), high = _leaf_masks(tree), np.fmax(tree.high, tree.low)
            values[tree_id, : len(leaves)] = tree.value[leaves]
            if not leaves:
                too_large.add(tree_id)
            for node, no, yes in splits:
                by_feature.setdefault(tree.feature[node], []).append(
                    ((tree.low[node], high[node]), tree_id, no, yes)
                )
        bounds = {
            feature: np.array([split[0] for split in splits])
            for feature, splits in by_feature.items()
        }
        cuts = {feature: np.unique(edges) for feature, edges in bounds.items()}
        ruled_out = {}
        if not 0 < len(values) * sum(map(len, cuts.values())) <= MAX_MASKS:
            return None
        for feature, splits in by_feature.items():
            table = np.zeros((len(values), len(cuts[feature]) + 1), np.uint64)
            true_ranges = np.searchsorted(
                cuts[feature], bounds[feature], "right"
            ).tolist()
            for (start, end), (_, tree_id, no, yes) in zip(true_ranges, splits):
                table[tree_id, :start] |= yes
                table[tree_id, start:end] |= no
                table[tree_id, end:] |= yes
            ruled_out[feature] = table.T.copy()
        return _MaskTables(cuts, ruled_out, values, too_large)

    def __call__(self, matrix: np.ndarray) -> np.ndarray:
        if matrix.shape[1] < MIN_MASKED_RECORDS or self._tables is None:
            return sum_leaf_values(self.trees, matrix)
        cuts, ruled_out, values, too_large = self._tables
        bins = {
            feature: np.searchsorted(edges, matrix[feature], "right")
            for feature, edges in cuts.items()
        }
        bits = np.empty((len(values), matrix.shape[1]), np.uint8)
        step = max(MASKS_AT_ONCE // len(values), 1)
        for start in range(0, matrix.shape[1], step):
            lookups = (
                table.take(bins[feature][start : start + step], axis=0)
                for feature, table in ruled_out.items()
            )
            masks = next(lookups)
            for feature_masks in lookups:
                masks |= feature_masks
            bits[:, start : start + step] = (
                np.bitwise_count(masks ^ (masks + 1)) - 1
            ).T
        total = np.zeros(matrix.shape[1])
        for i, tree in enumerate(self.trees):
            total += (
                tree.value.take(tree.leaves(matrix))
                if i in too_large
                else values[i].take(bits[i])
            )
        return total


def probability(margin: Column | str) -> Column:
    return 1 / (1 + exp(negative(margin)))


@dataclass(frozen=True)
class TreeEnsemble:
    inputs: ModelInputs
    trees: Sequence[Tree]

    @classmethod
    def from_table(cls, trees_df: DataFrame) -> TreeEnsemble:
        """Collect a stored model of up to ``MAX_NODES`` nodes to the driver."""
        nodes_df = trees_df.selectExpr("tree_id", "posexplode(nodes)").selectExpr(
            "tree_id", "pos", "col.*"
        )
        return cls.from_nodes(collect_records(nodes_df, MAX_NODES))

    @classmethod
    def from_nodes(cls, records: Iterable[Node]) -> TreeEnsemble:
        """Build an ensemble from node records, each with a ``tree_id`` and its ``pos`` in that tree."""
        nodes = sorted(records, key=lambda node: (node["tree_id"], node["pos"]))
        by_tree: dict[int, list[Node]] = {}
        for node in nodes:
            by_tree.setdefault(node["tree_id"], []).append(node)
        splits = {
            (node["feature"], node["level"])
            for node in nodes
            if node["feature"] is not None
        }
        levels: dict[str, list[str]] = {}
        for name, level in sorted(split for split in splits if split[1] is not None):
            levels.setdefault(name, []).append(level)
        inputs = ModelInputs(
            sorted(name for name, level in splits if level is None), levels
        )
        return cls(inputs, [Tree.from_nodes(tree, inputs) for tree in by_tree.values()])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeEnsemble:
        return cls.from_table(read_table(spark, path, schemas.MODEL_TREES))

    def save(self, spark: SparkSession, path: str) -> None:
        trees = [
            {"tree_id": tree_id, "nodes": tree.to_nodes(self.inputs)}
            for tree_id, tree in enumerate(self.trees)
        ]
        from_records(spark, trees, schemas.to_ddl(schemas.MODEL_TREES)).coalesce(
            1
        ).write.parquet(path)

    def margin(self) -> Column:
        """Return the raw margin: the sum of each row's leaf values."""
        return self.inputs.apply(QuickScorer(self.trees))

    def score(self) -> Column:
        return probability(self.margin())
