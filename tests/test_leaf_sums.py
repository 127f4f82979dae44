"""Tests for scoring large batches with leaf bitmasks (QuickScorer). Trees and records are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from lossline.models import trees
from lossline.models.trees import QuickScorer, Tree, sum_leaf_values

NUMBERS = [np.nan, -np.inf, np.inf, *np.linspace(-2, 2, 21)]


def random_tree(seed, depth):
    """Build a random full binary tree over three numeric and two categorical features."""
    rng = np.random.default_rng(seed)
    tree = Tree.of_leaves()
    for _ in range(depth):
        nodes = np.arange(tree.size // 2, tree.size)
        (feature, code), threshold = rng.integers(5, size=(2, len(nodes))), rng.choice(
            NUMBERS, len(nodes)
        )
        tree = tree.split(
            nodes,
            feature,
            np.where(feature < 3, -np.inf, code),
            np.where(feature < 3, threshold, code + 1),
        )
    return tree._replace(value=rng.normal(size=tree.size))


@pytest.fixture
def matrix():
    rng = np.random.default_rng(0)
    return np.vstack([rng.choice(NUMBERS, (3, 5000)), rng.integers(-1, 6, (2, 5000))])


def test_large_batch_matches_reference_sums_without_tree_traversal(matrix, monkeypatch):
    forest = [random_tree(seed, seed % 7) for seed in range(70)]
    expected = sum_leaf_values(forest, matrix)
    monkeypatch.setattr(Tree, "leaves", lambda *_: pytest.fail("A tree was walked."))
    assert list(QuickScorer(forest)(matrix)) == list(expected)


@pytest.mark.parametrize("depths", [[], [0, 0], [8], [6, 8, 0, 7, 3]])
@pytest.mark.parametrize("max_masks", [1, trees.MAX_MASKS])
def test_falls_back_to_tree_traversal_when_bitmask_limits_are_exceeded(
    matrix, monkeypatch, depths, max_masks
):
    monkeypatch.setattr(trees, "MAX_MASKS", max_masks)
    forest = [random_tree(seed, depth) for seed, depth in enumerate(depths)]
    assert list(QuickScorer(forest)(matrix)) == list(sum_leaf_values(forest, matrix))
