"""Tests for vectorized traversal of tree ensembles. All trees and rows are synthetic."""

import numpy as np
import pytest

from cabinpulse.models.cell_forest import GrowthParams, grow_forest
from cabinpulse.models.trees import Trees


class AccessCountingMatrix(np.ndarray):
    """Array that counts the elements accessed through ``take``."""

    n_picked = 0

    def take(self, indices):
        AccessCountingMatrix.n_picked += len(indices)
        return np.asarray(self).take(indices)


def random_trees(n_trees, depth, n_thresholds):
    rng = np.random.default_rng(depth)
    tree_size = 2 ** (depth + 1) - 1
    nodes = np.arange(n_trees * tree_size)
    is_leaf = (nodes % tree_size >= tree_size // 2) | (rng.random(len(nodes)) < 0.05)
    children = np.where(
        is_leaf[:, None], nodes[:, None], (nodes + nodes % tree_size)[:, None] + [1, 2]
    )
    thresholds = rng.choice(
        [*np.linspace(0, 8, n_thresholds), np.nan, np.inf], len(nodes)
    )
    return Trees(
        nodes[::tree_size],
        rng.integers(3, size=len(nodes)),
        thresholds,
        children,
        nodes * 1.0,
        depth,
    )


def random_matrix(n_rows):
    return np.random.default_rng(0).choice(
        [*range(9), np.nan, np.inf, -np.inf], (3, n_rows)
    )


@pytest.mark.parametrize("n_rows", [0, 1, 77])
@pytest.mark.parametrize(
    "depth, n_thresholds", [(0, 9), (1, 9), (8, 9), (11, 9), (9, 5000)]
)
def test_vectorized_traversal_matches_per_row_traversal(depth, n_thresholds, n_rows):
    trees = random_trees(12, depth, n_thresholds)
    matrix = random_matrix(n_rows)

    def find_leaf(node, row):
        for _ in range(depth):
            node = trees.children[
                node, 0 if row[trees.feature[node]] <= trees.threshold[node] else 1
            ]
        return node

    expected = [[find_leaf(root, row) for row in matrix.T] for root in trees.roots]
    assert [tree_leaves.tolist() for tree_leaves in trees.leaves(matrix)] == expected


def test_only_deepest_levels_use_per_row_lookups(monkeypatch):
    monkeypatch.setattr(AccessCountingMatrix, "n_picked", 0)
    random_trees(12, 10, 9).mean_value(random_matrix(50).view(AccessCountingMatrix))
    assert AccessCountingMatrix.n_picked == 12 * 2 * 50


def test_batched_and_per_tree_traversal_grow_identical_forests(spark):
    bins_expr = "array(0, int(id % 11), int(id % 13), int(id % 7)) AS bins"
    cells_df = spark.range(1001, numPartitions=1).selectExpr(
        bins_expr, "double(hash(id) > 0) AS label", "2 AS weight"
    )
    batched, per_tree = (
        grow_forest(
            cells_df, GrowthParams(4, 10, 4, 13, 2, seed=1, n_unordered=n)
        ).trees
        for n in (0, 1)
    )
    assert max(tree.level[-1] for tree in batched) == 10
    np.testing.assert_equal(batched, per_tree)
