"""Tests for forests on tables too large for row-level MLlib training. All labels are synthetic."""

from itertools import product

import numpy as np
import pytest

from cabinpulse.models.cell_forest import GrowthParams, grow_forest

CELL_SCHEMA = "bins array<int>, label double, weight long"


def test_weighted_cell_sampling_matches_row_level_bootstrap(spark):
    cells_df = spark.createDataFrame([([0], 0.0, 300), ([0], 1.0, 100)], CELL_SCHEMA)
    forest = grow_forest(
        cells_df,
        GrowthParams(
            n_trees=400, max_depth=3, n_features=1, n_bins=1, n_classes=2, seed=1
        ),
    )
    positive_rates = [tree.value[0, 1] for tree in forest.trees]
    assert np.mean(positive_rates) == pytest.approx(0.25, abs=0.004)
    assert np.std(positive_rates) == pytest.approx(np.sqrt(0.25 * 0.75 / 400), rel=0.12)


@pytest.mark.parametrize("n_unordered, spacing", [(0, 1), (1, 1), (1, 1000)])
def test_split_is_optimal_for_trillions_of_rows(spark, n_unordered, spacing):
    counts = np.random.default_rng(3).integers(1, 100, (8, 2)) * 10**11
    rows = [
        ([code * spacing], float(label), int(n))
        for (code, label), n in np.ndenumerate(counts)
    ]
    cells_df = spark.createDataFrame(rows, CELL_SCHEMA)
    forest = grow_forest(
        cells_df,
        GrowthParams(
            1, 1, 1, 8 * spacing, n_classes=2, seed=1, n_unordered=n_unordered
        ),
    )

    def get_child_counts(left_mask):
        return [
            counts[mask].sum(axis=0, dtype=float) for mask in (left_mask, ~left_mask)
        ]

    candidate_splits = (
        np.array(list(product([False, True], repeat=8)))[1:-1]
        if n_unordered
        else np.tri(7, 8, dtype=bool)
    )
    best_split = min(
        candidate_splits,
        key=lambda left_mask: sum(
            child.prod() / child.sum() for child in get_child_counts(left_mask)
        ),
    )
    expected = np.where(
        best_split, *[child[1] / child.sum() for child in get_child_counts(best_split)]
    )
    scored_rows = sorted(forest.score(cells_df.filter("label = 0"), "share").collect())
    assert [row.share for row in scored_rows] == pytest.approx(expected, abs=1e-5)
