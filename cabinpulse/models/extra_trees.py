"""Extremely randomised trees (Geurts, Ernst and Wehenkel, 2006), which MLlib does not offer.

All trees grow together, one level per pass over the cells. Each leaf samples a few features with one random
threshold each, tasks aggregate the left side of every candidate split, and the leaf takes the best one.
Only two numbers per candidate split are shuffled and collected, regardless of data size.

Categories are ordered by mean label, which makes the optimal categorical split a single threshold.
"""

from __future__ import annotations

import io
import math
import operator
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, posexplode

from cabinpulse.models.blocks import (
    as_matrix,
    cached_blocks,
    deduplicate_consecutive_rows,
)
from cabinpulse.models.features import FeatureSpace
from cabinpulse.models.trees import MAX_NODES, Trees
from cabinpulse.session import ship_package
from cabinpulse.sizing import TooLargeError
from cabinpulse.sources import files


@dataclass(frozen=True)
class ExtraTrees:
    """Extra-trees model over the ``bins`` column. Predicts the average of the leaves' mean labels."""

    trees: Trees
    ranks: (
        np.ndarray
    )  # Rank of each bin within its feature. Split thresholds refer to these ranks.

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        ship_package(df.sparkSession)
        broadcast = df.sparkSession.sparkContext.broadcast(self)

        @arrow_udf("double")
        def mean_leaf_value(bins: pa.Array) -> pa.Array:
            cells, row_to_cell = deduplicate_consecutive_rows(as_matrix(bins))
            return pa.array(
                broadcast.value.trees.mean_value(
                    _build_rank_matrix(cells, broadcast.value.ranks)
                )[row_to_cell]
            )

        return df.withColumn(output_col, mean_leaf_value("bins"))

    def save(self, spark: SparkSession, path: str) -> None:
        buffer = io.BytesIO()
        np.savez_compressed(buffer, ranks=self.ranks, **asdict(self.trees))
        files.write_bytes(spark, f"{path}/trees.npz", buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ExtraTrees:
        arrays = dict(np.load(io.BytesIO(files.read_bytes(spark, f"{path}/trees.npz"))))
        ranks = arrays.pop("ranks")
        return cls(Trees(**arrays), ranks)


class _RankedBlock(NamedTuple):
    """Cells with one ``ranks`` row per feature. Weight and label sum are packed as a complex number to add both at once."""

    ranks: np.ndarray
    amounts: np.ndarray


def fit_extra_trees(
    cells: DataFrame,
    space: FeatureSpace,
    n_trees: int,
    max_depth: int,
    min_leaf_weight: float,
    seed: int,
) -> ExtraTrees:
    """Fit extra trees on cached cells with ``bins``, ``label`` and ``weight`` columns.

    Splits are scored by variance reduction, which is half the Gini gain for a 0/1 label. If every candidate
    split of a leaf produces a child below ``min_leaf_weight``, the leaf resamples in the next pass.
    """
    if n_trees * 2 ** (max_depth + 1) > MAX_NODES:
        raise TooLargeError(
            f"{n_trees} trees of depth {max_depth} may have more than {MAX_NODES:,} nodes"
        )
    rng = np.random.default_rng(seed)
    sums_df = cells.selectExpr(
        "bins", "double(weight) AS weight", "weight * label AS total"
    )
    root_sums = np.array(sums_df.agg(F.sum("weight"), F.sum("total")).first())
    bin_counts = space.bin_counts
    ranks = _compute_bin_ranks(sums_df, space, root_sums[1] / root_sums[0])

    # Track each node's weight and label sum, and its lowest and highest possible bin for each feature.
    sums = np.tile(root_sums, (n_trees, 1))
    bounds = np.tile(
        [np.zeros_like(bin_counts), np.subtract(bin_counts, 1)], (n_trees, 1, 1)
    )
    roots = np.arange(n_trees)
    trees = Trees(
        roots,
        roots * 0,
        np.zeros(n_trees),
        np.stack([roots, roots], axis=1),
        sums[:, 1] / sums[:, 0],
        0,
    )
    with cached_blocks(sums_df, partial(_iter_ranked_blocks, ranks)) as blocks:
        for _ in range(max_depth):
            features, thresholds = _sample_candidate_splits(bounds, rng)
            left_sums = _aggregate_left_sums(blocks, trees, features, thresholds)
            child_sums = np.stack([left_sums, sums[:, None] - left_sums], axis=2)
            is_valid = (child_sums[..., 0] >= min_leaf_weight).all(axis=2)
            purity = (
                child_sums[..., 1] ** 2
                / np.maximum(child_sums[..., 0], min_leaf_weight)
            ).sum(axis=2)
            parents = np.flatnonzero(is_valid.any(axis=1))
            best = np.where(is_valid, purity, -np.inf)[parents].argmax(axis=1)

            feature, threshold = features[parents, best], thresholds[parents, best]
            sums = np.concatenate([sums, child_sums[parents, best].reshape(-1, 2)])
            bounds = np.concatenate(
                [bounds, _compute_child_bounds(bounds[parents], feature, threshold)]
            )
            trees = _with_splits(
                trees, parents, feature, threshold, sums[:, 1] / sums[:, 0]
            )
    return ExtraTrees(trees, ranks)


def _compute_bin_ranks(
    sums_df: DataFrame, space: FeatureSpace, global_mean: float
) -> np.ndarray:
    """Rank numeric bins in their existing order and categories by mean label, using the global mean for empty ones."""
    ranks = np.tile(
        np.arange(max(space.bin_counts), dtype=np.float64), (len(space.features), 1)
    )
    codes_df = sums_df.select(
        "weight", "total", posexplode(F.slice("bins", 1, len(space.categories)))
    )
    means = np.full(ranks.shape, global_mean)
    for feature, code, mean_label in (
        codes_df.groupBy("pos", "col").agg(F.sum("total") / F.sum("weight")).collect()
    ):
        means[feature, code] = mean_label
    for feature, n_codes in enumerate(space.code_counts):
        ranks[feature, np.argsort(means[feature, :n_codes], kind="stable")] = np.arange(
            n_codes
        )
    return ranks


def _build_rank_matrix(bins: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.take_along_axis(ranks, bins.T, axis=1))


def _iter_ranked_blocks(
    ranks: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[_RankedBlock]:
    downcast_ranks = ranks.astype(np.min_scalar_type(ranks.shape[1]))
    for batch in batches:
        amounts = batch["weight"].to_numpy() + 1j * batch["total"].to_numpy()
        yield _RankedBlock(
            _build_rank_matrix(as_matrix(batch["bins"]), downcast_ranks), amounts
        )


def _sample_candidate_splits(
    bounds: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample features for each node, preferring those that can still vary there, and a uniform threshold for each."""
    low, high = bounds[:, 0], bounds[:, 1]
    n_candidates = math.ceil(math.sqrt(low.shape[1]))
    features = (rng.random(low.shape) + (low == high)).argsort(axis=1)[:, :n_candidates]
    low = np.take_along_axis(low, features, axis=1)
    high = np.take_along_axis(high, features, axis=1)
    return features, rng.integers(low, np.maximum(high, low + 1))


def _aggregate_left_sums(
    blocks: RDD, trees: Trees, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Compute the weight and label sum left of each leaf's candidate splits in one pass. Internal nodes get zeros."""
    broadcast = blocks.context.broadcast(
        (trees, features.T.copy(), thresholds.T.astype(float, order="C"))
    )

    def aggregate_partition(partition: Iterator[_RankedBlock]) -> Iterator[np.ndarray]:
        ensemble, candidate_features, candidate_thresholds = broadcast.value
        left_sums = np.zeros(candidate_thresholds.shape, complex)
        for block in partition:
            matrix = block.ranks.astype(float)
            rows = np.arange(len(block.amounts))
            # An unpickled array has its own dtype instance, which would force NumPy's slow element-by-element path.
            amounts = block.amounts.view(complex)
            for leaf in ensemble.leaves(matrix):
                for acc, feature, threshold in zip(
                    left_sums, candidate_features, candidate_thresholds
                ):
                    goes_left = matrix.ravel().take(
                        feature.take(leaf) * len(rows) + rows
                    ) <= threshold.take(leaf)
                    np.add.at(acc, leaf, amounts * goes_left)
        yield left_sums

    left_sums = blocks.mapPartitions(aggregate_partition).treeReduce(operator.add).T
    broadcast.destroy()
    return np.stack([left_sums.real, left_sums.imag], axis=2)


def _compute_child_bounds(
    bounds: np.ndarray, feature: np.ndarray, threshold: np.ndarray
) -> np.ndarray:
    child_bounds = np.repeat(bounds, 2, axis=0)
    left = 2 * np.arange(len(bounds))
    child_bounds[left, 1, feature] = threshold
    child_bounds[left + 1, 0, feature] = threshold + 1
    return child_bounds


def _with_splits(
    trees: Trees,
    parents: np.ndarray,
    feature: np.ndarray,
    threshold: np.ndarray,
    value: np.ndarray,
) -> Trees:
    """Split each node in ``parents``, appending its two new leaves to the node arrays."""
    leaves = np.arange(len(trees.value), len(value))
    features = np.pad(trees.feature, (0, len(leaves)))
    thresholds = np.pad(trees.threshold, (0, len(leaves)))
    children = np.concatenate([trees.children, np.stack([leaves, leaves], axis=1)])
    features[parents], thresholds[parents], children[parents] = (
        feature,
        threshold,
        leaves.reshape(-1, 2),
    )
    return Trees(trees.roots, features, thresholds, children, value, trees.depth + 1)
