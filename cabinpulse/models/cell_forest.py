"""Random forests for large tables, trained on weighted cells (groups of identically binned rows).

Bootstrapping samples each row Poisson(1) times, so a cell of n rows is sampled Poisson(n) times.
MLlib cannot sample this way and has to track a count and a node for every row and tree. Here every row
still contributes, but the cost scales with the number of cells, which is bounded by the binning.

All trees grow together, one level per pass. Tasks build histograms by leaf, candidate feature and bin.
These are shuffled by tree and splits are chosen on the executors, so only the trees reach the driver.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from cabinpulse.models.blocks import (
    as_estimates,
    as_matrix,
    cached_blocks,
    estimate_type,
    deduplicate_consecutive_rows,
)
from cabinpulse.models.trees import MAX_NODES, Trees
from cabinpulse.session import ship_package
from cabinpulse.sizing import TooLargeError
from cabinpulse.sources import files

_CELLS_PER_BLOCK = 1 << 16

_SAMPLING, _TRYING = range(2)


class Tree(NamedTuple):
    """Node arrays in level order. A row moves to node ``left + sides[offset + bin]``, and a leaf points to itself.

    ``sides`` starts with a run of zeros followed by a run of ones, shared by all splits on ordered features.
    """

    feature: np.ndarray
    offset: np.ndarray
    left: np.ndarray
    value: np.ndarray
    level: np.ndarray
    sides: np.ndarray

    def leaves(self, bins: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the leaf reached by each row index in ``rows``. ``bins`` has shape (n_features, n_rows)."""
        values = bins.ravel()
        start = self.feature * bins.shape[1]
        node = np.zeros_like(rows)
        for _ in range(self.level[-1]):
            node = self.left.take(node) + self.sides.take(
                self.offset.take(node) + values.take(start.take(node) + rows)
            )
        return node

    @property
    def first_open(self) -> int:
        """Index of the first node in the deepest level (the frontier). Earlier leaves had no valid split."""
        return int(np.searchsorted(self.level, self.level[-1]))


@dataclass(frozen=True)
class CellForest:
    """Random forest over the ``bins`` column. Predicts the average of the leaves' mean labels or class proportions."""

    trees: Sequence[Tree]

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        ship_package(df.sparkSession)
        broadcast = df.sparkSession.sparkContext.broadcast(self.trees)

        @arrow_udf(estimate_type(self.trees[0].value.shape[1]))
        def mean_leaf_value(bins: pa.Array) -> pa.Array:
            cells, row_to_cell = deduplicate_consecutive_rows(as_matrix(bins))
            matrix = np.ascontiguousarray(cells.T, np.intp)
            cell_idx = np.arange(len(cells))
            total = sum(
                tree.value.take(tree.leaves(matrix, cell_idx), axis=0)
                for tree in broadcast.value
            )
            return as_estimates((total / len(broadcast.value))[row_to_cell])

        return df.withColumn(output_col, mean_leaf_value("bins"))

    def save(self, spark: SparkSession, path: str) -> None:
        buffer = io.BytesIO()
        np.savez_compressed(buffer, *[array for tree in self.trees for array in tree])
        files.write_bytes(spark, f"{path}/trees.npz", buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CellForest:
        archive = np.load(io.BytesIO(files.read_bytes(spark, f"{path}/trees.npz")))
        n_fields = len(Tree._fields)
        arrays = [archive[f"arr_{index}"] for index in range(len(archive))]
        return cls(
            [
                Tree(*arrays[start : start + n_fields])
                for start in range(0, len(arrays), n_fields)
            ]
        )


@dataclass(frozen=True)
class GrowthParams:
    """Tree training parameters. All bins are below ``n_bins``, and the first ``n_unordered`` features are categorical.

    For classification, each node evaluates sqrt(n_features) features by Gini gain. For regression, it
    evaluates all features by variance reduction.
    """

    n_trees: int
    max_depth: int
    n_features: int
    n_bins: int
    n_classes: int
    seed: int
    n_unordered: int = 0
    min_leaf_rows: int = 1
    min_rows_to_split: int = 2

    @property
    def n_sums(self) -> int:
        """Number of statistics per bin: one weight per class, or the weight and label sum for regression."""
        return self.n_classes or 2

    def random(self, *stream_key: int) -> np.random.Generator:
        return np.random.default_rng([self.seed % 2**64, *stream_key])

    def tried(self, tree_id: int, tree: Tree) -> np.ndarray:
        """Return the candidate features for each frontier leaf of the tree."""
        draws = self.random(_TRYING, tree_id, tree.level[-1]).random(
            (len(tree.left) - tree.first_open, self.n_features)
        )
        return draws.argsort(axis=1)[
            :, : math.ceil(math.sqrt(self.n_features)) if self.n_classes else None
        ]

    def last_left_bins(self, tree: Tree) -> np.ndarray:
        """Return the highest bin routed left at each node. Only valid for splits on ordered features."""
        return self.n_bins - 1 - tree.offset


class _Block(NamedTuple):
    bins: np.ndarray
    labels: np.ndarray
    samples: list[np.ndarray]


class _SparseHistogram(NamedTuple):
    """Sparse histogram. ``slots`` are ascending flat indices over (frontier leaf, candidate feature, bin, statistic)."""

    slots: np.ndarray
    amounts: np.ndarray


def grow_forest(cells: DataFrame, growth: GrowthParams) -> CellForest:
    """Train a forest on cells with ``bins``, ``label`` and ``weight`` columns, already partitioned by value.

    Every row sampled from a cell takes the cell's label. For regression, that is the mean label of its rows.
    """
    zero = np.zeros(1, np.intp)
    sides = np.repeat(np.uint8([0, 1]), growth.n_bins)
    n_outputs = growth.n_classes or 1
    root = Tree(zero, zero, zero, np.full((1, n_outputs), 1 / n_outputs), zero, sides)
    trees = dict.fromkeys(range(growth.n_trees), root)
    with cached_blocks(
        cells.select("bins", "label", "weight"), partial(_bootstrap_blocks, growth)
    ) as blocks:
        for level in range(max(growth.max_depth, 1)):
            if active_trees := {
                tree_id: tree
                for tree_id, tree in trees.items()
                if tree.level[-1] == level
            }:
                trees.update(_grow_next_level(blocks, active_trees, growth))
            if sum(len(tree.left) for tree in trees.values()) > MAX_NODES:
                raise TooLargeError(f"More than {MAX_NODES:,} nodes in one model")
    return CellForest(list(trees.values()))


def _bootstrap_blocks(
    growth: GrowthParams, batches: Iterator[pa.RecordBatch]
) -> Iterator[_Block]:
    """Yield a partition's cells with per-tree bootstrap counts, sorted so a lost block is recomputed identically."""
    parts = [
        (
            as_matrix(batch["bins"]),
            batch["label"].to_numpy(),
            batch["weight"].to_numpy(),
        )
        for batch in batches
    ]
    if not parts:
        return
    bins, labels, weights = map(np.concatenate, zip(*parts))
    if growth.n_classes:
        if not np.isin(labels, np.arange(growth.n_classes)).all():
            raise ValueError(
                f"Labels must be whole numbers from 0 to {growth.n_classes - 1}"
            )
        labels = _downcast_counts(labels.astype(int))
    bins = _downcast_counts(bins)
    rng = growth.random(_SAMPLING, TaskContext.get().partitionId())
    for cell_idx in np.array_split(
        np.lexsort((labels, *bins.T)), math.ceil(len(bins) / _CELLS_PER_BLOCK)
    ):
        n_rows = weights[cell_idx]
        samples = [_downcast_counts(rng.poisson(n_rows)) for _ in range(growth.n_trees)]
        yield _Block(np.ascontiguousarray(bins[cell_idx].T), labels[cell_idx], samples)


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(-counts.max() - 1))


def _grow_next_level(
    blocks: RDD, trees: dict[int, Tree], growth: GrowthParams
) -> list[tuple[int, Tree]]:
    broadcast = blocks.context.broadcast(
        {
            tree_id: (tree, growth.tried(tree_id, tree))
            for tree_id, tree in trees.items()
        }
    )

    def aggregate_partition(
        partition: Iterator[_Block],
    ) -> Iterator[tuple[int, _SparseHistogram]]:
        ensemble = (
            None
            if growth.n_unordered
            else _to_threshold_ensemble(
                [tree for tree, _ in broadcast.value.values()], growth
            )
        )
        for block in partition:
            traversals = ensemble and zip(ensemble.leaves(block.bins), ensemble.roots)
            for tree_id, (tree, candidates) in broadcast.value.items():
                sample = block.samples[tree_id]
                in_bag = np.flatnonzero(sample > 0)
                if traversals:
                    nodes, root = next(traversals)
                    leaf = nodes.take(in_bag) - (root + tree.first_open)
                else:
                    leaf = tree.leaves(block.bins, in_bag) - tree.first_open
                yield tree_id, _build_histogram(
                    block, sample, in_bag, leaf, candidates, growth
                )

    def split_leaves(tree_histogram: tuple[int, _SparseHistogram]) -> tuple[int, Tree]:
        tree_id, histogram = tree_histogram
        return tree_id, _apply_best_splits(*broadcast.value[tree_id], histogram, growth)

    n_tasks = min(len(trees), blocks.getNumPartitions())
    updated = (
        blocks.mapPartitions(aggregate_partition)
        .reduceByKey(_merge_histograms, n_tasks)
        .map(split_leaves)
        .collect()
    )
    broadcast.destroy()
    return updated


def _to_threshold_ensemble(trees: Sequence[Tree], growth: GrowthParams) -> Trees:
    """Combine trees that split only on ordered features into an ensemble that evaluates shared splits once per cell."""
    sizes = [len(tree.left) for tree in trees]
    roots = np.cumsum(sizes) - sizes
    parts = [
        (tree.feature, growth.last_left_bins(tree), tree.left, tree.value[:, -1])
        for tree in trees
    ]
    feature, threshold, left, value = map(np.concatenate, zip(*parts))
    left += np.repeat(roots, sizes)
    children = np.stack([left, left + (left != np.arange(len(left)))], axis=1)
    return Trees(
        roots,
        feature,
        threshold,
        children,
        value,
        max(tree.level[-1] for tree in trees),
    )


def _build_histogram(
    block: _Block,
    sample: np.ndarray,
    in_bag: np.ndarray,
    leaf: np.ndarray,
    candidates: np.ndarray,
    growth: GrowthParams,
) -> _SparseHistogram:
    """Aggregate the ``in_bag`` cells of a bootstrap sample. ``leaf`` is relative to the first frontier leaf."""
    in_bag, leaf = in_bag[leaf >= 0], leaf[leaf >= 0]
    weights = sample.take(in_bag).astype(float)
    labels = block.labels.take(in_bag)
    slot_offsets = np.arange(candidates.size).reshape(candidates.shape) * growth.n_bins
    parts = []
    for features, slot_offset in zip(candidates.T, slot_offsets.T):
        bins = block.bins.ravel().take((features * len(sample)).take(leaf) + in_bag)
        slots = (slot_offset.take(leaf) + bins) * growth.n_sums
        if growth.n_classes:
            parts.append(_SparseHistogram(slots + labels, weights))
        else:
            parts += [
                _SparseHistogram(slots, weights),
                _SparseHistogram(slots + 1, weights * labels),
            ]
    return _merge_histograms(*parts)


def _merge_histograms(*parts: _SparseHistogram) -> _SparseHistogram:
    """Sum histograms by slot, using a dense array when the slot range is compact and sorting otherwise."""
    slots, amounts = map(np.concatenate, zip(*parts))
    if slots.max(initial=0) > 16 * len(slots):
        unique_slots, inverse = np.unique(slots, return_inverse=True)
        return _SparseHistogram(unique_slots, np.bincount(inverse, amounts))
    totals = np.bincount(slots, amounts)
    nonzero_slots = np.flatnonzero(totals != 0)
    return _SparseHistogram(nonzero_slots, totals[nonzero_slots])


def _apply_best_splits(
    tree: Tree,
    candidates: np.ndarray,
    histogram: _SparseHistogram,
    growth: GrowthParams,
) -> Tree:
    """Apply the highest-gain valid split to each frontier leaf, provided its gain is positive."""
    if len(histogram.slots) == 0:
        return tree
    candidate_idx, bins, sums = _sort_bins_for_split(histogram, candidates, growth)
    _, starts, group_idx = np.unique(
        candidate_idx, return_index=True, return_inverse=True
    )
    cumulative = sums.cumsum(axis=0)
    parent = np.add.reduceat(sums, starts)[group_idx]
    left = cumulative - (cumulative - sums)[starts][group_idx]
    right = parent - left
    if len(tree.left) == 1:
        tree = tree._replace(value=_means(parent[:1]))

    gain = (
        left[:, 0]
        * right[:, 0]
        / parent[:, 0]
        * ((_means(left) - _means(right)) ** 2).sum(axis=1)
    )
    has_min_rows = (np.minimum(left, right)[:, 0] >= growth.min_leaf_rows) & (
        parent[:, 0] >= growth.min_rows_to_split
    )
    valid_splits = np.flatnonzero(
        has_min_rows & (gain > 0) & (tree.level[-1] < growth.max_depth)
    )
    ranked = valid_splits[np.argsort(-gain[valid_splits], kind="stable")]
    leaves, first_idx = np.unique(
        candidate_idx[ranked] // candidates.shape[1], return_index=True
    )
    best = ranked[first_idx]

    features = candidates.ravel()[candidate_idx[best]]
    offsets = growth.n_bins - 1 - bins[best]
    lookups = []
    ends = np.append(starts[1:], len(candidate_idx))
    for index in np.flatnonzero(features < growth.n_unordered):
        split = best[index]
        # Route categories unseen at this node to the larger child.
        lookup = np.full(growth.n_bins, right[split, 0] > left[split, 0], np.uint8)
        (
            lookup[bins[starts[group_idx[split]] : split + 1]],
            lookup[bins[split + 1 : ends[group_idx[split]]]],
        ) = (0, 1)
        offsets[index] = len(tree.sides) + len(lookups) * growth.n_bins
        lookups.append(lookup)
    child_values = _means(
        np.stack([left[best], right[best]], axis=1).reshape(-1, sums.shape[1])
    )
    tree = tree._replace(sides=np.concatenate([tree.sides, *lookups]))
    return _add_children(
        tree, tree.first_open + leaves, features, offsets, child_values
    )


def _sort_bins_for_split(
    histogram: _SparseHistogram, candidates: np.ndarray, growth: GrowthParams
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each non-empty bin's flat index into ``candidates``, bin index, and weight followed by label sums.

    Categories are sorted by mean label, which makes the optimal categorical split a single threshold. With more
    than two classes, they are sorted by the proportion of the class that varies most across categories.
    """
    nonempty_bins, inverse = np.unique(
        histogram.slots // growth.n_sums, return_inverse=True
    )
    sums = np.zeros((len(nonempty_bins), growth.n_sums))
    sums[inverse, histogram.slots % growth.n_sums] = histogram.amounts
    if growth.n_classes:
        sums = np.column_stack([sums.sum(axis=1), sums])
    candidate_idx, bins = np.divmod(nonempty_bins, growth.n_bins)
    _, starts, group_idx = np.unique(
        candidate_idx, return_index=True, return_inverse=True
    )
    deviations = _means(sums) - _means(np.add.reduceat(sums, starts))[group_idx]
    sort_class = np.add.reduceat(sums[:, :1] * deviations**2, starts).argmax(axis=1)[
        group_idx
    ]
    rank = np.where(
        candidates.ravel()[candidate_idx] < growth.n_unordered,
        deviations[np.arange(len(sums)), sort_class],
        0,
    )
    order = np.lexsort((rank, candidate_idx))
    return candidate_idx, bins[order], sums[order]


def _means(sums: np.ndarray) -> np.ndarray:
    return sums[:, 1:] / np.maximum(sums[:, :1], 1)


def _add_children(
    tree: Tree,
    parents: np.ndarray,
    features: np.ndarray,
    offsets: np.ndarray,
    values: np.ndarray,
) -> Tree:
    leaves = len(tree.left) + np.arange(len(values))
    feature = np.pad(tree.feature, (0, len(leaves)))
    offset = np.pad(tree.offset, (0, len(leaves)))
    left = np.append(tree.left, leaves)
    level = np.append(tree.level, np.full(len(leaves), tree.level[-1] + 1))
    feature[parents], offset[parents], left[parents] = features, offsets, leaves[::2]
    return Tree(
        feature, offset, left, np.concatenate([tree.value, values]), level, tree.sides
    )
