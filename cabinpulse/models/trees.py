"""Decision trees as flat arrays, the form in which tasks apply them to batches of rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NODE_COLUMNS = (
    "tree_no",
    "node_no",
    "feature",
    "threshold",
    "left_no",
    "right_no",
    "p_satisfied",
)

# The most nodes that one model may broadcast: about 200 MB, or 2,400 full trees of depth 10.
MAX_NODES = 5_000_000

# Sets of rows pay while a level has few nodes and the trees share their cuts. A path through these levels is one byte.
_MAX_BITSET_LEVELS = 8
_MAX_BITSET_SPLITS = 1024


class CorruptModelError(ValueError):
    """Stored nodes do not form trees."""


class _BitsetLevels(NamedTuple):
    """The upper levels of all trees, through which rows pass as sets of bits instead of one by one.

    ``features`` and ``thresholds`` list the distinct cuts. By tree and path, ``cuts`` has the number of the
    cut on each level, and ``ends`` the node below the last. Bit k of a path is set if it turns right on level k.
    """

    features: np.ndarray
    thresholds: np.ndarray
    cuts: list[np.ndarray]
    ends: np.ndarray

    def nodes(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, the node at which each row leaves these levels."""
        n_rows = matrix.shape[1]
        everyone = np.packbits(np.ones((1, n_rows), bool), axis=1)
        goes_right = np.array(
            [
                ~np.packbits(matrix[line] <= cut)
                for line, cut in zip(self.features, self.thresholds)
            ]
        )
        for tree, ends in enumerate(self.ends):
            members = [everyone]
            path = np.zeros(n_rows, np.uint8)
            for level, cuts in enumerate(self.cuts):
                left = np.concatenate(members)
                right = goes_right.take(cuts[tree], axis=0)
                right &= left
                left ^= right
                members = [left, right]
                path += np.unpackbits(np.bitwise_or.reduce(right), count=n_rows) * (
                    1 << level
                )
            yield ends.take(path)


@dataclass(frozen=True)
class Trees:
    """All nodes of an ensemble. A leaf is its own left and right child, so ``depth`` steps end in leaves."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    depth: int

    @classmethod
    def from_nodes(cls, nodes: pa.Table, features: Sequence[str]) -> Trees:
        """Link up a table of ``NODE_COLUMNS``, given in any order. ``features`` numbers the split features."""
        nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        tree, number, left, right = (
            nodes[name].to_numpy().astype(np.int64)
            for name in ("tree_no", "node_no", "left_no", "right_no")
        )
        is_leaf = left < 0
        address = (tree << 32) + number
        wanted = np.where(
            is_leaf[:, None],
            address[:, None],
            (tree << 32)[:, None] + np.stack([left, right], axis=1),
        )
        children = np.searchsorted(address, wanted).clip(max=len(address) - 1)
        roots = np.flatnonzero(number == 0)
        if (
            len(roots) == 0
            or len(roots) < len(np.unique(tree))
            or (address[children] != wanted).any()
        ):
            raise CorruptModelError(
                "The model has no trees, or a tree lacks its root or a child"
            )

        depth, splits = 0, roots[~is_leaf[roots]]
        while len(splits):
            if depth > number.max():
                raise CorruptModelError("A tree has a cycle")
            below = np.unique(children[splits])
            depth, splits = depth + 1, below[~is_leaf[below]]
        feature = (
            pc.index_in(nodes["feature"], pa.array(features, pa.string()))
            .fill_null(0)
            .to_numpy()
        )
        # A split that names no feature has no value to compare, so it sends every row to the right.
        threshold = np.where(
            nodes["feature"].is_null().to_numpy(), np.nan, nodes["threshold"].to_numpy()
        )
        return cls(
            roots,
            feature.astype(np.intp),
            threshold,
            children,
            nodes["p_satisfied"].to_numpy(),
            depth,
        )

    def leaves(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, the leaf that each row reaches. ``matrix`` has one line per feature.

        A value at most the threshold goes left; a greater or a missing one goes right.
        """
        n_rows = matrix.shape[1]
        values = matrix.ravel()
        rows = np.arange(n_rows)
        start = self.feature * n_rows
        right_then_left = self.children[:, ::-1].ravel()
        for node in self._tops.nodes(matrix):
            for _ in range(len(self._tops.cuts), self.depth):
                goes_left = values.take(start.take(node) + rows) <= self.threshold.take(
                    node
                )
                node = right_then_left.take(node + node + goes_left)
            yield node

    def mean_value(self, matrix: np.ndarray) -> np.ndarray:
        return sum(self.value[leaf] for leaf in self.leaves(matrix)) / len(self.roots)

    @cached_property
    def _tops(self) -> _BitsetLevels:
        tops, levels = (
            _BitsetLevels(
                self.feature[:0], self.threshold[:0], [], self.roots[:, None]
            ),
            [],
        )
        for level in range(min(self.depth, _MAX_BITSET_LEVELS)):
            levels.append(tops.ends)
            nodes = np.hstack(levels)
            thresholds, places = np.unique(
                self.threshold[nodes.ravel()], return_inverse=True
            )
            distinct, numbers = np.unique(
                self.feature[nodes.ravel()] * len(thresholds) + places,
                return_inverse=True,
            )
            if len(distinct) > _MAX_BITSET_SPLITS:
                break
            features, places = np.divmod(distinct, len(thresholds))
            cuts = np.hsplit(numbers.reshape(nodes.shape), (2 << np.arange(level)) - 1)
            ends = np.hstack([self.children[tops.ends, side] for side in (0, 1)])
            tops = _BitsetLevels(features, thresholds[places], cuts, ends)
        return tops
