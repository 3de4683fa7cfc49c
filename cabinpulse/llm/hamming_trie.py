"""Self-join 64-bit fingerprints by Hamming distance using a binary trie.

Trie nodes are traversed in pairs. Each pair accumulates the Hamming distance between its two paths
and is pruned once that distance exceeds the budget.

The full budget would prune nothing near the root, so it increases with depth: zero differing bits in
the first block, one by the end of the second, and so on, over ``max_distance + 1`` blocks. Any two
fingerprints within ``max_distance`` satisfy these budgets for at least one rotation of the blocks
(the cycle lemma), so traversing one trie per rotation finds every edge.

Spark expands the top levels until each node pair fits in a task. Tasks traverse the remaining levels locally.
"""

import math
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from cabinpulse.llm.components import EDGE_SCHEMA, UnionFind
from cabinpulse.operators.joins import lookup_join
from cabinpulse.scratch import Stage
from cabinpulse.session import ship_package
from cabinpulse.sizing import rows_per_task, shuffle_partitions

BITS = 64

_BITS_PER_SPLIT = 4
_PAIRS_PER_BATCH = 1 << 17


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, stage: Stage
) -> DataFrame:
    """Return edges spanning the connected components of fingerprints linked within ``max_distance`` bits.

    ``fingerprints`` must be materialized, with one ``node`` ID per distinct ``fingerprint``. Each task
    returns a spanning forest of its matches rather than every matching pair.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    spark = fingerprints.sparkSession
    ship_package(spark)
    leaves = _task_sized_pairs(fingerprints, max_distance, stage)
    n_bundles = max(
        math.ceil(leaves.count() / rows_per_task(spark)), shuffle_partitions(spark)
    )
    bundled = leaves.select(
        pmod("pair", lit(n_bundles)).alias("bundle"), "rotation", "path", "node"
    )
    return bundled.groupBy("bundle").applyInArrow(
        lambda bundle: _walk_bundle(bundle, max_distance), EDGE_SCHEMA
    )


def _distance_budgets(max_distance: int) -> np.ndarray:
    """Return the maximum Hamming distance allowed between two paths at each depth from 0 to 64."""
    return np.clip(
        (np.arange(BITS + 1) - 1) // (BITS // (max_distance + 1)), 0, max_distance
    )


def _rotate_left(bits: Column, shift: int) -> Column:
    return (
        shiftleft(bits, shift).bitwiseOR(shiftrightunsigned(bits, BITS - shift))
        if shift
        else bits
    )


def _task_sized_pairs(
    fingerprints: DataFrame, max_distance: int, stage: Stage
) -> DataFrame:
    """Return one row per leaf and ancestor node ``pair``, splitting pairs with too many leaves for one task."""
    max_leaves = max(rows_per_task(fingerprints.sparkSession), 2)
    n_blocks = max_distance + 1
    paths = array(
        *[
            _rotate_left(col("fingerprint"), block * BITS // n_blocks)
            for block in range(n_blocks)
        ]
    )
    leaves = fingerprints.select("node", posexplode(paths).alias("rotation", "path"))
    leaves = leaves.withColumn("differing", lit(0).cast("long"))
    depth, completed_dfs = BITS // n_blocks, []
    while True:
        prefix = shiftrightunsigned("path", BITS - depth)
        pair_key = xxhash64(
            "rotation",
            lit(depth),
            "differing",
            least(prefix, prefix.bitwiseXOR(col("differing"))),
        )
        leaves = leaves.withColumn("pair", pair_key)
        has_both_nodes = (F.max("differing") == 0) | (F.min(prefix) != F.max(prefix))
        pair_sizes = leaves.groupBy("pair").agg(
            count("*").alias("n_leaves"), has_both_nodes.alias("has_both_nodes")
        )
        oversized_pairs = stage(pair_sizes.filter(col("n_leaves") > max_leaves))
        if oversized_pairs.isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs, leaves)
        join_leaves = partial(lookup_join, leaves, keys=["pair"], salt_by="node")
        completed_dfs.append(join_leaves(oversized_pairs, how="anti"))
        n_bits = min(_BITS_PER_SPLIT, BITS - depth)
        depth += n_bits
        leaves = _descend(
            join_leaves(oversized_pairs.filter("has_both_nodes"), how="semi"), n_bits
        )
        leaves = stage(
            leaves.filter(
                bit_count("differing") <= int(_distance_budgets(max_distance)[depth])
            )
        )


def _descend(leaves: DataFrame, n_bits: int) -> DataFrame:
    """Expand each leaf's node pair into all pairs ``n_bits`` levels deeper that contain the leaf on one side."""
    base_mask = shiftleft("differing", n_bits)
    return leaves.withColumn(
        "differing", explode(sequence(base_mask, base_mask + (2**n_bits - 1)))
    )


class _Trie(NamedTuple):
    """A path-compressed trie in node-indexed arrays. Leaves have depth 64; the right child is at ``left + 1``."""

    first_leaf: np.ndarray
    depth: np.ndarray
    left: np.ndarray

    @classmethod
    def of(cls, paths: np.ndarray) -> "_Trie":
        """Build a trie level by level from sorted, distinct paths."""
        low = np.array([0])
        high = np.array([len(paths)])
        levels = []
        n_nodes = 0
        while len(low):
            # Build a mask of all bits after the common prefix of the node's leaves.
            suffix_mask = paths[low] ^ paths[high - 1]
            for shift in (1, 2, 4, 8, 16, 32):
                suffix_mask |= suffix_mask >> shift
            is_branch = suffix_mask > 0
            n_nodes += len(low)
            levels.append(
                (
                    low,
                    BITS - np.bitwise_count(suffix_mask),
                    n_nodes + 2 * (np.cumsum(is_branch) - 1),
                )
            )
            mid = np.searchsorted(
                paths, (paths[high - 1] & ~(suffix_mask >> 1))[is_branch]
            )
            low = np.column_stack([low[is_branch], mid]).ravel()
            high = np.column_stack([mid, high[is_branch]]).ravel()
        return cls(*map(np.concatenate, zip(*levels)))


def _walk_bundle(leaves: pa.Table, max_distance: int) -> pa.Table:
    edge_tables = []
    for rotation in pc.unique(leaves["rotation"]):
        rotation_leaves = leaves.filter(pc.equal(leaves["rotation"], rotation))
        paths, row_indices = np.unique(
            rotation_leaves["path"].to_numpy().view(np.uint64), return_index=True
        )
        forest = UnionFind(rotation_leaves["node"].to_numpy()[row_indices])
        _walk(paths, _distance_budgets(max_distance), forest)
        edge_tables.append(forest.stars())
    return pa.concat_tables(edge_tables)


def _walk(paths: np.ndarray, budgets: np.ndarray, forest: UnionFind) -> None:
    """Union all paths within ``budgets`` of each other, traversing node pairs depth-first in bounded batches."""
    trie = _Trie.of(paths)
    left_siblings = trie.left[trie.depth < BITS]
    stack = [(left_siblings, left_siblings + 1)]
    while stack:
        nodes_a, nodes_b = stack.pop()
        if len(nodes_a) > _PAIRS_PER_BATCH:
            stack += zip(np.array_split(nodes_a, 2), np.array_split(nodes_b, 2))
            continue
        shallower, deeper = np.where(
            trie.depth[nodes_a] <= trie.depth[nodes_b],
            (nodes_a, nodes_b),
            (nodes_b, nodes_a),
        )
        depth = trie.depth[shallower]
        diff_bits = (
            paths[trie.first_leaf[shallower]] ^ paths[trie.first_leaf[deeper]]
        ) >> (BITS - depth)
        within_budget = np.bitwise_count(diff_bits) <= budgets[depth]
        is_match = within_budget & (depth == BITS)
        should_expand = within_budget & (depth < BITS)
        forest.link(
            trie.first_leaf[shallower[is_match]], trie.first_leaf[deeper[is_match]]
        )
        if should_expand.any():
            left_children = trie.left[shallower[should_expand]]
            stack.append(
                (
                    np.append(left_children, left_children + 1),
                    np.tile(deeper[should_expand], 2),
                )
            )
