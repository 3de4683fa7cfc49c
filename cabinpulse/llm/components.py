"""Distributed connected components for graphs that need not fit on a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from cabinpulse.operators.joins import salted_join
from cabinpulse.scratch import Stage
from cabinpulse.session import ship_package
from cabinpulse.sizing import estimate_task_count

EDGE_SCHEMA = "node long, root long"


class UnionFind:
    """Vectorised union-find over the nodes of a single task."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes
        self._roots = np.arange(len(nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of each ``(left, right)`` pair, given as indices into ``nodes``."""
        while (unmerged := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[unmerged]]
            right = self._roots[right[unmerged]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents

    def stars(self) -> pa.Table:
        """Return an edge from each node to its set's minimum, preserving connectivity with fewer edges than nodes."""
        min_nodes = self.nodes.copy()
        np.minimum.at(min_nodes, self._roots, self.nodes)
        min_nodes = min_nodes[self._roots]
        return pa.table({"node": self.nodes, "root": min_nodes}).filter(
            min_nodes != self.nodes
        )


def connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component. Roots themselves have no row.

    ``edges`` point from a ``node`` to a smaller ``root``. Each task contracts its partition's edges into
    stars, and small-star and large-star steps (Kiveris et al., 2014) merge stars across
    partitions. The edge count never grows, and each iteration is materialised with ``stage``.
    """
    spark = edges.sparkSession
    ship_package(spark)
    while True:
        edges = stage(edges)
        partitioned = edges.repartition(
            estimate_task_count(spark, edges.count()), "node", "root"
        )
        edges = stage(partitioned.mapInArrow(_contract, EDGE_SCHEMA).distinct())
        if _are_disjoint_stars(edges):
            return edges
        edges = _large_star(stage(_small_star(edges)))


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batch_list := list(batches):
        edges = pa.Table.from_batches(batch_list)
        nodes, endpoints = np.unique(
            np.append(edges["node"].to_numpy(), edges["root"].to_numpy()),
            return_inverse=True,
        )
        union_find = UnionFind(nodes)
        union_find.link(*endpoints.reshape(2, -1))
        yield from union_find.stars().to_batches()


def _are_disjoint_stars(edges: DataFrame) -> bool:
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.min("side").alias("side")
    )
    return degrees.filter("side = 0 AND degree > 1").isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = salted_join(edges, _min_neighbours(edges), ["node"], "root")
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    # Deduplicate: every node shared by two stars emits the same edge, and salting cannot spread identical rows.
    return joined.select(node.alias("node"), col("least").alias("root")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = salted_join(
        edges,
        _min_neighbours(edges).withColumnRenamed("node", "root"),
        ["root"],
        "node",
    )
    return joined.select("node", coalesce("least", "root").alias("root"))
