"""Baseline random forest, exported as the node table stored in the model registry.

Small datasets are trained row-wise with MLlib. Large ones are trained on weighted cells (identical rows with a count).
"""

import math
import sys
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    get,
    lit,
    try_divide,
    when,
)

from cabinpulse.concurrency import run_in_parallel
from cabinpulse.config import ForestParams
from cabinpulse.functions.columns import (
    array_literal,
    named,
    require_columns,
    text_columns,
)
from cabinpulse.models.cell_forest import GrowthParams, grow_forest
from cabinpulse.models.features import get_bin_edges, nominal, quantile_knots
from cabinpulse.models.targets import Target
from cabinpulse.models.training_set import aggregate_weighted_rows
from cabinpulse.models.trees import MAX_NODES, NODE_COLUMNS
from cabinpulse.operators.binning import with_bins
from cabinpulse.operators.encoding import encode_categories, fit_codes
from cabinpulse.scratch import cached, checkpoint, new_scratch_path
from cabinpulse.sizing import (
    collect_at_most,
    max_mllib_rows,
    collect_single_record,
    estimate_task_count,
)

# MLlib sends all unfinished trees to every task at every level. Training groups of trees in parallel
# keeps those payloads and the per-row bootstrap counts small.
_TREES_PER_GROUP = 25

# MLlib finds candidate splits in a sample of maxBins squared rows. The largest value whose square does not
# overflow lets it see every code and bin, and it still keeps only as many splits as there are distinct values.
_MAX_BINS = 46_340

_ROWS_PER_CHUNK = 64


class FittedForest(NamedTuple):
    nodes: pa.Table
    codes: DataFrame


def fit_forest(
    train_df: DataFrame,
    features: Sequence[str],
    target: str,
    params: ForestParams = ForestParams(),
) -> FittedForest:
    """Encode the string features and fit a random forest with Gini impurity for a 0/1 target.

    Trees can split between any two category codes, and bootstrap samples are drawn at row level.
    Missing numeric values form the highest bin, so they go right in both training and scoring.
    """
    require_columns(train_df, features, "Feature")
    spark, train_df = train_df.sparkSession, Target(target).labelled(train_df)
    text_cols = [name for name in features if name in text_columns(train_df)]
    numeric_cols = [name for name in features if name not in text_cols]
    codes, knots = run_in_parallel(
        spark,
        [
            partial(fit_codes, train_df, text_cols),
            partial(quantile_knots, train_df, numeric_cols, params.n_bins),
        ],
    )
    codes = checkpoint(codes)
    edges = {name: get_bin_edges(knots[name]) for name in numeric_cols}
    bins = concat(array(*map(named, text_cols)).cast("array<int>"), "bins")
    binned = with_bins(
        encode_categories(train_df, codes, text_cols), edges
    ).withColumns({"bins": bins, "weight": lit(1)})
    cells = checkpoint(aggregate_weighted_rows(binned, has_classes=True))
    [n_rows] = collect_single_record(cells.agg(F.sum("weight"))).values()
    if not n_rows:
        raise ValueError("There are no training rows")
    if n_rows > max_mllib_rows(spark):
        return FittedForest(_grow_on_cells(cells, text_cols, edges, params), codes)

    label = nominal(col("label"), "label", 2)
    vectors_df = _expand_cells(cells, n_rows).select(
        array_to_vector("bins").alias("features"), label
    )
    n_groups = math.ceil(params.n_trees / _TREES_PER_GROUP)
    groups = [range(start, params.n_trees, n_groups) for start in range(n_groups)]
    with cached(vectors_df) as df:
        node_tables = run_in_parallel(
            spark,
            [partial(_grow, df, text_cols, edges, group, params) for group in groups],
        )
    return FittedForest(pa.concat_tables(node_tables), codes)


def _grow_on_cells(
    cells: DataFrame,
    texts: Sequence[str],
    edges: Mapping[str, list[float]],
    params: ForestParams,
) -> pa.Table:
    n_cells, max_bin = collect_single_record(
        cells.agg(count("*"), F.max(array_max("bins")))
    ).values()
    feature_names = pa.array([*texts, *edges])
    node_tables = []
    shape = (params.n_trees, params.max_depth, len(feature_names), max_bin + 1)
    growth = GrowthParams(
        *shape,
        n_classes=2,
        seed=params.seed,
        min_rows_to_split=params.min_rows_to_split,
    )
    forest = grow_forest(
        cells.repartition(estimate_task_count(cells.sparkSession, n_cells), "bins"),
        growth,
    )
    for tree_id, tree in enumerate(forest.trees):
        node_ids = np.arange(len(tree.left), dtype=np.int32)
        split_bins = growth.last_left_bins(tree)
        is_split = tree.left != node_ids
        thresholds = np.where(is_split, split_bins + 0.5, 0.0)
        for feature_idx, upper_bounds in enumerate(
            _bin_upper_bounds(edges), len(texts)
        ):
            uses_feature = is_split & (tree.feature == feature_idx)
            thresholds[uses_feature] = np.take(upper_bounds, split_bins[uses_feature])
        features = feature_names.take(pa.array(tree.feature, mask=~is_split))
        left, right = (
            np.where(is_split, tree.left + side, -1).astype(np.int32) for side in (0, 1)
        )
        columns = [
            np.full_like(node_ids, tree_id),
            node_ids,
            features,
            thresholds,
            left,
            right,
            tree.value[:, 1],
        ]
        node_tables.append(pa.table(columns, names=NODE_COLUMNS))
    return pa.concat_tables(node_tables).combine_chunks()


def _bin_upper_bounds(edges: Mapping[str, list[float]]) -> list[list[float]]:
    """Return the inclusive bin upper bounds per numeric feature. The last one separates present from missing values."""
    return [[*feature_edges, sys.float_info.max] for feature_edges in edges.values()]


def _expand_cells(cells: DataFrame, n_rows: int) -> DataFrame:
    """Expand cells into rows, partitioned and sorted by value so that a seeded fit is independent of input order.

    Rows are shuffled in chunks before being exploded, so a heavily duplicated row is spread across many tasks.
    """
    chunks = cells.withColumn(
        "first", expr(f"explode(sequence(1, weight, {_ROWS_PER_CHUNK}))")
    )
    keys = ("bins", "label", "first")
    shuffled = chunks.repartition(
        estimate_task_count(cells.sparkSession, n_rows), *keys
    ).sortWithinPartitions(*keys)
    return shuffled.withColumn(
        "copy",
        expr(f"explode(sequence(first, least(first + {_ROWS_PER_CHUNK - 1}, weight)))"),
    )


def _grow(
    rows: DataFrame,
    texts: Sequence[str],
    edges: Mapping[str, list[float]],
    tree_numbers: range,
    params: ForestParams,
) -> pa.Table:
    spark = rows.sparkSession
    model = RandomForestClassifier(
        numTrees=len(tree_numbers),
        maxDepth=params.max_depth,
        maxBins=_MAX_BINS,
        featureSubsetStrategy="sqrt",
        cacheNodeIds=True,
        checkpointInterval=-1,
        # MLlib adds the partition index to the seed, so consecutive seeds would repeat the same random draws.
        seed=params.seed + (tree_numbers.start << 32),
    ).fit(rows)
    model_path = new_scratch_path(spark, "trees")
    model.save(model_path)
    nodes_df = _node_table(
        spark.read.parquet(f"{model_path}/data"), texts, edges, params.min_rows_to_split
    )
    renumbered_df = nodes_df.withColumn(
        "tree_no", col("tree_no") * tree_numbers.step + tree_numbers.start
    )
    return collect_at_most(renumbered_df, MAX_NODES, "nodes in one model")


def _node_table(
    model_df: DataFrame,
    texts: Sequence[str],
    edges: Mapping[str, list[float]],
    min_rows_to_split: int,
) -> DataFrame:
    """Convert MLlib's saved nodes to a node table with thresholds in the original feature units.

    MLlib has no minimum node size for a split. Trees grow top-down, so pruning undersized nodes
    to leaves afterwards gives the same trees as never splitting them.
    """
    n_rows = expr("impurityStats[0] + impurityStats[1]")
    is_split = (col("leftChild") >= 0) & (n_rows >= min_rows_to_split)
    index = col("split.featureIndex")
    split = get("split.leftCategoriesOrThreshold", 0)
    bounds = array_literal(_bin_upper_bounds(edges), "array<double>")
    threshold = when(index < len(texts), split).otherwise(
        get(get(bounds, index - len(texts)), split.cast("int"))
    )
    nodes_df = model_df.select("treeID", "nodeData.*").select(
        col("treeID").alias("tree_no"),
        col("id").alias("node_no"),
        when(is_split, get(array_literal([*texts, *edges], "string"), index)).alias(
            "feature"
        ),
        when(is_split, threshold).otherwise(0.0).alias("threshold"),
        when(is_split, col("leftChild")).otherwise(-1).alias("left_no"),
        when(is_split, col("rightChild")).otherwise(-1).alias("right_no"),
        coalesce(try_divide(expr("impurityStats[1]"), n_rows), lit(0.5)).alias(
            "p_satisfied"
        ),
    )
    reachable_df = nodes_df.select(
        "tree_no", explode(array(lit(0), "left_no", "right_no")).alias("node_no")
    )
    return nodes_df.join(reachable_df, ["tree_no", "node_no"], "left_semi").select(
        *NODE_COLUMNS
    )
