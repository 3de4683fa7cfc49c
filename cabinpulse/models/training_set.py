"""Training data in two representations: individual ``rows`` and weighted aggregates (``cells``).

Trees cannot distinguish rows with identical bins, so these are merged into weighted rows using map-side
aggregation. Tree models train on the aggregates, except for MLlib's forests, which draw their bootstrap
samples from individual rows on small datasets. Linear models and neural networks need the unbinned values.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from cabinpulse.concurrency import run_in_parallel
from cabinpulse.config import SearchParams
from cabinpulse.functions.columns import named
from cabinpulse.models.features import FeatureSpace, nominal
from cabinpulse.models.targets import Target
from cabinpulse.operators.split import random_fold
from cabinpulse.schema import ROW_ID
from cabinpulse.scratch import cached, checkpoint_and_count
from cabinpulse.sizing import max_mllib_rows, estimate_task_count


def aggregate_weighted_rows(
    weighted_df: DataFrame, has_classes: bool, keep: Sequence[str] = ()
) -> DataFrame:
    """Sum weights by bins and label. Regression labels are averaged instead, which preserves least-squares fits."""
    weight = F.sum("weight").alias("weight")
    if has_classes:
        return weighted_df.groupBy("bins", *keep, "label").agg(weight)
    return weighted_df.groupBy("bins", *keep).agg(
        expr("sum(label * weight) / sum(weight) AS label"), weight
    )


@dataclass(frozen=True)
class TrainingSet:
    """Training data as individual ``rows`` and aggregated ``cells``, both with ``bins``, ``label`` and ``fold``."""

    space: FeatureSpace
    target: Target
    rows: DataFrame
    cells: DataFrame
    seed: int
    is_large: bool

    def without(self, fold: int) -> TrainingSet:
        """Exclude ``fold`` and derive a fold-specific seed. The remaining cells are re-aggregated without a shuffle."""
        is_train_fold = col("fold") != fold
        cells_df = aggregate_weighted_rows(
            self.cells.filter(is_train_fold), self.target.n_classes > 0
        )
        return replace(
            self,
            rows=self.rows.filter(is_train_fold),
            cells=cells_df,
            seed=self.seed + fold,
        )

    def for_mllib(self, df: DataFrame) -> DataFrame:
        n_classes = self.target.n_classes
        return (
            df.withColumn("label", nominal(col("label"), "label", n_classes))
            if n_classes
            else df
        )


@contextmanager
def training_set(
    train: DataFrame,
    features: Sequence[str],
    target: Target,
    n_folds: int,
    params: SearchParams,
    key: str = ROW_ID,
) -> Iterator[TrainingSet]:
    """Encode ``train``, assign folds by ``key``, and cache both representations inside the ``with`` block.

    Both are partitioned and sorted by value, so that a seeded fit does not depend on input order.
    """
    spark = train.sparkSession
    labelled_df = target.labelled(train)
    space, n_rows = run_in_parallel(
        spark,
        [
            lambda: FeatureSpace.fit(labelled_df, features, params.n_bins),
            labelled_df.count,
        ],
    )
    if n_rows == 0:
        raise ValueError("There are no training rows")
    fold = random_fold(named(key), n_folds, params.seed).alias("fold")
    df = space.with_bins(labelled_df).select(
        named(key), "bins", "numbers", "label", fold, lit(1).alias("weight")
    )
    with cached(
        df.repartition(
            estimate_task_count(spark, n_rows), named(key)
        ).sortWithinPartitions(named(key))
    ) as df:
        cells_df, n_cells = checkpoint_and_count(
            aggregate_weighted_rows(df, target.n_classes > 0, keep=["fold"])
        )
        with cached(
            cells_df.repartition(
                estimate_task_count(spark, n_cells), "bins"
            ).sortWithinPartitions(*cells_df.columns)
        ) as cells_df:
            yield TrainingSet(
                space, target, df, cells_df, params.seed, n_rows > max_mllib_rows(spark)
            )
