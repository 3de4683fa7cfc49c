"""Tests for how many times training evaluates its input. All rows and labels built here are synthetic."""

import pytest
from pyspark.sql.functions import udf

from cabinpulse.config import SearchParams
from cabinpulse.models.extra_trees import fit_extra_trees
from cabinpulse.models.features import FeatureSpace
from cabinpulse.models.targets import Target
from cabinpulse.models.training_set import training_set
from cabinpulse.plans import candidates


def with_evaluation_counter(binned_df, counter):
    """Wrap ``bins`` in a pass-through UDF that increments ``counter`` each time a row's bins are evaluated."""

    def count_evaluation(bins):
        counter.add(1)
        return bins

    return binned_df.withColumn(
        "bins",
        udf(count_evaluation, "array<int>", useArrow=False).asNondeterministic()(
            "bins"
        ),
    )


@pytest.fixture
def n_binned(spark, monkeypatch):
    counter = spark.sparkContext.accumulator(0)
    with_bins = FeatureSpace.with_bins
    monkeypatch.setattr(
        FeatureSpace,
        "with_bins",
        lambda self, df: with_evaluation_counter(with_bins(self, df), counter),
    )
    return counter


def test_extra_trees_input_scans_do_not_increase_with_depth(spark):
    feature_space = FeatureSpace(
        ["x"], {}, {"x": [float(edge) for edge in range(6)]}, {}
    )
    cells_df = spark.range(8, numPartitions=2).selectExpr(
        "array(int(id)) AS bins", "id / 4 - 1 AS label", "3 AS weight"
    )
    shallow_counter, deep_counter = (
        spark.sparkContext.accumulator(0) for _ in range(2)
    )
    fit_extra_trees(
        with_evaluation_counter(cells_df, shallow_counter),
        feature_space,
        2,
        1,
        1,
        seed=1,
    )
    model = fit_extra_trees(
        with_evaluation_counter(cells_df, deep_counter), feature_space, 2, 7, 1, seed=1
    )
    assert deep_counter.value == shallow_counter.value > 0
    assert all(
        row.estimate == row.label for row in model.score(cells_df, "estimate").collect()
    )


def test_training_set_bins_each_row_once(spark, n_binned):
    df = spark.range(60, numPartitions=2).selectExpr(
        "id AS row_id", "id % 7 AS x", "id % 2 AS y"
    )
    with training_set(df, ["x"], Target("y"), 3, SearchParams()) as training:
        assert (
            len(training.rows.collect())
            == sum(cell.weight for cell in training.cells.collect())
            == 60
        )
    assert n_binned.value == 60


def test_bagged_forest_bins_each_row_once_across_folds(spark, small_data, n_binned):
    assert (
        len(candidates.bagged_forest(spark, small_data, n_folds=2).collect())
        == n_binned.value
    )
