"""Tests for the scaled feature vectors used to train linear models and neural networks. All data is synthetic."""

import pytest
from pyspark.ml.linalg import DenseVector, SparseVector

from cabinpulse.models.features import FeatureSpace


@pytest.mark.parametrize("n_categories, kind", [(30, DenseVector), (300, SparseVector)])
def test_only_high_dimensional_vectors_are_sparse(spark, n_categories, kind):
    categories = [f"kind {i}" for i in range(n_categories)]
    space = FeatureSpace(
        ["kind", "x"], {"kind": categories}, {"x": [0.0]}, {"x": [None, None, 1.0, 2.0]}
    )
    df = spark.createDataFrame(
        [("kind 2", 5.0), ("unseen", None)], "kind string, x double"
    )
    seen_vector, unseen_vector = (
        row.scaled for row in space.with_scaled(space.with_bins(df)).collect()
    )
    assert isinstance(seen_vector, kind)
    assert seen_vector.toArray().tolist() == [
        *(category == "kind 2" for category in categories),
        2,
        0,
    ]
    assert unseen_vector.toArray().tolist() == [*[0] * n_categories, 0, 1]
