"""Tests for logistic regression on tables too large for row-level MLlib training. All rows are synthetic."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import lit

from cabinpulse.models import families
from cabinpulse.models.features import FeatureSpace
from cabinpulse.models.linear import AdditiveModel
from cabinpulse.models.targets import Target
from cabinpulse.models.training_set import TrainingSet

FEATURE_SPACE = FeatureSpace(
    ["kind", "x"],
    {"kind": ["0", "1", "None", "absent"]},
    {"x": [5.0]},
    {"x": [None, None, 4.0, 2.0]},
)


@pytest.fixture
def rows(spark):
    label_expr = "double(id % 11 + 3 * (id % 3) > id % 17) AS label"
    column_exprs = (
        "nullif(string(id % 3), '2') AS kind",
        "nullif(id % 11, 4) AS x",
        label_expr,
    )
    return FEATURE_SPACE.encode(
        spark.range(900, numPartitions=2).selectExpr(*column_exprs)
    )


def fit_as_large(df, monkeypatch, *regularization_args):
    monkeypatch.setattr(
        LogisticRegression,
        "fit",
        lambda *_: pytest.fail("A large table was fitted row by row"),
    )
    return families.linear(
        TrainingSet(FEATURE_SPACE, Target("y"), df, df, seed=1, is_large=True),
        *regularization_args
    )


def probabilities(model, df):
    return np.array(
        [row.probability for row in model.score(df).select("probability").collect()]
    )


@pytest.mark.parametrize("penalty, lasso_share", [(1e-5, 0.0), (1e-3, 1.0), (0.1, 0.5)])
def test_model_matches_converged_mllib_fit(rows, monkeypatch, penalty, lasso_share):
    estimator = LogisticRegression(
        featuresCol="scaled", regParam=penalty, elasticNetParam=lasso_share, tol=1e-10
    )
    expected = AdditiveModel.of(estimator.fit(rows), FEATURE_SPACE.code_counts, 2)
    model = fit_as_large(rows, monkeypatch, penalty, lasso_share)
    assert probabilities(model, rows) == pytest.approx(
        probabilities(expected, rows), abs=1e-5
    )
    assert model.effects[0][0][3:] == [0, 0]


@pytest.mark.parametrize("label", [0.0, 1.0])
def test_single_class_model_always_predicts_that_class(rows, monkeypatch, label):
    assert set(
        probabilities(
            fit_as_large(rows.withColumn("label", lit(label)), monkeypatch), rows
        )
    ) == {label}
