"""Model families available to model search, each defined as a function from a training set to a fitted model."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.ml import Estimator, Transformer, classification, regression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cabinpulse.models.cell_forest import GrowthParams, grow_forest
from cabinpulse.models.ensembles import Model
from cabinpulse.models.extra_trees import ExtraTrees, fit_extra_trees
from cabinpulse.models.linear import AdditiveModel
from cabinpulse.models.logistic import MAX_TERMS, fit_logistic
from cabinpulse.models.network import fit_network
from cabinpulse.models.targets import BINARY, MULTICLASS, PROBLEM_TYPES, REGRESSION
from cabinpulse.models.training_set import TrainingSet

# Minimum leaf size, regardless of the size of the table.
_MIN_ROWS_PER_LEAF = 3


@dataclass(frozen=True)
class MllibModel:
    """A fitted MLlib model. Predicts a regression value, the probability of label 1, or multiclass probabilities."""

    fitted: Transformer

    @classmethod
    def fit(cls, estimator: Estimator, df: DataFrame) -> MllibModel:
        # Copying drops the training summary, which holds the session and cannot always be serialised to tasks.
        fitted = estimator.fit(df).copy()
        if fitted.hasParam("probabilityCol"):
            return cls(
                fitted.setProbabilityCol("_output")
                .setRawPredictionCol("")
                .setPredictionCol("")
            )
        return cls(fitted.setPredictionCol("_output"))

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        prediction = col("_output")
        if self.fitted.hasParam("probabilityCol"):
            prediction = (
                vector_to_array(prediction)[1]
                if self.fitted.numClasses == 2
                else vector_to_array(prediction)
            )
        return (
            self.fitted.transform(df).withColumn(output_col, prediction).drop("_output")
        )


def forest(training: TrainingSet, n_trees: int = 20, max_depth: int = 8) -> Model:
    if training.is_large:
        bin_counts = training.space.bin_counts
        n_categorical = len(training.space.categories)
        shape = (
            n_trees,
            max_depth,
            len(bin_counts),
            max(bin_counts),
            training.target.n_classes,
        )
        return grow_forest(
            training.cells,
            GrowthParams(
                *shape,
                training.seed,
                n_unordered=n_categorical,
                min_leaf_rows=_MIN_ROWS_PER_LEAF,
            ),
        )
    is_classification = training.target.n_classes > 0
    estimator_cls = (
        classification.RandomForestClassifier
        if is_classification
        else regression.RandomForestRegressor
    )
    estimator = estimator_cls(
        numTrees=n_trees,
        maxDepth=max_depth,
        minInstancesPerNode=_MIN_ROWS_PER_LEAF,
        featureSubsetStrategy="sqrt" if is_classification else "all",
        cacheNodeIds=True,
        **_get_tree_params(training),
    )
    return MllibModel.fit(estimator, _pad_for_max_bins(training, training.rows))


def boosted_trees(
    training: TrainingSet, n_trees: int = 10, max_depth: int = 3, step: float = 0.5
) -> MllibModel:
    estimator = _build_gbt_estimator(training, max_depth, step).setMaxIter(n_trees)
    return MllibModel.fit(estimator, _pad_for_max_bins(training, training.cells))


def fit_boosted_trees_with_early_stopping(
    training: TrainingSet,
    watched_fold: int,
    max_trees: int = 50,
    max_depth: int = 3,
    step: float = 0.5,
) -> MllibModel:
    """Train on the other folds until validation loss on ``watched_fold`` stops improving, keeping at least two trees."""
    estimator = _build_gbt_estimator(training, max_depth, step)
    estimator.setParams(
        maxIter=max_trees, validationIndicatorCol="watched", validationTol=0.001
    )
    cells = _pad_for_max_bins(training, training.cells).withColumn(
        "watched", col("fold").eqNullSafe(watched_fold)
    )
    model = MllibModel.fit(estimator, cells)
    return (
        model
        if model.fitted.getNumTrees >= 2
        else boosted_trees(training.without(watched_fold), 2, max_depth, step)
    )


def extra_trees(
    training: TrainingSet, n_trees: int = 32, max_depth: int = 10
) -> ExtraTrees:
    return fit_extra_trees(
        training.cells,
        training.space,
        n_trees,
        max_depth,
        _MIN_ROWS_PER_LEAF,
        training.seed,
    )


def linear(
    training: TrainingSet, penalty: float = 1e-5, lasso_share: float = 0.0
) -> Model:
    """Fit logistic or least-squares regression on one-hot encoded categories and standardised numeric features."""
    if (
        training.is_large
        and training.target.n_classes == 2
        and training.space.n_scaled <= MAX_TERMS
    ):
        return fit_logistic(
            training.rows,
            training.space,
            penalty,
            lasso_share,
            max_steps=60,
            tolerance=1e-5,
        )
    estimator_cls = (
        classification.LogisticRegression
        if training.target.n_classes
        else regression.LinearRegression
    )
    estimator = estimator_cls(
        featuresCol="scaled",
        regParam=penalty,
        elasticNetParam=lasso_share,
        tol=1e-5,
        maxIter=60,
    )
    scaled_df = training.space.with_scaled(training.rows)
    # If the label metadata declares two classes but the data contains only the first, MLlib always predicts the second.
    fitted = estimator.fit(
        training.for_mllib(scaled_df) if training.target.n_classes > 2 else scaled_df
    )
    return AdditiveModel.of(
        fitted, training.space.code_counts, training.target.n_classes
    )


def neural_net(
    training: TrainingSet, n_hidden: int = 12, max_passes: int = 50
) -> Model:
    """Fit a multilayer perceptron with one hidden layer."""
    n_classes = training.target.n_classes
    tolerance = 1e-6
    if training.is_large:
        return fit_network(
            training.rows,
            training.space,
            n_hidden,
            n_classes,
            max_passes,
            tolerance,
            training.seed,
        )
    layers = [training.space.n_scaled, n_hidden, n_classes]
    estimator = classification.MultilayerPerceptronClassifier(
        featuresCol="scaled",
        layers=layers,
        maxIter=max_passes,
        tol=tolerance,
        seed=training.seed,
    )
    return MllibModel.fit(
        estimator, training.for_mllib(training.space.with_scaled(training.rows))
    )


def _get_tree_params(training: TrainingSet) -> dict[str, Any]:
    n_bins = max(training.space.bin_counts)
    return {
        "featuresCol": "coded",
        "weightCol": "weight",
        "maxBins": n_bins,
        "seed": training.seed,
    }


def _pad_for_max_bins(training: TrainingSet, df: DataFrame) -> DataFrame:
    """Pad small inputs with zero-weight rows, since MLlib rejects a feature with more categories than there are rows."""
    n_codes = max(training.space.code_counts, default=0)
    if df.limit(n_codes).count() < n_codes:
        zero_bins = f"array_repeat(0, {len(training.space.features)}) AS bins"
        padding_df = df.sparkSession.range(n_codes, numPartitions=1).selectExpr(
            zero_bins, "0D AS label", "0 AS weight"
        )
        df = df.unionByName(padding_df, allowMissingColumns=True)
    return training.for_mllib(training.space.with_coded(df))


def _build_gbt_estimator(
    training: TrainingSet, max_depth: int, step: float
) -> Estimator:
    estimator_cls = (
        classification.GBTClassifier
        if training.target.n_classes
        else regression.GBTRegressor
    )
    return estimator_cls(
        maxDepth=max_depth, stepSize=step, **_get_tree_params(training)
    )


class ModelFamily(NamedTuple):
    fit: Callable[..., Model]
    problem_types: Sequence[str]


MODEL_FAMILIES = {
    "boosted_trees": ModelFamily(boosted_trees, (BINARY, REGRESSION)),
    "forest": ModelFamily(forest, PROBLEM_TYPES),
    "extra_trees": ModelFamily(extra_trees, (BINARY, REGRESSION)),
    "linear": ModelFamily(linear, PROBLEM_TYPES),
    "neural_net": ModelFamily(neural_net, (BINARY, MULTICLASS)),
}
