"""Queries that fit one type of candidate model on the training set and score the validation set.

Each returns at least ``row_id``, the true label and the ``probability`` of label 1.
"""

from contextlib import AbstractContextManager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit

from cabinpulse.config import SearchParams
from cabinpulse.functions.columns import weighted_sum
from cabinpulse.functions.labels import predicted_label
from cabinpulse.models import families
from cabinpulse.models.ensembles import Blend, Model, predict_out_of_fold
from cabinpulse.models.features import repartition_by_bins
from cabinpulse.models.linear import fit_maximum_likelihood, drop_missing_numeric_rows
from cabinpulse.models.search import (
    STACKED_ENSEMBLE,
    WEIGHTED_ENSEMBLE,
    Preset,
    fit_bag,
    one_of_each,
    search_models,
)
from cabinpulse.models.serving import with_prediction
from cabinpulse.models.targets import Target
from cabinpulse.models.training_set import TrainingSet, training_set
from cabinpulse.operators.split import filter_split
from cabinpulse.schema import FEATURES, LABEL, ROW_ID, SPLIT
from cabinpulse.scratch import staged
from cabinpulse.sources.tables import read_table
from cabinpulse.workspace import Workspace

# Maps the three ensemble model families to their output column suffixes.
_BLENDED = {"forest": "forest", "boosted_trees": "boosted", "linear": "linear"}

# Disable the time limit because the weighted and stacked ensembles need all three families.
_UNTIMED = SearchParams(time_limit=None)


def logistic_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an unregularised logistic regression and score the rows that have all four numeric features."""
    train, val = _read_train_and_val(spark, data_dir)
    return _predict(drop_missing_numeric_rows(val), fit_maximum_likelihood(train)).drop(
        "prediction"
    )


def boosted_trees_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees with early stopping on a 20% holdout, and return predictions and the tree count."""
    train, val = _read_train_and_val(spark, data_dir)
    with _build_training_set(train, n_folds=5) as training:
        model = families.fit_boosted_trees_with_early_stopping(training, watched_fold=0)
    return _predict(training.space.encode(val), model).withColumn(
        "n_trees", lit(model.fitted.getNumTrees)
    )


def extra_trees_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions from extremely randomised trees, whose nodes choose among a few random split thresholds."""
    train, val = _read_train_and_val(spark, data_dir)
    with _build_training_set(train) as training:
        return _predict(training.space.encode(val), families.extra_trees(training))


def neural_net_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions from a feed-forward network with one hidden layer."""
    train, val = _read_train_and_val(spark, data_dir)
    with _build_training_set(train) as training:
        return _predict(training.space.encode(val), families.neural_net(training))


def bagged_forest(spark: SparkSession, data_dir: str, n_folds: int = 8) -> DataFrame:
    """Fit one forest per fold. Training rows are scored out-of-fold, and validation rows by averaging all forests."""
    train, val = _read_train_and_val(spark, data_dir)
    columns = (ROW_ID, SPLIT, LABEL, "fold", "probability")
    with _build_training_set(train, n_folds) as training:
        bagged_model = fit_bag(training, *one_of_each("forest"), n_folds)
        oof_df = predict_out_of_fold(
            training.space.with_coded(repartition_by_bins(training.rows)),
            {"probability": bagged_model},
        )
        # Materialise while the training rows are still cached; otherwise every fold would re-bin all of them.
        oof_df = staged(
            oof_df.withColumns(
                {SPLIT: lit("train"), LABEL: col("label").cast("int")}
            ).select(*columns)
        )
    averaged_df = bagged_model.score(
        training.space.with_coded(repartition_by_bins(training.space.with_bins(val))),
        "probability",
    )
    combined_df = oof_df.union(
        averaged_df.withColumn("fold", lit(None).cast("int")).select(*columns)
    )
    return combined_df.withColumn("prediction", predicted_label(col("probability")))


def weighted_ensemble_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a weighted ensemble of a forest, boosted trees and a linear model.

    Returns its predictions with each member's probability and weight. The weights are optimised for F1
    on training rows held out from all three fits.
    """
    train, val = _read_train_and_val(spark, data_dir)
    search = search_models(
        train, FEATURES, LABEL, _UNTIMED, Preset(one_of_each(*_BLENDED))
    )
    predictor = search.predictor(WEIGHTED_ENSEMBLE)
    members = {family: search.candidates[family].model for family in _BLENDED}
    ensemble = Blend(members, dict.fromkeys(members, 0.0) | predictor.model.weights)
    replace(predictor, model=ensemble).save(
        spark, Workspace.at(spark, output_dir).path(f"models/{WEIGHTED_ENSEMBLE}")
    )

    weights = {suffix: ensemble.weights[family] for family, suffix in _BLENDED.items()}
    val = search.space.encode(val)
    for family, suffix in _BLENDED.items():
        val = members[family].score(val, f"p_{suffix}")
    probability_columns = [f"p_{suffix}" for suffix in weights]
    blended_df = val.select(
        ROW_ID,
        LABEL,
        *probability_columns,
        *[lit(weight).alias(f"w_{suffix}") for suffix, weight in weights.items()],
        least(weighted_sum(probability_columns, weights.values()), lit(1.0)).alias(
            "probability"
        ),
    )
    return blended_df.withColumn("prediction", predicted_label(col("probability")))


def stacked_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions from a logistic regression fitted on the out-of-fold probabilities of three model families."""
    train, val = _read_train_and_val(spark, data_dir)
    preset = Preset(
        one_of_each(*_BLENDED), n_folds=3, bagged=True, blended=False, stacked=True
    )
    return _predict(
        val,
        search_models(train, FEATURES, LABEL, _UNTIMED, preset).predictor(
            STACKED_ENSEMBLE
        ),
    )


def _read_train_and_val(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    splits_df = read_table(spark, data_dir, "model_inputs")
    return filter_split(splits_df, "train"), filter_split(splits_df, "val")


def _build_training_set(
    train: DataFrame, n_folds: int = 1
) -> AbstractContextManager[TrainingSet]:
    return training_set(train, FEATURES, Target(LABEL), n_folds, SearchParams())


def _predict(val: DataFrame, model: Model) -> DataFrame:
    return with_prediction(val, model).select(
        ROW_ID, LABEL, "probability", "prediction"
    )
