"""Ensemble models: k-fold bagging, weighted averaging and stacking."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, transform
from pyspark.sql.types import ArrayType


class Model(Protocol):
    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the model's prediction for each row as ``output_col``, without a shuffle."""


def _add_prediction_columns(
    df: DataFrame, models: Sequence[Model], prefix: str
) -> tuple[DataFrame, list[str]]:
    pred_cols = [f"_{prefix}_{index}" for index in range(len(models))]
    for col, model in zip(pred_cols, models):
        df = model.score(df, col)
    return df, pred_cols


@dataclass(frozen=True)
class Bag:
    """Average of members, where member k was fitted without fold k. A single member means fold 0 is a plain holdout."""

    members: Sequence[Model]

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        scored_df, pred_cols = _add_prediction_columns(df, self.members, output_col)
        if isinstance(scored_df.schema[pred_cols[0]].dataType, ArrayType):
            mean = transform(
                pred_cols[0],
                lambda _, i: sum(F.col(col)[i] for col in pred_cols) / len(pred_cols),
            )
        else:
            mean = sum(map(F.col, pred_cols)) / len(pred_cols)
        return scored_df.withColumn(output_col, mean).drop(*pred_cols)


def predict_out_of_fold(df: DataFrame, ensembles: Mapping[str, Bag]) -> DataFrame:
    """Return the held-out rows with one column per ensemble, predicted by the member fitted without their ``fold``."""
    fold_dfs = []
    for fold, members in enumerate(
        zip(*[ensemble.members for ensemble in ensembles.values()])
    ):
        fold_df = df.filter(F.col("fold") == fold)
        for name, member in zip(ensembles, members):
            fold_df = member.score(fold_df, name)
        fold_dfs.append(fold_df)
    return reduce(DataFrame.union, fold_dfs)


@dataclass(frozen=True)
class Blend:
    """Weighted average of member predictions. The weights are non-negative and sum to 1."""

    members: Mapping[str, Model]
    weights: Mapping[str, float]

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        active = [member for member, weight in self.weights.items() if weight > 0]
        scored_df, pred_cols = _add_prediction_columns(
            df, [self.members[member] for member in active], output_col
        )
        weighted_sum = sum(
            F.col(col) * self.weights[member] for member, col in zip(active, pred_cols)
        )
        return scored_df.withColumn(output_col, weighted_sum).drop(*pred_cols)


@dataclass(frozen=True)
class Stack:
    """Stacked ensemble whose meta-model reads the base models' predictions from the ``first_level`` array column."""

    members: Sequence[Model]
    top: Model

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        scored_df, pred_cols = _add_prediction_columns(
            df, self.members, f"{output_col}_first"
        )
        return self.top.score(
            with_base_predictions(scored_df, pred_cols), output_col
        ).drop("first_level", *pred_cols)


def with_base_predictions(df: DataFrame, pred_cols: Sequence[str]) -> DataFrame:
    return df.withColumn("first_level", array(*pred_cols))
