"""Prediction targets for model search: problem type detection and label encoding."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    bool_and,
    col,
    count,
    greatest,
    when,
)
from pyspark.sql.types import DoubleType, FloatType

from cabinpulse.functions.columns import (
    columns_of_type,
    array_literal,
    named,
    numeric_columns,
    require_columns,
)
from cabinpulse.functions.labels import predicted_label
from cabinpulse.operators.reshape import value_counts, fill_missing_column_summaries
from cabinpulse.schema import TEXT
from cabinpulse.sizing import collect_at_most, collect_single_record

BINARY, MULTICLASS, REGRESSION = PROBLEM_TYPES = ("binary", "multiclass", "regression")

# Integer values are treated as classes up to this cardinality, provided there are enough rows per class.
_MAX_NUMERIC_CLASSES = 1_000

# Models store every node and coefficient once per class, so a search fails above this many classes.
MAX_TARGET_CLASSES = 100_000


def detect_problem_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's ``n_values``, ``n_distinct`` and ``problem_type``, ignoring missing and infinite values."""
    counts_df = value_counts(
        df.select(*[_finite_or_null(df, name) for name in columns]), columns, TEXT
    ).dropna()
    number = col("value").try_cast("double")
    summary_df = counts_df.groupBy("column_name").agg(
        F.sum("n").alias("n_values"),
        count("*").alias("n_distinct"),
        bool_and(number % 1 == 0).alias("whole"),
    )
    n_values = col("n_values")
    n_distinct = col("n_distinct")
    rows_per_class = when(n_values <= 1000, 10).otherwise(20)
    is_categorical = (
        col("whole")
        & (n_distinct <= _MAX_NUMERIC_CLASSES)
        & (n_distinct * rows_per_class <= n_values)
    )
    problem_type = (
        when(n_distinct < 2, None)
        .when(n_distinct == 2, BINARY)
        .when(
            ~col("column_name").isin(numeric_columns(df)) | is_categorical, MULTICLASS
        )
        .otherwise(REGRESSION)
    )
    full_summary_df = fill_missing_column_summaries(
        summary_df, columns, counts=["n_values", "n_distinct"]
    )
    return full_summary_df.select(
        "column_name", "n_values", "n_distinct", problem_type.alias("problem_type")
    )


@dataclass(frozen=True)
class Target:
    """A column to predict. ``classes`` holds its sorted values as strings; if unset, the value itself is the label."""

    name: str
    problem_type: str = BINARY
    classes: Sequence[str] | None = None

    @classmethod
    def of(
        cls, train_df: DataFrame, name: str, problem_type: str | None = None
    ) -> Target:
        """Infer the classes and, if not specified, the problem type from the training data."""
        require_columns(train_df, [name], "Target column")
        problem_type = (
            problem_type
            or collect_single_record(detect_problem_types(train_df, [name]))[
                "problem_type"
            ]
        )
        if problem_type is None:
            raise ValueError(
                f"The target '{name}' has fewer than two different values in the training rows"
            )
        if problem_type not in PROBLEM_TYPES:
            raise ValueError(
                f"Unknown problem type '{problem_type}'; choose from {PROBLEM_TYPES}"
            )
        if problem_type == REGRESSION:
            return cls(name, problem_type)
        values_df = (
            train_df.select(_finite_or_null(train_df, name).alias("value"))
            .dropna()
            .distinct()
        )
        classes = collect_at_most(
            values_df.selectExpr("value", "string(value) AS text"),
            MAX_TARGET_CLASSES,
            "classes",
        )
        if problem_type == BINARY and classes.num_rows != 2:
            raise ValueError(
                f"The target '{name}' has {classes.num_rows} different values, so it is not binary"
            )
        return cls(name, problem_type, classes.sort_by("value")["text"].to_pylist())

    @property
    def n_classes(self) -> int:
        return (
            0
            if self.problem_type == REGRESSION
            else len(self.classes) if self.classes else 2
        )

    def labelled(self, df: DataFrame) -> DataFrame:
        """Drop rows with a missing target and add ``label`` as a double. Unseen classes get index ``len(classes)``."""
        require_columns(df, [self.name], "Target column")
        value = _finite_or_null(df, self.name)
        valid_df = df.filter(value.isNotNull())
        if not self.classes:
            return valid_df.withColumn("label", value.cast("double"))
        indexer = StringIndexerModel.from_labels(
            list(self.classes), "_class", "label", "keep"
        )
        # Clear the indexer's metadata, which would make MLlib count an extra class for unseen values.
        indexed_df = indexer.transform(
            valid_df.withColumn("_class", value.cast("string")).drop("label")
        )
        return indexed_df.drop("_class").withMetadata("label", {})

    def outcome(self, estimate: Column) -> dict[str, Column]:
        """Convert model output to a ``prediction``. For classification, return the class name and its ``probability``."""
        if self.problem_type == REGRESSION:
            return {"prediction": estimate}
        if self.problem_type == BINARY:
            class_index = predicted_label(estimate)
            probability = greatest(estimate, 1 - estimate)
        else:
            class_index = array_position(estimate, array_max(estimate)) - 1
            probability = array_max(estimate)
        class_names = array_literal(self.classes or ["0", "1"], "string")
        return {
            "prediction": class_names[class_index.cast("int")],
            "probability": probability,
        }


def _finite_or_null(df: DataFrame, name: str) -> Column:
    """Return the column with NaN and infinities replaced by null, and -0.0 by 0.0."""
    if name in columns_of_type(df, DoubleType, FloatType):
        return when(F.abs(named(name)) < math.inf, named(name) + 0.0).alias(name)
    return named(name)
