"""Linear and logistic regression models, fitted with MLlib and scored with native column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, lit, transform

from cabinpulse.functions.columns import (
    array_literal,
    is_complete,
    nan_to_null,
    weighted_sum,
)
from cabinpulse.functions.statistics import softmax
from cabinpulse.models.targets import Target
from cabinpulse.schema import FEATURES, LABEL, NUMERIC_FEATURES
from cabinpulse.scratch import cached
from cabinpulse.sizing import collect_single_record

# Categories that get an indicator variable. All other values, including null, form each feature's reference level.
INDICATORS = (
    ("gender", "Male"),
    ("customer_type", "Returning"),
    ("type_of_travel", "Personal"),
    ("travel_class", "Economy"),
    ("travel_class", "Economy Plus"),
)
INTERPRETABLE_TERMS = (
    *NUMERIC_FEATURES,
    *[f"int({feature} <=> '{category}')" for feature, category in INDICATORS],
)


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one coefficient per term, where each term is a SQL expression."""

    intercept: float
    coefficients: dict[str, float]
    logistic: bool

    def score(self, df: DataFrame, name: str = "probability") -> DataFrame:
        margin = self.intercept + weighted_sum(
            self.coefficients, self.coefficients.values()
        )
        return df.withColumn(name, 1 / (1 + exp(-margin)) if self.logistic else margin)


@dataclass(frozen=True)
class AdditiveModel:
    """A linear model over ``bins`` and ``numbers``. Category effects are looked up by code to support any cardinality.

    Each list field has one entry per output: one per class for multiclass models, otherwise just one.
    """

    intercepts: list[float]
    effects: list[list[list[float]]]
    slopes: list[list[float]]
    logistic: bool

    @classmethod
    def of(
        cls, fitted_model: Transformer, code_counts: Sequence[int], n_classes: int
    ) -> AdditiveModel:
        """Convert an MLlib model fitted on the ``scaled`` vector. Unseen categories get a zero coefficient."""
        if n_classes:
            intercepts, matrix = (
                fitted_model.interceptVector.toArray().tolist(),
                fitted_model.coefficientMatrix.toArray(),
            )
        else:
            intercepts, matrix = [
                fitted_model.intercept
            ], fitted_model.coefficients.toArray()[None]
        coef_groups = [
            np.split(row, np.cumsum(np.subtract(code_counts, 1), dtype=int))
            for row in matrix
        ]
        effects = [
            [[*coefs.tolist(), 0.0] for coefs in categorical_coefs]
            for *categorical_coefs, _ in coef_groups
        ]
        return cls(
            intercepts,
            effects,
            [numeric_coefs.tolist() for *_, numeric_coefs in coef_groups],
            n_classes > 0,
        )

    def score(self, df: DataFrame, name: str = "probability") -> DataFrame:
        effects = array_literal(self.effects, "array<array<double>>")
        slopes = array_literal(self.slopes, "array<double>")

        def compute_margin(intercept: Column, output_index: Column) -> Column:
            categorical_terms = [
                effects[output_index][index][col("bins")[index]]
                for index in range(len(self.effects[0]))
            ]
            numeric_terms = [
                slopes[output_index][index] * col("numbers")[index]
                for index in range(len(self.slopes[0]))
            ]
            return sum(categorical_terms + numeric_terms, intercept)

        if len(self.intercepts) == 1:
            margin = compute_margin(lit(self.intercepts[0]), lit(0))
            return df.withColumn(
                name, 1 / (1 + exp(-margin)) if self.logistic else margin
            )
        return df.withColumn(
            name,
            softmax(
                transform(array_literal(self.intercepts, "double"), compute_margin)
            ),
        )


def fit_ridge(train_df: DataFrame, terms: Sequence[str], logistic: bool) -> LinearModel:
    """Fit ``label`` with sample weights from ``weight``. A small L2 penalty stabilises collinear and rare terms."""
    estimator = (LogisticRegression if logistic else LinearRegression)(
        weightCol="weight", regParam=1e-4, tol=1e-5
    )
    return _fit_linear_model(estimator, train_df, terms, logistic)


def drop_missing_numeric_rows(df: DataFrame) -> DataFrame:
    return nan_to_null(df).filter(is_complete(NUMERIC_FEATURES))


def fit_maximum_likelihood(train_df: DataFrame, target: str = LABEL) -> LinearModel:
    """Fit an unpenalised logistic regression on ``INTERPRETABLE_TERMS``, using rows with all four numeric features.

    Newton's method reaches full precision in about six passes, where L-BFGS would need dozens. Constant
    terms are dropped because they carry no information and would make the system singular.
    """
    with cached(
        drop_missing_numeric_rows(Target(target).labelled(train_df)).select(
            "label", *FEATURES
        )
    ) as complete_df:
        checks = ", ".join(f"min({term}) < max({term})" for term in INTERPRETABLE_TERMS)
        variance_flags = collect_single_record(
            complete_df.selectExpr(f"array({checks}) AS varies")
        )["varies"]
        terms = [
            term
            for term, has_variance in zip(INTERPRETABLE_TERMS, variance_flags)
            if has_variance
        ]
        if not terms:
            raise ValueError(
                "There are no complete training rows that differ in any term"
            )
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=0.0, tol=1e-8, maxIter=50
        )
        return _fit_linear_model(estimator, complete_df, terms, logistic=True)


def _fit_linear_model(
    estimator: Estimator, train_df: DataFrame, terms: Sequence[str], logistic: bool
) -> LinearModel:
    feature_array = expr(f"array({', '.join(f'double({term})' for term in terms)})")
    fitted_model = estimator.fit(
        train_df.withColumn("features", array_to_vector(feature_array))
    )
    return LinearModel(
        fitted_model.intercept,
        dict(zip(terms, fitted_model.coefficients.toArray().tolist())),
        logistic,
    )
