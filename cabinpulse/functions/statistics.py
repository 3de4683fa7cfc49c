"""Aggregate expressions that handle empty, constant and single-class input."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_repeat,
    coalesce,
    covar_pop,
    exp,
    expr,
    lit,
    log,
    nanvl,
    size,
    stddev_pop,
    transform,
    try_divide,
    when,
    zip_with,
)

CONFUSION_COUNTS = ("true_pos", "false_pos", "false_neg", "true_neg")

# Lower bound that keeps log loss finite when a model assigns zero probability to the true class.
MIN_PROBABILITY = 1e-15


def count_where(condition: Column, weight: Column) -> Column:
    """Return the weighted count of rows that match the condition."""
    return coalesce(F.sum(when(condition, weight)), lit(0))


def confusion_counts(label: Column, prediction: Column, weight: Column) -> list[Column]:
    """Return the four ``CONFUSION_COUNTS`` aggregates, with label 1 as the positive class."""
    actual, predicted = label == 1, prediction == 1
    conditions = (
        actual & predicted,
        ~actual & predicted,
        actual & ~predicted,
        ~actual & ~predicted,
    )
    return [
        count_where(condition, weight).alias(name)
        for name, condition in zip(CONFUSION_COUNTS, conditions)
    ]


def confusion_total() -> Column:
    """Return the total sample count from a row of confusion counts."""
    return expr(" + ".join(CONFUSION_COUNTS))


def accuracy() -> Column:
    """Compute accuracy from a row of confusion counts, or null if there are no samples."""
    return try_divide(expr("true_pos + true_neg"), confusion_total())


def f1() -> Column:
    """Compute F1 for label 1 from a row of confusion counts, or 0 if there are no actual or predicted positives."""
    return expr(
        "coalesce(try_divide(2 * true_pos, 2 * true_pos + false_pos + false_neg), 0D)"
    )


def log_loss(label: Column, probability: Column) -> Column:
    """Compute the per-sample negative log-likelihood."""
    likelihood = when(label == 1, probability).otherwise(1 - probability)
    return -log(
        when(likelihood < MIN_PROBABILITY, MIN_PROBABILITY).otherwise(likelihood)
    )


def correlation(left: Column, right: Column) -> Column:
    """Compute Pearson correlation over pairwise complete rows, or null if either column is constant on them.

    The built-in ``corr`` fails on a constant column in ANSI mode. Floating-point error can give such a
    column a small nonzero variance, so it is detected by comparing its min and max.
    """
    x = when(right.isNotNull(), left)
    y = when(left.isNotNull(), right)
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(
        both_vary, try_divide(covar_pop(left, right), stddev_pop(x) * stddev_pop(y))
    )


def softmax(logits: Column) -> Column:
    """Convert an array of logits to probabilities that sum to 1."""

    def map_with_agg(
        values: Column,
        agg_fn: Callable[[Column], Column],
        map_fn: Callable[..., Column],
    ) -> Column:
        # Bind the array to a lambda argument so Spark does not recompute it for every reference.
        def map_elements(array: Column) -> Column:
            return zip_with(array, array_repeat(agg_fn(array), size(array)), map_fn)

        return transform(F.array(values), map_elements)[0]

    exps = map_with_agg(
        logits,
        array_max,
        lambda logit, max_logit: nanvl(exp(logit - max_logit), lit(1.0)),
    )
    return map_with_agg(
        exps,
        lambda arr: aggregate(arr, lit(0.0), lambda a, b: a + b),
        lambda x, total: x / total,
    )
