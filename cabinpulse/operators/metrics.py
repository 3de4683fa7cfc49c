"""Model evaluation metrics.

Most functions take a ``cases`` DataFrame with the ground truth in ``label`` and the predicted probability
or value in ``estimate``. An optional ``weight`` column gives the number of cases each row represents.
They return one row per group of ``keys``.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    desc,
    expr,
    get,
    lit,
    sqrt,
    struct,
    try_divide,
)

from cabinpulse.functions import statistics
from cabinpulse.functions.labels import predicted_label
from cabinpulse.operators.ordering import with_running_totals
from cabinpulse.operators.quantiles import exact_quantiles

Keys = Sequence[str]

# Leaderboards store these error metrics negated so that a higher score is always better.
ERROR_METRICS = (
    "root_mean_squared_error",
    "mean_absolute_error",
    "mean_squared_error",
    "median_absolute_error",
)


def classification_report(
    df: DataFrame, keys: Keys, label: Column, prediction: Column
) -> DataFrame:
    """Compute ``n_rows``, the confusion matrix counts, ``accuracy`` and the ``f1`` score for label 1."""
    counts = df.groupBy(*keys).agg(
        *statistics.confusion_counts(label, prediction, _get_weight_column(df))
    )
    return _with_classification_metrics(counts, keys)


def merge_reports(reports: DataFrame, keys: Keys) -> DataFrame:
    """Merge ``classification_report`` results by summing their counts and recomputing the metrics."""
    counts = reports.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in statistics.CONFUSION_COUNTS]
    )
    return _with_classification_metrics(counts, keys)


def report_at_half(cases: DataFrame, keys: Keys) -> DataFrame:
    """Compute the ``classification_report``, predicting 1 where the probability exceeds 0.5."""
    return classification_report(
        cases, keys, col("label"), predicted_label(col("estimate"))
    )


def class_report(cases: DataFrame, keys: Keys) -> DataFrame:
    """Compute ``n_rows`` and multiclass ``accuracy`` and ``log_loss`` from arrays of class probabilities."""
    is_correct = array_position("estimate", array_max("estimate")) - 1 == col("label")
    true_class_prob = coalesce(get("estimate", col("label").cast("int")), lit(0.0))
    weight = _get_weight_column(cases)
    n_rows = statistics.count_where(lit(True), weight)
    return cases.groupBy(*keys).agg(
        n_rows.alias("n_rows"),
        try_divide(statistics.count_where(is_correct, weight), n_rows).alias(
            "accuracy"
        ),
        try_divide(
            F.sum(statistics.log_loss(lit(1), true_class_prob) * weight), n_rows
        ).alias("log_loss"),
    )


def mean_errors(cases: DataFrame, keys: Keys) -> DataFrame:
    """Compute ``n_rows``, MAE, MSE, RMSE and log loss."""
    error = col("estimate") - col("label")
    weight = _get_weight_column(cases)
    n_rows = statistics.count_where(error.isNotNull(), weight)

    def weighted_mean(loss: Column) -> Column:
        return try_divide(F.sum(loss * weight), n_rows)

    return cases.groupBy(*keys).agg(
        n_rows.alias("n_rows"),
        weighted_mean(F.abs(error)).alias("mean_absolute_error"),
        weighted_mean(error * error).alias("mean_squared_error"),
        sqrt(weighted_mean(error * error)).alias("root_mean_squared_error"),
        weighted_mean(statistics.log_loss(col("label"), col("estimate"))).alias(
            "log_loss"
        ),
    )


def median_absolute_error(cases: DataFrame, keys: Keys) -> DataFrame:
    errors = cases.withColumns(
        {
            "value": F.abs(col("estimate") - col("label")),
            "weight": _get_weight_column(cases),
        }
    )
    medians = exact_quantiles(errors, keys, 2, weight="weight")
    return medians.select(*keys, col("knot_value").alias("median_absolute_error"))


def compute_threshold_curve(cases: DataFrame, keys: Keys) -> DataFrame:
    """Compute confusion matrix counts with each distinct estimate as the ``threshold``.

    Estimates at or above the threshold predict 1. ``n_pos`` and ``n_neg`` count the positive and
    negative cases whose estimate equals the threshold.
    """
    is_positive = col("label") == 1
    weight = _get_weight_column(cases)
    counts = (
        cases.filter("estimate IS NOT NULL")
        .groupBy(*keys, col("estimate").alias("threshold"))
        .agg(
            statistics.count_where(is_positive, weight).alias("n_pos"),
            statistics.count_where(~is_positive, weight).alias("n_neg"),
        )
    )
    return with_running_totals(
        counts, keys, [desc("threshold")], ["n_pos", "n_neg"]
    ).selectExpr(
        *keys,
        "threshold",
        "n_pos",
        "n_neg",
        "n_pos_upto AS true_pos",
        "n_neg_upto AS false_pos",
        "n_pos_total - n_pos_upto AS false_neg",
        "n_neg_total - n_neg_upto AS true_neg",
    )


def roc_auc(cases: DataFrame, keys: Keys) -> DataFrame:
    """Compute the exact ROC AUC, counting ties as 0.5. The AUC is null if either class is absent.

    Each positive case outranks the negatives below its threshold, so pairs are counted without a cross join.
    Also returns ``n_rows`` and ``log_loss``, which can be derived from the same curve.
    """
    n_rows = expr("sum(n_pos + n_neg)")
    auc = expr(
        "try_divide(sum(n_pos * (true_neg + n_neg / 2)), double(sum(n_pos)) * sum(n_neg))"
    )
    positive_loss, negative_loss = (
        statistics.log_loss(lit(label), col("threshold")) for label in (1, 0)
    )
    loss = F.sum(col("n_pos") * positive_loss + col("n_neg") * negative_loss) / n_rows
    curve = compute_threshold_curve(cases, keys)
    return curve.groupBy(*keys).agg(
        n_rows.alias("n_rows"), auc.alias("roc_auc"), loss.alias("log_loss")
    )


def find_best_threshold(cases: DataFrame, keys: Keys) -> DataFrame:
    """Return the threshold that maximises F1, with its counts. Ties go to the highest threshold."""
    candidate = struct(
        statistics.f1().alias("f1"), "threshold", *statistics.CONFUSION_COUNTS
    )
    best = (
        compute_threshold_curve(cases, keys)
        .groupBy(*keys)
        .agg(F.max(candidate).alias("best"))
        .select(*keys, "best.*")
    )
    return best.withColumn("n_rows", statistics.confusion_total())


def _get_weight_column(cases: DataFrame) -> Column:
    return col("weight") if "weight" in cases.columns else lit(1)


def _with_classification_metrics(counts: DataFrame, keys: Keys) -> DataFrame:
    return counts.select(
        *keys,
        statistics.confusion_total().alias("n_rows"),
        *statistics.CONFUSION_COUNTS,
        statistics.accuracy().alias("accuracy"),
        statistics.f1().alias("f1"),
    )


@dataclass(frozen=True)
class Metric:
    """A metric that a model search can optimise. ``compute`` returns it in a column named after the metric."""

    name: str
    compute: Callable[[DataFrame, Keys], DataFrame]
    sign: int
    needs_classes: bool

    def scores(self, cases: DataFrame, keys: Keys) -> DataFrame:
        """Return the keys and ``score`` for each group, negating the metric if lower values are better."""
        return self.compute(cases, keys).select(
            *keys, (col(self.name) * self.sign).alias("score")
        )

    def score(
        self, cases: DataFrame, precomputed: Mapping[str, float | None] | None = None
    ) -> float | None:
        """Return the score over all cases, skipping the scan if the metric is in ``precomputed``."""
        values = (
            precomputed
            if precomputed and self.name in precomputed
            else self.compute(cases, []).first()
        )
        return self.with_sign(values[self.name] if values else None)

    def with_sign(self, value: float | None) -> float | None:
        """Convert a metric value to a score, or a score back to a metric value."""
        return None if value is None else value * self.sign


METRICS = {
    metric.name: metric
    for metric in (
        Metric("f1", report_at_half, sign=1, needs_classes=True),
        Metric("accuracy", report_at_half, sign=1, needs_classes=True),
        Metric("roc_auc", roc_auc, sign=1, needs_classes=True),
        Metric("log_loss", mean_errors, sign=-1, needs_classes=True),
        Metric("root_mean_squared_error", mean_errors, sign=-1, needs_classes=False),
        Metric("mean_absolute_error", mean_errors, sign=-1, needs_classes=False),
        Metric("mean_squared_error", mean_errors, sign=-1, needs_classes=False),
        Metric(
            "median_absolute_error", median_absolute_error, sign=-1, needs_classes=False
        ),
    )
}

# Multiclass classification metrics.
CLASS_METRICS = {
    "accuracy": Metric("accuracy", class_report, sign=1, needs_classes=True),
    "log_loss": Metric("log_loss", class_report, sign=-1, needs_classes=True),
}
