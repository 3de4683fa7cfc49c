"""Data drift between groups of new rows (e.g. weekly) and a reference table. Identical distributions score 1.

Each group is evaluated only at its own values, which avoids a cross product of groups and reference values.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from cabinpulse.concurrency import run_in_parallel
from cabinpulse.operators.ordering import with_running_totals
from cabinpulse.operators.reshape import value_counts
from cabinpulse.schema import DOUBLE, TEXT
from cabinpulse.scratch import checkpoint

_NOT_NULL_FILTER = "value IS NOT NULL"


def compute_drift_scores(
    stored: DataFrame,
    new: DataFrame,
    group: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Return one ``score`` per group and column where both sides have values, with the group's ``n_values``."""
    tasks = [
        partial(_compute_numeric_drift, stored, new, group, numeric_cols),
        partial(_compute_categorical_drift, stored, new, group, categorical_cols),
    ]
    numeric_df, categorical_df = run_in_parallel(stored.sparkSession, tasks)
    return numeric_df.unionByName(categorical_df)


def _compute_numeric_drift(
    stored: DataFrame, new: DataFrame, group: str, columns: Sequence[str]
) -> DataFrame:
    """Compute 1 minus the Kolmogorov-Smirnov distance. The largest CDF gap is at or just below a value in the group."""
    counts_df = value_counts(new, columns, DOUBLE, [group]).filter(_NOT_NULL_FILTER)
    cumulative_df = with_running_totals(
        counts_df, [group, "column_name"], ["value"], ["n"]
    )
    ref_counts_df = (
        value_counts(stored, columns, DOUBLE)
        .filter(_NOT_NULL_FILTER)
        .union(cumulative_df.selectExpr("column_name", "value", "0"))
        .groupBy("column_name", "value")
        .agg(F.sum("n").alias("n_stored"))
    )
    ref_cumulative_df = with_running_totals(
        ref_counts_df, ["column_name"], ["value"], ["n_stored"]
    ).filter("n_stored_total > 0")

    gap_at = "abs(n_upto / n_total - n_stored_upto / n_stored_total)"
    gap_below = (
        "abs((n_upto - n) / n_total - (n_stored_upto - n_stored) / n_stored_total)"
    )
    return (
        cumulative_df.join(ref_cumulative_df, ["column_name", "value"])
        .groupBy(group, "column_name")
        .agg(
            F.sum("n").alias("n_values"),
            expr(f"1 - max(greatest({gap_at}, {gap_below})) AS score"),
        )
    )


def _compute_categorical_drift(
    stored: DataFrame, new: DataFrame, group: str, columns: Sequence[str]
) -> DataFrame:
    """Compute 1 minus the total variation distance by summing the smaller of each category's two proportions."""
    counts_df = checkpoint(
        value_counts(new, columns, TEXT, [group]).filter(_NOT_NULL_FILTER)
    )
    ref_counts_df = checkpoint(
        value_counts(stored, columns, TEXT)
        .filter(_NOT_NULL_FILTER)
        .withColumnRenamed("n", "n_stored")
    )
    ref_totals_df = ref_counts_df.groupBy("column_name").agg(
        F.sum("n_stored").alias("n_stored_total")
    )
    totals_df = counts_df.groupBy(group, "column_name").agg(
        F.sum("n").alias("n_values")
    )
    return (
        counts_df.join(ref_counts_df, ["column_name", "value"], "left")
        .join(broadcast(ref_totals_df), "column_name")
        .join(totals_df, [group, "column_name"])
        .groupBy(group, "column_name", "n_values")
        .agg(
            expr(
                "least(sum(least(n / n_values, coalesce(n_stored, 0) / n_stored_total)), 1) AS score"
            )
        )
    )
