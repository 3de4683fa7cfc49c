"""Empirical marginal distributions, represented as mappings between column values and CDF intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc

from cabinpulse.operators.ordering import with_running_totals
from cabinpulse.operators.quantiles import quantiles_from_counts
from cabinpulse.operators.reshape import value_counts
from cabinpulse.schema import DOUBLE, TEXT

# Each numeric column is summarized by its quantiles at 0, 1/1000, ..., 1.
N_PARTS = 1000

_INTERVAL_EXPRS = ("(n_upto - n) / n_total AS low", "n_upto / n_total AS high")


def compute_numeric_intervals(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each non-null value's count ``n`` and CDF interval ``[low, high]``, accumulated in ascending order."""
    counts = value_counts(df, columns, DOUBLE).selectExpr(
        "column_name",
        "value",
        "if(value IS NULL, 0, n) AS n",
        "if(value IS NULL, n, 0) AS n_missing",
    )
    cumulative = with_running_totals(
        counts, ["column_name"], ["value"], ["n", "n_missing"]
    ).filter("value IS NOT NULL")
    return cumulative.selectExpr(
        "*",
        *_INTERVAL_EXPRS,
        "n_missing_total / (n_missing_total + n_total) AS missing_share"
    )


def knots(intervals: DataFrame) -> DataFrame:
    """Return each column's exact quantile knots and null fraction from ``compute_numeric_intervals`` output."""
    quantiles = quantiles_from_counts(
        intervals, ["column_name", "missing_share"], N_PARTS
    )
    return quantiles.select("column_name", "knot", "knot_value", "missing_share")


def compute_category_intervals(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each category's CDF interval, most frequent first. Values are cast to string and null is a category."""
    counts = value_counts(df, columns, TEXT)
    cumulative = with_running_totals(
        counts, ["column_name"], [desc("n"), asc_nulls_last("value")], ["n"]
    )
    return cumulative.selectExpr("column_name", "value", "n", *_INTERVAL_EXPRS)
