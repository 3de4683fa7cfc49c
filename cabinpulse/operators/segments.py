"""Satisfaction, delay and label distribution statistics by passenger segment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, when

from cabinpulse.functions.columns import is_complete, nan_to_null
from cabinpulse.functions.statistics import correlation
from cabinpulse.operators.quantiles import QUARTILES, exact_quartiles
from cabinpulse.operators.reshape import (
    melt_with_column_index,
    fill_missing_column_summaries,
)
from cabinpulse.schema import DOUBLE, FEATURES, LABEL, SPLIT
from cabinpulse.scratch import checkpoint


def aggregate_satisfaction(
    labelled_df: DataFrame, segment_columns: Sequence[str]
) -> DataFrame:
    """Compute the row count, satisfaction rate and mean non-null arrival delay per segment."""
    return labelled_df.groupBy(*segment_columns).agg(
        count("*").alias("n_rows"),
        F.sum(LABEL).alias("n_satisfied"),
        avg(LABEL).alias("satisfied_share"),
        avg("arrival_delay").alias("mean_arrival_delay"),
    )


def compute_delay_profile(
    surveys_df: DataFrame, key: str, delay_column: str = "arrival_delay"
) -> DataFrame:
    """Compute the mean, exact quartiles and maximum of a delay column per ``key``, including the null key.

    All statistics are derived from counts pre-aggregated by key and delay, so skewed keys add no extra cost.
    """
    counts_df = checkpoint(
        nan_to_null(surveys_df)
        .groupBy(key, col(delay_column).alias("value"))
        .agg(count("*").alias("n"))
    )
    summary_df = counts_df.groupBy(key).agg(
        F.sum("n").alias("n_rows"),
        expr("sum(if(value IS NULL, n, 0)) AS n_missing"),
        expr("sum(value * n) / sum(n) FILTER (WHERE value IS NOT NULL) AS mean_delay"),
        F.max("value").alias("max_delay"),
    )
    quartiles_df = exact_quartiles(counts_df, [key], weight="n").withColumnRenamed(
        key, "_key"
    )
    joined_df = summary_df.join(quartiles_df, col(key).eqNullSafe(col("_key")), "left")
    return joined_df.select(
        key, "n_rows", "n_missing", "mean_delay", *QUARTILES, "max_delay"
    )


def compute_label_correlations(
    labelled_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's per-label means and correlation with the label, ignoring missing values."""
    value, label = col("value"), col(LABEL)
    summary_df = (
        melt_with_column_index(labelled_df, columns, DOUBLE, keep=[LABEL])
        .filter(value.isNotNull())
        .groupBy("column_no")
        .agg(
            count("*").alias("n_rows"),
            avg(when(label == 1, value)).alias("mean_satisfied"),
            avg(when(label == 0, value)).alias("mean_other"),
            correlation(value, label).alias("correlation"),
        )
    )
    return fill_missing_column_summaries(summary_df, columns, counts=["n_rows"])


def compute_label_balance(splits_df: DataFrame) -> DataFrame:
    """Count rows per split and label, with each count's share of the split total and of the label total."""
    counts_df = (
        nan_to_null(splits_df)
        .groupBy(SPLIT, LABEL)
        .agg(
            count("*").alias("n_rows"),
            count_if(is_complete(FEATURES)).alias("n_complete"),
        )
    )
    return counts_df.withColumns(
        {
            "share_of_split": col("n_rows")
            / F.sum("n_rows").over(Window.partitionBy(SPLIT)),
            "share_of_label": col("n_rows")
            / F.sum("n_rows").over(Window.partitionBy(LABEL)),
        }
    )
