"""Queries that profile the raw table. Duplicate rows are included unless a query states otherwise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc
from pyspark.sql.types import StructType

from cabinpulse.config import SEED
from cabinpulse.functions.columns import numeric_columns, text_columns
from cabinpulse.jobs.profiling import N_SAMPLE_ROWS
from cabinpulse.operators import profile, sampling, segments
from cabinpulse.operators.drift import compute_drift_scores
from cabinpulse.operators.prepare import (
    deduplicate_rows,
    deduplicate_surveys,
    filter_valid_labels,
    with_label,
)
from cabinpulse.schema import MEASURES, RATINGS, CATEGORICAL_FEATURES
from cabinpulse.sources.tables import read_table

SEGMENT = ("travel_class", "type_of_travel", "customer_type")


def profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric column.

    A missing table is treated as having an empty schema.
    """
    surveys_df = read_table(spark, data_dir, "surveys", if_absent=StructType())
    return profile.describe(surveys_df, numeric_columns(surveys_df))


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric column in a single pass, using approximate quartiles with a rank error below 0.1%."""
    surveys_df = read_table(spark, data_dir, "surveys")
    return profile.approx_describe(surveys_df, numeric_columns(surveys_df))


def column_missing_and_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of missing and distinct values for every column."""
    return profile.count_missing_and_distinct(read_table(spark, data_dir, "surveys"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count to within about 1%, without shuffling the values."""
    return profile.approx_distinct(read_table(spark, data_dir, "surveys"))


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of each raw value in every string column, exposing inconsistent spellings."""
    surveys_df = read_table(spark, data_dir, "surveys")
    return profile.compute_category_frequencies(surveys_df, text_columns(surveys_df))


def numeric_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram per numeric column except the ID: one bin per value, or 30 bins above 50 distinct values."""
    responses_df = read_table(spark, data_dir, "surveys").drop("survey_id")
    return profile.compute_histograms(responses_df, numeric_columns(responses_df))


def preview_first_rows(
    spark: SparkSession, data_dir: str, size: int = N_SAMPLE_ROWS
) -> DataFrame:
    """Return the rows with the lowest IDs in a deterministic order, independent of file layout."""
    return sampling.get_top_rows(read_table(spark, data_dir, "surveys"), size)


def uniform_sample(
    spark: SparkSession, data_dir: str, size: int = 500, seed: int = SEED
) -> DataFrame:
    """Draw a reproducible sample of an exact size, without replacement."""
    return sampling.uniform_sample(read_table(spark, data_dir, "surveys"), size, seed)


def satisfaction_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, then compute satisfaction rate and mean delay by cabin class, travel purpose and customer type."""
    surveys_df = filter_valid_labels(read_table(spark, data_dir, "surveys"))
    return segments.aggregate_satisfaction(
        with_label(deduplicate_surveys(surveys_df)), SEGMENT
    )


def route_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, then compute the mean, exact quartiles and maximum of arrival delay per route.

    Flight distance is used as a proxy for the route.
    """
    return segments.compute_delay_profile(
        deduplicate_surveys(read_table(spark, data_dir, "surveys")), "flight_distance"
    )


def rating_label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, then compute each numeric column's correlation with the label.

    This shows the label leakage that justifies dropping the rating columns.
    """
    surveys_df = filter_valid_labels(read_table(spark, data_dir, "surveys"))
    correlations_df = segments.compute_label_correlations(
        with_label(deduplicate_rows(surveys_df)),
        numeric_columns(surveys_df.drop("survey_id")),
    )
    return correlations_df.select(
        "column_name",
        col("column_name").isin(*RATINGS).alias("is_rating"),
        *correlations_df.columns[1:]
    )


def intake_drift_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score per-feature drift between each week's deliveries and the existing table; 1 means no drift."""
    week_start = trunc(col("arrived_at").cast("date"), "week")
    deliveries_df = read_table(spark, data_dir, "survey_intake").withColumn(
        "week_start", week_start
    )
    return compute_drift_scores(
        read_table(spark, data_dir, "surveys"),
        deliveries_df,
        "week_start",
        MEASURES,
        CATEGORICAL_FEATURES,
    )
