"""Queries that assign rows to splits and folds and encode categorical features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from cabinpulse.config import SEED, SplitParams
from cabinpulse.functions.columns import nan_to_null, require_columns
from cabinpulse.models.registry import ModelRegistry
from cabinpulse.operators import encoding, prepare, split
from cabinpulse.operators.segments import compute_label_balance
from cabinpulse.schema import FEATURES, LABEL, ROW_ID, SPLIT, CATEGORICAL_FEATURES
from cabinpulse.scratch import staged
from cabinpulse.sources.tables import read_table
from cabinpulse.workspace import Workspace


def stratified_split_rows(
    spark: SparkSession, data_dir: str, params: SplitParams = SplitParams()
) -> DataFrame:
    """Assign each distinct labelled raw row to a reproducible random split, with exact split sizes per label."""
    surveys_df = read_table(spark, data_dir, "surveys")
    require_columns(surveys_df, [LABEL], "Target column")
    deduplicated_df = prepare.deduplicate_surveys_with_counts(
        prepare.filter_valid_labels(surveys_df)
    )
    labelled_df = prepare.with_label(deduplicated_df.select("survey_id", LABEL, ROW_ID))
    return split.stratified_split(staged(labelled_df), LABEL, ROW_ID, params).drop(
        ROW_ID
    )


def approx_stable_split(
    spark: SparkSession, data_dir: str, params: SplitParams = SplitParams()
) -> DataFrame:
    """Assign each intake survey ID to a split that stays stable as new data arrives. Split sizes are approximate."""
    survey_ids_df = (
        read_table(spark, data_dir, "survey_intake")
        .groupBy("survey_id")
        .agg(count("*").alias("n_deliveries"))
    )
    return survey_ids_df.withColumn(
        SPLIT, split.stable_split_name(col("survey_id"), params)
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, n_folds: int = 8, seed: int = SEED
) -> DataFrame:
    """Assign each training row to a fold for bagging. Fold sizes and label counts differ by at most one row."""
    train_df = split.filter_split(read_table(spark, data_dir, "model_inputs"), "train")
    return split.stratified_folds(
        train_df.select(ROW_ID, LABEL), LABEL, ROW_ID, n_folds, seed
    )


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and label distribution of each stored split to verify stratification."""
    return compute_label_balance(read_table(spark, data_dir, "model_inputs"))


def fit_category_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit integer category codes on the training split and write them so other tables can be encoded consistently."""
    train_df = split.filter_split(read_table(spark, data_dir, "model_inputs"), "train")
    return Workspace.at(spark, output_dir).write(
        "category_codes", encoding.fit_codes(train_df, CATEGORICAL_FEATURES)
    )


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all three splits with category codes fitted on the training split only. Unseen categories map to -1."""
    inputs_df = nan_to_null(read_table(spark, data_dir, "model_inputs"))
    codes_df = encoding.fit_codes(
        split.filter_split(inputs_df, "train"), CATEGORICAL_FEATURES
    )
    return encoding.encode_categories(inputs_df, codes_df, CATEGORICAL_FEATURES).select(
        ROW_ID, SPLIT, *FEATURES, LABEL
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intake categories that the current model has never seen, a sign that it needs retraining."""
    registry = ModelRegistry(spark, data_dir)
    codes_df = registry.codes(registry.newest_save())
    return encoding.find_unseen_categories(
        read_table(spark, data_dir, "survey_intake"), codes_df, CATEGORICAL_FEATURES
    )
