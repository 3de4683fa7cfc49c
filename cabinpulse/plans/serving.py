"""Queries over the prediction service's requests, saved models and predictions.

Duplicate requests in the log are counted once. The current model is the latest saved version.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cabinpulse.jobs import scoring
from cabinpulse.models import serving
from cabinpulse.models.registry import ModelRegistry
from cabinpulse.operators import requests
from cabinpulse.operators.metrics import classification_report
from cabinpulse.operators.reshape import melt
from cabinpulse.operators.split import filter_split
from cabinpulse.schema import LABEL, SPLIT, TEXT, CATEGORICAL_FEATURES
from cabinpulse.sizing import spread
from cabinpulse.sources.tables import read_table
from cabinpulse.workspace import Workspace


def validate_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse request bodies into typed features, list the fields that fail validation, and quarantine invalid requests."""
    return scoring.validate(
        read_table(spark, data_dir, "score_requests"), Workspace.at(spark, output_dir)
    )


def request_violation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violation counts and last-seen times by caller and rule, so callers can be told what to fix."""
    return requests.count_violations_by_caller(
        _read_validated_requests(spark, data_dir)
    )


def training_range_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid requests with an age or distance outside the training range, where the model extrapolates."""
    return requests.find_out_of_range_requests(
        _read_validated_requests(spark, data_dir)
    )


def align_requests_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request's features to its latest outcome for retraining, keeping unmatched IDs from both sides."""
    outcomes_df = read_table(spark, data_dir, "request_outcomes")
    return requests.join_latest_outcomes(
        _read_validated_requests(spark, data_dir), outcomes_df
    )


def score_requests_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one response per request: the current model's prediction, or a status explaining why it was not scored."""
    requests_df = read_table(spark, data_dir, "score_requests")
    served_model = serving.load_latest_for_serving(ModelRegistry(spark, data_dir))
    return scoring.answer(requests_df, served_model, Workspace.at(spark, output_dir))


def score_with_model_of_the_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each request against the latest model version as of the time it was received."""
    deduplicated_df = (
        _read_validated_requests(spark, data_dir)
        .drop("body", "caller_id", "violations")
        .distinct()
    )
    replayed_df = serving.replay_requests(
        deduplicated_df, ModelRegistry(spark, data_dir)
    )
    return replayed_df.select(
        "request_id", "model_id", "status", "probability", "prediction"
    )


def score_raw_surveys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every distinct raw survey with the current model, regardless of its label, and write the predictions."""
    surveys_df = read_table(spark, data_dir, "surveys")
    model = ModelRegistry(spark, data_dir).load_newest()
    return scoring.score_surveys(
        surveys_df, model, Workspace.at(spark, output_dir)
    ).drop(LABEL)


def model_info(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the service's metadata for each model version, and write the current model's metadata as JSON."""
    return scoring.publish_model_info(
        ModelRegistry(spark, data_dir), Workspace.at(spark, output_dir)
    )


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every usable model version on all three splits. A train/holdout gap indicates overfitting."""
    inputs_df = spread(read_table(spark, data_dir, "model_inputs"))

    def compute_metrics(scored_df: DataFrame) -> DataFrame:
        return classification_report(
            scored_df, ["model_id", SPLIT], col(LABEL), col("prediction")
        )

    return serving.evaluate_model_versions(
        inputs_df, ModelRegistry(spark, data_dir), compute_metrics
    )


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's validation accuracy and F1 per category to find underperforming segments."""
    val_df = filter_split(read_table(spark, data_dir, "model_inputs"), "val")
    scored_df = serving.with_prediction(
        val_df, ModelRegistry(spark, data_dir).load_newest()
    )
    melted_df = melt(scored_df, CATEGORICAL_FEATURES, TEXT, keep=[LABEL, "prediction"])
    return classification_report(
        melted_df, ["column_name", "value"], col(LABEL), col("prediction")
    ).selectExpr(
        "column_name AS feature",
        "value AS category",
        "n_rows",
        "true_pos + false_neg AS n_satisfied",
        "true_pos + false_pos AS n_predicted",
        "accuracy",
        "f1",
    )


def _read_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.parse_and_validate_requests(
        spread(read_table(spark, data_dir, "score_requests"))
    )
