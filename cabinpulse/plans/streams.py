"""Streaming queries that process all available files and return their output table.

When rerun with the same ``output_dir``, each query resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cabinpulse.models.registry import ModelRegistry
from cabinpulse.models.serving import load_latest_for_serving
from cabinpulse.operators.reshape import fill_missing_column_summaries
from cabinpulse.schema import REQUEST_OUTCOMES, SCORE_REQUESTS, SURVEY_INTAKE
from cabinpulse.sources.tables import table_path
from cabinpulse.streaming import accuracy, intake, requests
from cabinpulse.streaming.batches import read_parquet_stream
from cabinpulse.workspace import Workspace


def stream_score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one response per incoming request, using the model that was current when the stream started."""
    workspace = Workspace.at(spark, output_dir)
    served_model = load_latest_for_serving(ModelRegistry(spark, data_dir))
    request_stream = _read_table_stream(
        spark, data_dir, "score_requests", SCORE_REQUESTS
    )
    return _read_stream_result(
        requests.start_scoring(request_stream, served_model, workspace),
        workspace,
        requests.ANSWERS,
    )


def stream_hourly_request_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count valid, malformed and otherwise invalid requests per hour, including late arrivals."""
    workspace = Workspace.at(spark, output_dir)
    request_stream = _read_table_stream(
        spark, data_dir, "score_requests", SCORE_REQUESTS
    )
    return _read_stream_result(
        requests.start_hourly_counts(request_stream, workspace),
        workspace,
        requests.HOURLY_COUNTS,
    )


def stream_distinct_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate intake records and encode their labels, dropping records without a valid label."""
    workspace = Workspace.at(spark, output_dir)
    intake_stream = _read_table_stream(spark, data_dir, "survey_intake", SURVEY_INTAKE)
    return _read_stream_result(
        intake.start_cleaning(intake_stream, workspace), workspace, intake.CLEAN
    )


def stream_running_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the running counts, mean, standard deviation, min and max of each numeric intake column."""
    workspace = Workspace.at(spark, output_dir)
    intake_stream = _read_table_stream(spark, data_dir, "survey_intake", SURVEY_INTAKE)
    profile_df = _read_stream_result(
        intake.start_profile(intake_stream, workspace), workspace, intake.PROFILE
    )
    return fill_missing_column_summaries(
        profile_df, intake.PROFILED_COLUMNS, counts=["n_values", "n_missing"]
    )


def stream_live_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the current model's daily accuracy and F1 from outcomes reported within a week of each request."""
    workspace = Workspace.at(spark, output_dir)
    model = ModelRegistry(spark, data_dir).load_newest()
    request_stream = _read_table_stream(
        spark, data_dir, "score_requests", SCORE_REQUESTS
    )
    outcome_stream = _read_table_stream(
        spark, data_dir, "request_outcomes", REQUEST_OUTCOMES
    )
    return _read_stream_result(
        accuracy.start_accuracy(request_stream, outcome_stream, model, workspace),
        workspace,
        accuracy.DAILY_ACCURACY,
    )


def _read_table_stream(
    spark: SparkSession, data_dir: str, table: str, schema: StructType
) -> DataFrame:
    return read_parquet_stream(spark, table_path(data_dir, table), schema)


def _read_stream_result(
    query: StreamingQuery, workspace: Workspace, table: str
) -> DataFrame:
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return workspace.read(table)
