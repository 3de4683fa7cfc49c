"""Batch scoring jobs for prediction requests and raw passenger surveys."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cabinpulse.functions.labels import encode_label
from cabinpulse.models.ensembles import Model
from cabinpulse.models.predictor import Predictor
from cabinpulse.models.registry import ModelRegistry
from cabinpulse.models.serving import (
    RESPONSE_COLUMNS,
    ServedModel,
    score_requests,
    load_predictor_for_serving,
    with_prediction,
)
from cabinpulse.operators import prepare
from cabinpulse.operators.requests import (
    parse_and_validate_requests,
    filter_invalid_requests,
)
from cabinpulse.schema import FEATURES, LABEL
from cabinpulse.scratch import staged
from cabinpulse.sizing import spread
from cabinpulse.workspace import Workspace

VALIDATED_REQUESTS = "checked_requests"
QUARANTINE = "quarantined_requests"
RESPONSES = "answers"
PREDICTIONS = "predictions"


def validate(requests_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Parse, validate and deduplicate requests, then write and return them.

    The output is partitioned by ``valid``. Invalid requests are also quarantined.
    """
    validated_df = workspace.write(
        VALIDATED_REQUESTS,
        parse_and_validate_requests(spread(requests_df)).distinct(),
        "valid",
    )
    workspace.write(QUARANTINE, filter_invalid_requests(validated_df))
    return validated_df.select("request_id", "valid", "violations", *FEATURES)


def answer(
    requests_df: DataFrame, served_model: ServedModel, workspace: Workspace
) -> DataFrame:
    """Deduplicate and score requests, then write and return the responses. Invalid requests are also quarantined."""
    responses_df = workspace.write(
        RESPONSES,
        score_requests(
            parse_and_validate_requests(spread(requests_df)).distinct(), served_model
        ),
        "valid",
    )
    workspace.write(QUARANTINE, filter_invalid_requests(responses_df))
    return responses_df.select("request_id", *RESPONSE_COLUMNS)


def score_with_predictor(
    requests_df: DataFrame, model_dir: str, workspace: Workspace
) -> DataFrame:
    """Run ``answer`` with the predictor in ``model_dir``, whether or not it is the active model."""
    return answer(
        requests_df, load_predictor_for_serving(workspace.spark, model_dir), workspace
    )


def score_surveys(
    surveys_df: DataFrame, model: Model, workspace: Workspace
) -> DataFrame:
    """Deduplicate raw surveys, preprocess them as in training, then write and return their predictions.

    Each prediction is stored with its true label, which is null if missing or invalid.
    """
    if isinstance(model, Predictor):
        model = replace(model, moves_rows=True)
    deduped_df = staged(
        prepare.deduplicate_surveys(surveys_df).withColumn(
            LABEL, encode_label(col(LABEL))
        )
    )
    scored_df = with_prediction(
        prepare.log_transform_delays(
            deduped_df, prepare.compute_median_arrival_delay(deduped_df)
        ),
        model,
    )
    return workspace.write(
        PREDICTIONS, scored_df.select("survey_id", "probability", "prediction", LABEL)
    )


def publish_model_info(registry: ModelRegistry, workspace: Workspace) -> DataFrame:
    """Write the active model's metadata as JSON and return the metadata of all model versions."""
    versions_df = registry.describe()
    active_version = (
        versions_df.filter("is_current").drop("model_id", "is_current").first()
    )
    metadata = active_version.asDict() if active_version else {"loaded": False}
    workspace.write_report(
        "model_info",
        {name: value for name, value in metadata.items() if value is not None},
    )
    return versions_df
