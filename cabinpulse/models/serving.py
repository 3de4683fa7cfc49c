"""Model serving: give each validated request a prediction, or a status explaining why it has none."""

import json
import logging
import re
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, create_map, explode, lit, when

from cabinpulse.concurrency import run_in_parallel
from cabinpulse.functions.labels import predicted_label
from cabinpulse.models.ensembles import Model
from cabinpulse.models.forest import Forest, predict_forest_probability
from cabinpulse.models.predictor import Predictor
from cabinpulse.models.registry import (
    DEFAULT_MODEL_NAME,
    ModelUnavailableError,
    ModelRegistry,
    ModelVersion,
)
from cabinpulse.models.trees import CorruptModelError
from cabinpulse.operators.ordering import as_of_join
from cabinpulse.schema import FEATURES
from cabinpulse.scratch import checkpoint, staged

logger = logging.getLogger(__name__)

SCORED = "scored"
INVALID = "invalid"
MODEL_MISSING = "model_missing"
FAILED = "failed"
RESPONSE_COLUMNS = ("status", "prediction", "model_name")

# Python exceptions and Spark messages that indicate missing or corrupt model files. Any other error (size limit,
# storage, cluster) fails the job, because requests marked 'model_missing' are never retried.
_MODEL_LOAD_ERRORS = (
    ModelUnavailableError,
    FileNotFoundError,
    json.JSONDecodeError,
    UnicodeDecodeError,
    zipfile.BadZipFile,
)
_SPARK_LOAD_ERROR_PATTERN = re.compile(
    "is not a Parquet file|ChecksumException|PATH_NOT_FOUND|UNABLE_TO_INFER_SCHEMA"
)


@dataclass(frozen=True)
class ServedModel:
    """The ``status`` assigned to valid requests and, when it is 'scored', the model used to score them."""

    status: str
    name: str | None = None
    model: Model | None = None

    def for_features(self, required_features: Iterable[str]) -> "ServedModel":
        """Return this model if requests provide all required features, otherwise one with status 'failed'."""
        missing_features = set(required_features) - set(FEATURES)
        if missing_features:
            logger.info(
                "Model %s needs columns that requests do not have: %s",
                self.name,
                missing_features,
            )
        return ServedModel(FAILED) if missing_features else self


def serve_save(registry: ModelRegistry, save: ModelVersion | None) -> ServedModel:
    """Load a model version for serving. An unusable version is reported through ``status`` instead of raising."""

    def load() -> ServedModel:
        model = registry.load(save)
        return ServedModel(
            SCORED, save["model_name"] or DEFAULT_MODEL_NAME, model
        ).for_features(save["features"] or ())

    return _try_load_model(load)


def load_latest_for_serving(registry: ModelRegistry) -> ServedModel:
    """Load the active model for serving. A corrupt registry does not stop the service."""
    return _try_load_model(lambda: serve_save(registry, registry.newest_save()))


def load_predictor_for_serving(spark: SparkSession, model_dir: str) -> ServedModel:
    """Load a predictor for serving. A missing or corrupt one is reported through ``status`` instead of raising."""

    def load() -> ServedModel:
        predictor = Predictor.load(spark, model_dir)
        return ServedModel(SCORED, predictor.name, predictor).for_features(
            predictor.space.features
        )

    return _try_load_model(load)


def _try_load_model(load: Callable[[], ServedModel]) -> ServedModel:
    try:
        return load()
    except CorruptModelError as error:
        logger.warning("The model cannot predict: %s", error)
        return ServedModel(FAILED)
    except (*_MODEL_LOAD_ERRORS, PySparkException, Py4JJavaError) as error:
        if not (
            isinstance(error, _MODEL_LOAD_ERRORS)
            or _SPARK_LOAD_ERROR_PATTERN.search(str(error))
        ):
            raise
        logger.warning("No model could be loaded: %s", error)
        return ServedModel(MODEL_MISSING)


def _load_models_in_batches(
    registry: ModelRegistry, model_ids_df: DataFrame
) -> Iterator[dict[int, ServedModel]]:
    for versions in registry.in_groups(model_ids_df):
        loaded = run_in_parallel(
            registry.spark,
            [partial(serve_save, registry, version) for version in versions],
        )
        yield {version["model_id"]: served for version, served in zip(versions, loaded)}


def with_prediction(df: DataFrame, model: Model) -> DataFrame:
    """Add the model's ``probability`` of label 1 and the corresponding ``prediction``."""
    return model.score(df, "probability").withColumn(
        "prediction", predicted_label(col("probability"))
    )


def score_requests(requests_df: DataFrame, served: ServedModel) -> DataFrame:
    """Add ``status``, ``prediction`` and ``model_name`` to validated requests. Supports streaming DataFrames."""
    scored_df = (
        with_prediction(requests_df, served.model)
        if served.model
        else requests_df.withColumn("prediction", lit(None))
    )
    is_valid = col("valid")
    return scored_df.withColumns(
        {
            "status": when(is_valid, served.status).otherwise(INVALID),
            "prediction": when(is_valid, col("prediction").cast("int")),
            "model_name": when(is_valid, lit(served.name).cast("string")),
        }
    )


def replay_requests(requests_df: DataFrame, registry: ModelRegistry) -> DataFrame:
    """Score each validated request with the model version that was active at its ``received_at``.

    Adds ``model_id``, ``status``, ``probability`` and ``prediction``. Only versions matched by valid requests
    are loaded, one batch at a time, and each batch's results are materialized before the next is loaded.
    """
    history_df = registry.saves.selectExpr("saved_at AS received_at", "model_id")
    joined_df = staged(
        as_of_join(requests_df, history_df, "received_at", "save").select(
            *requests_df.columns, "save.model_id"
        )
    )
    is_valid = col("valid")
    model_id = col("model_id")
    unscored_cols = {
        "status": when(is_valid, MODEL_MISSING).otherwise(INVALID),
        "probability": lit(None).cast("double"),
    }
    result_dfs = [
        joined_df.filter(~is_valid | model_id.isNull()).withColumns(unscored_cols)
    ]
    for batch in _load_models_in_batches(registry, joined_df.filter(is_valid)):
        status = coalesce(
            *[when(model_id == key, served.status) for key, served in batch.items()],
            lit(FAILED),
        )
        batch_df = joined_df.filter(is_valid & model_id.isin(list(batch))).withColumn(
            "status", status
        )
        models = {key: served.model for key, served in batch.items() if served.model}
        result_dfs.append(staged(_score_by_model_id(batch_df, models, model_id)))
    return reduce(DataFrame.unionByName, result_dfs).withColumn(
        "prediction", predicted_label(col("probability"))
    )


def _score_by_model_id(
    df: DataFrame, models: Mapping[int, Model], model_id: Column
) -> DataFrame:
    """Add each row's ``probability`` from the model given by ``model_id``. ``Forest`` models share a single pass."""
    forests = {key: model for key, model in models.items() if isinstance(model, Forest)}
    df = df.withColumn(
        "probability",
        predict_forest_probability(df.sparkSession, forests, model_id, FEATURES),
    )
    for key in models.keys() - forests.keys():
        probability = when(model_id == key, col("_own")).otherwise(col("probability"))
        df = (
            models[key]
            .score(df, "_own")
            .withColumn("probability", probability)
            .drop("_own")
        )
    return df


def evaluate_model_versions(
    df: DataFrame, registry: ModelRegistry, summarise: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Summarise the ``prediction`` of each usable version by ``model_id``, with one pass per batch of versions."""
    summaries = []
    for batch in _load_models_in_batches(registry, registry.saves):
        scored_df, usable_ids = df, [
            model_id for model_id, served in batch.items() if served.model
        ]
        for model_id in usable_ids:
            scored_df = batch[model_id].model.score(scored_df, f"_from_{model_id}")
        score_map = create_map(
            *[part for key in usable_ids for part in (lit(key), col(f"_from_{key}"))]
        )
        long_df = scored_df.select(
            "*",
            explode(score_map.cast("map<bigint,double>")).alias(
                "model_id", "probability"
            ),
        )
        summaries.append(
            checkpoint(
                summarise(
                    long_df.withColumn(
                        "prediction", predicted_label(col("probability"))
                    )
                )
            )
        )
    return reduce(DataFrame.union, summaries)
