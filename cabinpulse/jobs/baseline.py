"""Jobs to train, evaluate and retrain the baseline random forest."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cabinpulse.config import ForestParams
from cabinpulse.functions.columns import named
from cabinpulse.models.baseline import fit_forest
from cabinpulse.models.forest import ForestWithCodeTable
from cabinpulse.models.registry import ModelRegistry
from cabinpulse.models.serving import with_prediction
from cabinpulse.operators.metrics import classification_report
from cabinpulse.operators.split import get_feature_columns, filter_split
from cabinpulse.schema import FEATURES, LABEL, ROW_ID
from cabinpulse.sizing import collect_single_record
from cabinpulse.workspace import Report, Workspace

logger = logging.getLogger(__name__)

MODEL_NAME = "random_forest"
RUN_NAME = "baseline-random-forest"
VAL_PREDICTIONS = "val_predictions"
AUGMENTED_SET = "enlarged_training_set"


def train(
    splits_df: DataFrame,
    workspace: Workspace,
    target: str = LABEL,
    params: ForestParams = ForestParams(),
) -> Report:
    """Fit the forest on the training set and register it with its category codes, superseding the previous model.

    The validation set is scored with the reloaded model to verify that it was saved correctly.
    """
    features = get_feature_columns(splits_df, target)
    nodes, codes = fit_forest(
        filter_split(splits_df, "train"), features, target, params
    )
    registry = ModelRegistry(workspace.spark, workspace.root)
    registry.add_forest(MODEL_NAME, nodes, codes, features, target)

    scored_df = with_prediction(filter_split(splits_df, "val"), registry.load_newest())
    saved_df = workspace.write(
        VAL_PREDICTIONS,
        scored_df.select(ROW_ID, named(target), "probability", "prediction"),
    )
    report = {
        "model_name": MODEL_NAME,
        "n_nodes": nodes.num_rows,
        "val_accuracy": _evaluate_predictions(saved_df, target)["accuracy"],
    }
    workspace.write_report("training", report)
    logger.info("Trained the baseline forest: %s", report)
    return report


def evaluate(
    splits_df: DataFrame,
    registry: ModelRegistry,
    workspace: Workspace,
    target: str = LABEL,
) -> Report:
    """Evaluate the latest saved forest on the validation set and log its accuracy and F1."""
    with workspace.run_log.run(
        RUN_NAME, "baseline", ["baseline", MODEL_NAME], model_type=MODEL_NAME
    ) as run:
        version = registry.newest_save(forests_only=True)
        report = _evaluate_predictions(
            with_prediction(filter_split(splits_df, "val"), registry.load(version)),
            target,
        )
        run.metrics.update(accuracy=report["accuracy"], f1=report["f1"])
        workspace.write_report("metrics", run.metrics)
    logger.info("Evaluated model %s: %s", version["model_id"], run.metrics)
    return {"model_id": version["model_id"], **report}


def retrain(
    splits_df: DataFrame,
    added_df: DataFrame,
    registry: ModelRegistry,
    workspace: Workspace,
    params: ForestParams = ForestParams(),
) -> Report:
    """Fit a forest on the training set plus ``added_df`` and promote it if validation F1 improves.

    The augmented set is always rebuilt from both sources, so reruns do not duplicate rows.
    """
    version = registry.newest_save()
    val_df = filter_split(splits_df, "val")
    columns = (*FEATURES, LABEL)
    old_metrics = _evaluate_predictions(
        with_prediction(val_df, registry.load(version)), LABEL
    )
    train_df = filter_split(splits_df, "train").select(
        *columns, lit(False).alias("is_added")
    )
    augmented_df = workspace.write(
        AUGMENTED_SET, train_df.union(added_df.select(*columns, lit(True)))
    )
    row_counts = collect_single_record(
        augmented_df.selectExpr("count_if(is_added) AS n_added", "count(*) AS n_train")
    )

    fitted = fit_forest(augmented_df, FEATURES, LABEL, params)
    new_metrics = _evaluate_predictions(
        with_prediction(val_df, ForestWithCodeTable.from_nodes(*fitted)), LABEL
    )
    should_promote = new_metrics["f1"] > old_metrics["f1"]
    if should_promote:
        registry.add_forest(MODEL_NAME, *fitted, FEATURES, LABEL)
    report = {
        "old_model_id": version["model_id"],
        "old_f1": old_metrics["f1"],
        **row_counts,
        **new_metrics,
        "replaced": should_promote,
    }
    workspace.write_report("retraining", report)
    logger.info("Retrained the forest: %s", report)
    return report


def _evaluate_predictions(scored_df: DataFrame, target: str) -> Report:
    return collect_single_record(
        classification_report(scored_df, [], named(target), col("prediction"))
    )
