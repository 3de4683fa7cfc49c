"""Model search job: fit, save and rank candidates, promote the best model and log the run."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from cabinpulse.config import SearchParams
from cabinpulse.models.predictor import has_predictor
from cabinpulse.models.registry import ModelRegistry
from cabinpulse.models.search import Search, search_models
from cabinpulse.models.targets import BINARY
from cabinpulse.operators.split import get_feature_columns, filter_split
from cabinpulse.schema import LABEL
from cabinpulse.workspace import Report, Workspace

logger = logging.getLogger(__name__)

MODEL_FOLDER = "models/automl"


class SearchRun(NamedTuple):
    report: Report
    search: Search


def model_folder(workspace: Workspace, params: SearchParams) -> str:
    return params.model_folder or workspace.path(MODEL_FOLDER)


def run_search(
    splits_df: DataFrame,
    workspace: Workspace,
    target: str = LABEL,
    params: SearchParams = SearchParams(),
    select_on_val: bool = True,
) -> SearchRun:
    """Fit candidates on the training set, rank them on the validation set and save the best as the predictor.

    With ``select_on_val``, the best model is the top of that leaderboard; otherwise it is the winner on the
    training holdout. All models are saved before ranking, so an interruption there loses no fitted model.
    For binary classification, the best model becomes the workspace's active model. The summary reports its
    metric, with the original sign, on the training holdout and, prefixed by ``val_``, on the validation set.
    """
    spark = workspace.spark
    model_dir = model_folder(workspace, params)
    if not params.replace_model and has_predictor(spark, model_dir):
        raise FileExistsError(f"A predictor already exists in {model_dir}")
    settings = {"presets": params.presets, "time_limit": params.time_limit}

    with workspace.run_log.run(
        params.run_name, "automl", ["automl"], **settings
    ) as run:
        run.config.update(eval_metric=params.eval_metric, model_type="search")
        search = search_models(
            filter_split(splits_df, "train"),
            get_feature_columns(splits_df, target),
            target,
            params,
        )
        saved_models, metric = search.save(spark, model_dir), search.metric
        run.config.update(eval_metric=metric.name, skipped=search.skipped)

        leaderboard = search.leaderboard(filter_split(splits_df, "val"))
        best_model = next(
            model for model in leaderboard if select_on_val or model["is_winner"]
        )
        saved_models = saved_models.choose(best_model["model_name"])
        if search.target.problem_type == BINARY:
            ModelRegistry(spark, workspace.root).add_winner(saved_models)

        summary = {
            "best_model": best_model["model_name"],
            metric.name: metric.with_sign(best_model["score_val"]),
            f"val_{metric.name}": metric.with_sign(best_model["score_test"]),
            "n_models_trained": len(leaderboard),
            "n_val": best_model["n_val"],
            **settings,
        }
        workspace.write_report("automl_metrics", summary)
        run.config.update(best_model=best_model["model_name"])
        run.metrics.update(metric_value=summary[metric.name])
        workspace.run_log.log_leaderboard(run, leaderboard)
    logger.info("Finished the search: %s", summary)
    return SearchRun(
        {**summary, "run_name": params.run_name, "leaderboard": leaderboard}, search
    )


def rank_saved_models(
    splits_df: DataFrame, model_dir: str, workspace: Workspace, split_name: str = "test"
) -> Report:
    """Rank all models in ``model_dir`` on one split and write the leaderboard. No model is refitted or modified."""
    leaderboard = Search.load(workspace.spark, model_dir).leaderboard(
        filter_split(splits_df, split_name)
    )
    report = {"set": split_name, "leaderboard": leaderboard}
    workspace.write_report(f"{split_name}_leaderboard", report)
    return report
