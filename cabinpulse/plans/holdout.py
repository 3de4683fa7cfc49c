"""Queries that evaluate and ensemble candidate models using their predicted holdout probabilities.

Each ``p_`` column of ``holdout_scores`` is one candidate, evaluated only on the rows that it scored.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, desc, lit, row_number
from pyspark.sql.types import BooleanType

from cabinpulse.functions.columns import is_complete
from cabinpulse.functions.statistics import CONFUSION_COUNTS
from cabinpulse.operators import metrics
from cabinpulse.operators.blending import average_members, run_forward_selection
from cabinpulse.operators.prepare import deduplicate_rows
from cabinpulse.operators.reshape import (
    melt_with_column_index,
    with_column_names,
    fill_missing_column_summaries,
)
from cabinpulse.schema import DOUBLE, INT, LABEL, TEXT, build_schema
from cabinpulse.scratch import staged
from cabinpulse.sizing import create_local_dataframe
from cabinpulse.sources.tables import read_table
from cabinpulse.workspace import Workspace

_BY_CANDIDATE = ["column_no"]
_RESULT_NAMES = {"column_name": "model_name", "n_rows": "n_cases"}


def holdout_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidates by positive-class F1, with their confusion matrix counts and accuracy."""
    scores_df = _read_holdout_scores(spark, data_dir)
    metrics_df = metrics.report_at_half(_melt_predictions(scores_df), _BY_CANDIDATE)
    summary_df = fill_missing_column_summaries(
        metrics_df,
        _get_candidate_columns(scores_df),
        counts=["n_rows", *CONFUSION_COUNTS, "f1"],
    )
    position = row_number().over(Window.orderBy(desc("f1"), "column_name"))
    ranked_df = summary_df.select(
        "column_name", position.alias("position"), *summary_df.columns[1:]
    )
    return ranked_df.withColumnsRenamed(_RESULT_NAMES)


def error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute four error metrics per candidate, plus the negated (higher is better) scores used by leaderboards."""
    scores_df = staged(_read_holdout_scores(spark, data_dir).drop("case_id"))
    medians_df = metrics.median_absolute_error(
        _melt_predictions(scores_df), _BY_CANDIDATE
    )
    errors_df = metrics.mean_errors(_melt_predictions(scores_df), _BY_CANDIDATE).join(
        broadcast(medians_df), _BY_CANDIDATE, "left"
    )
    summary_df = fill_missing_column_summaries(
        errors_df, _get_candidate_columns(scores_df), counts=["n_rows"]
    ).withColumnsRenamed(_RESULT_NAMES)
    unpivoted_df = summary_df.unpivot(
        ["model_name", "n_cases"], list(metrics.ERROR_METRICS), "metric", "metric_value"
    )
    return unpivoted_df.selectExpr(
        "model_name", "metric", "n_cases", "metric_value", "0 - metric_value AS score"
    )


def probability_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's threshold-independent metrics: exact ROC AUC and log loss."""
    scores_df = _read_holdout_scores(spark, data_dir)
    metrics_df = metrics.roc_auc(_melt_predictions(scores_df), _BY_CANDIDATE)
    return fill_missing_column_summaries(
        metrics_df, _get_candidate_columns(scores_df), counts=["n_rows"]
    ).withColumnsRenamed(_RESULT_NAMES)


def decision_threshold_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the inclusive decision threshold that maximises each candidate's F1."""
    scores_df = _read_holdout_scores(spark, data_dir)
    thresholds_df = with_column_names(
        metrics.find_best_threshold(_melt_predictions(scores_df), _BY_CANDIDATE),
        _get_candidate_columns(scores_df),
    )
    return thresholds_df.withColumnsRenamed(_RESULT_NAMES).select(
        "model_name", "n_cases", "threshold", "f1", "true_pos", "false_pos", "false_neg"
    )


def averaged_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one prediction per row from the mean of the available candidate probabilities, with vote counts."""
    scores_df = _read_holdout_scores(spark, data_dir)
    return average_members(scores_df, _get_candidate_columns(scores_df)).drop(
        *_get_candidate_columns(scores_df)
    )


def greedy_ensemble_selection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n_picks: int = 25
) -> DataFrame:
    """Build an ensemble by greedy forward selection on F1 and return one row per step.

    Only rows scored by every candidate are used. The weights from the best step are saved.
    """
    scores_df = _read_holdout_scores(spark, data_dir).withColumns(
        {"label": col(LABEL), "weight": lit(1)}
    )
    candidates = _get_candidate_columns(scores_df)
    selection = run_forward_selection(
        scores_df.filter(is_complete(candidates)),
        candidates,
        metrics.METRICS["f1"],
        n_picks,
    )
    weights = dict.fromkeys(candidates, 0.0) | selection.weights()
    Workspace.at(spark, output_dir).write_report("ensemble_weights", weights)

    schema = build_schema(
        round_no=INT, model_name=TEXT, f1=DOUBLE, weight=DOUBLE, is_best=BooleanType()
    )
    steps = [
        dict(
            zip(
                schema.names,
                (
                    size,
                    name,
                    score,
                    selection.weights(size)[name],
                    size == selection.best_size,
                ),
            )
        )
        for size, (name, score) in enumerate(zip(selection.picks, selection.scores), 1)
    ]
    return create_local_dataframe(spark, steps, schema)


def _read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_rows(read_table(spark, data_dir, "holdout_scores"))


def _get_candidate_columns(scores_df: DataFrame) -> list[str]:
    return [name for name in scores_df.columns if name.startswith("p_")]


def _melt_predictions(scores_df: DataFrame) -> DataFrame:
    melted_df = melt_with_column_index(
        scores_df, _get_candidate_columns(scores_df), DOUBLE, keep=[LABEL]
    )
    return melted_df.withColumnsRenamed({LABEL: "label", "value": "estimate"})
