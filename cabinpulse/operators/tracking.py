"""Reports built from the run log and model search leaderboards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnull, lit, struct, when

from cabinpulse.functions.columns import nan_to_null
from cabinpulse.operators.metrics import ERROR_METRICS
from cabinpulse.operators.ordering import (
    as_of_join,
    get_latest_per_key,
    with_row_number,
)
from cabinpulse.operators.prepare import deduplicate_rows
from cabinpulse.scratch import checkpoint
from cabinpulse.sizing import broadcast_if_small

# Leaderboard metrics that the tracker displays for each model.
LEADERBOARD_METRIC_COLUMNS = ("score_val", "pred_time_val", "fit_time")


def get_latest_run_states(entries: DataFrame) -> DataFrame:
    """Return the latest entry per run. To update incrementally, pass the union of existing states and new entries."""
    return get_latest_per_key(entries, "run_id", ["logged_at", "entry_id"])


def flatten_entries(entries: DataFrame) -> DataFrame:
    """Flatten the common config and metric fields into top-level columns."""
    return entries.select(
        *("run_id", "entry_id", "logged_at", "run_name", "job_type", "status", "tags"),
        *(
            "config.presets",
            "config.time_limit",
            "config.eval_metric",
            "config.n_samples",
        ),
        *(
            "metrics.accuracy",
            "metrics.f1",
            "metrics.diagnostic_score",
            "metrics.quality_score",
        ),
    )


def ranked_leaderboards(models_df: DataFrame, entries: DataFrame) -> DataFrame:
    """Rank the models in each run, adding ``position`` and the run name. Missing metric columns are skipped."""
    sort_columns = (
        _get_ranking_order()
        if "score_test" in models_df.columns
        else [col("model_name")]
    )
    ranked_df = with_row_number(deduplicate_rows(models_df), ["run_id"], sort_columns)
    run_names_df = get_latest_run_states(
        entries.select("run_id", "logged_at", "entry_id", "run_name")
    ).select("run_id", "run_name")
    joined_df = ranked_df.join(
        broadcast_if_small(checkpoint(run_names_df)), "run_id", "left"
    )
    metric_columns = [
        name for name in LEADERBOARD_METRIC_COLUMNS if name in models_df.columns
    ]
    return joined_df.select(
        "run_id", "model_name", "run_name", col("position").cast("int"), *metric_columns
    )


def summarise_searches(entries: DataFrame, models_df: DataFrame) -> DataFrame:
    """Return each finished search's settings, best model and that model's holdout metric.

    Leaderboards store error metrics negated, so their original sign is restored.
    """
    searches_df = _get_finished_runs(entries).filter(col("job_type") == "automl")
    score = col("score_val")
    return searches_df.join(
        _get_best_models(deduplicate_rows(models_df)), "run_id"
    ).select(
        "run_id",
        "logged_at",
        "presets",
        "time_limit",
        "eval_metric",
        "best_model",
        when(col("eval_metric").isin(*ERROR_METRICS), -score)
        .otherwise(score)
        .alias("metric_value"),
        "n_models_trained",
    )


def compare_settings(entries: DataFrame, models_df: DataFrame) -> DataFrame:
    """Compute the mean and best F1 across searches for each preset and time limit."""
    best_run = F.min(struct(-col("f1"), "run_id", "best_model"))
    return (
        _get_f1_searches(entries, models_df)
        .groupBy("presets", "time_limit")
        .agg(
            count("*").alias("n_runs"),
            avg("f1").alias("mean_f1"),
            F.max("f1").alias("best_f1"),
            best_run["run_id"].alias("best_run_id"),
            best_run["best_model"].alias("best_model"),
        )
    )


def compare_with_baselines(entries: DataFrame, models_df: DataFrame) -> DataFrame:
    """Compare each search's F1 with the latest finished baseline as of the search's completion."""
    baselines_df = (
        _get_finished_runs(entries)
        .filter("job_type = 'baseline' AND f1 IS NOT NULL")
        .selectExpr("logged_at", "run_id AS baseline_run_id", "f1 AS baseline_f1")
    )
    searches_df = _get_f1_searches(entries, models_df).select(
        "run_id", "logged_at", "best_model", "f1"
    )
    return as_of_join(searches_df, baselines_df, "logged_at", "baseline").selectExpr(
        "run_id",
        "best_model",
        "f1",
        "baseline.baseline_run_id",
        "baseline.baseline_f1",
        "f1 > baseline.baseline_f1 AS beats_baseline",
    )


def summarise_model_families(entries: DataFrame, models_df: DataFrame) -> DataFrame:
    """Aggregate run counts, win counts, mean score and mean timings of finished runs by metric and model name."""
    eval_metrics_df = broadcast_if_small(
        checkpoint(_get_finished_runs(entries).select("run_id", "eval_metric"))
    )
    distinct_models_df = deduplicate_rows(models_df)
    # Union wins as separate rows to avoid joining the best models back to the full model table.
    wins_df = _get_best_models(distinct_models_df).selectExpr(
        "run_id", "best_model AS model_name", "true AS is_win"
    )
    events_df = distinct_models_df.withColumn("is_win", lit(False)).unionByName(
        wins_df, allowMissingColumns=True
    )
    return (
        events_df.join(eval_metrics_df, "run_id")
        .groupBy("eval_metric", "model_name")
        .agg(
            count_if(~col("is_win")).alias("n_runs"),
            count_if("is_win").alias("n_wins"),
            avg("score_test").alias("mean_score_test"),
            avg("fit_time").alias("mean_fit_time"),
            avg("pred_time_val").alias("mean_pred_time"),
        )
    )


def _get_ranking_order() -> list[Column]:
    """Return ascending sort keys: best validation score first, null scores last, ties broken by model name."""
    return [isnull("score_test"), -col("score_test"), col("model_name")]


def _get_best_models(distinct_models_df: DataFrame) -> DataFrame:
    best_model = F.min(struct(*_get_ranking_order(), "score_val"))
    return distinct_models_df.groupBy("run_id").agg(
        best_model["model_name"].alias("best_model"),
        best_model["score_val"].alias("score_val"),
        count("*").alias("n_models_trained"),
    )


def _get_finished_runs(entries: DataFrame) -> DataFrame:
    columns = (
        "run_id",
        "entry_id",
        "logged_at",
        "job_type",
        "status",
        "presets",
        "time_limit",
        "eval_metric",
        "f1",
    )
    return get_latest_run_states(
        nan_to_null(flatten_entries(entries).select(*columns))
    ).filter(col("status") == "finished")


def _get_f1_searches(entries: DataFrame, models_df: DataFrame) -> DataFrame:
    searches_df = summarise_searches(entries, models_df).filter(
        "eval_metric = 'f1' AND metric_value IS NOT NULL"
    )
    return searches_df.withColumnRenamed("metric_value", "f1")
