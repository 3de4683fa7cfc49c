"""DuckDB SQL equivalents of the run log queries."""

from cabinpulse.plans.shared_sql import nullif_nan, replace_nan_with_null

_LATEST_RUN_STATES = """(
    SELECT run_id, entry_id, logged_at, run_name, job_type, status, tags, config.*, metrics.* FROM experiment_runs
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY logged_at DESC, entry_id DESC) = 1
)"""
_MODELS = replace_nan_with_null(
    "leaderboard_rows", "score_test", "score_val", "pred_time_val", "fit_time"
)
_RANKED_MODELS = f"""(
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY score_test DESC NULLS LAST, model_name)::INT AS position,
        count(*) OVER (PARTITION BY run_id) AS n_models
    FROM (SELECT DISTINCT * FROM {_MODELS})
)"""
_FINISHED_SEARCHES = f"""(
    SELECT * FROM {_LATEST_RUN_STATES} JOIN {_RANKED_MODELS} USING (run_id)
    WHERE status = 'finished' AND job_type = 'automl' AND position = 1
)"""
_F1_SEARCHES = f"(SELECT * FROM {_FINISHED_SEARCHES} WHERE eval_metric = 'f1' AND score_val IS NOT NULL)"

RUN_LOG_UPSERT = f"SELECT * FROM {_LATEST_RUN_STATES}"

LEADERBOARD_LOG = f"""
SELECT run_id, model_name, run_name, position, score_val, pred_time_val, fit_time
FROM {_RANKED_MODELS} LEFT JOIN {_LATEST_RUN_STATES} USING (run_id)
"""

BEST_MODEL_PER_RUN = f"""
SELECT run_id, presets, time_limit, eval_metric, model_name AS best_model,
    if(eval_metric IN ('root_mean_squared_error', 'mean_absolute_error', 'mean_squared_error', 'median_absolute_error'),
        -score_val, score_val) AS metric_value,
    n_models AS n_models_trained
FROM {_FINISHED_SEARCHES}
"""

EXPERIMENT_COMPARISON = f"""
SELECT presets, time_limit, count(*) AS n_runs, avg(score_val) AS mean_f1, max(score_val) AS best_f1,
    first(run_id ORDER BY score_val DESC, run_id) AS best_run_id,
    first(model_name ORDER BY score_val DESC, run_id) AS best_model
FROM {_F1_SEARCHES} GROUP BY presets, time_limit
"""

AUTOML_VERSUS_BASELINE = f"""
SELECT s.run_id, s.model_name AS best_model, s.score_val AS f1, b.run_id AS baseline_run_id, b.f1 AS baseline_f1,
    s.score_val > b.f1 AS beats_baseline
FROM {_F1_SEARCHES} AS s
ASOF LEFT JOIN (
    SELECT * FROM {_LATEST_RUN_STATES} WHERE status = 'finished' AND job_type = 'baseline' AND {nullif_nan("f1")} IS NOT NULL
    QUALIFY run_id = max(run_id) OVER (PARTITION BY logged_at)
) AS b ON s.logged_at >= b.logged_at
"""

MODEL_FAMILY_SUMMARY = f"""
SELECT eval_metric, model_name, count(*) AS n_runs, count(*) FILTER (position = 1) AS n_wins,
    avg(score_test) AS mean_score_test, avg(fit_time) AS mean_fit_time, avg(pred_time_val) AS mean_pred_time
FROM {_LATEST_RUN_STATES} JOIN {_RANKED_MODELS} USING (run_id) WHERE status = 'finished' GROUP BY eval_metric, model_name
"""
