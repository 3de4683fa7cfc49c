"""DuckDB reference SQL for the holdout queries."""

from cabinpulse.plans.shared_sql import (
    CONFUSION_MATRIX,
    CLASSIFICATION_METRICS,
    nullif_nan,
)

_PREDICTIONS = f"""(
    SELECT case_id, satisfaction, model_name, {nullif_nan("given")} AS p, (p > 0.5)::INT AS prediction
    FROM (SELECT DISTINCT * FROM holdout_scores) UNPIVOT INCLUDE NULLS (given FOR model_name IN (COLUMNS('^p_')))
)"""

HOLDOUT_LEADERBOARD = f"""
SELECT model_name, row_number() OVER (ORDER BY f1 DESC, model_name)::INT AS position, * EXCLUDE (model_name)
FROM (SELECT model_name, count(p) AS n_cases, {CONFUSION_MATRIX}, {CLASSIFICATION_METRICS} FROM {_PREDICTIONS} GROUP BY model_name)
"""

ERROR_METRICS = f"""
SELECT model_name, metric, n_cases, metric_value, -metric_value AS score
FROM (
    SELECT model_name, count(p) AS n_cases, avg(abs(p - satisfaction)) AS mean_absolute_error,
        avg((p - satisfaction) ** 2) AS mean_squared_error, sqrt(mean_squared_error) AS root_mean_squared_error,
        median(abs(p - satisfaction)) AS median_absolute_error
    FROM {_PREDICTIONS} GROUP BY model_name
) UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS('_error$')))
"""

PROBABILITY_METRICS = f"""
SELECT model_name, count(p) AS n_cases,
    (sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS roc_auc,
    avg(-ln(greatest(if(label = 1, p, 1 - p), 1e-15))) FILTER (p IS NOT NULL) AS log_loss
FROM (
    SELECT *, if(p IS NULL, NULL, satisfaction) AS label,
        rank() OVER (PARTITION BY model_name ORDER BY p NULLS LAST)
            + (count(*) OVER (PARTITION BY model_name, p) - 1) / 2 AS mid_rank
    FROM {_PREDICTIONS}
) GROUP BY model_name
"""

DECISION_THRESHOLD_SEARCH = f"""
SELECT model_name, n_cases, threshold, 2 * true_pos / (2 * true_pos + false_pos + false_neg) AS f1,
    true_pos, false_pos, false_neg
FROM (
    SELECT model_name, count(*) OVER whole AS n_cases, p AS threshold,
        (sum(satisfaction) OVER above)::BIGINT AS true_pos, (sum(1 - satisfaction) OVER above)::BIGINT AS false_pos,
        (sum(satisfaction) OVER whole - sum(satisfaction) OVER above)::BIGINT AS false_neg
    FROM {_PREDICTIONS} WHERE p IS NOT NULL
    WINDOW whole AS (PARTITION BY model_name), above AS (PARTITION BY model_name ORDER BY p DESC)
) QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold DESC) = 1
"""

AVERAGED_PREDICTIONS = f"""
SELECT case_id, satisfaction, count(p)::INT AS n_members, (count(*) FILTER (p > 0.5))::INT AS n_votes,
    avg(p) AS probability, (avg(p) > 0.5)::INT AS prediction
FROM {_PREDICTIONS} GROUP BY case_id, satisfaction
"""
