"""DuckDB reference SQL for the streaming output tables after all input has been processed."""

from cabinpulse.plans.serving_sql import VALIDATED_REQUESTS, LATEST_MODEL_RESPONSES
from cabinpulse.plans.shared_sql import (
    DELIVERIES,
    LABEL,
    PASSENGER_COLUMNS,
    CLASSIFICATION_METRICS,
    union_all_over,
)
from cabinpulse.schema import MEASURES, RATINGS

STREAM_SCORE_REQUESTS = f"SELECT request_id, received_at, status, prediction, model_name FROM {LATEST_MODEL_RESPONSES}"

STREAM_HOURLY_REQUEST_COUNTS = f"""
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n_requests, count(*) FILTER (valid) AS n_valid,
    count(*) FILTER (violations = 'body') AS n_malformed, n_requests - n_valid - n_malformed AS n_bad_fields
FROM {VALIDATED_REQUESTS} GROUP BY hour_start
"""

STREAM_DISTINCT_INTAKE = f"""
SELECT survey_id, {PASSENGER_COLUMNS}, departure_delay, arrival_delay, {LABEL} AS satisfaction
FROM (SELECT DISTINCT * EXCLUDE (delivery_id, arrived_at, submitted_at) FROM {DELIVERIES}) WHERE {LABEL} IS NOT NULL
"""

_AS_NUMBER = "SELECT '{}' AS column_name, {}::DOUBLE AS x FROM "
STREAM_RUNNING_PROFILE = f"""
SELECT column_name, count(x) AS n_values, count(*) - count(x) AS n_missing, avg(x) AS mean, stddev_samp(x) AS std,
    min(x) AS min_value, max(x) AS max_value
FROM ({union_all_over((*MEASURES, *RATINGS), _AS_NUMBER + DELIVERIES)}) GROUP BY column_name
"""

STREAM_LIVE_ACCURACY = f"""
SELECT received_at::DATE AS request_date, count(*) AS n_pairs, {CLASSIFICATION_METRICS}
FROM {LATEST_MODEL_RESPONSES} JOIN (SELECT * REPLACE ({LABEL} AS satisfaction) FROM request_outcomes) USING (request_id)
WHERE valid AND satisfaction IS NOT NULL AND answered_at BETWEEN received_at AND received_at + INTERVAL 168 HOURS
GROUP BY request_date
"""
