"""DuckDB reference SQL for the queries on requests and saved models."""

from cabinpulse.plans.shared_sql import (
    CONFUSION_MATRIX,
    DELAY_LOGS,
    MODEL_INPUTS_SQL,
    DEDUPLICATED_SURVEYS,
    LABEL,
    LATEST_MODEL_VERSION,
    CLASSIFICATION_METRICS,
    IS_USABLE_MODEL,
    build_forest_predictions_sql,
    union_all_over,
)
from cabinpulse.plans.training_sql import build_predictions_sql
from cabinpulse.schema import FEATURES, CATEGORICAL_FEATURES


def _extract_json_field(key: str, fallback_key: str | None = None) -> str:
    return f"if(json_exists(members, '/{key}'), members ->> '/{key}', members ->> '/{fallback_key or key}')"


def _parse_enum(expr: str, *allowed_values: str) -> str:
    return f"CASE WHEN {expr} IN {allowed_values} THEN {expr} END"


def _parse_number(expr: str, min_value: int, max_value: int, sql_type: str) -> str:
    number = f"try_cast({expr} AS DOUBLE)"
    is_valid = f"regexp_full_match({expr}, ' *[-+0-9.eE]+ *') AND {number} BETWEEN {min_value} AND {max_value}"
    return f"CASE WHEN {is_valid} AND {number} = try_cast({number} AS {sql_type}) THEN {number}::{sql_type} END"


_FAILED_FIELDS = ", ".join(f"if({name} IS NULL, '{name}', NULL)" for name in FEATURES)
VALIDATED_REQUESTS = f"""(
    SELECT *, if(members IS NULL, 'body', concat_ws(',', {_FAILED_FIELDS})) AS violations, violations = '' AS valid
    FROM (
        SELECT *,
            {_parse_enum(_extract_json_field("Gender"), "Female", "Male")} AS gender,
            {_parse_number(_extract_json_field("Age"), 1, 120, "INT")} AS age,
            {_parse_enum(_extract_json_field("Customer Type", "customer_type"), "First-time", "Returning")} AS customer_type,
            {_parse_enum(_extract_json_field("Type of Travel", "type_of_travel"), "Business", "Personal")} AS type_of_travel,
            {_parse_enum(_extract_json_field("Class"), "Business", "Economy", "Economy Plus")} AS travel_class,
            {_parse_number(_extract_json_field("Flight Distance", "flight_distance"), 1, 10000, "INT")} AS flight_distance,
            {_parse_number(_extract_json_field("arrival_delay_log"), 0, 10, "DOUBLE")} AS arrival_delay_log,
            {_parse_number(_extract_json_field("departure_delay_log"), 0, 10, "DOUBLE")} AS departure_delay_log
        FROM (
            SELECT DISTINCT *, if(json_type(try_cast(body AS JSON)) = 'OBJECT', body, NULL) AS members
            FROM score_requests
        )
    )
)"""

_MODEL_STATUSES = f"""(
    SELECT *, CASE WHEN NOT readable THEN 'model_missing' WHEN {IS_USABLE_MODEL} THEN 'scored' ELSE 'failed' END AS outcome
    FROM saved_models
)"""


def _build_responses_sql(model_id_expr: str) -> str:
    """Build SQL that returns each request with the response from the model version selected by ``model_id_expr``."""
    return f"""(
    WITH asked AS (
        SELECT *, request_id AS case_no, if(valid, coalesce(outcome, 'model_missing'), 'invalid') AS status
        FROM (SELECT *, {model_id_expr} AS model_id FROM {VALIDATED_REQUESTS}) LEFT JOIN {_MODEL_STATUSES} USING (model_id)
    ), cases AS (
        SELECT case_no, model_id, {", ".join(FEATURES)} FROM asked WHERE status = 'scored'
    )
    SELECT * REPLACE (if(status = 'scored', coalesce(nullif(model_name, ''), 'automl'), NULL) AS model_name)
    FROM asked LEFT JOIN {build_forest_predictions_sql("cases")} USING (case_no, model_id)
)"""


LATEST_MODEL_RESPONSES = _build_responses_sql(
    f"(SELECT model_id FROM {LATEST_MODEL_VERSION})"
)

VALIDATE_REQUESTS = f"SELECT request_id, valid, violations, {', '.join(FEATURES)} FROM {VALIDATED_REQUESTS}"

REQUEST_VIOLATION_SUMMARY = f"""
SELECT caller_id, rule, count(*) AS n_requests, count(*) / max(n_sent) AS share, max(received_at) AS last_seen
FROM (
    SELECT *, unnest(split(violations, ',')) AS rule
    FROM (SELECT *, count(*) OVER (PARTITION BY caller_id) AS n_sent FROM {VALIDATED_REQUESTS}) WHERE NOT valid
) GROUP BY caller_id, rule
"""

TRAINING_RANGE_WARNINGS = f"""
SELECT request_id, caller_id, age, flight_distance, age < 7 OR age > 85 AS age_warning,
    flight_distance < 31 OR flight_distance > 4983 AS distance_warning
FROM {VALIDATED_REQUESTS} WHERE valid AND (age_warning OR distance_warning)
"""

ALIGN_REQUESTS_WITH_LABELS = f"""
SELECT request_id, valid IS NOT NULL AS has_request, outcome_id IS NOT NULL AS has_outcome,
    {", ".join(f"if(valid, {name}, NULL) AS {name}" for name in FEATURES)}, {LABEL} AS satisfaction
FROM {VALIDATED_REQUESTS} FULL JOIN (
    SELECT * FROM request_outcomes
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY answered_at DESC, outcome_id DESC) = 1
) USING (request_id)
"""

SCORE_REQUESTS_JOB = (
    f"SELECT request_id, status, prediction, model_name FROM {LATEST_MODEL_RESPONSES}"
)

_AS_OF_MODEL_ID = "(SELECT arg_max(model_id, (saved_at, model_id)) FROM saved_models WHERE saved_at <= received_at)"
SCORE_WITH_MODEL_OF_THE_TIME = f"""
SELECT request_id, model_id, status, probability, prediction FROM {_build_responses_sql(_AS_OF_MODEL_ID)}
"""

SCORE_RAW_SURVEYS = f"""
WITH cases AS MATERIALIZED (
    SELECT *, {DELAY_LOGS}, row_number() OVER () AS case_no, (SELECT model_id FROM {LATEST_MODEL_VERSION}) AS model_id
    FROM {DEDUPLICATED_SURVEYS}
)
SELECT survey_id, probability, prediction FROM cases JOIN {build_forest_predictions_sql("cases")} USING (case_no)
"""

MODEL_INFO = f"""
SELECT model_id, model_id = (SELECT model_id FROM {LATEST_MODEL_VERSION}) AS is_current, readable AS loaded,
    details.* EXCLUDE (model_id)
FROM saved_models LEFT JOIN (
    SELECT model_id, coalesce(nullif(model_name, ''), 'automl') AS model_name, model_type, problem_type, label_column,
        eval_metric, coalesce(regexp_replace(model_path, '^/srv/app/', ''), 'models/automl') AS model_path,
        nullif(len(features), 0)::INT AS feature_count, if(len(features) > 0, features, NULL) AS features
    FROM saved_models WHERE readable
) AS details USING (model_id)
"""

COMPARE_SAVED_MODELS = f"""
WITH cases AS (
    SELECT *, row_id AS case_no, unnest((SELECT list(model_id) FROM saved_models WHERE {IS_USABLE_MODEL})) AS model_id
    FROM {MODEL_INPUTS_SQL}
)
SELECT model_id, split_name, count(*) AS n_rows, {CONFUSION_MATRIX}, {CLASSIFICATION_METRICS}
FROM cases JOIN {build_forest_predictions_sql("cases")} USING (case_no, model_id) GROUP BY model_id, split_name
"""

_BY_CATEGORY = union_all_over(
    CATEGORICAL_FEATURES, "SELECT '{}' AS feature, {} AS category, * FROM scored"
)
METRICS_BY_SEGMENT = f"""
WITH scored AS {build_predictions_sql("val")}
SELECT feature, category, count(*) AS n_rows, sum(satisfaction)::BIGINT AS n_satisfied,
    sum(prediction)::BIGINT AS n_predicted, {CLASSIFICATION_METRICS}
FROM ({_BY_CATEGORY}) GROUP BY feature, category
"""
