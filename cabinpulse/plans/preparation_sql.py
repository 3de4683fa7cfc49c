"""DuckDB reference SQL for the preparation queries."""

from cabinpulse.plans.shared_sql import (
    DELAY_LOGS,
    DELIVERIES,
    DEDUPLICATED_SURVEYS,
    LABEL,
    PASSENGER_COLUMNS,
    RAW_SURVEYS,
)

PREPARE_SURVEYS = f"SELECT {PASSENGER_COLUMNS}, {DELAY_LOGS}, {LABEL} AS satisfaction FROM {DEDUPLICATED_SURVEYS}"

# With two labels, largest-remainder allocation reduces to rounding, with ties going to label 0.
DATA_PROCESSING_JOB = f"""
WITH labels AS (
    SELECT label, count(*) AS n_label, sum(count(*)) OVER () AS n FROM (SELECT {LABEL} AS label FROM {DEDUPLICATED_SURVEYS}) GROUP BY 1
), sized AS (
    SELECT *, (3 * n + 9) // 10 AS m,
        (2 * (n - m) * n_label + n - label) // (2 * n) AS train,
        (2 * (m // 2) * (n_label - train) + m - label) // (2 * m) AS val,
        n_label - train - val AS test
    FROM labels
)
SELECT split_name, label AS satisfaction, n_rows::BIGINT AS n_rows
FROM (UNPIVOT sized ON train, val, test INTO NAME split_name VALUE n_rows) WHERE n_rows > 0
"""

PREPARATION_AUDIT = f"""
SELECT (SELECT count(*) FROM surveys) AS rows_in, count(*) AS rows_kept,
    (SELECT count(*) FROM surveys) - count(*) AS rows_removed,
    count(*) - count(arrival_delay) AS arrival_missing, count(*) - count(departure_delay) AS departure_missing,
    median(arrival_delay) AS arrival_median,
    count(*) FILTER (label = 1) AS n_satisfied, count(*) FILTER (label = 0) AS n_not_satisfied,
    count(label) < count(*) AS has_unexpected_label
FROM (SELECT *, {LABEL} AS label FROM {DEDUPLICATED_SURVEYS})
"""

REPEATED_SURVEY_REPORT = f"""
SELECT survey_id, count(*) AS n_rows, count(DISTINCT answers) AS n_versions,
    n_rows - n_versions AS n_removed, n_versions > 1 AS conflicting
FROM {RAW_SURVEYS} AS answers GROUP BY survey_id HAVING count(*) > 1
"""

UNEXPECTED_LABELS = f"""
SELECT satisfaction AS raw_label, count(*) AS n_deliveries, count(DISTINCT survey_id) AS n_surveys,
    min(delivery_id) AS first_delivery_id
FROM survey_intake WHERE {LABEL} IS NULL GROUP BY satisfaction
"""

PREPARE_INTAKE = f"""
SELECT delivery_id, survey_id, {PASSENGER_COLUMNS}, {DELAY_LOGS}, {LABEL} AS satisfaction, {LABEL} IS NULL AS quarantined
FROM {DELIVERIES}
"""

MERGE_INTAKE_INTO_SURVEYS = f"""
WITH winners AS (
    SELECT * EXCLUDE (delivery_id, arrived_at, submitted_at) FROM {DELIVERIES} WHERE {LABEL} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY survey_id ORDER BY submitted_at DESC NULLS LAST, delivery_id DESC) = 1
)
SELECT *, if(survey_id IN (SELECT survey_id FROM surveys), 'updated', 'inserted') AS origin FROM winners
UNION ALL
SELECT *, 'kept' FROM {DEDUPLICATED_SURVEYS} WHERE survey_id NOT IN (SELECT survey_id FROM winners)
"""
