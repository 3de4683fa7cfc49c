"""DuckDB reference SQL for the profiling queries."""

from cabinpulse.plans.shared_sql import (
    DELIVERIES,
    DEDUPLICATED_SURVEYS,
    LABEL,
    RAW_SURVEYS,
    STATISTICS,
    union_all_over,
)
from cabinpulse.schema import MEASURES, RATINGS, SURVEYS, CATEGORICAL_FEATURES

_NUMERIC_COLUMNS = (*MEASURES, *RATINGS)
_NUMERIC_SELECT_TEMPLATE = "SELECT '{}' AS column_name, {}::DOUBLE AS x, * FROM answers"
_TEXT_SELECT_TEMPLATE = "SELECT '{}' AS column_name, {}::VARCHAR AS x, * FROM answers"

PROFILE_JOB = f"""
WITH answers AS {RAW_SURVEYS}
SELECT column_name, count(*) AS n_rows, {STATISTICS}
FROM ({union_all_over(("survey_id", *_NUMERIC_COLUMNS), _NUMERIC_SELECT_TEMPLATE)}) GROUP BY column_name
"""

_COLUMN_COUNTS = """
SELECT '{}' AS column_name, count(*) AS n_rows, n_rows - count({}) AS n_missing, n_missing > 0 AS any_missing,
    count(DISTINCT {}) AS n_distinct
FROM """
COLUMN_MISSING_AND_DISTINCT = union_all_over(
    SURVEYS.names, _COLUMN_COUNTS + RAW_SURVEYS
)

CATEGORY_FREQUENCIES = f"""
WITH answers AS {RAW_SURVEYS}
SELECT column_name, x AS category, row_number() OVER (PARTITION BY column_name ORDER BY x)::INT AS position,
    count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM ({union_all_over((*CATEGORICAL_FEATURES, "satisfaction"), _TEXT_SELECT_TEMPLATE)}) WHERE x IS NOT NULL GROUP BY column_name, x
"""

NUMERIC_DISTRIBUTIONS = f"""
WITH answers AS {RAW_SURVEYS}, known AS (
    SELECT column_name, x FROM ({union_all_over(_NUMERIC_COLUMNS, _NUMERIC_SELECT_TEMPLATE)}) WHERE x IS NOT NULL
), binned AS (
    SELECT column_name, min(x) AS lowest, max(x) - min(x) AS span FROM known GROUP BY 1 HAVING count(DISTINCT x) > 50
), filled AS (
    SELECT column_name, greatest(1, ceil(30 * (x - lowest) / span))::INT AS position, count(*) AS n_rows
    FROM known JOIN binned USING (column_name) GROUP BY ALL
)
SELECT column_name, position, 'bin' AS kind, lowest + (position - 1) * span / 30 AS low,
    lowest + position * span / 30 AS high, coalesce(n_rows, 0) AS n_rows
FROM (SELECT *, unnest(range(1, 31))::INT AS position FROM binned) LEFT JOIN filled USING (column_name, position)
UNION ALL
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY x)::INT, 'value', x, x, count(*)
FROM known ANTI JOIN binned USING (column_name) GROUP BY column_name, x
"""

PREVIEW_FIRST_ROWS = f"""
SELECT row_number() OVER (ORDER BY {", ".join(f"{name} NULLS FIRST" for name in SURVEYS.names)})::INT AS position, *
FROM {RAW_SURVEYS} QUALIFY position <= 100
"""

_LABELLED = (
    f"(SELECT *, {LABEL} AS label FROM {DEDUPLICATED_SURVEYS} WHERE label IS NOT NULL)"
)

SATISFACTION_BY_SEGMENT = f"""
SELECT travel_class, type_of_travel, customer_type, count(*) AS n_rows, sum(label)::BIGINT AS n_satisfied,
    avg(label) AS satisfied_share, avg(arrival_delay) AS mean_arrival_delay
FROM {_LABELLED} GROUP BY ALL
"""

ROUTE_DELAY_PROFILE = f"""
SELECT flight_distance, count(*) AS n_rows, count(*) - count(arrival_delay) AS n_missing,
    avg(arrival_delay) AS mean_delay, quantile_cont(arrival_delay, 0.25) AS q25, median(arrival_delay) AS q50,
    quantile_cont(arrival_delay, 0.75) AS q75, max(arrival_delay) AS max_delay
FROM {DEDUPLICATED_SURVEYS} GROUP BY flight_distance
"""

RATING_LABEL_CORRELATIONS = f"""
WITH answers AS {_LABELLED}
SELECT column_name, column_name IN {RATINGS} AS is_rating, count(x) AS n_rows,
    avg(x) FILTER (label = 1) AS mean_satisfied, avg(x) FILTER (label = 0) AS mean_other,
    nullif(corr(x, label), 'NaN') AS correlation
FROM ({union_all_over(_NUMERIC_COLUMNS, _NUMERIC_SELECT_TEMPLATE)}) GROUP BY column_name
"""


def _build_drift_sql(values_sql: str, distance_expr: str) -> str:
    """Build SQL that scores each week's distributions against the stored table as ``1 - distance_expr``."""
    return f"""(
    WITH counts AS (
        SELECT week_start, column_name, x, count(*) AS n FROM ({values_sql}) WHERE x IS NOT NULL GROUP BY ALL
    ), sides AS (
        SELECT week_start, column_name, x, n, 0 AS n_stored FROM counts WHERE week_start IS NOT NULL
        UNION ALL
        SELECT weeks.week_start, column_name, x, 0, n
        FROM (SELECT DISTINCT week_start, column_name FROM counts WHERE week_start IS NOT NULL) AS weeks
        JOIN (SELECT * FROM counts WHERE week_start IS NULL) USING (column_name)
    ), shares AS (
        SELECT week_start, column_name, x, sum(n) AS n_week,
            sum(n) / sum(sum(n)) OVER whole - sum(n_stored) / sum(sum(n_stored)) OVER whole AS difference
        FROM sides GROUP BY week_start, column_name, x WINDOW whole AS (PARTITION BY week_start, column_name)
        QUALIFY sum(sum(n_stored)) OVER whole > 0
    )
    SELECT week_start, column_name, sum(n_week)::BIGINT AS n_values, 1 - {distance_expr} AS score
    FROM (SELECT *, sum(difference) OVER (PARTITION BY week_start, column_name ORDER BY x) AS upto FROM shares)
    GROUP BY ALL
)"""


INTAKE_DRIFT_SCORES = f"""
WITH answers AS (
    SELECT date_trunc('week', arrived_at)::DATE AS week_start, * FROM {DELIVERIES} UNION ALL BY NAME SELECT * FROM {RAW_SURVEYS}
)
SELECT * FROM {_build_drift_sql(union_all_over(MEASURES, _NUMERIC_SELECT_TEMPLATE), "max(abs(upto))")}
UNION ALL
SELECT * FROM {_build_drift_sql(union_all_over(CATEGORICAL_FEATURES, _TEXT_SELECT_TEMPLATE), "sum(abs(difference)) / 2")}
"""
