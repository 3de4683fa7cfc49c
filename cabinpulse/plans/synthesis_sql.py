"""DuckDB reference SQL for the synthesis queries that involve no random sampling."""

from itertools import combinations

from cabinpulse.plans.shared_sql import (
    DELIVERIES,
    MODEL_INPUTS_SQL,
    STATISTICS,
    union_all_over,
    replace_nan_with_null,
)
from cabinpulse.schema import (
    FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    SURVEY_INTAKE,
    CATEGORICAL_FEATURES,
)

_COLUMNS = (*FEATURES, LABEL)
_CATEGORICAL = (*CATEGORICAL_FEATURES, LABEL)
_SYNTHETIC_ROWS = replace_nan_with_null(
    "synthetic_rows", "arrival_delay_log", "departure_delay_log"
)

_REAL_AND_SYNTHETIC_CTE = f"""
WITH sides AS (
    SELECT 'real' AS side, * FROM {MODEL_INPUTS_SQL} UNION ALL BY NAME SELECT 'synthetic' AS side, * FROM {_SYNTHETIC_ROWS}
), complete AS (
    SELECT *, (side = 'real')::INT AS is_real, if(side = 'real', 1, -1) / count(*) OVER (PARTITION BY side) AS lead
    FROM sides WHERE {" AND ".join(f"{name} IS NOT NULL" for name in _COLUMNS)}
)"""
_NUMERIC_SELECT_TEMPLATE = "SELECT '{}' AS column_name, {}::DOUBLE AS x, * FROM "
_TEXT_SELECT_TEMPLATE = "SELECT '{}' AS column_name, {}::VARCHAR AS x, * FROM "
_NUMERIC_VALUES = union_all_over(
    NUMERIC_FEATURES, _NUMERIC_SELECT_TEMPLATE + "complete"
)
_CATEGORICAL_VALUES = union_all_over(_CATEGORICAL, _TEXT_SELECT_TEMPLATE + "complete")

_COLUMN_STATS_TEMPLATE = """SELECT '{}' AS column_name, typeof(min({})) AS kind, count(*) AS n,
    count(*) - count({}) AS n_missing, count(DISTINCT {}) AS n_distinct FROM """
DETECT_COLUMN_ROLES = f"""
SELECT column_name,
    CASE WHEN kind LIKE 'TIMESTAMP%' THEN 'datetime'
        WHEN kind = 'VARCHAR' THEN 'categorical'
        WHEN kind IN ('INTEGER', 'BIGINT') AND n_distinct <= least(10, floor(n / 10 + 0.5)) THEN 'categorical'
        WHEN kind IN ('INTEGER', 'BIGINT') AND n_distinct = n THEN 'id'
        ELSE 'numerical' END AS role,
    n_missing, n_distinct
FROM ({union_all_over(SURVEY_INTAKE.names, _COLUMN_STATS_TEMPLATE + DELIVERIES)})
"""

COPULA_NUMERIC_MARGINALS = f"""
SELECT column_name, unnest(range(1001))::INT AS knot, unnest(knots) AS knot_value, missing_share
FROM (
    SELECT column_name, quantile_cont(x, {[knot / 1000 for knot in range(1001)]}) AS knots,
        1 - count(x) / count(*) AS missing_share
    FROM ({union_all_over(NUMERIC_FEATURES, _NUMERIC_SELECT_TEMPLATE + MODEL_INPUTS_SQL)}) GROUP BY column_name HAVING count(x) > 0
)
"""

COPULA_CATEGORY_INTERVALS = f"""
SELECT column_name, x AS category, count(*) AS n_rows,
    (sum(count(*)) OVER upto - count(*)) / (SELECT count(*) FROM model_inputs) AS low,
    sum(count(*)) OVER upto / (SELECT count(*) FROM model_inputs) AS high
FROM ({union_all_over(_CATEGORICAL, _TEXT_SELECT_TEMPLATE + "model_inputs")}) GROUP BY column_name, x
WINDOW upto AS (PARTITION BY column_name ORDER BY count(*) DESC, x NULLS LAST)
"""

SYNTHETIC_CSV_RELOAD = f"""
SELECT * REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in CATEGORICAL_FEATURES)}) FROM {_SYNTHETIC_ROWS}
"""

REAL_VS_SYNTHETIC_STATS = f"""{_REAL_AND_SYNTHETIC_CTE}
SELECT side, column_name, {STATISTICS}
FROM ({union_all_over((*NUMERIC_FEATURES, LABEL), _NUMERIC_SELECT_TEMPLATE + "sides")}) GROUP BY side, column_name
"""

SYNTHETIC_VALIDITY = f"""{_REAL_AND_SYNTHETIC_CTE}
SELECT column_name, role, count(*) FILTER (is_real = 0) AS n_rows, count(*) FILTER (is_real = 0 AND fits) AS n_valid,
    n_valid / nullif(n_rows, 0) AS score
FROM (
    SELECT column_name, 'numerical' AS role, is_real,
        x BETWEEN min(x) FILTER (is_real = 1) OVER own AND max(x) FILTER (is_real = 1) OVER own AS fits
    FROM ({_NUMERIC_VALUES}) WINDOW own AS (PARTITION BY column_name)
    UNION ALL
    SELECT column_name, 'categorical', is_real, max(is_real) OVER (PARTITION BY column_name, x) = 1 FROM ({_CATEGORICAL_VALUES})
) GROUP BY column_name, role
"""

_SELECT_COUNTS_BY_SOURCE = (
    "SELECT column_name, sum(is_real) AS reals, sum(1 - is_real) AS others"
)
COLUMN_SHAPE_SCORES = f"""{_REAL_AND_SYNTHETIC_CTE}
SELECT column_name, metric, sum(reals)::BIGINT AS n_real, sum(others)::BIGINT AS n_synthetic,
    CASE WHEN n_real > 0 AND n_synthetic > 0 THEN 1 - if(metric = 'ks', max(abs(gap)), sum(abs(gap)) / 2) END AS score
FROM (
    {_SELECT_COUNTS_BY_SOURCE}, 'ks' AS metric, sum(sum(lead)) OVER (PARTITION BY column_name ORDER BY x) AS gap
    FROM ({_NUMERIC_VALUES}) GROUP BY column_name, x
    UNION ALL
    {_SELECT_COUNTS_BY_SOURCE}, 'tv', sum(lead) FROM ({_CATEGORICAL_VALUES}) GROUP BY column_name, x
) GROUP BY column_name, metric
"""

_CORRELATION_TEMPLATE = """
SELECT '{0}' AS column_a, '{1}' AS column_b, nullif(corr({0}, {1}) FILTER (is_real = 1), 'NaN') AS real_correlation,
    nullif(corr({0}, {1}) FILTER (is_real = 0), 'NaN') AS synthetic_correlation FROM complete"""
PAIR_CORRELATION_SCORES = f"""{_REAL_AND_SYNTHETIC_CTE}
SELECT *, 1 - abs(real_correlation - synthetic_correlation) / 2 AS score
FROM ({" UNION ALL ".join(_CORRELATION_TEMPLATE.format(*pair) for pair in combinations(sorted(NUMERIC_FEATURES), 2))})
"""


def _build_bin_sql(column: str) -> str:
    real_min, real_max = (
        f"{agg_func}({column}::DOUBLE) FILTER (is_real = 1) OVER ()"
        for agg_func in ("min", "max")
    )
    return f"greatest(least(coalesce(floor(10 * ({column} - {real_min}) / nullif({real_max} - {real_min}, 0)), 0), 9), 0)"


_CONTINGENCY_TEMPLATE = """
SELECT '{0}' AS column_a, '{1}' AS column_b, sum(lead) AS gap, min(is_real) AS low, max(is_real) AS high
FROM binned GROUP BY {0}, {1}"""
_CONTINGENCY_PAIRS = [
    pair for pair in combinations(sorted(_COLUMNS), 2) if set(pair) & set(_CATEGORICAL)
]
PAIR_CONTINGENCY_SCORES = f"""{_REAL_AND_SYNTHETIC_CTE}, binned AS (
    SELECT * REPLACE ({", ".join(f"{_build_bin_sql(name)} AS {name}" for name in NUMERIC_FEATURES)}) FROM complete
)
SELECT column_a, column_b, if(min(low) < max(high), count(*), NULL) AS n_cells,
    if(min(low) < max(high), 1 - sum(abs(gap)) / 2, NULL) AS score
FROM ({" UNION ALL ".join(_CONTINGENCY_TEMPLATE.format(*pair) for pair in _CONTINGENCY_PAIRS)}) GROUP BY column_a, column_b
"""

SYNTHETIC_SCORES = f"""
SELECT validity, (validity + 1) / 2 AS diagnostic_score, column_shapes, pair_trends,
    (column_shapes + pair_trends) / 2 AS quality_score
FROM (
    SELECT (SELECT avg(score) FROM ({SYNTHETIC_VALIDITY})) AS validity,
        (SELECT avg(score) FROM ({COLUMN_SHAPE_SCORES})) AS column_shapes,
        (SELECT avg(score) FROM (({PAIR_CORRELATION_SCORES}) UNION ALL BY NAME ({PAIR_CONTINGENCY_SCORES})))
            AS pair_trends
)
"""
