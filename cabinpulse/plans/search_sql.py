"""DuckDB reference SQL for inferring the problem type of each candidate target column."""

from cabinpulse.plans.shared_sql import MODEL_INPUTS_SQL, union_all_over
from cabinpulse.schema import LABEL, NUMERIC_FEATURES, CATEGORICAL_FEATURES

_COUNTS_TEMPLATE = "SELECT '{}' AS column_name, count({}) AS n_values, count(DISTINCT {}) AS n_distinct"
_FROM_TRAIN = f"FROM {MODEL_INPUTS_SQL} WHERE split_name = 'train'"
_TEXT_COLUMN_STATS = union_all_over(
    CATEGORICAL_FEATURES,
    f"{_COUNTS_TEMPLATE}, true AS is_text, false AS whole {_FROM_TRAIN}",
)
_NUMERIC_COLUMN_STATS = union_all_over(
    (*NUMERIC_FEATURES, LABEL),
    _COUNTS_TEMPLATE
    + ", false, bool_and({} = floor({})) "
    + _FROM_TRAIN
    + " AND isfinite({}::DOUBLE)",
)

INFER_PROBLEM_TYPES = f"""
SELECT column_name, n_values, n_distinct,
    CASE WHEN n_distinct < 2 THEN NULL
        WHEN n_distinct = 2 THEN 'binary'
        WHEN is_text OR whole AND n_distinct <= least(1000, n_values / if(n_values <= 1000, 10, 20)) THEN 'multiclass'
        ELSE 'regression' END AS problem_type
FROM ({_TEXT_COLUMN_STATS} UNION ALL {_NUMERIC_COLUMN_STATS})
"""
