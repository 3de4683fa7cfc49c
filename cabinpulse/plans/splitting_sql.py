"""DuckDB reference SQL for the splitting and categorical encoding queries."""

from cabinpulse.plans.shared_sql import (
    MODEL_INPUTS_SQL,
    LATEST_MODEL_VERSION,
    union_all_over,
)
from cabinpulse.schema import FEATURES, CATEGORICAL_FEATURES

_ALL_FEATURES_NOT_NULL = " AND ".join(f"{name} IS NOT NULL" for name in FEATURES)
_CATEGORY_SELECT_TEMPLATE = (
    "SELECT '{}' AS feature, coalesce({}, 'None') AS category, * FROM "
)

SPLIT_BALANCE = f"""
SELECT split_name, satisfaction, count(*) AS n_rows, count(*) FILTER ({_ALL_FEATURES_NOT_NULL}) AS n_complete,
    count(*) / sum(count(*)) OVER (PARTITION BY split_name) AS share_of_split,
    count(*) / sum(count(*)) OVER (PARTITION BY satisfaction) AS share_of_label
FROM {MODEL_INPUTS_SQL} GROUP BY split_name, satisfaction
"""

FIT_CATEGORY_CODES = f"""
SELECT feature, category, (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INT AS code,
    count(*) AS n_rows
FROM ({union_all_over(CATEGORICAL_FEATURES, _CATEGORY_SELECT_TEMPLATE + "model_inputs")}) WHERE split_name = 'train' GROUP BY feature, category
"""

_CODE_LOOKUP_TEMPLATE = "coalesce((SELECT code FROM codes WHERE feature = '{0}' AND category = coalesce({0}, 'None')), -1) AS {0}"
ENCODE_FEATURES = f"""
WITH codes AS ({FIT_CATEGORY_CODES})
SELECT * REPLACE ({", ".join(map(_CODE_LOOKUP_TEMPLATE.format, CATEGORICAL_FEATURES))}) FROM {MODEL_INPUTS_SQL}
"""

UNSEEN_CATEGORIES = f"""
SELECT feature, category, count(*) AS n_deliveries, count(*) / (SELECT count(*) FROM survey_intake) AS share,
    min(arrived_at) AS first_seen
FROM ({union_all_over(CATEGORICAL_FEATURES, _CATEGORY_SELECT_TEMPLATE + "survey_intake")})
ANTI JOIN (SELECT unnest(category_codes, recursive := true) FROM {LATEST_MODEL_VERSION}) USING (feature, category)
GROUP BY feature, category
"""
