"""DuckDB SQL equivalents of the queries that evaluate the saved forest."""

from cabinpulse.plans.shared_sql import (
    CONFUSION_MATRIX,
    MODEL_INPUTS_SQL,
    LATEST_MODEL_VERSION,
    CLASSIFICATION_METRICS,
    build_forest_predictions_sql,
)


def build_predictions_sql(split_name: str) -> str:
    """Build a subquery that returns one split's rows with the latest model version's predictions."""
    return f"""(
    WITH cases AS (
        SELECT *, row_id AS case_no, (SELECT model_id FROM {LATEST_MODEL_VERSION}) AS model_id
        FROM {MODEL_INPUTS_SQL} WHERE split_name = '{split_name}'
    )
    SELECT * FROM cases JOIN {build_forest_predictions_sql("cases")} USING (case_no, model_id)
)"""


MODEL_EVALUATION_JOB = f"""
SELECT (SELECT model_id FROM {LATEST_MODEL_VERSION}) AS model_id, count(*) AS n_rows, {CONFUSION_MATRIX}, {CLASSIFICATION_METRICS}
FROM {build_predictions_sql("val")}
"""

FINAL_MODEL_EVALUATION = f"""
SELECT (SELECT model_id FROM {LATEST_MODEL_VERSION}) AS model_id, count(*) AS n_rows, {CONFUSION_MATRIX}, {CLASSIFICATION_METRICS},
    1.96 * stddev_pop((satisfaction = prediction)::INT) / sqrt(count(*)) AS accuracy_margin
FROM {build_predictions_sql("test")}
"""
