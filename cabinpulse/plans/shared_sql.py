"""Pieces of DuckDB SQL that several of the ``*_sql`` modules use.

The statements say as plainly as they can what a query returns, with no regard for scale. They share
column names with the queries and no logic, so that the tests compare two independent answers.
"""

from collections.abc import Iterable

from cabinpulse.schema import FEATURES, NUMERIC_FEATURES, CATEGORICAL_FEATURES


def union_all_over(names: Iterable[str], template: str) -> str:
    """One SELECT per name, with ``{}`` standing for it, joined by UNION ALL."""
    return "\nUNION ALL ".join(template.replace("{}", name) for name in names)


def nullif_nan(column: str) -> str:
    """The column with NaN as null. DuckDB answers ``isnan`` from Parquet statistics, which leave NaN out."""
    return f"if({column}::VARCHAR LIKE '%nan', NULL, {column})"


def replace_nan_with_null(table: str, *columns: str) -> str:
    replacements = ", ".join(f"{nullif_nan(name)} AS {name}" for name in columns)
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


RAW_SURVEYS = replace_nan_with_null("surveys", "arrival_delay")
DEDUPLICATED_SURVEYS = f"(SELECT DISTINCT * FROM {RAW_SURVEYS})"
DELIVERIES = replace_nan_with_null("survey_intake", "arrival_delay")
MODEL_INPUTS_SQL = replace_nan_with_null(
    "model_inputs", "arrival_delay_log", "departure_delay_log"
)
LATEST_MODEL_VERSION = (
    "(SELECT * FROM saved_models ORDER BY saved_at DESC, model_id DESC LIMIT 1)"
)

PASSENGER_COLUMNS = (
    "gender, age, customer_type, type_of_travel, travel_class, flight_distance"
)
LABEL = r"""CASE lower(regexp_replace(satisfaction, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g'))
    WHEN 'satisfied' THEN 1 WHEN 'neutral or dissatisfied' THEN 0 END"""

_IMPUTED_ARRIVAL_DELAY = f"coalesce(arrival_delay, (SELECT median(arrival_delay) FROM {DEDUPLICATED_SURVEYS}))"
DELAY_LOGS = f"""CASE WHEN {_IMPUTED_ARRIVAL_DELAY} > -1 THEN ln(1 + {_IMPUTED_ARRIVAL_DELAY}) END AS arrival_delay_log,
    CASE WHEN departure_delay > -1 THEN ln(1 + departure_delay) END AS departure_delay_log"""

STATISTICS = """count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max_value"""

CONFUSION_MATRIX = """count(*) FILTER (satisfaction = 1 AND prediction = 1) AS true_pos,
    count(*) FILTER (satisfaction = 0 AND prediction = 1) AS false_pos,
    count(*) FILTER (satisfaction = 1 AND prediction = 0) AS false_neg,
    count(*) FILTER (satisfaction = 0 AND prediction = 0) AS true_neg"""
CLASSIFICATION_METRICS = """avg((satisfaction = prediction)::INT) AS accuracy,
    coalesce(2 * sum(satisfaction * prediction) / nullif(sum(satisfaction + prediction), 0), 0) AS f1"""

IS_USABLE_MODEL = f"""readable AND model_id IN (SELECT model_id FROM forest_nodes)
    AND list_has_all({list(FEATURES)}, coalesce(features, []))"""


def build_forest_predictions_sql(cases: str) -> str:
    """``case_no``, ``model_id``, ``probability`` and ``prediction`` for a table of those two ids and the features."""
    code = "list_filter(category_codes, lambda c: c.feature = '{0}' AND c.category = coalesce({0}, 'None'))[1].code"
    codes = ", ".join(
        f"coalesce({code.format(name)}, -1) AS {name}" for name in CATEGORICAL_FEATURES
    )
    value = " ".join(f"WHEN '{name}' THEN {name}" for name in FEATURES)
    return f"""(
    WITH RECURSIVE coded AS (
        SELECT case_no, model_id, {codes}, {", ".join(NUMERIC_FEATURES)} FROM {cases} JOIN saved_models USING (model_id)
    ), visited AS (
        SELECT case_no, model_id, tree_no, node_no FROM coded JOIN forest_nodes USING (model_id) WHERE node_no = 0
        UNION ALL
        SELECT case_no, model_id, tree_no, if(CASE feature {value} END <= threshold, left_no, right_no)
        FROM visited JOIN forest_nodes USING (model_id, tree_no, node_no) JOIN coded USING (case_no, model_id)
        WHERE left_no >= 0
    )
    SELECT case_no, model_id, avg(p_satisfied) AS probability, (avg(p_satisfied) > 0.5)::INT AS prediction
    FROM visited JOIN forest_nodes USING (model_id, tree_no, node_no) WHERE left_no < 0 GROUP BY ALL
)"""
