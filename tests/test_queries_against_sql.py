"""Compare every query that has a SQL equivalent against DuckDB, on sample data and on a skewed copy with nulls."""

from functools import partial
from importlib import import_module, util

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from cabinpulse.plans.index import QUERIES
from tests.support import (
    TINY_LIMITS,
    append_parquet_file,
    assert_same_rows,
    run_sql,
    settings,
    run_concurrently,
)

STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if util.find_spec(f"{query.__module__}_sql")
    and (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}

# For each table: the non-nullable columns and the skew column, where a third of the rows get the same
# hot key. If there is no skew column, one row is duplicated until it makes up a third of the table.
TABLES = {
    "surveys": (["survey_id", "satisfaction"], "survey_id"),
    "survey_intake": (["delivery_id", "arrived_at", "survey_id"], "survey_id"),
    "model_inputs": (["row_id", "split_name", "satisfaction"], "flight_distance"),
    "synthetic_rows": (["line_id"], "age"),
    "score_requests": (["request_id", "received_at"], None),
    "request_outcomes": (["outcome_id", "request_id", "answered_at"], "request_id"),
    "holdout_scores": (["case_id", "satisfaction"], None),
    "experiment_runs": (["entry_id", "run_id", "logged_at", "status"], "run_id"),
    "leaderboard_rows": (["run_id", "model_name"], None),
}


@pytest.fixture(scope="module")
def rough_data(small_data, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("rough")
    rng = np.random.default_rng(1)
    for name, (non_nullable_columns, skew_column) in TABLES.items():
        table = pq.read_table(f"{small_data}/{name}.parquet")
        columns = dict(zip(table.column_names, table.columns))
        ids = table[0].to_numpy()
        for column in sorted(set(columns) - set(non_nullable_columns)):
            # Inject nulls by ID so that duplicate rows remain identical.
            null_mask = rng.random(ids.max() + 1)[ids] < 0.05
            columns[column] = pc.if_else(
                null_mask, pa.scalar(None, table[column].type), table[column]
            )
        if skew_column:
            skew_mask = rng.random(ids.max() + 1)[ids] < 1 / 3
            columns[skew_column] = pc.if_else(
                skew_mask, table[skew_column][0], columns[skew_column]
            )
        dirty_table = pa.table(columns)
        append_parquet_file(output_dir, name, dirty_table)
        if skew_column is None or name == "surveys":
            append_parquet_file(
                output_dir, name, dirty_table.take([0] * (dirty_table.num_rows // 2))
            )
    for name in ("saved_models", "forest_nodes"):
        append_parquet_file(
            output_dir, name, pq.read_table(f"{small_data}/{name}.parquet")
        )
    return str(output_dir)


def compare(spark, data_dir, name):
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql(data_dir, STATEMENTS[name])
    )


@pytest.fixture(scope="module")
def sample_comparisons(spark, small_data):
    return run_concurrently(partial(compare, spark, small_data), STATEMENTS)


@pytest.fixture(scope="module")
def rough_comparisons(spark, rough_data):
    with settings(spark, TINY_LIMITS):
        return run_concurrently(partial(compare, spark, rough_data), STATEMENTS)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_sample_data(sample_comparisons, name):
    sample_comparisons[name].result()


@pytest.mark.parametrize("name", STATEMENTS)
def test_large_table_plan_matches_sql_on_skewed_data_with_nulls(
    rough_comparisons, name
):
    rough_comparisons[name].result()
