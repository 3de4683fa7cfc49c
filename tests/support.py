"""Helpers for building small test tables and comparing results. All rows built by the tests are synthetic."""

import json
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from cabinpulse import sizing
from cabinpulse.schema import LABEL, LONG, RATINGS, SYNTHETIC_ROWS, TEXT, build_schema

NAN = float("nan")
Record = Mapping[str, Any]

MODEL_INPUTS = StructType(
    [*build_schema(row_id=LONG, split_name=TEXT), *SYNTHETIC_ROWS[1:]]
)

# Lower every size threshold so that small tables use the large-table query plans.
TINY_LIMITS = {
    sizing.ROWS_PER_TASK_SETTING: 100,
    sizing.LOOKUP_ROWS_SETTING: 0,
    sizing.BROADCAST_BYTES_SETTING: 0,
    sizing.MLLIB_ROWS_SETTING: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def make_survey(survey_id: int, **overrides: Any) -> dict[str, Any]:
    passenger = {
        "gender": "Female",
        "age": 30,
        "customer_type": "Returning",
        "type_of_travel": "Business",
    }
    flight = {
        "travel_class": "Economy",
        "flight_distance": 500,
        "departure_delay": 0,
        "arrival_delay": 0.0,
    }
    return {
        "survey_id": survey_id,
        **passenger,
        **flight,
        **dict.fromkeys(RATINGS, 3),
        LABEL: "satisfied",
        **overrides,
    }


def make_request_body(
    overrides: Record | None = None, without: Iterable[str] = ()
) -> str:
    passenger = {
        "Gender": "Male",
        "Age": 35,
        "Customer Type": "Returning",
        "Type of Travel": "Personal",
    }
    flight = {
        "Class": "Economy",
        "Flight Distance": 800,
        "arrival_delay_log": 0.5,
        "departure_delay_log": 0,
    }
    fields = {**passenger, **flight, **(overrides or {})}
    return json.dumps(
        {key: value for key, value in fields.items() if key not in without}
    )


def append_parquet_file(
    data_dir: Path | str,
    table_name: str,
    rows: pa.Table | list[Record],
    schema: StructType | None = None,
) -> None:
    """Atomically add a Parquet file to a table directory, so a running stream never reads a partial file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if schema is None else pa.Table.from_pylist(rows, to_arrow_schema(schema))
    )
    temp_file = table_dir / f".{uuid.uuid4().hex}"
    pq.write_table(arrow_table, temp_file)
    temp_file.rename(table_dir / f"{temp_file.name[1:]}.parquet")


def read_pandas(data_dir: Path | str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def collect_records(df: DataFrame) -> list[dict[str, Any]]:
    return [row.asDict(recursive=True) for row in df.collect()]


def run_sql(data_dir: Path | str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(statement))


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual_table = actual.toArrow()
    expected_table = expected if isinstance(expected, pa.Table) else expected.toArrow()
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(
            expected_table.schema, prefer_timestamp_ntz=True
        ).simpleString()
    )
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows instead of {expected_table.num_rows}"
    for actual_row, expected_row in zip(
        _sort_records(actual_table), _sort_records(expected_table)
    ):
        assert all(
            _values_equal(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} instead of {expected_row}"


def _sort_records(table: pa.Table) -> list[dict[str, Any]]:
    def sort_key(row: Record) -> tuple:
        exact_values = [
            repr(value) for value in row.values() if not isinstance(value, float)
        ]
        return exact_values, [
            f"{value + 0:.9g}" if isinstance(value, float) else ""
            for value in row.values()
        ]

    return sorted(table.to_pylist(), key=sort_key)


def _values_equal(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def accuracy(labels: pd.Series, predictions: pd.Series) -> float:
    return float((labels == predictions).mean())


def f1(labels: pd.Series, predictions: pd.Series) -> float:
    return (
        2
        * int((labels * predictions).sum())
        / max(int(labels.sum() + predictions.sum()), 1)
    )


def predict_majority_baseline(
    train_pdf: pd.DataFrame, eval_pdf: pd.DataFrame
) -> pd.Series:
    """Predict the majority training label of each row's passenger segment, a baseline every model must match or beat."""
    segment_columns = ["type_of_travel", "travel_class", "customer_type"]
    positive_rates = (
        train_pdf.groupby(segment_columns, dropna=False)[LABEL]
        .mean()
        .rename("share")
        .reset_index()
    )
    return (
        (eval_pdf[segment_columns].merge(positive_rates, how="left")["share"] > 0.5)
        .astype(int)
        .set_axis(eval_pdf.index)
    )


def run_concurrently(
    func: Callable[[str], Any], names: Iterable[str]
) -> dict[str, Future]:
    """Run ``func`` for each name in a thread pool, since a single query on a small table leaves most cores idle."""
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(func, name) for name in names}


@contextmanager
def settings(spark: SparkSession, values: Record) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
