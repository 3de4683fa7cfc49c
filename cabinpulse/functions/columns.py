"""Helpers for selecting columns by type and treating null and NaN consistently as missing values."""

import json
from collections.abc import Iterable, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, from_json, isnan, lit, when
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType

# Placeholder for null strings in a model's categorical encoding.
MISSING_CATEGORY = "None"


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark parses it as one identifier, even with spaces or dots."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with exactly this name, escaping special characters."""
    return col(quoted(name))


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def numeric_columns(df: DataFrame) -> list[str]:
    return columns_of_type(df, NumericType)


def text_columns(df: DataFrame) -> list[str]:
    return columns_of_type(df, StringType)


def require_columns(
    df: DataFrame, columns: Iterable[str], role: str = "Column"
) -> None:
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise ValueError(f"{role} not found: {', '.join(missing_columns)}")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark otherwise treats NaN as a non-null value greater than any other."""
    float_columns = columns_of_type(df, DoubleType, FloatType)
    return df.withColumns(
        {name: when(~isnan(named(name)), named(name)) for name in float_columns}
    )


def is_complete(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when all the given columns are non-null."""
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def as_category(name: str) -> Column:
    """Cast a column to string for category lookup, replacing nulls with ``MISSING_CATEGORY``."""
    return coalesce(named(name).cast("string"), lit(MISSING_CATEGORY))


def weighted_sum(terms: Iterable[str], weights: Iterable[float]) -> Column:
    """Return the weighted sum of SQL expressions."""
    return expr(
        " + ".join(
            f"{float(weight)!r}D * ({term})" for term, weight in zip(terms, weights)
        )
        or "0D"
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. ``lit`` would interpret a naive datetime in the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp}'")


def array_literal(values: Sequence[Any], element_type: str) -> Column:
    """Build an array literal from one JSON string, avoiding the JVM call per element that ``lit`` makes."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
