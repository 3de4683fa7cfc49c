"""Column role detection for data synthesis and quality evaluation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
)

from cabinpulse.functions.columns import columns_of_type, numeric_columns
from cabinpulse.functions.times import time_columns
from cabinpulse.operators.profile import count_missing_and_distinct
from cabinpulse.schema import LABEL, NUMERIC_FEATURES, CATEGORICAL_FEATURES

NUMERICAL = "numerical"
CATEGORICAL = "categorical"
DATETIME = "datetime"
ID = "id"

# An integer column is categorical if it has at most this many distinct values, and at most one per ten rows.
_MAX_INTEGER_CATEGORIES = 10


def detect_roles(df: DataFrame) -> DataFrame:
    """Return each column's ``role``, ``n_missing`` and ``n_distinct``.

    Roles are inferred from data types and values, never from column names.
    """

    def has_type(*types: type[DataType]) -> Column:
        return col("column_name").isin(columns_of_type(df, *types))

    is_low_cardinality = expr(
        f"n_distinct <= least({_MAX_INTEGER_CATEGORIES}, (n_rows + 5) div 10)"
    )
    role = (
        when(col("column_name").isin(time_columns(df)), DATETIME)
        .when(
            has_type(StringType, BooleanType)
            | (has_type(IntegralType) & is_low_cardinality),
            CATEGORICAL,
        )
        .when(has_type(IntegralType) & expr("n_distinct = n_rows"), ID)
        .otherwise(NUMERICAL)
    )
    return count_missing_and_distinct(df).select(
        "column_name", role.alias("role"), "n_missing", "n_distinct"
    )


@dataclass(frozen=True)
class ColumnRoles:
    """Columns to model and evaluate. Temporal columns count as numerical; ``ids`` are numbered, not modelled."""

    numerical: Sequence[str]
    categorical: Sequence[str]
    ids: Sequence[str] = ()

    @classmethod
    def detect(
        cls, df: DataFrame, keys: Sequence[str] = (), find_ids: bool = False
    ) -> ColumnRoles:
        """Infer column roles, treating the declared ``keys`` as IDs.

        Other integer columns with unique values are IDs if ``find_ids`` is set, and numerical otherwise.
        """
        candidates = df.drop(
            *keys, *columns_of_type(df, FractionalType), *time_columns(df)
        )
        roles = (
            dict(detect_roles(candidates).select("column_name", "role").collect())
            if candidates.columns
            else {}
        )
        ids = tuple(
            name
            for name in df.columns
            if name in keys or (find_ids and roles.get(name) == ID)
        )
        categorical = [name for name in df.columns if roles.get(name) == CATEGORICAL]
        numerical = [
            name
            for name in numeric_columns(df) + time_columns(df)
            if name not in (*categorical, *ids)
        ]
        if unsupported := [
            name for name in df.columns if name not in (*numerical, *categorical, *ids)
        ]:
            raise ValueError(
                f"Only numbers, times, categories and ids can be synthesised, not {unsupported}"
            )
        return cls(numerical, categorical, ids)

    @property
    def columns(self) -> list[str]:
        return [*self.numerical, *self.categorical]


PREPARED_ROLES = ColumnRoles(NUMERIC_FEATURES, (*CATEGORICAL_FEATURES, LABEL))
