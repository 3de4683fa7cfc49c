"""Ordinal encoding of categorical features, fitted on training data only."""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from cabinpulse.concurrency import run_in_parallel
from cabinpulse.functions.columns import as_category, array_literal, named
from cabinpulse.operators.ordering import with_row_number
from cabinpulse.operators.reshape import melt, value_counts
from cabinpulse.schema import TEXT
from cabinpulse.scratch import checkpoint
from cabinpulse.sizing import broadcast_if_small, max_lookup_rows

UNSEEN_CODE = -1


def count_categories(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count rows per feature and category, treating null as the string 'None'."""
    return value_counts(_cast_to_categories(df, features), features, TEXT).toDF(
        "feature", "category", "n_rows"
    )


def fit_codes(train: DataFrame, features: Sequence[str]) -> DataFrame:
    """Index each feature's categories from 0 in code point order, returning ``feature, category, code, n_rows``."""
    numbered_df = with_row_number(
        count_categories(train, features), ["feature"], ["category"]
    )
    return numbered_df.selectExpr(
        "feature", "category", "int(position - 1) AS code", "n_rows"
    )


def encode_categories(
    df: DataFrame, codes_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Replace each category with its code, or -1 if unseen. Features missing from ``df`` are skipped."""
    columns = [name for name in features if name in df.columns]
    encoded_df = translate(
        _cast_to_categories(df, columns),
        columns,
        codes_df.select("feature", "category", "code"),
    )
    return encoded_df.withColumns(
        {name: coalesce(named(name), lit(UNSEEN_CODE)) for name in columns}
    )


def translate(df: DataFrame, columns: Sequence[str], lookup_df: DataFrame) -> DataFrame:
    """Map values using a lookup table of (column name, old value, new value). Unmatched values become null.

    Matching is null-safe. A small lookup table is inlined in the query plan or
    broadcast, so only a large one requires a shuffle.
    """
    lookup_df = lookup_df.toDF("_column", "_old", "_new")
    limit = max_lookup_rows(df.sparkSession)
    entries = lookup_df.take(limit + 1)
    if len(entries) > limit:
        return _map_values_with_joins(df, columns, checkpoint(lookup_df))

    old_type, new_type = (
        lookup_df.schema[name].dataType.simpleString() for name in ("_old", "_new")
    )
    mappings = defaultdict(dict)
    for column, old, new in entries:
        mappings[column][old] = new
    replacements = {}
    for name in columns:
        null_replacement = lit(mappings[name].pop(None, None)).cast(new_type)
        keys = array_literal(mappings[name], old_type)
        values = array_literal(mappings[name].values(), new_type)
        mapped_value = try_element_at(map_from_arrays(keys, values), named(name))
        replacements[name] = when(named(name).isNull(), null_replacement).otherwise(
            mapped_value
        )
    return df.withColumns(replacements)


def find_unseen_categories(
    intake_df: DataFrame, codes_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return categories in ``intake_df`` but not ``codes_df``, with their share of deliveries and first arrival."""
    observed_df = (
        melt(
            _cast_to_categories(intake_df, features),
            features,
            TEXT,
            keep=["arrived_at"],
        )
        .groupBy(col("column_name").alias("feature"), col("value").alias("category"))
        .agg(count("*").alias("n_deliveries"), F.min("arrived_at").alias("first_seen"))
    )
    share = col("n_deliveries") / intake_df.agg(count("*")).scalar()
    unseen_df = observed_df.join(codes_df, ["feature", "category"], "left_anti")
    return unseen_df.select(
        "feature", "category", "n_deliveries", share.alias("share"), "first_seen"
    )


def _cast_to_categories(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.withColumns({name: as_category(name) for name in features})


def _map_values_with_joins(
    df: DataFrame, columns: Sequence[str], lookup_df: DataFrame
) -> DataFrame:
    tasks = [
        partial(broadcast_if_small, lookup_df.filter(col("_column") == name))
        for name in columns
    ]
    for name, column_lookup_df in zip(columns, run_in_parallel(df.sparkSession, tasks)):
        joined_df = df.join(
            column_lookup_df, named(name).eqNullSafe(col("_old")), "left"
        )
        df = joined_df.withColumn(name, col("_new")).drop(*lookup_df.columns)
    return df
