"""Unpivot columns into rows so that a single aggregation can summarise them all.

Grouping by column index is much faster than grouping by column name, so full table scans
use ``melt_with_column_index`` and attach the names to the aggregated result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, expr, get, posexplode
from pyspark.sql.types import DataType

from cabinpulse.functions.columns import array_literal, named, nan_to_null, quoted


def melt_with_column_index(
    df: DataFrame,
    columns: Sequence[str],
    value_type: DataType,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` into ``column_no`` and ``value``, retaining the ``keep`` columns. NaN becomes null."""
    type_name = value_type.simpleString()
    values_sql = ", ".join(f"CAST({quoted(name)} AS {type_name})" for name in columns)
    explode_sql = f"posexplode(CAST(array({values_sql}) AS array<{type_name}>)) AS (column_no, value)"
    return nan_to_null(df.selectExpr(*map(quoted, keep), explode_sql))


def with_column_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``column_no`` with ``column_name``."""
    column_name = get(array_literal(columns, "string"), "column_no").alias(
        "column_name"
    )
    return df.select(
        *[column_name if name == "column_no" else named(name) for name in df.columns]
    )


def melt(
    df: DataFrame,
    columns: Sequence[str],
    value_type: DataType,
    keep: Sequence[str] = (),
) -> DataFrame:
    return with_column_names(
        melt_with_column_index(df, columns, value_type, keep), columns
    )


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    value_type: DataType,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the count ``n`` of each ``value``, including null, per column and group of ``keep``."""
    melted = melt_with_column_index(df, columns, value_type, keep)
    return with_column_names(
        melted.groupBy(*melted.columns).agg(count("*").alias("n")), columns
    )


def aggregate_per_column(
    df: DataFrame, columns: Sequence[str], **aggregates: str
) -> DataFrame:
    """Apply SQL aggregates to each column, with ``{}`` as the column placeholder. Faster than melting for sketches.

    Returns one row per column, identified by ``column_name``, even if ``df`` is empty.
    """
    fields_sql = ", ".join(
        f"{template} AS {alias}" for alias, template in aggregates.items()
    )
    summaries_sql = ", ".join(
        f"struct({fields_sql.replace('{}', quoted(name))})" for name in columns
    )
    indexed = df.agg(expr(f"array({summaries_sql}) AS each")).selectExpr(
        "posexplode(each) AS (column_no, summary)"
    )
    return with_column_names(indexed.select("column_no", "summary.*"), columns)


def fill_missing_column_summaries(
    summary: DataFrame, columns: Sequence[str], counts: Sequence[str] = ()
) -> DataFrame:
    """Attach column names to ``summary`` and add a row for each missing column.

    ``summary`` must have at most one row per column. Added rows have 0 for ``counts`` and null elsewhere.
    """
    column_lookup = summary.sparkSession.range(1, numPartitions=1).select(
        posexplode(array_literal(columns, "string")).alias("column_no", "column_name")
    )
    join_key = "column_no" if "column_no" in summary.columns else "column_name"
    return (
        column_lookup.join(broadcast(summary), join_key, "left")
        .drop("column_no")
        .fillna(0, list(counts))
    )
