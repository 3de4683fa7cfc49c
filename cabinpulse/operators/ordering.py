"""Running totals, row numbers and as-of joins that distribute large groups across tasks.

A window function sorts each group in a single task. These operators count their input first and
use a plain window only if all rows fit in one task. Larger inputs are range-partitioned by the sort
order. Each partition is accumulated independently and then offset by the aggregate of the group's
preceding partitions, which needs one summary row per partition.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from cabinpulse.functions.columns import named
from cabinpulse.scratch import checkpoint, checkpoint_and_count
from cabinpulse.sizing import rows_per_task

SortOrder = Sequence[Column | str]


class _CumulativeAggregate(NamedTuple):
    aggregate: Callable[[str], Column]
    merge: Callable[[Column, Column], Column]


_CUMULATIVE_SUM = _CumulativeAggregate(
    F.sum, lambda offset, local_sum: coalesce(offset + local_sum, local_sum)
)
_CUMULATIVE_MAX = _CumulativeAggregate(F.max, greatest)


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_upto``, the running sum including the current row, and ``<column>_total``, the group total."""
    return _accumulate(df, keys, order_by, columns, _CUMULATIVE_SUM)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    output_col: str = "position",
) -> DataFrame:
    """Add a 1-based row number within each group."""
    numbered = with_running_totals(
        df.withColumn("_row", lit(1)), keys, order_by, ["_row"]
    )
    return numbered.withColumnRenamed("_row_upto", output_col).drop(
        "_row", "_row_total"
    )


def get_latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key. Nulls sort lowest.

    Partial aggregation leaves one row per key and task before the shuffle, so hot keys cause no skew.
    """
    value_columns = [name for name in df.columns if name != key]
    latest = df.groupBy(key).agg(
        max_by(struct(*value_columns), struct(*order_by)).alias("_latest")
    )
    return latest.select(key, "_latest.*").select(*df.columns)


def as_of_join(
    df: DataFrame, history: DataFrame, time_col: str, output_col: str
) -> DataFrame:
    """Add the latest ``history`` row at or before each row's ``time_col`` as the struct ``output_col``, or null.

    Ties on time go to the history row that sorts highest by its remaining columns. The two tables are
    unioned and sorted by time, which avoids a range join.
    """
    entry = struct(
        time_col, *[column for column in history.columns if column != time_col]
    )
    history_entries = history.filter(col(time_col).isNotNull()).select(
        time_col, entry.alias("_entry")
    )
    merged = df.unionByName(history_entries, allowMissingColumns=True).withColumn(
        "_asks", col("_entry").isNull()
    )
    # A unique tiebreaker lets rows with the same timestamp span several range partitions.
    merged = merged.withColumn("_serial", monotonically_increasing_id())
    matched = _accumulate(
        merged, [], [time_col, "_asks", "_serial"], ["_entry"], _CUMULATIVE_MAX
    )
    return matched.filter("_asks").select(
        *df.columns, col("_entry_upto").alias(output_col)
    )


def _accumulate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    columns: Sequence[str],
    agg: _CumulativeAggregate,
) -> DataFrame:
    spark = df.sparkSession
    checkpointed, n_rows = checkpoint_and_count(df)
    n_partitions = math.ceil(n_rows / rows_per_task(spark))
    if n_partitions > 1:
        n_partitions = max(n_partitions, spark.sparkContext.defaultParallelism)
        return _accumulate_by_range(
            checkpointed, keys, order_by, columns, agg, n_partitions
        )
    return _accumulate_by_window(checkpointed, keys, order_by, columns, agg)


def _accumulate_by_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    columns: Sequence[str],
    agg: _CumulativeAggregate,
) -> DataFrame:
    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return df.withColumns(
        {f"{name}_upto": agg.aggregate(name).over(running_window) for name in columns}
        | {f"{name}_total": agg.aggregate(name).over(group_window) for name in columns}
    )


def _accumulate_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    columns: Sequence[str],
    agg: _CumulativeAggregate,
    n_partitions: int,
) -> DataFrame:
    # Spark resamples the range boundaries on every evaluation, so checkpoint to keep them stable.
    partitioned = checkpoint(
        df.repartitionByRange(n_partitions, *keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    # Wrapping the keys in a struct makes the join below null-safe.
    join_key = struct(*keys, "_range").alias("_piece")

    # Only one group can span each boundary, so at most two groups per partition need an offset.
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    summaries = partitioned.groupBy(*keys, "_range").agg(
        *[agg.aggregate(name).alias(name) for name in columns]
    )
    offsets = summaries.select(
        join_key,
        count("*").over(group_window).alias("_n_pieces"),
        *[
            agg.aggregate(name).over(preceding_window).alias(f"{name}_earlier")
            for name in columns
        ],
        *[
            agg.aggregate(name).over(group_window).alias(f"{name}_whole")
            for name in columns
        ],
    ).filter("_n_pieces > 1")

    partials = _accumulate_by_window(
        partitioned.repartitionById(n_partitions, "_range"),
        ["_range", *keys],
        order_by,
        columns,
        agg,
    )
    with_offsets = partials.select("*", join_key).join(
        broadcast(offsets), "_piece", "left"
    )
    return with_offsets.select(
        *map(named, df.columns),
        *[
            agg.merge(col(f"{name}_earlier"), col(f"{name}_upto")).alias(f"{name}_upto")
            for name in columns
        ],
        *[
            coalesce(f"{name}_whole", f"{name}_total").alias(f"{name}_total")
            for name in columns
        ],
    )
