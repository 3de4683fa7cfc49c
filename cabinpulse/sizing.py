"""Size limits and estimates for collecting, broadcasting and partitioning DataFrames."""

import math
import threading
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabinpulse.functions.columns import quoted, text_columns

ROWS_PER_TASK_SETTING = "spark.cabinpulse.rowsPerTask"
LOOKUP_ROWS_SETTING = "spark.cabinpulse.lookupRows"
BROADCAST_BYTES_SETTING = "spark.cabinpulse.broadcastBytes"
MLLIB_ROWS_SETTING = "spark.cabinpulse.mllibRows"

_BYTES_PER_FIELD = 8
_FIELDS_PER_NARROW_ROW = 8

# Below this many rows, a task's scheduling overhead exceeds its compute time.
_MIN_ROWS_PER_TASK = 30_000

# Spark's default minimum file split size, regardless of how many cores are idle.
_MIN_SPLIT_BYTES = 4 << 20

_resize_lock = threading.RLock()


class TooLargeError(ValueError):
    """Raised when data that must fit in a single process, such as a model, is too large."""


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of narrow rows one task may sort or receive by broadcast before work is split."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, "1000000"))


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that respects ``rows_per_task``, raised up to one per core if there are enough rows."""
    useful_parallelism = min(
        math.ceil(n_rows / _MIN_ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    return max(math.ceil(n_rows / rows_per_task(spark)), useful_parallelism, 1)


def estimate_coalesced_partitions(df: DataFrame, n_rows: int) -> int:
    """Return the partition count of a cached DataFrame of ``n_rows``, reduced if its partitions are too small."""
    return max(
        min(math.ceil(n_rows / _MIN_ROWS_PER_TASK), df.rdd.getNumPartitions()), 1
    )


@contextmanager
def tasks_sized_for(*tables: DataFrame) -> Iterator[None]:
    """Temporarily raise scan and shuffle partition counts so that the largest table's partitions fit in memory.

    Spark sizes partitions by compressed bytes, but columns of small numbers take many times that in a hash table.
    The settings are session-wide, so a lock serialises the threads that need to change them.
    """
    spark = tables[0].sparkSession
    n_fields = max(table.count() * len(table.columns) for table in tables)
    n_tasks = math.ceil(n_fields / _FIELDS_PER_NARROW_ROW / rows_per_task(spark))
    n_cores = spark.sparkContext.defaultParallelism
    if n_tasks <= min(n_cores, shuffle_partitions(spark)):
        yield
        return
    with _resize_lock:
        overrides = {
            "spark.sql.files.minPartitionNum": max(n_tasks, n_cores),
            "spark.sql.shuffle.partitions": max(n_tasks, shuffle_partitions(spark)),
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
        original_settings = {name: spark.conf.get(name, None) for name in overrides}
        try:
            for name, value in overrides.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def max_mllib_rows(spark: SparkSession) -> int:
    """Return the row limit for training forests and neural networks with MLlib, which has high per-row overhead."""
    return int(spark.conf.get(MLLIB_ROWS_SETTING, "200000"))


def max_lookup_rows(spark: SparkSession) -> int:
    """Return the row limit for inlining a lookup table in the query plan instead of joining it."""
    return int(spark.conf.get(LOOKUP_ROWS_SETTING, "500"))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(32 << 20)))


def measure_size_bytes(df: DataFrame) -> int:
    """Return the size in bytes of a DataFrame of numeric and string columns. Requires a full scan."""
    length_exprs = [
        f"coalesce(octet_length({quoted(name)}), 0)" for name in text_columns(df)
    ]
    row_bytes_expr = " + ".join(
        [f"{_BYTES_PER_FIELD * len(df.columns)}L", *length_exprs]
    )
    return collect_single_record(
        df.selectExpr(f"coalesce(sum({row_bytes_expr}), 0) AS n_bytes")
    )["n_bytes"]


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame of numeric and string columns is within the broadcast threshold."""
    return measure_size_bytes(df) <= max_broadcast_bytes(df.sparkSession)


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialised DataFrame if it is within the broadcast threshold.

    A larger one falls back to a shuffle join, where adaptive query execution splits skewed partitions. That
    only works if neither side comes directly from an aggregate, which is another reason to materialise it.
    """
    return broadcast(stored) if fits_broadcast(stored) else stored


def collect_single_record(aggregate_df: DataFrame) -> dict[str, Any]:
    """Collect the single row of a global aggregate as a dict."""
    [row] = aggregate_df.collect()
    return row.asDict()


def collect_at_most(df: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect ``df`` as an Arrow table. Above ``limit`` rows, raise ``TooLargeError`` instead of truncating."""
    table = df.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise TooLargeError(f"More than {limit:,} {description}")
    return table


def create_local_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a local relation from a few records. Reading it needs no Python worker. Missing fields are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores before expensive work, if its files would leave at least half idle."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    is_small = (
        n_bytes <= n_cores // 2 * _MIN_SPLIT_BYTES
        and len(df.inputFiles()) <= n_cores // 2
    )
    return df.repartition(n_cores) if is_small else df
