"""Shared streaming helpers for file sources, deduplication and exactly-once micro-batch writes.

The streams have no watermark because arbitrarily late rows must still be processed. State is therefore
kept on disk in RocksDB and restored from the checkpoint when an executor is lost.
"""

import glob
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cabinpulse.scratch import is_local
from cabinpulse.sizing import create_local_dataframe
from cabinpulse.sources import files
from cabinpulse.workspace import Workspace

# Defaults, applied only when not already set on the session.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = threading.Lock()


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    if files.is_file(spark, path):
        # The file source accepts only directories and globs, so convert a single file path to a glob.
        path = f"{glob.escape(path[:-1])}[{path[-1]}]"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(path)
    )


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each value of ``keys`` over the lifetime of the stream.

    Streaming deduplication shuffles all rows for a key to one task without a map-side combine, so
    each Arrow batch is deduplicated locally before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(np.arange(batch.num_rows))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )


def start(
    stream: DataFrame,
    store: Callable[[DataFrame, int], object],
    workspace: Workspace,
    name: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``store`` per micro-batch, triggered at interval ``every`` (e.g. '1 minute') or ``availableNow`` if unset.

    A new query first writes an empty batch with ID -1 so that its tables exist before any file arrives.
    """
    checkpoint_path = workspace.path(f"checkpoints/{name}")
    if not files.exists(workspace.spark, checkpoint_path):
        store(create_local_dataframe(workspace.spark, [], stream.schema), -1)
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(store)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _query_start_lock, _state_store_defaults(stream.sparkSession):
        return writer.start(checkpointLocation=checkpoint_path)


def start_snapshot_sink(
    aggregate: DataFrame, workspace: Workspace, table: str, every: str | None
) -> StreamingQuery:
    """Replace a live table with the complete result of a small streaming aggregation after each micro-batch."""
    return start(
        aggregate,
        lambda df, _: workspace.live(table).replace(df),
        workspace,
        table,
        every,
        "complete",
    )


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults temporarily, which suffices because a query copies the session config on start."""
    settings = dict(_STATE_SETTINGS)
    if is_local(spark):
        # Each partition opens its own state store, and Spark's default of 200 is meant for a cluster.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
