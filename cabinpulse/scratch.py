"""Checkpoint and stage intermediate results so that they survive executor loss.

Results are written to the shared directory set by ``spark.checkpoint.dir``. Only a local session without
that setting falls back to a temporary directory.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cabinpulse.sources import files

Stage = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_dir_lock = threading.Lock()
_shuffle_cleanup_lock = threading.Lock()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return this application's subdirectory of the checkpoint directory, setting it up on first use."""
    sc = spark.sparkContext
    with _scratch_dir_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not checkpoint_dir and not is_local(spark):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach"
                )
            sc.setCheckpointDir(
                checkpoint_dir or tempfile.mkdtemp(prefix="cabinpulse-")
            )
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` in the scratch directory and truncate the lineage. Intended for aggregates."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint and count ``rows``, so that the caller can choose a plan by size."""
    checkpointed_df = checkpoint(rows)
    return checkpointed_df, checkpointed_df.count()


def staged(rows: DataFrame) -> DataFrame:
    """Stage a full table as Parquet, which is far smaller than a ``checkpoint`` and allows column pruning."""
    return _stage_to_parquet(rows, new_scratch_path(rows.sparkSession, "staged"))


@contextmanager
def staging(spark: SparkSession, dictionaries: bool = True) -> Iterator[Stage]:
    """Yield a function like ``staged`` whose tables are deleted when the context exits.

    Each call creates a unique staging directory and deletes only that directory.
    Set ``dictionaries=False`` to skip dictionary encoding and write hashes and high-cardinality strings faster.
    """
    staging_dir = new_scratch_path(spark, "staging")
    file_system, hadoop_path = files.resolve_hadoop_path(spark, staging_dir)
    file_system.mkdirs(hadoop_path)
    try:
        yield lambda rows: _stage_to_parquet(
            rows, f"{staging_dir}/{uuid.uuid4().hex}", dictionaries
        )
    finally:
        file_system.delete(hadoop_path, True)


def _stage_to_parquet(
    rows: DataFrame, path: str, dictionaries: bool = True
) -> DataFrame:
    options = {} if dictionaries else {"parquet.enable.dictionary": "false"}
    with _shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each query's shuffle files when it finishes, so that they do not accumulate across steps."""
    with _shuffle_cleanup_lock:
        was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING) != "true"
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if was_disabled:
            with _shuffle_cleanup_lock:
                spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within the context. Lost blocks are recomputed from their lineage."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
