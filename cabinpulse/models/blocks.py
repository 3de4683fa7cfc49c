"""Cache training data as blocks of NumPy arrays for algorithms that make many passes over a large table."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from cabinpulse.session import ship_package


@contextmanager
def cached_blocks(
    table: DataFrame, pack: Callable[[Iterator[pa.RecordBatch]], Iterable[Any]]
) -> Iterator[RDD]:
    """Apply ``pack`` to each partition and persist the blocks, so rows are converted once rather than on every pass."""
    ship_package(table.sparkSession)

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in pack(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(
                {"block": pa.array([pickle.dumps(block)], pa.binary())}
            )

    blocks = table.mapInArrow(serialize_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(row["block"])
    )
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        blocks.unpersist()


def as_matrix(arrays: pa.Array) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    return arrays.flatten().to_numpy().reshape(len(arrays), -1)


def deduplicate_consecutive_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows with consecutive duplicates removed, and each input row's index into that result."""
    is_new = np.append(True, (matrix[1:] != matrix[:-1]).any(axis=1))
    return matrix[is_new], is_new.cumsum() - 1


def estimate_type(n_outputs: int) -> str:
    return "array<double>" if n_outputs > 2 else "double"


def as_estimates(outputs: np.ndarray) -> pa.Array:
    """Convert each output row to a regression value, the probability of label 1, or multiclass probabilities."""
    n_rows, n_outputs = outputs.shape
    if n_outputs <= 2:
        return pa.array(outputs[:, -1])
    return pa.ListArray.from_arrays(np.arange(n_rows + 1) * n_outputs, outputs.ravel())
