"""Parquet tables that can be rewritten from their own contents while always exposing a complete snapshot."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from cabinpulse.sources import files
from cabinpulse.sources.tables import write_parquet


@dataclass(frozen=True)
class SnapshotTable:
    """A double-buffered table. Each snapshot is written to the inactive directory, then committed by a pointer file."""

    spark: SparkSession
    folder: str

    def read(self) -> DataFrame | None:
        """Return the current snapshot, or None if none has been written yet."""
        slot = self._current_slot()
        return (
            None if slot is None else self.spark.read.parquet(f"{self.folder}/{slot}")
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Commit ``rows``, which may derive from ``read()``, as the current snapshot and return the stored table."""
        slot = "even" if self._current_slot() == "odd" else "odd"
        snapshot_df = write_parquet(rows, f"{self.folder}/{slot}")
        files.write_json(self.spark, self._pointer, {"slot": slot})
        return snapshot_df

    @property
    def _pointer(self) -> str:
        return f"{self.folder}/current.json"

    def _current_slot(self) -> str | None:
        return (
            files.read_json(self.spark, self._pointer)["slot"]
            if files.exists(self.spark, self._pointer)
            else None
        )


@dataclass(frozen=True)
class BucketedTable:
    """A table bucketed by ranges of an integer ``key``. An update rewrites only the affected buckets.

    Each bucket is double-buffered, as in ``SnapshotTable``, and a single pointer file commits them all.
    """

    spark: SparkSession
    folder: str
    key: str
    keys_per_range: int = 1024
    n_buckets: int = 1024

    def update(
        self, batch_df: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> DataFrame:
        """Overwrite the buckets for the batch's keys with ``merge(existing_df, batch_df)``; return the full table."""
        bucket = expr(
            f"int(pmod({self.key} DIV {self.keys_per_range}, {self.n_buckets}))"
        )
        affected_buckets = {
            bucket_id for (bucket_id,) in batch_df.select(bucket).distinct().collect()
        }
        slots = self._slots()
        existing_df = self._read(
            {
                bucket_id: slots[bucket_id]
                for bucket_id in affected_buckets & slots.keys()
            },
            batch_df.schema,
        )
        slots |= {
            bucket_id: 1 - slots.get(bucket_id, 1) for bucket_id in affected_buckets
        }

        slot = bucket.isin(
            [bucket_id for bucket_id in affected_buckets if slots[bucket_id]]
        ).cast("int")
        merged_df = (
            merge(existing_df, batch_df)
            .withColumns({"bucket": bucket, "slot": slot})
            .hint("rebalance", "bucket")
        )
        writer = merged_df.sortWithinPartitions(
            "bucket", "slot", self.key
        ).write.partitionBy("bucket", "slot")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.folder
        )
        files.write_json(self.spark, self._pointer, slots)
        return self._read(slots, batch_df.schema)

    @property
    def _pointer(self) -> str:
        return f"{self.folder}/_current.json"

    def _slots(self) -> dict[int, int]:
        raw_slots = (
            files.read_json(self.spark, self._pointer)
            if files.exists(self.spark, self._pointer)
            else {}
        )
        return {int(bucket_id): slot for bucket_id, slot in raw_slots.items()}

    def _read(self, slots: Mapping[int, int], schema: StructType) -> DataFrame:
        paths = [
            f"{self.folder}/bucket={bucket_id}/slot={slot}"
            for bucket_id, slot in slots.items()
        ]
        return self.spark.read.schema(schema).parquet(*paths)
