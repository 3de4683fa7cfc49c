"""A Parquet table that appends numbered batches as segments and compacts the small ones."""

import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cabinpulse.sources import files

_PART = "part"


class _Segment(NamedTuple):
    name: str
    # Number of times its rows have been compacted, or None once it is large enough to skip compaction.
    level: int | None
    parts: list[str]


class _Manifest(NamedTuple):
    batch_id: int
    schema: dict
    segments: list[_Segment]


@dataclass
class SegmentedTable:
    """A table that writes each batch as a segment directory. A manifest of active segments is committed last.

    Once a level has ``fan_in`` segments, they are compacted into one segment at the next level, so both the
    small segment count and write amplification grow logarithmically with the number of batches. Segments of
    at least ``settled_bytes`` are never compacted, which bounds the work that one batch can trigger.

    Superseded segments are retained until the next compaction for in-flight readers. This instance then
    deletes the ones it wrote. Those from earlier runs stay on disk, but are no longer listed or read.
    """

    spark: SparkSession
    folder: str
    # A date or integer column that ``read`` can use for partition pruning.
    partition_by: str | None = None
    fan_in: int = 16
    settled_bytes: int = 1 << 30
    _written: dict[str, str] = field(default_factory=dict, init=False)
    _retired: list[str] = field(default_factory=list, init=False)

    def read(self, partitions: Collection[object] | None = None) -> DataFrame | None:
        """Read all rows, or only those with the given ``partition_by`` values. Return None before the first batch."""
        manifest = self._manifest()
        return manifest and self._read(
            manifest.segments, StructType.fromJson(manifest.schema), partitions
        )

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch unless it is already committed. A negative ``batch_id`` overwrites the table."""
        manifest = self._manifest() if batch_id >= 0 else None
        if manifest and batch_id <= manifest.batch_id:
            # A streaming query can commit its state only if the batch is fully consumed.
            df.write.format("noop").mode("append").save()
            return
        segments, superseded, level = (
            [*(manifest.segments if manifest else ()), self._write(df, 0)],
            [],
            0,
        )
        while len(
            to_compact := [segment for segment in segments if segment.level == level]
        ) >= max(self.fan_in, 2):
            level += 1
            compacted_df = self._read(to_compact, df.schema).hint(
                "rebalance", *filter(None, [self.partition_by])
            )
            segments = [
                *(segment for segment in segments if segment not in to_compact),
                self._write(compacted_df, level),
            ]
            superseded += to_compact
        new_manifest = _Manifest(batch_id, df.schema.jsonValue(), segments)
        files.write_json(self.spark, self._manifest_path, new_manifest._asdict())
        if superseded:
            self._retire(superseded)

    @property
    def _manifest_path(self) -> str:
        return f"{self.folder}/segments.json"

    def _manifest(self) -> _Manifest | None:
        if not files.exists(self.spark, self._manifest_path):
            return None
        manifest = _Manifest(**files.read_json(self.spark, self._manifest_path))
        return manifest._replace(
            segments=[_Segment(*segment) for segment in manifest.segments]
        )

    def _write(self, df: DataFrame, level: int) -> _Segment:
        name = f"segment-{uuid.uuid4().hex}"
        path = f"{self.folder}/{name}"
        if self.partition_by:
            df.withColumn(_PART, col(self.partition_by)).write.partitionBy(
                _PART
            ).parquet(path)
        else:
            df.write.parquet(path)
        self._written[name] = path
        file_system, hadoop_path = files.resolve_hadoop_path(self.spark, path)
        partition_dirs = [
            entry.getPath().getName()
            for entry in file_system.listStatus(hadoop_path)
            if entry.isDirectory()
        ]
        is_small = (
            file_system.getContentSummary(hadoop_path).getLength() < self.settled_bytes
        )
        return _Segment(name, level if is_small else None, partition_dirs)

    def _read(
        self,
        segments: Sequence[_Segment],
        schema: StructType,
        partitions: Collection[object] | None = None,
    ) -> DataFrame:
        if partitions is None:
            subdirs = [segment.name for segment in segments]
        else:
            partition_dirs = {f"{_PART}={value}" for value in partitions}
            subdirs = [
                f"{segment.name}/{part}"
                for segment in segments
                for part in segment.parts
                if part in partition_dirs
            ]
        paths = [f"{self.folder}/{subdir}" for subdir in subdirs]
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _retire(self, superseded: Sequence[_Segment]) -> None:
        for path in self._retired:
            file_system, hadoop_path = files.resolve_hadoop_path(self.spark, path)
            file_system.delete(hadoop_path, True)
        self._retired = [
            self._written.pop(segment.name)
            for segment in superseded
            if segment.name in self._written
        ]
