"""The directory where jobs store their tables, models, reports and run log.

Tables use the same ``<name>.parquet`` layout as a data directory, so named queries can also read a workspace.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cabinpulse.scratch import new_scratch_path
from cabinpulse.sources import files
from cabinpulse.sources.run_log import RunLog
from cabinpulse.sources.segments import SegmentedTable
from cabinpulse.sources.snapshots import SnapshotTable
from cabinpulse.sources.tables import read_table, table_path, write_parquet

Report = dict[str, Any]


@dataclass(frozen=True)
class Workspace:
    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Workspace:
        """Return the workspace at ``root``, defaulting to a new one in the shared scratch directory."""
        return cls(spark, root or new_scratch_path(spark, "workspace"))

    @property
    def run_log(self) -> RunLog:
        return RunLog(self.spark, self.root)

    def live(self, table: str) -> SnapshotTable:
        """Return a snapshot table for streaming updates. Readers always see a complete snapshot."""
        return SnapshotTable(self.spark, self.path(table))

    def growing(self, table: str, partition_by: str | None = None) -> SegmentedTable:
        """Return a segmented table for streaming appends. Each batch becomes visible atomically."""
        return SegmentedTable(self.spark, self.path(table), partition_by)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table_path(self, table: str) -> str:
        return table_path(self.root, table)

    def read(self, table: str) -> DataFrame:
        """Read the current state of a snapshot or segmented table, falling back to a plain Parquet table."""
        for streaming_table in (self.live(table), self.growing(table)):
            if (current_df := streaming_table.read()) is not None:
                return current_df
        return read_table(self.spark, self.root, table)

    def read_finished(self, table: str) -> DataFrame:
        """Like ``read``, but raise if the table's write was interrupted, since rows may be missing."""
        if files.exists(self.spark, f"{self.table_path(table)}/_temporary"):
            raise FileNotFoundError(
                f"The table {self.table_path(table)} is unfinished; run its stage again"
            )
        return self.read(table)

    def write(self, table: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Overwrite a table and return the stored data."""
        return write_parquet(df, self.table_path(table), *partition_by)

    def write_report(self, name: str, report: Mapping[str, Any]) -> None:
        """Write the report to ``reports/<name>.json``, overwriting any existing file."""
        files.write_json(self.spark, self.path(f"reports/{name}.json"), report)

    def read_report(self, name: str) -> Report:
        return files.read_json(self.spark, self.path(f"reports/{name}.json"))
