"""The log of experiment runs: the append-only tables ``experiment_runs`` and ``leaderboard_rows``."""

import time
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import ArrayType, StructType

from cabinpulse.schema import DOUBLE, INT, LONG, TEXT, TIME, build_schema
from cabinpulse.sizing import create_local_dataframe
from cabinpulse.sources.tables import table_path

RUN_ENTRIES = build_schema(
    entry_id=LONG,
    run_id=LONG,
    logged_at=TIME,
    run_name=TEXT,
    job_type=TEXT,
    status=TEXT,
    tags=ArrayType(TEXT),
    config=build_schema(
        presets=TEXT,
        time_limit=INT,
        eval_metric=TEXT,
        n_samples=LONG,
        model_type=TEXT,
        best_model=TEXT,
        skipped=ArrayType(TEXT),
    ),
    metrics=build_schema(
        accuracy=DOUBLE,
        f1=DOUBLE,
        diagnostic_score=DOUBLE,
        quality_score=DOUBLE,
        metric_value=DOUBLE,
    ),
)
LEADERBOARD_ROWS = build_schema(
    run_id=LONG,
    model_name=TEXT,
    score_test=DOUBLE,
    score_val=DOUBLE,
    pred_time_val=DOUBLE,
    fit_time=DOUBLE,
)


@dataclass
class Run:
    """An active run. Values added to ``config`` and ``metrics`` are logged when it ends."""

    run_name: str
    job_type: str
    tags: Sequence[str]
    config: dict[str, Any]
    metrics: dict[str, float | None] = field(default_factory=dict)
    run_id: int = field(default_factory=time.time_ns)


@dataclass(frozen=True)
class RunLog:
    spark: SparkSession
    folder: str

    @contextmanager
    def run(
        self, run_name: str, job_type: str, tags: Sequence[str], **config: Any
    ) -> Iterator[Run]:
        """Log a run as 'running' on entry and as 'finished' on exit, or as 'failed' if the block raises."""
        run = Run(run_name, job_type, list(tags), config)
        status = "failed"
        try:
            self._log_entry(run, "running")
            yield run
            status = "finished"
        finally:
            self._log_entry(run, status)

    def log_leaderboard(self, run: Run, models: Iterable[Mapping[str, Any]]) -> None:
        self._append(
            "leaderboard_rows",
            [{**model, "run_id": run.run_id} for model in models],
            LEADERBOARD_ROWS,
        )

    def _log_entry(self, run: Run, status: str) -> None:
        metadata = {
            "entry_id": time.time_ns(),
            "logged_at": datetime.now(UTC).replace(tzinfo=None),
            "status": status,
        }
        self._append("experiment_runs", [asdict(run) | metadata], RUN_ENTRIES)

    def _append(
        self, table: str, records: Iterable[Mapping[str, Any]], schema: StructType
    ) -> None:
        df = create_local_dataframe(self.spark, records, schema)
        df.coalesce(1).write.mode("append").parquet(table_path(self.folder, table))
