"""Incrementally update the runs and ranked leaderboards tables from the run log."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cabinpulse.functions.columns import timestamp_ntz_literal
from cabinpulse.operators import tracking
from cabinpulse.sizing import collect_single_record
from cabinpulse.sources.snapshots import BucketedTable
from cabinpulse.workspace import Workspace

RUNS = "runs"
LEADERBOARDS = "ranked_leaderboards"


def upsert_runs(entries: DataFrame, workspace: Workspace) -> DataFrame:
    """Upsert log entries into the runs table (one row per run) and return the updated table.

    The latest entry for each run is kept, so late, duplicate and out-of-order entries are safe.
    """
    table = BucketedTable(workspace.spark, workspace.path(RUNS), "run_id")
    return table.update(
        tracking.flatten_entries(entries),
        lambda existing, updates: tracking.get_latest_run_states(
            existing.union(updates)
        ),
    )


def backfill_runs(
    entries: DataFrame, workspace: Workspace, n_batches: int = 2
) -> DataFrame:
    """Upsert a full log in ``n_batches`` time-range batches, so that an interruption loses at most one batch."""
    for batch_end in _batch_boundaries(entries, n_batches):
        in_batch = col("logged_at") <= timestamp_ntz_literal(batch_end)
        upsert_runs(entries.filter(in_batch), workspace)
        entries = entries.filter(~in_batch)
    return upsert_runs(entries, workspace)


def log_leaderboards(
    models: DataFrame, entries: DataFrame, workspace: Workspace
) -> DataFrame:
    """Write each run's ranked models to the leaderboards table and return it. Existing runs are overwritten."""

    def overwrite_runs(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return existing.join(
            updates.select("run_id").distinct(), "run_id", "anti"
        ).union(updates)

    table = BucketedTable(workspace.spark, workspace.path(LEADERBOARDS), "run_id")
    return table.update(tracking.ranked_leaderboards(models, entries), overwrite_runs)


def _batch_boundaries(entries: DataFrame, n_batches: int) -> list[datetime]:
    start, end = collect_single_record(
        entries.selectExpr("min(logged_at)", "max(logged_at)")
    ).values()
    return (
        []
        if start is None
        else [start + (end - start) * i / n_batches for i in range(1, n_batches)]
    )
