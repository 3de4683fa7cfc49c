"""Track the served model's daily accuracy by joining predictions to passenger-reported outcomes.

Predictions and outcomes can arrive in either order and arbitrarily late. A stream-stream join would
need unbounded state and would send all outcomes for a request to one task. Instead, both are appended
to a narrow event table partitioned by day. Each micro-batch reads only the partitions that could
contain matches and adds the newly completed pairs to the daily counts.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    date_add,
    greatest,
    lit,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from cabinpulse.functions.labels import encode_label
from cabinpulse.models.ensembles import Model
from cabinpulse.models.serving import with_prediction
from cabinpulse.operators.metrics import classification_report, merge_reports
from cabinpulse.operators.requests import parse_and_validate_requests
from cabinpulse.schema import LABEL
from cabinpulse.scratch import cached
from cabinpulse.sizing import fits_broadcast, estimate_coalesced_partitions
from cabinpulse.sources.segments import SegmentedTable
from cabinpulse.streaming import batches
from cabinpulse.workspace import Workspace

EVENTS = "accuracy_events"
DAILY_COUNTS = "accuracy_counts"
DAILY_ACCURACY = "daily_accuracy"

BATCH_ID = "batch_id"

# An outcome matches a request only if it occurs within this window after the request.
OUTCOME_JOIN_WINDOW = timedelta(hours=168)

# Writing and reopening a Parquet file costs more than shuffling this many narrow rows.
_MIN_ROWS_PER_FILE = 5_000


def start_accuracy(
    requests: DataFrame,
    outcomes: DataFrame,
    model: Model,
    workspace: Workspace,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains the matched pair count, accuracy and F1 per request date."""
    valid_requests = batches.deduplicate_stream(
        parse_and_validate_requests(requests).filter("valid"), ["request_id"]
    )
    predictions = with_prediction(valid_requests, model).selectExpr(
        "request_id", "received_at AS happened_at", "prediction"
    )
    labels = outcomes.select(
        "request_id",
        col("answered_at").alias("happened_at"),
        encode_label(col(LABEL)).alias("label"),
    )
    events = predictions.unionByName(
        labels.filter("label IS NOT NULL"), allowMissingColumns=True
    )
    events_with_day = events.withColumn("day", col("happened_at").cast("date"))
    process_batch = partial(_process_batch, workspace, workspace.growing(EVENTS, "day"))
    return batches.start(
        events_with_day, process_batch, workspace, DAILY_ACCURACY, every
    )


def get_completed_pairs(events: DataFrame, batch_id: int) -> DataFrame:
    """Return the prediction-outcome pairs whose second event arrived in this batch."""
    candidates = _find_related_events(events, events.filter(col(BATCH_ID) == batch_id))
    predictions = candidates.filter("label IS NULL")
    outcomes = candidates.filter("label IS NOT NULL")
    requested_at = col("asked.happened_at")
    return (
        predictions.alias("asked")
        .join(outcomes.alias("answered"), "request_id")
        .filter(
            col("answered.happened_at").between(
                requested_at, requested_at + OUTCOME_JOIN_WINDOW
            )
        )
        .filter(greatest(f"asked.{BATCH_ID}", f"answered.{BATCH_ID}") == batch_id)
        .selectExpr("asked.day AS request_date", "asked.prediction", "answered.label")
    )


def _find_related_events(events: DataFrame, new_events: DataFrame) -> DataFrame:
    """Filter to the request IDs in ``new_events``, or return all events if there are too many IDs to broadcast."""
    new_ids = new_events.select("request_id")
    return (
        events.join(broadcast(new_ids), "request_id", "left_semi")
        if fits_broadcast(new_ids)
        else events
    )


def _process_batch(
    workspace: Workspace, history: SegmentedTable, batch: DataFrame, batch_id: int
) -> None:
    events = _store_events(history, batch, batch_id)
    counts_table = workspace.live(DAILY_COUNTS)
    totals = counts_table.read() if batch_id >= 0 else None
    # The totals record the last applied batch ID, so a batch replayed after a restart is not double-counted.
    if totals is None or totals.filter(col(BATCH_ID) >= batch_id).isEmpty():
        pairs = get_completed_pairs(events, batch_id)
        counts = classification_report(
            pairs, ["request_date"], col("label"), col("prediction")
        )
        merged = merge_reports(
            counts if totals is None else counts.union(totals.drop(BATCH_ID)),
            ["request_date"],
        )
        totals = counts_table.replace(merged.withColumn(BATCH_ID, lit(batch_id)))
    daily_metrics = totals.selectExpr(
        "request_date", "n_rows AS n_pairs", "accuracy", "f1"
    )
    workspace.live(DAILY_ACCURACY).replace(daily_metrics)


def _store_events(
    history: SegmentedTable, batch: DataFrame, batch_id: int
) -> DataFrame:
    """Append a batch to the event history and read back the day partitions within its join window."""
    with cached(batch.withColumn(BATCH_ID, lit(batch_id))) as new_events:
        daily_stats = _summarize_by_day(new_events)
        history.append(batch_id, _repartition_by_day(new_events, daily_stats))
    return history.read(
        {day for stats in daily_stats for day in stats["within_reach"] or ()}
    )


def _summarize_by_day(events: DataFrame) -> list[Row]:
    """Collect the row count, Spark partition count and join window dates for each day and event type."""
    offset_days = when(col("label").isNull(), OUTCOME_JOIN_WINDOW.days).otherwise(
        -OUTCOME_JOIN_WINDOW.days
    )
    return (
        events.select(
            "day",
            date_add("day", offset_days).alias("furthest"),
            spark_partition_id().alias("task"),
        )
        .groupBy("day", "furthest")
        .agg(count("*").alias("n_rows"), count_distinct("task").alias("n_tasks"))
        .select("n_rows", "n_tasks", sequence("day", "furthest").alias("within_reach"))
        .collect()
    )


def _repartition_by_day(events: DataFrame, daily_stats: Sequence[Row]) -> DataFrame:
    """Repartition events by day to avoid small files, since each task writes one file per day it holds.

    Range partitioning limits skew: a high-volume day is split by request ID, and a request with many
    outcomes by source partition. The shuffle is skipped if the files would already be large enough.
    """
    n_rows = sum(row["n_rows"] for row in daily_stats)
    n_extra_files = sum(row["n_tasks"] - 1 for row in daily_stats)
    if n_rows >= n_extra_files * _MIN_ROWS_PER_FILE:
        return events
    return events.repartitionByRange(
        estimate_coalesced_partitions(events, n_rows),
        "day",
        "request_id",
        spark_partition_id(),
    )
