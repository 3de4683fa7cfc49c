"""Streaming jobs that score and count incoming prediction requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from cabinpulse.models.serving import RESPONSE_COLUMNS, ServedModel, score_requests
from cabinpulse.operators.requests import (
    MALFORMED_BODY,
    parse_and_validate_requests,
    filter_invalid_requests,
)
from cabinpulse.scratch import cached
from cabinpulse.streaming import batches
from cabinpulse.workspace import Workspace

ANSWERS = "live_answers"
QUARANTINE = "live_quarantined_requests"
HOURLY_COUNTS = "hourly_request_counts"


def start_scoring(
    requests: DataFrame,
    served_model: ServedModel,
    workspace: Workspace,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that appends one response per request ID and also quarantines invalid requests."""
    responses_table = workspace.growing(ANSWERS)
    quarantine_table = workspace.growing(QUARANTINE)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as scored_batch:
            responses_table.append(
                batch_id,
                scored_batch.select("request_id", "received_at", *RESPONSE_COLUMNS),
            )
            quarantine_table.append(batch_id, filter_invalid_requests(scored_batch))

    deduplicated = batches.deduplicate_stream(
        parse_and_validate_requests(requests), ["request_id"]
    )
    return batches.start(
        score_requests(deduplicated, served_model),
        write_batch,
        workspace,
        ANSWERS,
        every,
    )


def start_hourly_counts(
    requests: DataFrame, workspace: Workspace, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains hourly counts of valid, malformed and otherwise invalid requests."""
    validated = parse_and_validate_requests(requests).select(
        "request_id", "received_at", "valid", "violations"
    )
    is_malformed = col("violations") == MALFORMED_BODY
    counts = (
        batches.deduplicate_stream(validated, ["request_id"])
        .groupBy(window("received_at", "1 hour")["start"].alias("hour_start"))
        .agg(
            count("*").alias("n_requests"),
            count_if("valid").alias("n_valid"),
            count_if(is_malformed).alias("n_malformed"),
            count_if(~col("valid") & ~is_malformed).alias("n_bad_fields"),
        )
    )
    return batches.start_snapshot_sink(counts, workspace, HOURLY_COUNTS, every)
