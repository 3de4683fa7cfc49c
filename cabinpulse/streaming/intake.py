"""Streaming jobs that clean and profile incoming passenger surveys."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cabinpulse.functions.columns import nan_to_null
from cabinpulse.operators.prepare import (
    filter_valid_labels,
    with_label,
    filter_invalid_labels,
)
from cabinpulse.operators.profile import compute_moments
from cabinpulse.operators.reshape import melt
from cabinpulse.schema import DOUBLE, MEASURES, RATINGS, SURVEYS
from cabinpulse.scratch import cached
from cabinpulse.streaming import batches
from cabinpulse.workspace import Workspace

CLEAN = "clean_deliveries"
QUARANTINE = "live_quarantined_deliveries"
PROFILE = "running_profile"

CLEAN_COLUMNS = [name for name in SURVEYS.names if name not in RATINGS]
PROFILED_COLUMNS = (*MEASURES, *RATINGS)


def start_cleaning(
    deliveries: DataFrame, workspace: Workspace, every: str | None = None
) -> StreamingQuery:
    """Deduplicate on the raw survey columns, append validly labeled rows to the clean table and quarantine the rest."""
    clean_table = workspace.growing(CLEAN)
    quarantine_table = workspace.growing(QUARANTINE)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as cached_batch:
            clean_table.append(
                batch_id,
                with_label(filter_valid_labels(cached_batch)).select(*CLEAN_COLUMNS),
            )
            quarantine_table.append(batch_id, filter_invalid_labels(cached_batch))

    deduplicated = batches.deduplicate_stream(nan_to_null(deliveries), SURVEYS.names)
    return batches.start(deduplicated, write_batch, workspace, CLEAN, every)


def start_profile(
    deliveries: DataFrame, workspace: Workspace, every: str | None = None
) -> StreamingQuery:
    """Maintain each numeric column's counts, mean, standard deviation, min and max. State is one row per column."""
    profile = compute_moments(
        melt(deliveries, PROFILED_COLUMNS, DOUBLE), ["column_name"]
    )
    return batches.start_snapshot_sink(profile, workspace, PROFILE, every)
