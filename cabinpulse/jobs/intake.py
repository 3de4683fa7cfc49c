"""Jobs to ingest new passenger survey deliveries. Rows with invalid labels are quarantined unchanged."""

from pyspark.sql import DataFrame

from cabinpulse.operators import intake, prepare
from cabinpulse.sizing import tasks_sized_for
from cabinpulse.workspace import Workspace

PREPARED_DELIVERIES = "prepared_deliveries"
MERGED = "merged_surveys"
QUARANTINE = "quarantined_deliveries"


def prepare_deliveries(
    deliveries_df: DataFrame, surveys_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Preprocess deliveries as in training, write the valid rows and return all rows, including quarantined ones.

    Missing arrival delays are imputed with the median of the existing surveys.
    """
    prepared_df = intake.prepare_deliveries(
        deliveries_df,
        prepare.compute_median_arrival_delay(prepare.deduplicate_surveys(surveys_df)),
    )
    workspace.write(QUARANTINE, prepare.filter_invalid_labels(deliveries_df))
    workspace.write(
        PREPARED_DELIVERIES, prepared_df.filter("NOT quarantined").drop("quarantined")
    )
    return prepared_df


def merge_deliveries(
    deliveries_df: DataFrame, surveys_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Upsert deliveries into the raw surveys, then write and return the result. Neither input is modified."""
    workspace.write(QUARANTINE, prepare.filter_invalid_labels(deliveries_df))
    with tasks_sized_for(surveys_df, deliveries_df):
        return workspace.write(
            MERGED, intake.upsert_deliveries(surveys_df, deliveries_df)
        )
