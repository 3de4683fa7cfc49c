"""Jobs to preprocess raw passenger surveys and split them into train, validation and test sets."""

import logging

from pyspark.sql import DataFrame

from cabinpulse.config import SplitParams
from cabinpulse.functions.columns import named
from cabinpulse.operators import prepare
from cabinpulse.operators.split import compute_split_sizes, stratified_split
from cabinpulse.schema import LABEL, ROW_ID, SPLIT
from cabinpulse.scratch import staging
from cabinpulse.sizing import collect_single_record, tasks_sized_for
from cabinpulse.workspace import Report, Workspace

logger = logging.getLogger(__name__)

PREPARED = "prepared_surveys"
SPLITS = "model_inputs"


def prepare_table(
    surveys_df: DataFrame, workspace: Workspace, target: str = LABEL
) -> Report:
    """Preprocess the surveys and overwrite the prepared table. An invalid label fails the job before any write.

    Each row has the features, the label and a ``row_id`` hashed from its raw values. The ID lets the
    split distinguish passengers with identical responses and is never used as a feature.
    """
    prepare.validate_labels(surveys_df, target)
    with staging(workspace.spark) as stage:
        with tasks_sized_for(surveys_df):
            deduped_df = stage(
                prepare.with_label(
                    prepare.drop_id_and_ratings(
                        prepare.deduplicate_surveys_with_counts(surveys_df)
                    ),
                    target,
                )
            )
        median_arrival_delay = prepare.compute_median_arrival_delay(deduped_df)
        prepared_df = prepare.log_transform_delays(
            deduped_df.drop("n_copies"), median_arrival_delay
        )
        ordered_columns = sorted(
            prepared_df.columns, key=lambda name: (name != ROW_ID, name == target)
        )
        workspace.write(PREPARED, prepared_df.select(*map(named, ordered_columns)))

        counts_df = deduped_df.selectExpr(
            "count(*) AS n_rows",
            "coalesce(sum(n_copies - 1), 0) AS repeats_removed",
            f"count_if({'false' if median_arrival_delay is None else 'arrival_delay IS NULL'}) AS delays_filled",
        )
        report = {
            **collect_single_record(counts_df),
            "n_columns": len(ordered_columns) - 1,
            "arrival_fill": median_arrival_delay,
        }
    workspace.write_report("preparation", report)
    logger.info("Prepared the raw table: %s", report)
    return report


def split_table(
    workspace: Workspace, target: str = LABEL, params: SplitParams = SplitParams()
) -> Report:
    """Split the prepared table and overwrite the train, validation and test sets, partitioned by split."""
    prepared_df = workspace.read_finished(PREPARED)
    n_rows = prepared_df.count()
    if n_rows == 0:
        raise ValueError("The prepared table has no rows to split")
    splits_df = stratified_split(prepared_df, target, ROW_ID, params)
    with tasks_sized_for(prepared_df):
        workspace.write(SPLITS, splits_df, SPLIT)
    report = {
        f"n_{name}": size for name, size in compute_split_sizes(n_rows, params).items()
    }
    logger.info("Split the prepared table: %s", report)
    return report
