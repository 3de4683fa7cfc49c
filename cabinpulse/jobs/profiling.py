"""Profiling job that builds the tables for the raw data dashboard."""

import logging

from pyspark.sql import DataFrame

from cabinpulse.functions.columns import numeric_columns
from cabinpulse.operators.profile import describe, compute_histograms
from cabinpulse.operators.sampling import get_top_rows
from cabinpulse.workspace import Report, Workspace

logger = logging.getLogger(__name__)

SAMPLE_ROWS = "profile_first_rows"
STATISTICS = "profile_statistics"
DISTRIBUTIONS = "profile_distributions"

N_SAMPLE_ROWS = 100


def write_profile(surveys_df: DataFrame, workspace: Workspace) -> Report:
    """Overwrite the raw table's sample rows, summary statistics and histograms, and return its shape."""
    responses_df = surveys_df.drop("survey_id")
    workspace.write(SAMPLE_ROWS, get_top_rows(surveys_df, N_SAMPLE_ROWS))
    workspace.write(STATISTICS, describe(surveys_df, numeric_columns(surveys_df)))
    workspace.write(
        DISTRIBUTIONS, compute_histograms(responses_df, numeric_columns(responses_df))
    )
    report = {"n_rows": surveys_df.count(), "n_columns": len(surveys_df.columns)}
    logger.info("Profiled the raw table: %s", report)
    return report
