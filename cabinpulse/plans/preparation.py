"""Queries that clean raw passenger surveys and ingest new deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from cabinpulse.config import Parameters
from cabinpulse.jobs import data_processing, intake
from cabinpulse.jobs.stages import Stages
from cabinpulse.operators import prepare
from cabinpulse.operators.intake import summarise_invalid_labels
from cabinpulse.schema import ROW_ID, SPLIT
from cabinpulse.sources.tables import read_table, table_path
from cabinpulse.workspace import Workspace


def prepare_surveys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the raw surveys and write the eight features and binary label for downstream jobs.

    Ratings are dropped to prevent label leakage. Missing arrival delays are imputed with the median, and
    both delays are transformed to ln(1 + minutes) to reduce skew. An invalid label fails the query.
    """
    workspace = Workspace.at(spark, output_dir)
    data_processing.prepare_table(read_table(spark, data_dir, "surveys"), workspace)
    return workspace.read(data_processing.PREPARED).drop(ROW_ID)


def data_processing_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: Parameters = Parameters(),
) -> DataFrame:
    """Prepare the raw table, write its 70/15/15 split, and count the output rows by split and label."""
    workspace = Workspace.at(spark, output_dir)
    Stages(workspace, params, table_path(data_dir, "surveys")).run("data_processing")
    return (
        workspace.read(data_processing.SPLITS)
        .groupBy(SPLIT, params.target)
        .agg(count("*").alias("n_rows"))
    )


def preparation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise a dry run of preparation in one row: duplicates, missing delays, imputation value and label counts."""
    return prepare.audit_preparation(read_table(spark, data_dir, "surveys"))


def repeated_survey_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate IDs in the raw table, distinguishing exact duplicates from conflicting versions."""
    return prepare.find_duplicate_ids(read_table(spark, data_dir, "surveys"))


def unexpected_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw label values in the deliveries that would fail preparation, so they can be fixed upstream."""
    return summarise_invalid_labels(read_table(spark, data_dir, "survey_intake"))


def prepare_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build features for every delivery, imputing with the existing table's median to match the training data.

    Valid rows are written to a prepared table. Invalid rows are flagged as ``quarantined`` and stored raw.
    """
    deliveries_df = read_table(spark, data_dir, "survey_intake")
    surveys_df = read_table(spark, data_dir, "surveys")
    return intake.prepare_deliveries(
        deliveries_df, surveys_df, Workspace.at(spark, output_dir)
    )


def merge_intake_into_surveys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the most recently submitted valid delivery for each survey ID into the raw surveys.

    ``origin`` marks each row as 'kept', 'updated' or 'inserted'. The result is written to a new table.
    """
    deliveries_df = read_table(spark, data_dir, "survey_intake")
    surveys_df = read_table(spark, data_dir, "surveys")
    return intake.merge_deliveries(
        deliveries_df, surveys_df, Workspace.at(spark, output_dir)
    )
