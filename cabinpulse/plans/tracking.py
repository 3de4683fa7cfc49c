"""Queries over the run log and the leaderboards of past model searches.

A run's current state is its latest log entry. A search's best model is its top scorer on the validation set.
"""

from pyspark.sql import DataFrame, SparkSession

from cabinpulse.jobs.tracking import backfill_runs, log_leaderboards
from cabinpulse.operators import tracking
from cabinpulse.sources.tables import read_table
from cabinpulse.workspace import Workspace


def run_log_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 2,
) -> DataFrame:
    """Upsert the run log in batches and return the stored table of each run's current state."""
    return backfill_runs(
        read_table(spark, data_dir, "experiment_runs"),
        Workspace.at(spark, output_dir),
        n_batches,
    )


def leaderboard_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each run's ranked models and return the stored table. Logging a run is idempotent."""
    entries, models = _read_tracking_tables(spark, data_dir)
    return log_leaderboards(models, entries, Workspace.at(spark, output_dir))


def best_model_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finished search's settings, best model and held-out metric, with error metrics as positive values."""
    return tracking.summarise_searches(*_read_tracking_tables(spark, data_dir)).drop(
        "logged_at"
    )


def experiment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and best F1 per preset and time limit, to show whether larger budgets improve results."""
    return tracking.compare_settings(*_read_tracking_tables(spark, data_dir))


def automl_versus_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each search's F1 with that of the most recent preceding baseline forest."""
    return tracking.compare_with_baselines(*_read_tracking_tables(spark, data_dir))


def model_family_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run counts, win counts, mean score and mean timings per model family and evaluation metric."""
    return tracking.summarise_model_families(*_read_tracking_tables(spark, data_dir))


def _read_tracking_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "experiment_runs"), read_table(
        spark, data_dir, "leaderboard_rows"
    )
