"""Tests for preparing a table too large for the configured number of shuffle partitions. All surveys are synthetic."""

import time

from pyspark.sql.functions import spark_partition_id

from cabinpulse.concurrency import run_in_parallel
from cabinpulse.jobs import data_processing
from cabinpulse.operators import prepare
from cabinpulse.schema import SURVEYS
from cabinpulse.sizing import (
    ROWS_PER_TASK_SETTING,
    shuffle_partitions,
    create_local_dataframe,
    tasks_sized_for,
)
from tests.support import settings, make_survey


def test_deduplication_limits_rows_per_task(spark, workspace, monkeypatch):
    count_copies = prepare.count_copies
    partition_id = spark_partition_id()
    monkeypatch.setattr(
        prepare,
        "count_copies",
        lambda df: count_copies(df).withColumn("task", partition_id),
    )
    surveys_df = create_local_dataframe(
        spark, [make_survey(i % 500) for i in range(600)], SURVEYS
    )
    with settings(spark, {ROWS_PER_TASK_SETTING: 100}):
        report = data_processing.prepare_table(surveys_df, workspace)
    assert (report["n_rows"], report["repeats_removed"]) == (500, 100)
    assert (
        max(
            n
            for _, n in workspace.read(data_processing.PREPARED)
            .groupBy("task")
            .count()
            .collect()
        )
        <= 100
    )


def test_concurrent_task_resizing_restores_session_config(spark):
    def resize_tasks(delay_seconds):
        time.sleep(delay_seconds)
        with tasks_sized_for(spark.range(80_000)):
            time.sleep(1)
            return shuffle_partitions(spark)

    n_partitions = shuffle_partitions(spark)
    with settings(spark, {ROWS_PER_TASK_SETTING: 100}):
        assert run_in_parallel(
            spark, [lambda: resize_tasks(0), lambda: resize_tasks(0.5)]
        ) == [100, 100]
    assert shuffle_partitions(spark) == n_partitions
