"""Tests for merging deliveries into a table too large for the configured number of shuffle partitions."""

from pyspark.sql.functions import input_file_name

from cabinpulse.plans import preparation, preparation_sql
from cabinpulse.sizing import ROWS_PER_TASK_SETTING, shuffle_partitions
from tests.support import assert_same_rows, run_sql, settings


def test_merge_limits_rows_per_task_and_restores_session_config(spark, small_data):
    n_partitions = shuffle_partitions(spark)
    with settings(spark, {ROWS_PER_TASK_SETTING: 300}):
        merged_df = preparation.merge_intake_into_surveys(spark, small_data)
    assert (
        max(
            row["count"]
            for row in merged_df.select(input_file_name()).groupBy(1).count().collect()
        )
        <= 300
    )
    assert_same_rows(
        merged_df, run_sql(small_data, preparation_sql.MERGE_INTAKE_INTO_SURVEYS)
    )
    assert shuffle_partitions(spark) == n_partitions
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"
