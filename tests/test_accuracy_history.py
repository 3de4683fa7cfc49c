"""Tests for the storage layout of the prediction and outcome history used by live accuracy. All requests are synthetic."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from cabinpulse.plans import streams, streams_sql
from cabinpulse.schema import LABEL, REQUEST_OUTCOMES, SCORE_REQUESTS
from cabinpulse.streaming import accuracy
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    make_request_body,
    run_sql,
)


def day_to_timestamp(day):
    return None if day is None else datetime(2025, 1, 1) + timedelta(days=day)


def asked(request_id, day, **overrides):
    return {
        "request_id": request_id,
        "received_at": day_to_timestamp(day),
        "body": make_request_body(),
        **overrides,
    }


def answered(request_id, day, label="satisfied"):
    return {
        "request_id": request_id,
        "answered_at": day_to_timestamp(day),
        LABEL: label,
    }


def answers(spark, n_rows, n_partitions, request_id, day):
    df = spark.range(n_rows, numPartitions=n_partitions)
    return df.selectExpr(
        f"{request_id} AS request_id",
        f"DATE '2025-01-01' + int({day}) AS day",
        "1 AS label",
    )


@pytest.fixture
def arrivals(small_data, tmp_path):
    for name in ("saved_models", "forest_nodes"):
        append_parquet_file(
            tmp_path, name, pq.read_table(f"{small_data}/{name}.parquet")
        )
    return str(tmp_path)


def test_small_batch_writes_one_file_per_day(spark, arrivals, workspace):
    append_parquet_file(
        arrivals,
        "score_requests",
        [asked(n, n % 10) for n in range(200)],
        SCORE_REQUESTS,
    )
    append_parquet_file(
        arrivals,
        "request_outcomes",
        [answered(n, n % 10) for n in range(200)],
        REQUEST_OUTCOMES,
    )
    daily_df = streams.stream_live_accuracy(spark, arrivals, workspace.root)
    assert_same_rows(daily_df, run_sql(arrivals, streams_sql.STREAM_LIVE_ACCURACY))
    assert len(workspace.read(accuracy.EVENTS).inputFiles()) == 10


def test_rows_with_null_id_or_timestamp_are_stored_but_never_matched(
    spark, arrivals, workspace
):
    invalid_requests = [
        asked(None, 0),
        asked(30, None),
        asked(31, 0, body=None),
        asked(32, 0, body=""),
    ]
    invalid_outcomes = [
        answered(None, 0),
        answered(1, None),
        answered(2, 0, None),
        answered(3, 8),
        answered(4, -1),
    ]
    valid_outcomes = [answered(request_id, 7) for request_id in (0, 0, 30, 31, 32)]
    append_parquet_file(
        arrivals,
        "score_requests",
        [*(asked(n, 0) for n in range(20)), *invalid_requests] * 2,
        SCORE_REQUESTS,
    )
    append_parquet_file(
        arrivals,
        "request_outcomes",
        invalid_outcomes + valid_outcomes,
        REQUEST_OUTCOMES,
    )
    daily_df = streams.stream_live_accuracy(spark, arrivals, workspace.root)
    assert daily_df.select("request_date", "n_pairs").collect() == [
        (day_to_timestamp(0).date(), 2)
    ]
    assert workspace.read(accuracy.EVENTS).selectExpr(
        "count(prediction)", "count(label)"
    ).first() == (22, 9)


@pytest.mark.parametrize("request_id", ["id", "if(id % 2 = 0, 0, id)"])
def test_skewed_day_or_request_is_distributed_across_write_tasks(spark, request_id):
    events_df = answers(spark, 240_000, 8, request_id, day="if(id % 2 = 0, 0, id % 60)")
    repartitioned_df = accuracy._repartition_by_day(
        events_df, accuracy._summarize_by_day(events_df)
    )
    partition_stats = (
        repartitioned_df.groupBy(spark_partition_id())
        .agg(count("*"), count_distinct("day"))
        .collect()
    )
    assert max(n_rows for _, n_rows, _ in partition_stats) < 60_000
    assert sum(n_files for *_, n_files in partition_stats) <= 31 + 8


def test_batch_with_enough_rows_per_file_is_not_shuffled(spark):
    events_df = answers(spark, 100_000, 4, "id", day="id % 2")
    assert (
        accuracy._repartition_by_day(events_df, accuracy._summarize_by_day(events_df))
        is events_df
    )
