"""Streams fed in several shuffled batches, and stopped between storing a batch and recording that they did."""

from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from cabinpulse.plans import streams, streams_sql
from cabinpulse.schema import LABEL, REQUEST_OUTCOMES, SCORE_REQUESTS, SURVEY_INTAKE
from cabinpulse.sources.tables import read_table
from cabinpulse.streaming import accuracy, batches, intake
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    make_request_body,
    run_sql,
    run_concurrently,
)

INPUTS = {
    streams.stream_score_requests: ["score_requests"],
    streams.stream_hourly_request_counts: ["score_requests"],
    streams.stream_distinct_intake: ["survey_intake"],
    streams.stream_running_profile: ["survey_intake"],
    streams.stream_live_accuracy: ["score_requests", "request_outcomes"],
}


def start_and_crash(start, stream, store, *arguments):
    def store_and_crash(batch, batch_id):
        store(batch, batch_id)
        raise RuntimeError("stopped on purpose")

    return start(stream, store_and_crash, *arguments)


@pytest.mark.parametrize("query", INPUTS)
def test_restarts_and_late_rows_lose_and_double_nothing(
    spark, small_data, workspace, tmp_path, monkeypatch, query
):
    arrivals = tmp_path / "arrivals"
    for name in ("saved_models", "forest_nodes"):
        append_parquet_file(
            arrivals, name, pq.read_table(f"{small_data}/{name}.parquet")
        )

    def deliver(part):
        for name in INPUTS[query]:
            rows = pq.read_table(f"{small_data}/{name}.parquet")
            order = np.random.default_rng(len(name)).permutation(rows.num_rows)
            sent_again = order[:40] if name == "score_requests" else order[:0]
            append_parquet_file(
                arrivals, name, rows.take(np.concatenate([order[part::3], sent_again]))
            )
        return query(spark, str(arrivals), workspace.root)

    deliver(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(batches, "start", partial(start_and_crash, batches.start))
        deliver(1)
    assert_same_rows(
        deliver(2), run_sql(small_data, getattr(streams_sql, query.__name__.upper()))
    )


def test_a_stream_with_an_interval_keeps_running(
    spark, small_data, workspace, tmp_path
):
    rows = pq.read_table(f"{small_data}/survey_intake.parquet")
    append_parquet_file(tmp_path, "survey_intake", rows)
    deliveries = batches.read_parquet_stream(
        spark, str(tmp_path / "survey_intake.parquet"), SURVEY_INTAKE
    )
    query = intake.start_profile(deliveries, workspace, every="200 milliseconds")
    try:
        query.processAllAvailable()
        append_parquet_file(tmp_path, "survey_intake", rows)
        query.processAllAvailable()
    finally:
        query.stop()
    assert (
        workspace.read(intake.PROFILE)
        .selectExpr("min(n_values + n_missing)")
        .first()[0]
        == 2 * rows.num_rows
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_streams_over_empty_folders_give_typed_tables(spark, small_data, tmp_path):
    for name in ("saved_models", "forest_nodes"):
        append_parquet_file(
            tmp_path, name, pq.read_table(f"{small_data}/{name}.parquet")
        )
    for name in ("score_requests", "request_outcomes", "survey_intake"):
        (tmp_path / f"{name}.parquet").mkdir()
    for query, result in run_concurrently(
        lambda query: query(spark, str(tmp_path)), INPUTS
    ).items():
        found = (
            result.result().filter("n_values > 0")
            if query is streams.stream_running_profile
            else result.result()
        )
        assert_same_rows(
            found,
            run_sql(small_data, getattr(streams_sql, query.__name__.upper())).slice(
                0, 0
            ),
        )


def test_a_batch_of_answers_opens_only_the_days_within_its_reach(
    spark, small_data, workspace, tmp_path
):
    for name in ("saved_models", "forest_nodes"):
        append_parquet_file(
            tmp_path, name, pq.read_table(f"{small_data}/{name}.parquet")
        )
    days = dict(
        enumerate([datetime(2025, 1, 1), datetime(2025, 2, 1), datetime(2025, 3, 1)])
    )
    asked = [
        {"request_id": number, "received_at": day, "body": make_request_body()}
        for number, day in days.items()
    ]
    append_parquet_file(tmp_path, "score_requests", asked, SCORE_REQUESTS)
    append_parquet_file(tmp_path, "request_outcomes", [], REQUEST_OUTCOMES)
    streams.stream_live_accuracy(spark, str(tmp_path), workspace.root)

    # Damage made up for the test: a batch that read the day between its two answers would fail.
    [between] = Path(workspace.path(accuracy.EVENTS)).glob(
        "*/part=2025-02-01/*.parquet"
    )
    between.write_text("no Parquet")
    answers = [
        {
            "request_id": n,
            "answered_at": days[n] + timedelta(days=7),
            LABEL: "satisfied",
        }
        for n in (0, 2)
    ]
    append_parquet_file(tmp_path, "request_outcomes", answers, REQUEST_OUTCOMES)
    daily = streams.stream_live_accuracy(spark, str(tmp_path), workspace.root).select(
        "request_date", "n_pairs"
    )
    assert sorted(daily.collect()) == [(days[0].date(), 1), (days[2].date(), 1)]
