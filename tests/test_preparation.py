"""Tests for data preparation and ingestion using handcrafted rows."""

import math
from datetime import datetime
from pathlib import Path

import pytest

from cabinpulse.jobs import intake
from cabinpulse.jobs.data_processing import PREPARED, prepare_table
from cabinpulse.operators.intake import upsert_deliveries
from cabinpulse.operators.prepare import UnexpectedLabelError, audit_preparation
from cabinpulse.schema import SURVEY_INTAKE, SURVEYS
from cabinpulse.sizing import create_local_dataframe
from tests.support import NAN, assert_same_rows, collect_records, make_survey


def run_preparation(workspace, rows, drop_columns=()):
    report = prepare_table(
        create_local_dataframe(workspace.spark, rows, SURVEYS).drop(*drop_columns),
        workspace,
    )
    return collect_records(workspace.read(PREPARED).orderBy("age")), report


def make_delivery(delivery_id, survey_id, day, **overrides):
    timestamps = {
        "arrived_at": datetime(2025, 2, 1),
        "submitted_at": day and datetime(2025, 1, day),
    }
    return {
        "delivery_id": delivery_id,
        **timestamps,
        **make_survey(survey_id, **overrides),
    }


def test_missing_arrival_delays_are_imputed_with_median_after_deduplication(workspace):
    delays = [1.0, 2.0, 3.0, 10.0, None, NAN]
    rows = [
        make_survey(n, age=n, arrival_delay=delay, departure_delay=None)
        for n, delay in enumerate(delays)
    ]
    prepared, report = run_preparation(workspace, rows + [rows[3]] * 5)
    assert [math.expm1(row["arrival_delay_log"]) for row in prepared] == pytest.approx(
        [1, 2, 3, 10, 2.5, 2.5]
    )
    assert {row["departure_delay_log"] for row in prepared} == {None}
    assert report == {
        "n_rows": 6,
        "n_columns": 9,
        "repeats_removed": 5,
        "delays_filled": 2,
        "arrival_fill": 2.5,
    }


def test_removes_only_exact_duplicates(workspace):
    null_and_nan_rows = [
        make_survey(3, arrival_delay=None),
        make_survey(3, arrival_delay=NAN),
    ]
    prepared, _ = run_preparation(
        workspace,
        [
            make_survey(1),
            make_survey(1),
            make_survey(2),
            make_survey(1, leg_room=0),
            *null_and_nan_rows,
        ],
    )
    assert len(prepared) == len({row["row_id"] for row in prepared}) == 4


def test_deduplication_distinguishes_null_and_out_of_range_ratings(workspace):
    ratings = [
        (None, 3),
        (15, 3),
        (3, None),
        (-1, 3),
        (-1, None),
        (16, 0),
        (0, 1),
        (2**31 - 1, 3),
    ]
    rows = [
        make_survey(1, seat_comfort=seat_comfort, leg_room=leg_room)
        for seat_comfort, leg_room in ratings
    ]
    assert len(run_preparation(workspace, rows * 2)[0]) == len(ratings)


def test_log_transform_is_null_for_delays_at_or_below_minus_one(workspace):
    rows = [
        make_survey(n, age=n, arrival_delay=delay)
        for n, delay in enumerate([-0.5, -1.0, -7.0])
    ]
    assert [
        row["arrival_delay_log"] for row in run_preparation(workspace, rows)[0]
    ] == [math.log(0.5), None, None]


def test_label_encoding_ignores_case_and_surrounding_unicode_whitespace(workspace):
    labels = ["\tSatisfied ", "NEUTRAL OR DISSATISFIED\r\n", "\u2003satisfied\u00a0"]
    prepared, _ = run_preparation(
        workspace,
        [make_survey(n, age=n, satisfaction=label) for n, label in enumerate(labels)],
    )
    assert [row["satisfaction"] for row in prepared] == [1, 0, 1]


def test_unexpected_labels_are_reported_and_nothing_is_written(workspace):
    labels = ["satisfied", "happy", None, "neutral  or dissatisfied"]
    with pytest.raises(UnexpectedLabelError, match="happy") as exc_info:
        run_preparation(
            workspace,
            [make_survey(n, satisfaction=label) for n, label in enumerate(labels)],
        )
    assert set(exc_info.value.values) == set(labels[1:])
    assert not Path(workspace.root).exists()


def test_skips_steps_for_missing_columns(workspace):
    [row], report = run_preparation(
        workspace,
        [make_survey(1)],
        ["survey_id", "arrival_delay", "satisfaction", "leg_room"],
    )
    assert "departure_delay_log" in row and not {
        "arrival_delay_log",
        "satisfaction",
    } & set(row)
    assert report["n_columns"] == 7


def test_handles_all_null_delays_and_empty_input(spark, workspace):
    assert (
        run_preparation(workspace, [make_survey(1, arrival_delay=None)])[0][0][
            "arrival_delay_log"
        ]
        is None
    )
    assert run_preparation(workspace, [])[0] == []
    assert audit_preparation(create_local_dataframe(spark, [], SURVEYS)).collect() == [
        (0, 0, 0, 0, 0, None, 0, 0, False)
    ]


def test_upsert_replaces_all_versions_quarantines_invalid_labels_and_is_idempotent(
    spark, workspace
):
    existing_df = create_local_dataframe(
        spark,
        [
            make_survey(1),
            make_survey(1, age=31),
            make_survey(2),
            make_survey(2),
            make_survey(2, age=32),
        ],
        SURVEYS,
    )
    deliveries = [
        make_delivery(1, 1, day=5, age=40),
        make_delivery(2, 1, day=5, age=41),
        make_delivery(3, 1, day=None, age=42),
        make_delivery(4, 2, day=9, satisfaction="happy"),
        make_delivery(5, 3, day=1, age=43),
    ]
    deliveries_df = create_local_dataframe(spark, deliveries, SURVEY_INTAKE)
    merged_df = intake.merge_deliveries(deliveries_df, existing_df, workspace)
    assert sorted(merged_df.select("survey_id", "age", "origin").collect()) == [
        (1, 41, "updated"),
        (2, 30, "kept"),
        (2, 32, "kept"),
        (3, 43, "inserted"),
    ]
    assert collect_records(workspace.read(intake.QUARANTINE)) == [deliveries[3]]
    assert_same_rows(
        upsert_deliveries(merged_df.drop("origin"), deliveries_df).drop("origin"),
        merged_df.drop("origin"),
    )


def test_deliveries_are_imputed_from_existing_table_only(spark, workspace):
    existing_df = create_local_dataframe(
        spark, [make_survey(1, arrival_delay=4.0)], SURVEYS
    )
    deliveries = [
        make_delivery(1, 7, day=1, arrival_delay=NAN),
        make_delivery(2, 8, day=1, arrival_delay=90.0, satisfaction=None),
    ]
    intake.prepare_deliveries(
        create_local_dataframe(spark, deliveries, SURVEY_INTAKE), existing_df, workspace
    )
    [valid_row] = collect_records(workspace.read(intake.PREPARED_DELIVERIES))
    assert valid_row["arrival_delay_log"] == pytest.approx(math.log(5))
    assert collect_records(workspace.read(intake.QUARANTINE)) == [deliveries[1]]
