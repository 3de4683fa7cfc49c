"""Tests that compare query results on small synthetic datasets with hand-calculated values."""

from datetime import datetime

import pyarrow as pa
import pytest

from cabinpulse.plans import (
    holdout,
    preparation,
    profiling,
    serving,
    tracking,
    training,
)
from cabinpulse.schema import REQUEST_OUTCOMES, SCORE_REQUESTS, SURVEYS
from cabinpulse.sources.run_log import LEADERBOARD_ROWS, RUN_ENTRIES
from tests.support import (
    MODEL_INPUTS,
    NAN,
    append_parquet_file,
    make_request_body,
    make_survey,
)
from tests.test_serving import add_saved_model


def day(day_of_month):
    return datetime(2025, 1, day_of_month)


def add_rows(data_dir, table_name, schema, rows):
    append_parquet_file(
        data_dir, table_name, [dict(zip(schema.names, row)) for row in rows], schema
    )


@pytest.fixture
def result_of(spark, tmp_path):
    def round_floats(row):
        return tuple(
            round(value, 6) if isinstance(value, float) else value for value in row
        )

    return lambda query: sorted(
        map(round_floats, query(spark, str(tmp_path)).collect()), key=repr
    )


def test_experiment_comparison_and_model_family_summary(tmp_path, result_of):
    config = {"presets": "good_quality", "time_limit": 300, "eval_metric": "f1"}
    statuses = [
        (1, "running"),
        (1, "finished"),
        (2, "finished"),
        (3, "finished"),
        (3, "failed"),
    ]
    entries = [
        (n, run_id, day(1), "run", "automl", status, [], config)
        for n, (run_id, status) in enumerate(statuses)
    ]
    add_rows(tmp_path, "experiment_runs", RUN_ENTRIES, entries)
    models = [
        (1, "a", 0.9, 0.6, 1.0, 10.0),
        (1, "b", 0.8, 0.99, 2.0, NAN),
        (2, "a", NAN, 0.1, 3.0, 20.0),
    ]
    models += [(2, "b", 0.5, 0.8, 4.0, 6.0), (3, "a", 1.0, 1.0, 1.0, 1.0)]
    add_rows(tmp_path, "leaderboard_rows", LEADERBOARD_ROWS, models + models[:1])
    assert result_of(tracking.experiment_comparison) == [
        ("good_quality", 300, 2, 0.7, 0.8, 2, "b")
    ]
    expected_families = [
        ("f1", "a", 2, 1, 0.9, 15.0, 2.0),
        ("f1", "b", 2, 1, 0.65, 6.0, 3.0),
    ]
    assert result_of(tracking.model_family_summary) == expected_families


def test_request_violation_summary_and_label_alignment(tmp_path, result_of):
    bodies = [
        make_request_body(),
        make_request_body({"Age": 0}),
        make_request_body({"Age": 121}, without=["Class"]),
        make_request_body(),
    ]
    requests = [(i, day(i), 7, body) for i, body in enumerate(bodies, 1)] + [
        (5, day(5), None, None)
    ]
    add_rows(tmp_path, "score_requests", SCORE_REQUESTS, requests + requests[:2])
    outcomes = [
        (1, 1, day(9), " SATISFIED\t"),
        (2, 1, day(8), "neutral or dissatisfied"),
        (3, 2, day(9), "satisfied"),
    ]
    add_rows(
        tmp_path,
        "request_outcomes",
        REQUEST_OUTCOMES,
        [*outcomes, (4, 2, day(9), "?"), (5, 6, *outcomes[1][2:])],
    )

    expected_violations = [
        (7, "age", 2, 0.5, day(3)),
        (7, "travel_class", 1, 0.25, day(3)),
        (None, "body", 1, 1.0, day(5)),
    ]
    assert result_of(serving.request_violation_summary) == expected_violations
    valid_features = ("Male", 35, "Returning", "Personal", "Economy", 800, 0.5, 0.0)
    null_features = (None,) * 8
    assert result_of(serving.align_requests_with_labels) == [
        (1, True, True, *valid_features, 1),
        (2, True, True, *null_features, None),
        (3, True, False, *null_features, None),
        (4, True, False, *valid_features, None),
        (5, True, False, *null_features, None),
        (6, False, True, *null_features, 0),
    ]


def test_decision_threshold_search_and_averaged_predictions(tmp_path, result_of):
    cases = {"case_id": [1, 2, 3, 4, 4], "satisfaction": [1, 0, 1, 0, 0]}
    probabilities = {
        "p_forest": [0.9, 0.6, 0.3, None, None],
        "p_linear": [0.5, 0.2, NAN, None, None],
    }
    append_parquet_file(tmp_path, "holdout_scores", pa.table(cases | probabilities))
    expected_thresholds = [
        ("p_forest", 3, 0.3, 0.8, 2, 1, 0),
        ("p_linear", 2, 0.5, 1.0, 1, 0, 0),
    ]
    assert result_of(holdout.decision_threshold_search) == expected_thresholds
    expected_averages = [
        (1, 1, 2, 1, 0.7, 1),
        (2, 0, 2, 1, 0.4, 0),
        (3, 1, 1, 0, 0.3, 0),
        (4, 0, 0, 0, None, None),
    ]
    assert result_of(holdout.averaged_predictions) == expected_averages


def test_route_delay_profile_and_duplicate_survey_report(tmp_path, result_of):
    rows = [
        make_survey(survey_id, arrival_delay=delay)
        for survey_id, delay in [(1, -2.0), (1, -2.0), (1, 0.0), (2, 10.0)]
    ]
    rows += [
        make_survey(3, flight_distance=None, arrival_delay=delay)
        for delay in (None, NAN)
    ]
    append_parquet_file(
        tmp_path, "surveys", [*rows, make_survey(4, arrival_delay=20.0)], SURVEYS
    )
    expected_routes = [
        (500, 4, 0, 7.0, -0.5, 5.0, 12.5, 20.0),
        (None, 1, 1, None, None, None, None, None),
    ]
    assert result_of(profiling.route_delay_profile) == expected_routes
    assert result_of(preparation.repeated_survey_report) == [
        (1, 3, 2, 1, True),
        (3, 2, 1, 1, False),
    ]


def test_final_evaluation_reports_model_id_and_uses_only_test_split(
    tmp_path, result_of
):
    add_saved_model(tmp_path, 4, day=1)
    samples = [
        ("test", 20, 1),
        ("test", 30, 1),
        ("test", 20, 0),
        ("test", 60, 0),
        ("val", 60, 1),
    ]
    rows = [
        {"split_name": split, "gender": "Male", "age": age, "satisfaction": label}
        for split, age, label in samples
    ]
    append_parquet_file(tmp_path, "model_inputs", rows, MODEL_INPUTS)
    assert result_of(training.final_model_evaluation) == [
        (4, 4, 2, 1, 0, 1, 0.75, 0.8, 0.424352)
    ]
