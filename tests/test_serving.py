"""Tests for request validation, saved forest models and scoring responses."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from cabinpulse.jobs import scoring
from cabinpulse.models import registry
from cabinpulse.models.registry import (
    FOREST_NODES,
    SAVED_MODELS,
    ModelUnavailableError,
    ModelRegistry,
)
from cabinpulse.models.trees import NODE_COLUMNS
from cabinpulse.operators.requests import parse_and_validate_requests
from cabinpulse.plans import serving, splitting, training
from cabinpulse.schema import FEATURES, SCORE_REQUESTS, SURVEY_INTAKE
from cabinpulse.sizing import TooLargeError
from tests.support import (
    MODEL_INPUTS,
    NAN,
    append_parquet_file,
    assert_same_rows,
    collect_records,
    make_request_body,
    make_survey,
)

VALID_BODY = make_request_body()

# Synthetic request bodies, many intentionally invalid, paired with their expected violations.
VALIDATION_CASES = [
    (VALID_BODY, ""),
    (f" \n{VALID_BODY}\t", ""),
    (
        make_request_body(
            {"Age": "35", "Flight Distance": " 800 ", "arrival_delay_log": "0.50"}
        ),
        "",
    ),
    (
        make_request_body(
            {
                "Age": 120.0,
                "Flight Distance": 1,
                "arrival_delay_log": 10,
                "departure_delay_log": 1e-7,
            }
        ),
        "",
    ),
    (
        make_request_body(
            {
                "booking": {"Age": 0, "legs": [1, {"Class": None}]},
                "note": 'a "quoted" ] ' * 5000,
            }
        ),
        "",
    ),
    (make_request_body({"flight_distance": 900}, without=["Flight Distance"]), ""),
    (make_request_body({"flight_distance": -1}), ""),
    ('{"Age": 0, ' + VALID_BODY[1:], ""),
    (VALID_BODY.replace("Male", "\\u004dale"), ""),
    (
        make_request_body({"Flight Distance": None, "flight_distance": 900}),
        "flight_distance",
    ),
    *[
        (make_request_body({"Age": age}), "age")
        for age in (0, 121, 35.5, "35.5", "forty", "", "35d", True, [35], None)
    ],
    *[
        (make_request_body({"arrival_delay_log": x}), "arrival_delay_log")
        for x in (-0.1, 10.1, "NaN", "Infinity", "1,5")
    ],
    *[
        (make_request_body({"Gender": gender}), "gender")
        for gender in ("male", "Male ", ["Male"], 1)
    ],
    (
        make_request_body({"age": 35, "Class": "First"}, without=["Age"]),
        "age,travel_class",
    ),
    ("{}", ",".join(FEATURES)),
    *[
        (body, "body")
        for body in (
            None,
            "",
            "null",
            "35",
            f"[{VALID_BODY}]",
            VALID_BODY[:-1],
            VALID_BODY.replace('"', "'"),
        )
    ],
    *[
        (VALID_BODY + suffix, "body")
        for suffix in (" x", "}", "]", "] [", "," + VALID_BODY, VALID_BODY)
    ],
    (VALID_BODY[:-1] + ",}", "body"),
    (make_request_body({"extra": NAN}), "body"),
]

# Two trees: the first splits on encoded gender and then on age; the second is a single leaf.
NODES = [
    (0, 0, "gender", 0.5, 1, 2, 0.5),
    (0, 1, None, 0.0, -1, -1, 0.0),
    (0, 2, "age", 35.0, 3, 4, 0.5),
    (0, 3, None, 0.0, -1, -1, 1.0),
    (0, 4, None, 0.0, -1, -1, 0.5),
    (1, 0, None, 0.0, -1, -1, 0.5),
]
CATEGORY_CODES = [
    {"feature": "gender", "category": category, "code": code}
    for code, category in enumerate(["Female", "Male", "None"])
]


def add_saved_model(data_dir, model_id, day, nodes=NODES, **overrides):
    metadata = {
        "model_id": model_id,
        "saved_at": datetime(2025, 1, day),
        "readable": True,
        "category_codes": CATEGORY_CODES,
    }
    append_parquet_file(data_dir, "saved_models", [metadata | overrides], SAVED_MODELS)
    append_parquet_file(
        data_dir,
        "forest_nodes",
        [dict(zip(FOREST_NODES.names, (model_id, *node))) for node in nodes],
        FOREST_NODES,
    )


def add_requests(data_dir, *days_and_bodies):
    rows = [
        {"request_id": request_id, "received_at": datetime(2025, 1, day), "body": body}
        for request_id, (day, body) in enumerate(days_and_bodies)
    ]
    append_parquet_file(data_dir, "score_requests", rows * 2, SCORE_REQUESTS)


def test_validation_reports_invalid_fields(spark):
    validated_rows = parse_and_validate_requests(
        spark.createDataFrame(VALIDATION_CASES, "body string, expected string")
    ).collect()
    assert [row["violations"] for row in validated_rows] == [
        row["expected"] for row in validated_rows
    ]
    assert [validated_rows[2][name] for name in FEATURES] == [
        "Male",
        35,
        "Returning",
        "Personal",
        "Economy",
        800,
        0.5,
        0.0,
    ]


def is_json_object(body):
    try:
        return isinstance(json.loads(body), dict)
    except ValueError:
        return False


def test_malformed_body_detection_matches_stdlib_json(spark):
    # Truncate a synthetic body, delete one character and insert one character at every position.
    base_body = make_request_body(
        {"note": "a\\b\u00e9", "legs": [1.5e-7, {"x": None}, True]}
    )
    bodies = set()
    for position in range(len(base_body) + 1):
        prefix, suffix = base_body[:position], base_body[position:]
        bodies |= {
            prefix,
            suffix,
            prefix + suffix[1:],
            *(prefix + char + suffix for char in "{}[],:\"'\\/#0.-+e \t\n\0\u00a0"),
        }
    validated_df = parse_and_validate_requests(
        spark.createDataFrame(
            [(body, body) for body in bodies], "body string, sent string"
        )
    )
    malformed = {
        row["sent"] for row in validated_df.filter("violations = 'body'").collect()
    }
    assert malformed ^ {body for body in bodies if not is_json_object(body)} == set()


def test_saved_forest_encodes_categories_and_routes_numeric_nulls_to_right_child(
    spark, tmp_path
):
    add_saved_model(tmp_path, 1, day=1)
    expected = [
        ("Male", 35, 0.75),
        ("Male", 36, 0.5),
        ("Male", None, 0.5),
        (None, 1, 0.75),
        ("Unseen", 1, 0.25),
    ]
    df = spark.createDataFrame([row[:2] for row in expected], "gender string, age int")
    assert (
        ModelRegistry(spark, str(tmp_path)).load_newest().score(df).collect()
        == expected
    )


@pytest.mark.parametrize(
    ("changes", "answer"),
    [
        ({"model_name": ""}, ("scored", 1, "automl")),
        ({"readable": False}, ("model_missing", None, None)),
        ({"features": ["age", "seat_comfort"]}, ("failed", None, None)),
        ({"nodes": []}, ("failed", None, None)),
        ({"nodes": NODES[:3]}, ("failed", None, None)),
        ({"nodes": [(0, 0, "age", 1.0, 0, 0, 0.5)]}, ("failed", None, None)),
    ],
)
def test_scoring_uses_only_latest_model_version(
    spark, tmp_path, workspace, changes, answer
):
    add_saved_model(tmp_path, 1, day=1, model_name="older")
    add_saved_model(tmp_path, 2, day=1, **changes)
    add_requests(tmp_path, (2, VALID_BODY), (2, "{"))
    responses_df = serving.score_requests_job(spark, str(tmp_path), workspace.root)
    assert sorted(responses_df.collect()) == [(0, *answer), (1, "invalid", None, None)]
    assert workspace.read(scoring.QUARANTINE).select(
        "request_id", "body", "violations"
    ).collect() == [(1, "{", "body")]


def test_service_responds_when_registry_is_missing_or_corrupt(
    spark, tmp_path, workspace
):
    add_requests(tmp_path, (2, VALID_BODY))
    assert serving.model_info(spark, str(tmp_path), workspace.root).collect() == []
    assert workspace.read_report("model_info") == {"loaded": False}
    assert serving.score_with_model_of_the_time(spark, str(tmp_path)).first() == (
        0,
        None,
        "model_missing",
        None,
        None,
    )
    with pytest.raises(ModelUnavailableError):
        ModelRegistry(spark, str(tmp_path)).load_newest()

    # Simulate a corrupt Parquet file.
    Path(tmp_path, "saved_models.parquet").write_text("no Parquet")
    assert (
        serving.score_requests_job(spark, str(tmp_path)).first()["status"]
        == "model_missing"
    )


def test_replay_uses_model_version_as_of_request_time(spark, tmp_path, both_plans):
    add_saved_model(tmp_path, 7, day=2)
    add_saved_model(tmp_path, 3, day=4, readable=False)
    add_saved_model(tmp_path, 5, day=6, category_codes=[])
    append_parquet_file(
        tmp_path,
        "forest_codes",
        pa.Table.from_pylist([code | {"model_id": 5} for code in CATEGORY_CODES]),
    )
    add_requests(
        tmp_path,
        (1, VALID_BODY),
        (2, VALID_BODY),
        (3, None),
        (4, VALID_BODY),
        (6, VALID_BODY),
    )
    assert sorted(
        serving.score_with_model_of_the_time(spark, str(tmp_path)).collect()
    ) == [
        (0, None, "model_missing", None, None),
        (1, 7, "scored", 0.75, 1),
        (2, 7, "invalid", None, None),
        (3, 3, "model_missing", None, None),
        (4, 5, "scored", 0.75, 1),
    ]


def test_batched_model_loading_does_not_change_replay_or_comparison(
    spark, small_data, monkeypatch
):
    queries = (serving.score_with_model_of_the_time, serving.compare_saved_models)
    baseline_results = [query(spark, small_data).toArrow() for query in queries]
    monkeypatch.setattr(registry, "_SAVES_PER_GROUP", 3)
    for query, expected in zip(queries, baseline_results):
        assert_same_rows(query(spark, small_data), expected)


def test_job_fails_on_oversized_model_or_storage_error(spark, tmp_path, monkeypatch):
    add_saved_model(tmp_path, 1, day=1)
    add_requests(tmp_path, (2, VALID_BODY))
    monkeypatch.setattr(registry, "MAX_NODES", 3)
    with pytest.raises(TooLargeError):
        serving.score_requests_job(spark, str(tmp_path))
    monkeypatch.setattr(
        ModelRegistry,
        "load",
        lambda *_: spark.sql("SELECT raise_error('connection reset')").collect(),
    )
    with pytest.raises(PySparkException, match="connection reset"):
        serving.score_requests_job(spark, str(tmp_path))


def test_interrupted_save_keeps_previous_model_active(
    spark, tmp_path, monkeypatch, both_plans
):
    model_registry = ModelRegistry(spark, str(tmp_path))
    df = spark.createDataFrame([("Male", 35)], "gender string, age int")
    nodes = pa.Table.from_pylist([dict(zip(NODE_COLUMNS, node)) for node in NODES])
    model_registry.add_forest(
        "old",
        nodes,
        spark.createDataFrame(CATEGORY_CODES),
        ["gender", "age"],
        "satisfaction",
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ModelRegistry, "_add", lambda *_: 1 / 0)
        model_registry.add_forest(
            "new",
            nodes.slice(5),
            spark.createDataFrame(CATEGORY_CODES[:1]),
            ["gender"],
            "satisfaction",
        )
    assert (
        model_registry.newest_save()["model_name"] == "old"
        and model_registry.load_newest().score(df).first().probability == 0.75
    )

    deliveries = [
        make_survey(1, gender=gender) for gender in ("Male", "male", "male", None)
    ]
    append_parquet_file(tmp_path, "survey_intake", deliveries, SURVEY_INTAKE)
    unseen_df = splitting.unseen_categories(spark, str(tmp_path)).filter(
        "feature = 'gender'"
    )
    assert unseen_df.collect() == [("gender", "male", 2, 0.5, None)]


def test_permutation_importance_matches_expected_accuracy_drop(
    spark, tmp_path, both_plans
):
    add_saved_model(tmp_path, 1, day=1)
    passengers = [{"age": 20, "satisfaction": 1}] * 100 + [
        {"age": 60, "satisfaction": 0}
    ] * 300
    rows = [
        {"row_id": n, "flight_distance": n, **passenger}
        for n, passenger in enumerate(passengers)
    ]
    append_parquet_file(
        tmp_path,
        "model_inputs",
        [row | {"split_name": "val", "gender": "Male"} for row in rows],
        MODEL_INPUTS,
    )
    importances = {
        row.feature: row[1:]
        for row in training.permutation_importance(spark, str(tmp_path)).collect()
    }
    assert importances.pop("age") == (
        400,
        1.0,
        pytest.approx(2 * 0.25 * 0.75, abs=400**-0.5),
    )
    assert set(importances.values()) == {(400, 1.0, 0.0)} and len(importances) == 7


def test_published_model_info_has_no_null_fields(spark, tmp_path, workspace):
    add_saved_model(tmp_path, 1, day=1, model_path="/srv/app/models/first", features=[])
    [model_info] = collect_records(
        serving.model_info(spark, str(tmp_path), workspace.root)
    )
    assert model_info["is_current"] and model_info["feature_count"] is None
    assert workspace.read_report("model_info") == {
        "loaded": True,
        "model_name": "automl",
        "model_path": "models/first",
    }
