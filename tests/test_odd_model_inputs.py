"""Tests for the training queries on synthetic edge cases, and on a copy with flipped validation labels and added test rows."""

from functools import partial

import numpy as np
import pytest

from cabinpulse.config import ForestParams
from cabinpulse.plans import candidates, training
from cabinpulse.schema import FEATURES, LABEL
from tests.support import (
    MODEL_INPUTS,
    NAN,
    accuracy,
    append_parquet_file,
    run_concurrently,
)

TRAINERS = {
    "forest": partial(training.model_training_job, params=ForestParams(n_trees=10)),
    "boosted_trees": candidates.boosted_trees_candidate,
    "extra_trees": candidates.extra_trees_candidate,
    "neural_net": candidates.neural_net_candidate,
    "blend": candidates.weighted_ensemble_fit,
}
N_ROWS = 900
EDGE_CASES = [
    dict.fromkeys(FEATURES),
    {"gender": "", "age": 2**31 - 1},
    {"gender": "x" * 50_000, "flight_distance": -1},
    {"arrival_delay_log": NAN, "departure_delay_log": float("inf")},
]


def make_passengers():
    """Yield passenger rows in which business travellers and those under 30 are satisfied.

    Every tenth row is an edge case, and the First travel class appears only in the validation split.
    """
    rng = np.random.default_rng(2)
    for row_id in range(N_ROWS):
        split_name = ("train", "train", "val")[row_id % 3]
        age = int(rng.integers(7, 85))
        travel_type = str(rng.choice(["Business", "Personal"]))
        travel_class = "First" if row_id % 30 == 2 else "Economy"
        features = (
            "Male",
            age,
            "Returning",
            travel_type,
            travel_class,
            int(rng.integers(50, 4000)),
            rng.random(),
            0.0,
        )
        row = dict(
            zip(
                MODEL_INPUTS.names,
                (
                    row_id,
                    split_name,
                    *features,
                    int(travel_type == "Business" or age < 30),
                ),
            )
        )
        yield row | (
            EDGE_CASES[row_id // 10 % len(EDGE_CASES)] if row_id % 10 == 0 else {}
        )


@pytest.fixture(scope="module")
def predictions(spark, tmp_path_factory):
    rows = list(make_passengers())
    relabelled_rows = [
        row | {LABEL: 1 - row[LABEL]} if row["split_name"] == "val" else row
        for row in rows
    ]
    test_rows = [
        row
        | {"row_id": -1 - row["row_id"], "split_name": "test", "age": 3, "gender": "A"}
        for row in rows
    ]
    data_dirs = [str(tmp_path_factory.mktemp("inputs")) for _ in range(2)]
    for data_dir, records in zip(data_dirs, (rows, relabelled_rows + test_rows)):
        append_parquet_file(data_dir, "model_inputs", records, MODEL_INPUTS)
    return run_concurrently(
        lambda name: [
            TRAINERS[name](spark, data_dir).sort("row_id").toPandas()
            for data_dir in data_dirs
        ],
        TRAINERS,
    )


@pytest.mark.parametrize("name", TRAINERS)
def test_model_scores_every_validation_row_and_learns_label_rule(predictions, name):
    scored_pdf, _ = predictions[name].result()
    assert (
        scored_pdf["row_id"].tolist() == list(range(2, N_ROWS, 3))
        and scored_pdf["probability"].between(0, 1).all()
    )
    assert accuracy(scored_pdf[LABEL], scored_pdf["prediction"]) > 0.9


@pytest.mark.parametrize("name", TRAINERS)
def test_validation_and_test_rows_do_not_leak_into_training(predictions, name):
    original_pdf, modified_holdout_pdf = predictions[name].result()
    assert (
        original_pdf["probability"].tolist()
        == modified_holdout_pdf["probability"].tolist()
    )
