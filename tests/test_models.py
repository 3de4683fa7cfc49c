"""Tests that evaluate fitted models on held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cabinpulse.config import ForestParams, SearchParams
from cabinpulse.models import families
from cabinpulse.models.baseline import fit_forest
from cabinpulse.models.forest import ForestWithCodeTable
from cabinpulse.models.predictor import Predictor
from cabinpulse.models.registry import ModelRegistry
from cabinpulse.models.targets import Target
from cabinpulse.models.training_set import training_set
from cabinpulse.plans import candidates
from cabinpulse.schema import LABEL, NUMERIC_FEATURES
from tests.support import (
    accuracy,
    assert_same_rows,
    f1,
    predict_majority_baseline,
    read_pandas,
)

PREDICTION_QUERIES = (
    "model_training_job",
    "boosted_trees_candidate",
    "extra_trees_candidate",
    "neural_net_candidate",
    "stacked_ensemble",
)


@pytest.fixture(scope="module")
def train(medium_data):
    return (
        read_pandas(medium_data, "model_inputs")
        .query("split_name == 'train'")
        .set_index("row_id")
    )


@pytest.fixture(scope="module")
def val(medium_data, train):
    val_pdf = (
        read_pandas(medium_data, "model_inputs")
        .query("split_name == 'val'")
        .set_index("row_id")
        .sort_index()
    )
    return val_pdf.assign(rule=predict_majority_baseline(train, val_pdf))


@pytest.fixture
def puzzle(spark):
    """Build a feature interaction: the label is 1 for high or NaN ``x`` in one group, and for low ``x`` in the others."""
    features_df = spark.range(3000).selectExpr(
        "id AS row_id",
        "nullif(string(id % 3), '2') AS `the group`",
        "if(id % 13 = 0, double('NaN'), id % 100) AS x",
    )
    return features_df.selectExpr(
        "*", "int((x >= 50) = (`the group` <=> '1')) AS answer"
    )


def validate_predictions(scored_df, val_pdf):
    scored_pdf = scored_df.toPandas().set_index("row_id").sort_index()
    assert scored_pdf[LABEL].equals(val_pdf[LABEL])
    assert (
        scored_pdf["probability"].between(0, 1).all()
        and (scored_pdf["prediction"] == (scored_pdf["probability"] > 0.5)).all()
    )
    assert accuracy(scored_pdf[LABEL], scored_pdf["prediction"]) >= accuracy(
        val_pdf[LABEL], val_pdf["rule"]
    )
    return scored_pdf


def test_logistic_regression_matches_reference_newton_fit(
    spark, medium_data, train, val
):
    def build_design_matrix(pdf):
        indicators = [
            pdf.gender == "Male",
            pdf.customer_type == "Returning",
            pdf.type_of_travel == "Personal",
        ]
        indicators += [
            pdf.travel_class == "Economy",
            pdf.travel_class == "Economy Plus",
        ]
        return np.column_stack(
            [np.ones(len(pdf)), pdf[list(NUMERIC_FEATURES)], *indicators]
        )

    train = train.dropna(subset=NUMERIC_FEATURES)
    val = val.dropna(subset=NUMERIC_FEATURES)
    x = build_design_matrix(train)
    weights = np.zeros(10)
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve((x.T * p * (1 - p)) @ x, x.T @ (train[LABEL] - p))
    scored_pdf = (
        candidates.logistic_candidate(spark, medium_data)
        .toPandas()
        .sort_values("row_id")
    )
    assert scored_pdf["probability"].to_numpy() == pytest.approx(
        1 / (1 + np.exp(-build_design_matrix(val) @ weights)), abs=1e-9
    )


def test_forest_learns_from_missing_values_regardless_of_partitioning(puzzle):
    params = ForestParams(n_trees=6, max_depth=4)
    fitted = fit_forest(puzzle, ["the group", "x"], "answer", params)
    forest = ForestWithCodeTable.from_nodes(*fitted)
    assert dict(fitted.codes.select("category", "code").collect()) == {
        "0": 0,
        "1": 1,
        "None": 2,
    }
    assert len(forest.forest.trees.roots) == 6 and forest.forest.trees.depth <= 4
    assert forest.score(puzzle).where("int(probability > 0.5) != answer").count() < 60
    refitted_forest = ForestWithCodeTable.from_nodes(
        *fit_forest(puzzle.repartition(3), ["the group", "x"], "answer", params)
    )
    assert_same_rows(refitted_forest.score(puzzle), forest.score(puzzle))


def test_reloaded_forest_matches_original_regardless_of_code_table_storage(
    spark, puzzle, tmp_path, both_plans
):
    fitted = fit_forest(
        puzzle, ["the group", "x"], "answer", ForestParams(n_trees=3, max_depth=3)
    )
    ModelRegistry(spark, str(tmp_path)).add_forest(
        "trial", *fitted, ["the group", "x"], "answer"
    )
    df = puzzle.replace("0", "unseen", "the group")
    reloaded = ModelRegistry(spark, str(tmp_path)).load_newest()
    assert_same_rows(
        reloaded.score(df), ForestWithCodeTable.from_nodes(*fitted).score(df)
    )


def test_forest_respects_min_rows_to_split(puzzle):
    nodes, _ = fit_forest(
        puzzle, ["x"], "answer", ForestParams(n_trees=3, min_rows_to_split=5000)
    )
    assert nodes["left_no"].to_pylist() == [-1] * 3


@pytest.mark.parametrize("family", families.MODEL_FAMILIES)
def test_every_model_family_handles_single_class_in_session_with_observation(
    puzzle, family
):
    puzzle.observe(Observation(), count("*")).collect()
    single_class_df = puzzle.where("answer = 0 AND row_id < 200")
    with training_set(
        single_class_df, ["the group", "x"], Target("answer"), 1, SearchParams()
    ) as train_set:
        predictor = Predictor(
            family, train_set.space, families.MODEL_FAMILIES[family].fit(train_set)
        )
    assert predictor.score(puzzle).agg(F.max("probability")).first()[0] < 0.5
