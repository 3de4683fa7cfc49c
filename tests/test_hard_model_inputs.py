"""Tests for the training queries on sample data with synthetic labels that only full-resolution features can explain."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from cabinpulse.models.targets import detect_problem_types
from cabinpulse.plans import candidates
from cabinpulse.plans.index import QUERIES
from cabinpulse.schema import LABEL
from tests.support import (
    MODEL_INPUTS,
    accuracy,
    append_parquet_file,
    predict_majority_baseline,
    read_pandas,
    run_concurrently,
)

PREDICTION_QUERIES = (
    "bagged_forest",
    "stacked_ensemble",
    "model_training_job",
    "weighted_ensemble_fit",
    "boosted_trees_candidate",
    "extra_trees_candidate",
    "neural_net_candidate",
)


def write_model_inputs(data_dir, inputs_pdf):
    append_parquet_file(
        data_dir,
        "model_inputs",
        pa.Table.from_pandas(inputs_pdf, to_arrow_schema(MODEL_INPUTS)),
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def many_classes(spark, medium_data, tmp_path_factory):
    """Run the prediction queries on 48 imbalanced travel classes whose labels alternate in blocks of eight."""
    inputs_pdf = read_pandas(medium_data, "model_inputs")
    weights = np.repeat([1.6, 1.3, 0.9], 16)
    class_ids = np.random.default_rng(0).choice(
        48, len(inputs_pdf), p=weights / weights.sum()
    )
    inputs_pdf = inputs_pdf.assign(
        travel_class=[f"c{class_id:02}" for class_id in class_ids],
        satisfaction=class_ids // 8 % 2,
    )
    data_dir = write_model_inputs(tmp_path_factory.mktemp("classes"), inputs_pdf)
    return inputs_pdf, run_concurrently(
        lambda name: QUERIES[name](spark, data_dir).toPandas(), PREDICTION_QUERIES
    )


@pytest.mark.parametrize("name", PREDICTION_QUERIES)
def test_model_uses_all_categories_of_high_cardinality_feature(many_classes, name):
    inputs_pdf, futures = many_classes
    scored_pdf = futures[name].result()
    train_pdf = inputs_pdf.query("split_name == 'train'")
    val_pdf = inputs_pdf.query("split_name == 'val'")
    assert (
        accuracy(scored_pdf[LABEL], scored_pdf["prediction"])
        >= accuracy(val_pdf[LABEL], predict_majority_baseline(train_pdf, val_pdf))
        - 0.01
    )


def test_random_labels_cannot_be_predicted_out_of_fold(spark, small_data, tmp_path):
    inputs_pdf = read_pandas(small_data, "model_inputs")
    data_dir = write_model_inputs(
        tmp_path,
        inputs_pdf.assign(
            satisfaction=np.random.default_rng(2).integers(0, 2, len(inputs_pdf))
        ),
    )
    scored_pdf = (
        candidates.bagged_forest(spark, data_dir)
        .where("split_name = 'train'")
        .toPandas()
    )
    assert accuracy(scored_pdf[LABEL], scored_pdf["prediction"]) < 0.57


def test_problem_types_are_inferred_from_column_values(spark):
    column_cases = {
        "one": ("if(id < 5, double('inf'), if(id < 9, -0D, 0D))", 95, 1, None),
        "none": ("double('NaN')", 0, 0, None),
        "two": ("if(id < 3, '', 'x')", 100, 2, "binary"),
        "texts": ("string(id)", 100, 100, "multiclass"),
        "ten": ("double(id % 10)", 100, 10, "multiclass"),
        "eleven": ("id % 11", 100, 11, "regression"),
        "halves": ("id % 3 / 2", 100, 3, "regression"),
    }
    df = spark.range(100).selectExpr(
        *[f"{case[0]} AS `{name}`" for name, case in column_cases.items()]
    )
    actual = {row[0]: row[1:] for row in detect_problem_types(df, df.columns).collect()}
    assert actual == {name: case[1:] for name, case in column_cases.items()}
