"""Tests for evaluation metrics and greedy ensemble selection."""

import numpy as np
import pytest
from pyspark.sql.functions import count

from cabinpulse.operators import metrics
from cabinpulse.operators.blending import run_forward_selection
from cabinpulse.plans.holdout import greedy_ensemble_selection
from tests.support import f1, read_pandas


def cases(spark, pairs):
    return spark.createDataFrame(pairs, "label int, estimate double")


def test_score_at_threshold_predicts_zero_and_f1_without_positives_is_zero(spark):
    assert metrics.report_at_half(
        cases(spark, [(0, 0.5), (0, None)]), []
    ).collect() == [(1, 0, 0, 0, 1, 1.0, 0.0)]
    assert metrics.report_at_half(cases(spark, []), []).collect() == [
        (0, 0, 0, 0, 0, None, 0.0)
    ]


def test_roc_auc_counts_ties_as_half_and_requires_both_classes(spark):
    assert (
        metrics.METRICS["roc_auc"].score(
            cases(spark, [(1, 0.9), (1, 0.4), (0, 0.4), (0, 0.1)])
        )
        == 0.875
    )
    assert metrics.METRICS["roc_auc"].score(cases(spark, [(1, 0.9), (1, 0.4)])) is None


@pytest.mark.parametrize("name", metrics.METRICS)
def test_weighted_rows_score_the_same_as_repeated_rows(spark, name):
    repeated_df = spark.range(200).selectExpr(
        "int(id % 3 = 0) AS label", "id * id % 11 / 10 AS estimate"
    )
    weighted_df = repeated_df.groupBy("label", "estimate").agg(
        count("*").alias("weight")
    )
    assert metrics.METRICS[name].score(weighted_df) == pytest.approx(
        metrics.METRICS[name].score(repeated_df)
    )


def test_greedy_selection_matches_pandas_reference(spark, medium_data, workspace):
    holdout_pdf = read_pandas(medium_data, "holdout_scores").drop_duplicates().dropna()
    model_columns, probability_sum, selected, scores = (
        sorted(holdout_pdf.filter(like="p_")),
        0,
        [],
        [],
    )
    for size in range(1, 26):
        candidate_scores = [
            f1(
                holdout_pdf["satisfaction"],
                ((probability_sum + holdout_pdf[name]) / size > 0.5).astype(int),
            )
            for name in model_columns
        ]
        selected.append(model_columns[np.argmax(candidate_scores)])
        scores.append(max(candidate_scores))
        probability_sum = probability_sum + holdout_pdf[selected[-1]]

    best_size = np.argmax(scores) + 1
    assert sorted(
        greedy_ensemble_selection(spark, medium_data, workspace.root).collect()
    ) == [
        (size, name, score, selected[:size].count(name) / size, size == best_size)
        for size, (name, score) in enumerate(zip(selected, scores), 1)
    ]
    assert workspace.read_report("ensemble_weights") == {
        name: selected[:best_size].count(name) / best_size for name in model_columns
    }


def test_ensemble_weights_cancel_opposite_errors(spark):
    df = spark.range(20).selectExpr(
        "double(id) AS label", "1 AS weight", "id + 1D AS high", "id - 3D AS low"
    )
    selection = run_forward_selection(
        df, ["high", "low"], metrics.METRICS["mean_squared_error"], n_picks=6
    )
    assert selection.weights() == {"high": 0.75, "low": 0.25}
