"""Tests for tree scoring, where rows with identical feature bins are scored only once. All data is synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf

from cabinpulse.config import SearchParams
from cabinpulse.jobs import scoring
from cabinpulse.models import families
from cabinpulse.models.features import FeatureSpace
from cabinpulse.models.predictor import Predictor
from cabinpulse.models.targets import Target
from cabinpulse.models.training_set import training_set
from cabinpulse.operators.metrics import METRICS
from cabinpulse.sources.tables import read_table


class BinContiguityModel:
    """Stub model that predicts 1 if rows with identical bins are contiguous within the batch, and 0 otherwise."""

    def score(self, df, output_column):
        @arrow_udf("double")
        def is_contiguous(bins: pa.Array) -> pa.Array:
            bin_keys = list(map(tuple, bins.to_pylist()))
            n_runs = sum(
                key != previous_key
                for key, previous_key in zip(bin_keys, [None, *bin_keys])
            )
            return pa.array(np.full(len(bin_keys), float(n_runs == len(set(bin_keys)))))

        return df.withColumn(output_column, is_contiguous("bins"))


@pytest.fixture
def rows(spark):
    columns = (
        "id AS row_id",
        "string(id % 3) AS kind",
        "id % 7 AS x",
        "int(id % 7 > id % 3 + id % 5) AS y",
    )
    return spark.range(420, numPartitions=2).selectExpr(*columns)


def test_surveys_are_grouped_by_bins_before_scoring(spark, small_data, workspace):
    surveys_df = read_table(spark, small_data, "surveys")
    predictor = Predictor(
        "gathered",
        FeatureSpace.fit(surveys_df, ["gender", "age"], 4),
        BinContiguityModel(),
    )
    assert {
        row.probability
        for row in scoring.score_surveys(surveys_df, predictor, workspace).collect()
    } == {1}


@pytest.mark.parametrize("fit", [families.forest, families.extra_trees])
def test_grouping_by_bins_does_not_change_predictions(rows, beyond_mllib, fit):
    with training_set(rows, ["kind", "x"], Target("y"), 1, SearchParams()) as training:
        model = fit(training, n_trees=3, max_depth=3)
    expected = sorted(Predictor("trees", training.space, model).score(rows).collect())
    assert (
        sorted(
            Predictor("trees", training.space, model, moves_rows=True)
            .score(rows)
            .collect()
        )
        == expected
    )
    assert len({row.probability for row in expected}) > 2
