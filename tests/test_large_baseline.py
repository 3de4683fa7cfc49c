"""Tests for the baseline forest on tables too large for row-level MLlib training. All labels are synthetic."""

import pytest

from cabinpulse.config import ForestParams
from cabinpulse.models.baseline import fit_forest
from cabinpulse.models.registry import ModelRegistry

pytestmark = pytest.mark.usefixtures("beyond_mllib")


@pytest.fixture
def rows(spark):
    features_df = spark.range(3000).selectExpr(
        "nullif(string(id % 3), '2') AS kind", "nullif(id % 11, 4) * 10 AS x"
    )
    return features_df.selectExpr(
        "*", "int(coalesce(x > 50 AND kind <=> '1' OR x = 20, false)) AS y"
    )


def test_split_thresholds_are_stored_in_feature_units_regardless_of_partitioning(
    spark, rows, tmp_path
):
    fitted = fit_forest(rows, ["kind", "x"], "y")
    assert len(fitted.nodes["tree_no"].unique()) == 100
    assert fit_forest(rows.repartition(3), ["kind", "x"], "y").nodes == fitted.nodes
    registry = ModelRegistry(spark, str(tmp_path))
    registry.add_forest("trial", *fitted, ["kind", "x"], "y")
    assert registry.load_newest().score(rows).filter("probability != y").count() == 0


@pytest.mark.parametrize(
    "changes, n_nodes", [({"min_rows_to_split": 5000}, 3), ({"max_depth": 1}, 9)]
)
def test_forest_respects_min_rows_to_split_and_max_depth(rows, changes, n_nodes):
    assert (
        fit_forest(rows, ["x"], "y", ForestParams(n_trees=3, **changes)).nodes.num_rows
        == n_nodes
    )
