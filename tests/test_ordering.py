"""Tests comparing running totals, as-of joins and exact quantiles with pandas and NumPy under both query plans."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc

from cabinpulse.operators.ordering import (
    as_of_join,
    get_latest_per_key,
    with_running_totals,
)
from cabinpulse.operators.quantiles import (
    exact_median,
    exact_quantiles,
    exact_quartiles,
    bucketed_quantiles,
)
from tests.support import NAN, assert_same_rows


def test_running_totals_with_skewed_and_null_keys(spark, both_plans):
    df = spark.range(900).selectExpr(
        "id", "if(id % 3 = 0, 'hot', string(nullif(id % 7, 0))) AS k"
    )
    totals_pdf = with_running_totals(
        df.withColumn("n", col("id") % 5), ["k"], [desc("id")], ["n"]
    ).toPandas()
    totals_pdf = totals_pdf.sort_values("id", ascending=False)
    groups = totals_pdf.groupby("k", dropna=False)["n"]
    assert len(totals_pdf) == 900
    assert totals_pdf["n_upto"].tolist() == groups.cumsum().tolist()
    assert totals_pdf["n_total"].tolist() == groups.transform("sum").tolist()


def test_as_of_join_matches_latest_entry_and_breaks_ties_by_greatest_value(
    spark, both_plans
):
    history = [
        (time, entry) for time in range(10, 300, 17) for entry in (time, time + 1000)
    ]
    history_df = spark.createDataFrame(
        [*history, (None, 5000)], "time long, entry long"
    )
    matched_df = as_of_join(
        spark.range(300).toDF("time"), history_df, "time", "match"
    ).select("time", "match.entry")
    expected = {
        time: max((pair for pair in history if pair[0] <= time), default=(0, None))[1]
        for time in range(300)
    }
    assert dict(matched_df.collect()) == expected


def test_latest_per_key_treats_null_as_oldest(spark):
    df = spark.createDataFrame(
        [(1, None, 9), (1, 5, 1), (1, 5, 2), (2, None, 3)], "key int, time int, id int"
    )
    assert sorted(get_latest_per_key(df, "key", ["time", "id"]).collect()) == [
        (1, 5, 2),
        (2, None, 3),
    ]


def test_exact_quantiles_of_edge_case_distributions(spark, both_plans):
    rng = np.random.default_rng(3)
    samples = {
        "signed": rng.normal(size=501),
        "mostly_zero": np.where(rng.random(400) < 0.6, 0, rng.exponential(30, 400)),
        "one_bucket": 1e15 + rng.permutation(700).astype(float),
        "vast": 10.0 ** rng.uniform(-300, 300, 200),
        "single": np.array([7.0]),
    }
    samples_pdf = pd.concat(
        pd.DataFrame({"k": name, "value": values}) for name, values in samples.items()
    )
    quantiles_pdf = (
        exact_quantiles(spark.createDataFrame(samples_pdf), ["k"], 20)
        .toPandas()
        .sort_values("knot")
    )
    for name, values in samples.items():
        expected = np.quantile(values, np.arange(1, 20) / 20)
        assert quantiles_pdf[quantiles_pdf["k"] == name][
            "knot_value"
        ].tolist() == pytest.approx(expected, rel=1e-12, abs=1e-300)
    assert (
        quantiles_pdf.query("k == 'one_bucket' and knot == 10")["knot_value"].item()
        == 1e15 + 349.5
    )


def test_quartiles_interpolate_and_ignore_missing_values(spark):
    values_df = spark.createDataFrame(
        [(1.0,), (2.0,), (3.0,), (10.0,), (NAN,), (None,)], "value double"
    )
    assert exact_quartiles(values_df, []).collect() == [(1.75, 2.5, 4.75)]
    assert exact_median(values_df.where("value IS NULL"), "value") is None


def test_median_supports_frequency_weights(spark):
    counts_df = spark.createDataFrame(
        [(1.0, 3_000_000_000), (4.0, 3_000_000_000)], "delay double, n long"
    )
    assert exact_median(counts_df, "delay", weight="n") == 2.5


def test_bucketed_quantiles_are_within_tolerance_and_independent_of_partitioning(spark):
    values_df = spark.range(1, 100_001).selectExpr("id AS value")
    quantiles_df = bucketed_quantiles(values_df, [], 4)
    assert [value for _, value in sorted(quantiles_df.collect())] == pytest.approx(
        [25_000, 50_000, 75_000], rel=0.002
    )
    assert_same_rows(quantiles_df, bucketed_quantiles(values_df.repartition(7), [], 4))
