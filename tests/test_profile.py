"""Tests for column profiling edge cases and the error bounds of approximate statistics."""

import pytest

from cabinpulse.operators import profile
from cabinpulse.operators.drift import compute_drift_scores
from cabinpulse.operators.segments import compute_label_correlations
from cabinpulse.plans import profiling
from tests.support import NAN, read_pandas, collect_records


def test_profiles_single_value_and_all_missing_columns(spark):
    df = spark.createDataFrame(
        [(5.0, NAN), (None, None)], "one double, `no value` double"
    )
    assert sorted(profile.describe(df, df.columns).collect()) == [
        ("no value", 2, 0, *[None] * 7),
        ("one", 2, 1, 5.0, None, *[5.0] * 5),
    ]
    assert sorted(profile.approx_describe(df, df.columns).collect()) == [
        ("no value", 0, *[None] * 6),
        ("one", 1, *[5.0] * 6),
    ]
    assert profile.compute_histograms(df, df.columns).collect() == [
        ("one", 1, "value", 5.0, 5.0, 1)
    ]


def test_mean_and_std_are_numerically_stable_for_large_values(spark):
    df = spark.range(1000).selectExpr(
        "1e9 + id % 7 AS far", "pow(-1.03, id) AS wide", "0.1D AS flat"
    )
    pdf = df.toPandas()
    for row in profile.describe(df, df.columns).collect():
        values = pdf[row.column_name]
        assert (row["mean"], row["std"]) == pytest.approx(
            (values.mean(), values.std()), rel=1e-7
        )


def test_missing_table_returns_empty_profile_and_logs_message(spark, tmp_path, caplog):
    assert profiling.profile_job(spark, str(tmp_path)).collect() == []
    assert "No table at" in caplog.text


def test_histogram_bins_are_right_closed_and_include_empty_bins(spark):
    df = spark.range(51).selectExpr(
        "if(id = 50, 300, id) AS many", "least(id, 49) AS few"
    )
    histograms_pdf = (
        profile.compute_histograms(df, df.columns).toPandas().sort_values("position")
    )
    assert histograms_pdf.query("column_name == 'many'")["n_rows"].tolist() == [
        11,
        10,
        10,
        10,
        9,
        *[0] * 24,
        1,
    ]
    assert (
        histograms_pdf.query("column_name == 'few'")["kind"].tolist() == ["value"] * 50
    )


def test_distinct_counts_preserve_64_bit_id_precision(spark):
    df = spark.createDataFrame([(2**62, ""), (2**62 + 1, None)], "id long, text string")
    assert sorted(profile.count_missing_and_distinct(df).collect()) == [
        ("id", 2, 0, False, 2),
        ("text", 2, 1, True, 1),
    ]
    assert sorted(profile.approx_distinct(df).collect()) == [
        ("id", 2, 2),
        ("text", 1, 1),
    ]


def test_correlation_is_null_for_constant_column(spark):
    df = spark.range(10).selectExpr("0.1D AS flat", "id % 2 AS satisfaction")
    assert compute_label_correlations(df, ["flat"]).first()["correlation"] is None


def test_drift_score_is_one_for_identical_data_and_zero_for_disjoint_data(spark):
    reference_df = spark.range(50).selectExpr("id AS number", "string(id % 3) AS text")
    current_df = reference_df.selectExpr("*", "'same' AS week").union(
        reference_df.selectExpr("number + 99", "'new'", "'moved'")
    )
    scores = (
        compute_drift_scores(reference_df, current_df, "week", ["number"], ["text"])
        .select("week", "score")
        .collect()
    )
    assert [score for _, score in sorted(scores)] == pytest.approx([0, 0, 1, 1])


def test_approximate_quartiles_are_within_rank_error_bound(spark, medium_data):
    surveys_pdf = read_pandas(medium_data, "surveys")
    column_stats = collect_records(profiling.approx_describe(spark, medium_data))
    assert len(column_stats) == 19
    for row in column_stats:
        values = surveys_pdf[row["column_name"]].dropna()
        assert (row["n_values"], row["min_value"], row["max_value"]) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row["mean"] == pytest.approx(values.mean())
        for name, quantile in {"q25": 0.25, "q50": 0.5, "q75": 0.75}.items():
            assert (
                (values < row[name]).mean() - 0.001
                <= quantile
                <= (values <= row[name]).mean() + 0.001
            )


def test_approximate_distinct_counts_are_within_tolerance(spark, medium_data):
    surveys_pdf = read_pandas(medium_data, "surveys")
    estimates = profiling.approx_distinct_counts(spark, medium_data).collect()
    assert len(estimates) == 24
    for column, n_values, estimate in estimates:
        assert n_values == surveys_pdf[column].count()
        assert estimate == pytest.approx(surveys_pdf[column].nunique(), rel=0.03, abs=1)
