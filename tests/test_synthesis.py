"""Tests for the Gaussian copula, its marginal distributions and synthetic data quality scores."""

from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, current_date, lit

from cabinpulse.functions.normal import normal_quantile
from cabinpulse.functions.times import numeric_to_type, temporal_to_numeric
from cabinpulse.jobs.synthetic import Preview
from cabinpulse.operators.reshape import value_counts
from cabinpulse.plans import synthesis, synthesis_sql
from cabinpulse.schema import DOUBLE, LABEL, MEASURES, NUMERIC_FEATURES
from cabinpulse.sources.tables import read_table
from cabinpulse.synthesis.beta import fit_betas
from cabinpulse.synthesis.copula import Copula, NormalScores
from cabinpulse.synthesis.quality import QualityEvaluator
from cabinpulse.synthesis.roles import PREPARED_ROLES, ColumnRoles
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    read_pandas,
    collect_records,
    run_sql,
)

EDGE_CASE_ROLES = ColumnRoles(
    ["number", "twin", "flat", "absent"], ["the text", "flag", "level"]
)


@pytest.fixture
def odd_table(spark):
    return spark.range(600).selectExpr(
        "int(id) AS number",
        "id / 7 AS twin",
        "1.5D AS flat",
        "double(NULL) AS absent",
        "CASE WHEN id < 300 THEN 'common' WHEN id < 560 THEN concat('rare ', id) END AS `the text`",
        "id % 4 = 0 AS flag",
        "int(id % 3) AS level",
    )


@pytest.fixture(scope="module")
def real(medium_data):
    return read_pandas(medium_data, "model_inputs")[PREPARED_ROLES.columns]


def test_normal_quantile_matches_standard_library(spark):
    probabilities = [1e-13, 1e-6, 0.02, 0.3, 0.5, 0.77, 0.999999]
    df = spark.createDataFrame([(p,) for p in probabilities], "p double")
    for p, quantile in df.select("p", normal_quantile(col("p"))).collect():
        assert quantile == pytest.approx(NormalDist().inv_cdf(p), abs=1e-7)


def test_detects_column_roles_from_type_and_cardinality(odd_table):
    assert ColumnRoles.detect(odd_table) == EDGE_CASE_ROLES
    assert ColumnRoles.detect(odd_table, find_ids=True).ids == ("number",)
    assert (
        "day"
        in ColumnRoles.detect(odd_table.withColumn("day", current_date())).numerical
    )
    with pytest.raises(ValueError, match="list"):
        ColumnRoles.detect(odd_table.withColumn("list", array("number")))


def test_temporal_to_numeric_round_trip_is_lossless(spark):
    df = spark.sql("SELECT DATE '1969-07-20' AS a, TIMESTAMP '2025-03-09 03:30' AS b")
    df = df.selectExpr("*", "TIMESTAMP_NTZ '2025-03-09 02:30:00.000001' AS c")
    restored_cols = [
        numeric_to_type(col(field.name), field.dataType).alias(field.name)
        for field in df.schema
    ]
    assert_same_rows(temporal_to_numeric(df).select(restored_cols), df)
    assert temporal_to_numeric(df).first()["c"] == 1_741_487_400_000_001


def test_synthesizes_raw_table_with_ids_and_timestamps(spark, medium_data, workspace):
    real = read_pandas(medium_data, "survey_intake")
    result_df = synthesis.synthesize_deliveries_job(spark, medium_data, workspace.root)
    synthetic = result_df.toArrow().to_pandas()
    assert result_df.dtypes == read_table(spark, medium_data, "survey_intake").dtypes
    assert sorted(synthetic.pop("delivery_id")) == list(range(1, len(real) + 1))
    ordinal_cols = ["arrived_at", "submitted_at", "survey_id", *MEASURES]
    for name in synthetic:
        assert synthetic[name].isna().mean() == pytest.approx(
            real[name].isna().mean(), abs=0.02
        )
        diffs = (
            synthetic[name]
            .value_counts(normalize=True)
            .sub(real[name].value_counts(normalize=True), fill_value=0)
        )
        assert (
            diffs.sort_index().cumsum().abs().max()
            if name in ordinal_cols
            else diffs.abs().sum() / 2
        ) < 0.05
    assert (
        synthetic[ordinal_cols].rank().corr() - real[ordinal_cols].rank().corr()
    ).abs().max(axis=None) < 0.15
    assert workspace.read_report("synthetic_diagnostic") == {
        "diagnostic_score": pytest.approx(1, abs=0.001)
    }


def test_diagnostic_counts_distinct_keys_in_complete_rows(spark, tmp_path):
    append_parquet_file(
        tmp_path,
        "surveys",
        pa.table(
            {"survey_id": [1, 2, 3], "x": [1.0, 5.0, 9.0], "kind": ["a", "b", None]}
        ),
    )
    intake_data = {
        "survey_id": [7, 7, 8, 9, 9],
        "x": [1.0, 5.0, 6.0, 0.0, 2.0],
        "kind": list("abbca"),
    }
    append_parquet_file(
        tmp_path, "survey_intake", pa.table(intake_data | {"extra": [0, 0, 0, 0, None]})
    )
    overall_score = pytest.approx((0.75 + (0.75 + 0.75 + 0.5) / 3) / 2)
    assert sorted(synthesis.keyed_table_diagnostic(spark, str(tmp_path)).collect()) == [
        ("kind", "categorical", 4, 3, 0.75, 0.75, overall_score),
        ("survey_id", "id", 4, 3, 0.75, 0.75, overall_score),
        ("x", "numerical", 4, 2, 0.5, 0.75, overall_score),
    ]


def test_numeric_normal_scores_avoid_shuffle(
    odd_table, as_if_large, monkeypatch, capsys
):
    scores = NormalScores(odd_table, ColumnRoles(EDGE_CASE_ROLES.numerical, []))
    map_in_arrow = type(odd_table).mapInArrow

    def map_in_arrow_with_explain(df, *args):
        df.explain()
        return map_in_arrow(df, *args)

    monkeypatch.setattr(type(odd_table), "mapInArrow", map_in_arrow_with_explain)
    assert scores.correlation()[0][0].tolist() == pytest.approx([1, 1, 0, 0])
    plan = capsys.readouterr().out
    assert "Range" in plan and "Exchange" not in plan


def test_copula_correlation_matches_midrank_normal_scores(
    spark, medium_data, real, both_plans
):
    complete, scores = real.dropna(), {}
    for name in complete:
        counts = complete[name].value_counts().sort_index()
        if name not in NUMERIC_FEATURES:
            counts = counts.sort_values(ascending=False, kind="stable")
        scores[name] = complete[name].map(
            ((counts.cumsum() - counts / 2) / len(complete)).map(NormalDist().inv_cdf)
        )
    expected = pd.DataFrame(scores).corr()
    actual = synthesis.copula_correlation(spark, medium_data).collect()
    assert len(actual) == 36
    for a, b, n_rows, correlation in actual:
        assert (
            a < b
            and n_rows == len(complete)
            and correlation == pytest.approx(expected.loc[a, b], abs=1e-6)
        )


def test_synthetic_rows_preserve_distributions_null_rates_and_correlations(
    spark, medium_data, real
):
    synthetic = synthesis.synthesize_rows(spark, medium_data).toPandas()
    assert sorted(synthetic["synthetic_id"]) == list(range(1, len(real) + 1))
    for name in real:
        assert synthetic[name].isna().mean() == pytest.approx(
            real[name].isna().mean(), abs=0.005
        )
        diffs = (
            synthetic[name]
            .value_counts(normalize=True)
            .sub(real[name].value_counts(normalize=True), fill_value=0)
        )
        if name in NUMERIC_FEATURES:
            assert (
                synthetic[name]
                .dropna()
                .between(real[name].min(), real[name].max())
                .all()
            )
            assert diffs.sort_index().cumsum().abs().max() < 0.025
        else:
            assert (
                set(synthetic[name]) <= set(real[name])
                and diffs.abs().sum() / 2 < 0.025
            )
    numeric_cols = [*NUMERIC_FEATURES, LABEL]
    assert (synthetic[numeric_cols].corr() - real[numeric_cols].corr()).abs().max(
        axis=None
    ) < 0.15


def test_copula_samples_edge_case_columns_identically_under_both_plans(
    odd_table, request
):
    copula = Copula.fit(odd_table, EDGE_CASE_ROLES)
    synthetic = copula.draw(2000, seed=1).toArrow()
    pdf = synthetic.to_pandas()
    assert copula.draw(0, seed=1).drop("synthetic_id").dtypes == odd_table.dtypes
    assert (
        pdf["absent"].isna().all()
        and (pdf["flat"] == 1.5).all()
        and pdf["number"].corr(pdf["twin"]) > 0.99
    )
    assert (pdf["the text"] == "common").mean() == pytest.approx(0.5, abs=0.05)
    assert not copula.draw(2000, seed=2).toArrow().equals(synthetic)

    request.getfixturevalue("as_if_large")
    assert_same_rows(
        Copula.fit(odd_table.repartition(3), EDGE_CASE_ROLES).draw(2000, seed=1),
        synthetic,
    )


def test_beta_fit_recovers_known_distributions(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(
        {"hump": 10 + 50 * rng.beta(2.5, 4, 40_000), "bowl": rng.beta(0.5, 0.7, 40_000)}
    )
    df = spark.createDataFrame(pdf.assign(flat=3.0, absent=np.nan))
    fits = fit_betas(value_counts(df, df.columns, DOUBLE))
    for name, expected_params in {
        "hump": (2.5, 4, 10, 50),
        "bowl": (0.5, 0.7, 0, 1),
    }.items():
        fit = fits[name]
        assert (fit.alpha, fit.beta, fit.loc, fit.scale) == pytest.approx(
            expected_params, rel=0.04, abs=0.01
        )
    assert (fits["flat"].alpha, fits["flat"].knots(2)) == (
        None,
        [3.0] * 3,
    ) and "absent" not in fits
    assert (fits["hump"].lower_margin_hit, fits["bowl"].lower_margin_hit) == (
        None,
        "least",
    )
    narrow_margin_fits = fit_betas(
        value_counts(df, ["hump"], DOUBLE), margins=(1e-6, 1e-3)
    )
    assert narrow_margin_fits["hump"].upper_margin_hit == "greatest"

    synthetic = (
        Copula.fit(df, ColumnRoles(["hump"], []), marginal="beta")
        .draw(5000, seed=1)
        .toPandas()["hump"]
    )
    assert (synthetic.mean(), synthetic.std()) == pytest.approx(
        (pdf["hump"].mean(), pdf["hump"].std()), rel=0.03
    )


def test_beta_fits_cover_feature_ranges_and_exceed_uniform_likelihood(
    spark, medium_data, real
):
    fits = collect_records(synthesis.parametric_marginal_fit(spark, medium_data))
    assert len(fits) == 4
    for fit in fits:
        values = real[fit["column_name"]].dropna()
        assert (
            fit["loc"] < values.min()
            and values.max() < fit["loc"] + fit["scale"]
            and fit["n_values"] == len(values)
        )
        assert fit["log_likelihood"] > -len(values) * np.log(np.ptp(values))


def test_scores_are_one_for_identical_data_and_null_for_empty_real_data(odd_table):
    df = odd_table.drop("absent")
    roles = ColumnRoles(EDGE_CASE_ROLES.numerical[:3], EDGE_CASE_ROLES.categorical)
    assert list(QualityEvaluator(df, df, roles).scores().values()) == pytest.approx(
        [1] * 5
    )

    empty_evaluator = QualityEvaluator(df.limit(0), df, roles)
    assert set(empty_evaluator.scores().values()) == {None}
    assert (
        empty_evaluator.validity().select("n_rows", "n_valid", "score").collect()
        == [(560, 0, 0.0)] * 6
    )
    for metric_df in (
        empty_evaluator.shapes(),
        empty_evaluator.correlations(),
        empty_evaluator.contingencies(),
    ):
        assert {row["score"] for row in metric_df.collect()} == {None}
    assert {row[1:] for row in empty_evaluator.approx_shapes().collect()} == {
        (0, 560, None)
    }


@pytest.mark.parametrize(
    "roles", [ColumnRoles(["number"], []), ColumnRoles([], ["flag", "level"])]
)
def test_scores_numerical_only_and_categorical_only_tables(odd_table, roles):
    assert QualityEvaluator(odd_table, odd_table, roles).scores()["quality_score"] == 1


def test_quality_evaluator_validates_columns_and_types(odd_table):
    with pytest.raises(ValueError, match="Synthetic column not found: flag"):
        QualityEvaluator(odd_table, odd_table.drop("flag"), EDGE_CASE_ROLES)
    with pytest.raises(ValueError, match="different types"):
        QualityEvaluator(
            odd_table, odd_table.withColumn("level", lit("1")), EDGE_CASE_ROLES
        )


def test_approximate_shape_scores_are_close_to_exact_scores(spark, medium_data):
    exact = (
        run_sql(medium_data, synthesis_sql.COLUMN_SHAPE_SCORES)
        .to_pandas()
        .set_index("column_name")
    )
    approximate = synthesis.approx_column_shapes(spark, medium_data).collect()
    assert len(approximate) == 4
    for name, *values in approximate:
        assert values == pytest.approx(
            exact.loc[name, ["n_real", "n_synthetic", "score"]].tolist(), abs=0.003
        )


def test_synthetic_job_reports_high_scores_for_its_output(
    spark, medium_data, real, workspace
):
    [result] = collect_records(
        synthesis.synthetic_job(spark, medium_data, workspace.root)
    )
    assert (result["n_real"], result["n_real_complete"], result["n_samples"]) == (
        len(real),
        len(real.dropna()),
        500,
    )
    assert result["diagnostic_score"] > 0.99 and result["quality_score"] > 0.9
    assert workspace.read_report("synthetic_scores").items() <= result.items()


def test_empirical_marginals_fit_spiky_delays_better_than_beta(spark, small_data):
    beta, empirical = collect_records(
        synthesis.compare_marginal_families(spark, small_data).orderBy("marginal")
    )
    assert min(beta["validity"], empirical["validity"]) > 0.99
    assert empirical["column_shapes"] > beta["column_shapes"] > 0.8


def test_preview_statistics_approximate_full_table(spark, medium_data):
    expected = read_pandas(medium_data, "surveys").drop(columns="survey_id").describe()
    expected.index = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]
    preview = synthesis.synthetic_preview_job(spark, medium_data).toPandas()
    stats = preview.pivot(index="statistic", columns="column_name")
    exact, synthetic = (
        stats[name].loc[expected.index, expected.columns]
        for name in ("real_value", "synthetic_value")
    )
    assert exact.to_numpy() == pytest.approx(expected.to_numpy())
    assert (synthetic.loc["min"] >= exact.loc["min"]).all() and (
        synthetic.loc["max"] <= exact.loc["max"]
    ).all()
    assert (
        (synthetic.loc["mean"] - exact.loc["mean"]).abs() < 0.3 * exact.loc["std"]
    ).all()


def test_preview_validates_row_count_and_handles_empty_source(
    spark, odd_table, tmp_path, caplog
):
    with pytest.raises(ValueError, match="100 to 10,000"):
        Preview(odd_table).statistics(99)
    assert synthesis.synthetic_preview_job(spark, str(tmp_path)).collect() == []
    assert "no rows" in caplog.text
