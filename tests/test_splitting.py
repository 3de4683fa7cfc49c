"""Tests for train/validation/test splits, cross-validation folds, sampling and categorical encoding."""

import math
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, count

from cabinpulse.config import SplitParams
from cabinpulse.jobs.data_processing import PREPARED, SPLITS, split_table
from cabinpulse.operators import encoding, split
from cabinpulse.operators.sampling import uniform_sample
from cabinpulse.plans import preparation_sql, profiling, splitting
from tests.support import assert_same_rows, read_pandas, run_sql

CLASS_COUNTS = st.dictionaries(st.integers(0, 5), st.integers(2, 10**12), min_size=1)


@pytest.fixture
def labelled(spark):
    return spark.range(5003).selectExpr("id AS row_id", "int(id % 10 < 3) AS label")


@given(CLASS_COUNTS)
def test_split_quotas_cover_all_rows_and_preserve_class_proportions(counts):
    quotas = split.compute_split_quotas(counts, SplitParams())
    n_rows = sum(counts.values())
    n_train = sum(quotas["train"].values())
    assert n_train == n_rows - (3 * n_rows + 9) // 10
    assert sum(quotas["val"].values()) == (n_rows - n_train) // 2
    for label, n in counts.items():
        assert sum(class_quotas[label] for class_quotas in quotas.values()) == n
        assert min(class_quotas[label] for class_quotas in quotas.values()) >= 0
        assert abs(quotas["train"][label] * n_rows - n * n_train) < n_rows


@given(CLASS_COUNTS, st.integers(2, 10))
def test_fold_quotas_differ_by_at_most_one(counts, n_folds):
    folds = list(split.compute_fold_quotas(counts, n_folds).values())
    for sizes in (
        [sum(fold.values()) for fold in folds],
        *([fold[label] for fold in folds] for label in counts),
    ):
        assert max(sizes) - min(sizes) <= 1


def test_split_has_exact_sizes_regardless_of_partitioning(labelled):
    split_df = split.stratified_split(labelled, "label", "row_id")
    quotas = split.compute_split_quotas({0: 3500, 1: 1503}, SplitParams())
    sizes = Counter(split_df.select("split_name", "label").collect())
    assert sizes == {
        (name, label): n
        for name, class_quotas in quotas.items()
        for label, n in class_quotas.items()
    }
    assert_same_rows(
        split_df, split.stratified_split(labelled.repartition(7), "label", "row_id")
    )
    reseeded_df = split.stratified_split(
        labelled, "label", "row_id", SplitParams(seed=1)
    )
    assert split_df.intersect(reseeded_df).count() < 3000


def test_split_rejects_missing_target_and_single_row_class(labelled):
    with pytest.raises(ValueError, match="Target column not found"):
        split.stratified_split(labelled, "answer", "row_id")
    with pytest.raises(ValueError, match="fewer than two rows"):
        split.stratified_split(
            labelled.where("label = 0 OR row_id = 0"), "label", "row_id"
        )


def test_raw_table_split_has_exact_sizes_and_is_not_ordered_by_id(spark, small_data):
    split_df = splitting.stratified_split_rows(spark, small_data)
    sizes_df = split_df.groupBy("split_name", "satisfaction").agg(
        count("*").alias("n_rows")
    )
    assert_same_rows(sizes_df, run_sql(small_data, preparation_sql.DATA_PROCESSING_JOB))
    lower_half_pdf = split_df.toPandas().query("survey_id < survey_id.median()")
    assert 0.65 < (lower_half_pdf["split_name"] == "train").mean() < 0.75


def test_folds_are_balanced_and_random(spark, medium_data):
    folds_pdf = (
        splitting.stratified_folds(spark, medium_data).toPandas().sort_values("row_id")
    )
    assert (
        len(folds_pdf)
        == (read_pandas(medium_data, "model_inputs")["split_name"] == "train").sum()
    )
    for subset_pdf in (
        folds_pdf,
        *(class_pdf for _, class_pdf in folds_pdf.groupby("satisfaction")),
    ):
        sizes = subset_pdf["fold"].value_counts()
        assert sorted(sizes.index) == list(range(8)) and sizes.max() - sizes.min() <= 1
        assert 0.09 < (subset_pdf["fold"].diff() == 0).mean() < 0.16


def test_stable_split_depends_only_on_id(spark, medium_data):
    split_pdf = splitting.approx_stable_split(spark, medium_data).toPandas()
    for subset_pdf in (split_pdf, split_pdf[split_pdf["survey_id"] % 2 == 0]):
        for name, fraction in {"train": 0.7, "val": 0.15, "test": 0.15}.items():
            expected = fraction * len(subset_pdf)
            assert abs(
                (subset_pdf["split_name"] == name).sum() - expected
            ) < 4 * math.sqrt(expected)
    recomputed_df = spark.createDataFrame(split_pdf.head(20)).withColumn(
        "again", split.stable_split_name(col("survey_id"))
    )
    assert recomputed_df.where("again != split_name").isEmpty()


def test_sample_is_deterministic_and_includes_duplicates_proportionally(spark):
    df = spark.range(9000).selectExpr("if(id < 3000, -1, id) AS id")
    sample_df = uniform_sample(df, 600, seed=42)
    id_counts = Counter(row["id"] for row in sample_df.collect())
    assert (
        id_counts.total() == 600
        and 160 < id_counts.pop(-1) < 240
        and set(id_counts.values()) == {1}
    )
    assert_same_rows(sample_df, uniform_sample(df.repartition(5), 600, seed=42))
    small_df = df.where("id > 8990").union(df.where("id > 8995"))
    assert_same_rows(uniform_sample(small_df, 600, seed=42), small_df)


def test_sample_matches_raw_table_distribution(spark, medium_data):
    sample_pdf = profiling.uniform_sample(spark, medium_data).toPandas()
    surveys_pdf = read_pandas(medium_data, "surveys")
    assert sample_pdf.shape == (500, surveys_pdf.shape[1])
    assert len(sample_pdf.merge(surveys_pdf.drop_duplicates())) == 500
    for column in ("survey_id", "age", "flight_distance"):
        for quartile in surveys_pdf[column].quantile([0.25, 0.5, 0.75]):
            assert (sample_pdf[column] <= quartile).mean() == pytest.approx(
                (surveys_pdf[column] <= quartile).mean(), abs=0.08
            )


def test_categories_are_encoded_in_code_point_order_and_unseen_as_minus_one(
    spark, both_plans
):
    categories = ["", "B", "None", "a", "a ", "\uff5e", "\U0001f600"]
    train_df = spark.createDataFrame(
        [(category,) for category in [*categories, None]], "`seat class` string"
    )
    df = spark.createDataFrame(
        list(enumerate([*categories, None, "First"])), "id int, `seat class` string"
    )
    encoded_df = encoding.encode_categories(
        df, encoding.fit_codes(train_df, ["seat class"]), ["seat class", "absent"]
    )
    assert [code for _, code in sorted(encoded_df.collect())] == [
        0,
        1,
        2,
        3,
        4,
        5,
        6,
        2,
        -1,
    ]


def test_reported_sizes_match_stored_splits_with_duplicate_ids(spark, workspace):
    workspace.write(
        PREPARED,
        spark.range(103).selectExpr(
            "id % 40 AS row_id", "int(id % 3 = 0) AS satisfaction"
        ),
    )
    report = split_table(workspace)
    stored_sizes = Counter(
        f"n_{row.split_name}" for row in workspace.read(SPLITS).collect()
    )
    assert report == stored_sizes == {"n_train": 72, "n_val": 15, "n_test": 16}
