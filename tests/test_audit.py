"""Tests that the audit counts duplicates exactly without shuffling frequent strings. All surveys are synthetic."""

import pytest

from cabinpulse.operators import prepare
from cabinpulse.plans.preparation import preparation_audit
from cabinpulse.plans.preparation_sql import PREPARATION_AUDIT
from cabinpulse.schema import SURVEYS
from cabinpulse.sizing import create_local_dataframe
from tests.support import (
    NAN,
    append_parquet_file,
    assert_same_rows,
    run_sql,
    make_survey,
)


def test_frequent_strings_are_encoded_before_counting_duplicates(spark, monkeypatch):
    count_copies = prepare.count_copies
    captured_rows = []

    def count_copies_spy(df):
        captured_rows.extend(df.collect())
        return count_copies(df)

    monkeypatch.setattr(prepare, "count_copies", count_copies_spy)
    audit_df = prepare.audit_preparation(
        create_local_dataframe(spark, [make_survey(i % 40) for i in range(50)], SURVEYS)
    )
    assert audit_df.collect() == [(50, 40, 10, 0, 0, 0.0, 40, 0, False)]
    assert len(captured_rows) == 50 and not any(
        text in repr(captured_rows) for text in ("Female", "Economy", "satisfied")
    )


@pytest.mark.parametrize("n_commoner", [0, 2500])
def test_edge_case_counts_are_independent_of_string_frequency(
    spark, tmp_path, n_commoner
):
    # Synthetic edge-case strings, all with the same survey ID.
    string_pairs = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("a", ""),
        (None, None),
        ("null", None),
        ('"\\\0空', "\U0001f6eb"),
    ]
    string_pairs += [("x" * 2000 + suffix, "a") for suffix in "yz"]
    labels = [
        "satisfied",
        "Satisfied",
        " satisfied",
        "neutral or dissatisfied",
        "happy",
        "",
        None,
    ]
    edge_cases = [
        make_survey(1, gender=gender, customer_type=customer_type)
        for gender, customer_type in string_pairs
    ]
    edge_cases += [
        make_survey(1, satisfaction=label, arrival_delay=7.0) for label in labels
    ]
    edge_cases += [
        make_survey(None),
        make_survey(2, arrival_delay=None),
        make_survey(2, arrival_delay=NAN),
        make_survey(2, leg_room=None),
        {},
    ]
    frequent_rows = [
        make_survey(3, gender=str(i), arrival_delay=float(i)) for i in range(n_commoner)
    ]
    for _ in range(2):
        append_parquet_file(
            tmp_path, "surveys", edge_cases + frequent_rows * 10, SURVEYS
        )
    audit_df = preparation_audit(spark, str(tmp_path))
    assert_same_rows(audit_df, run_sql(tmp_path, PREPARATION_AUDIT))
    assert audit_df.first()["rows_kept"] == len(edge_cases) - 1 + n_commoner


def test_invalid_utf8_strings_remain_distinct(spark):
    # Synthetic malformed strings. Python decodes each of them as the Unicode replacement character.
    genders_df = spark.sql(
        "SELECT string(unhex(code)) AS gender FROM VALUES 'FF', 'FF', 'FE', 'EFBFBD' AS codes(code)"
    )
    surveys_df = (
        create_local_dataframe(spark, [make_survey(1)], SURVEYS)
        .drop("gender")
        .crossJoin(genders_df)
    )
    assert prepare.audit_preparation(surveys_df).select(
        "rows_in", "rows_kept"
    ).first() == (4, 3)


def test_broadcast_dictionary_limits_entry_count_and_length(spark):
    df = spark.range(10_000).selectExpr(
        "if(id < 5000, string(id), repeat('x', 2000)) AS `free.text`"
    )
    encoded_df = prepare.with_dictionary_encoded_strings(df)
    assert encoded_df.columns == ["_texts", "_texts_no"]
    assert (
        0 < encoded_df.filter("_texts IS NULL").count() <= 2000
        and encoded_df.distinct().count() == 5001
    )
