"""Tests for the physical plan properties that determine how the queries scale."""

import re

import pytest

from cabinpulse.models.registry import ModelRegistry
from cabinpulse.operators.encoding import translate
from cabinpulse.operators.intake import upsert_deliveries
from cabinpulse.operators.ordering import with_running_totals
from cabinpulse.operators.requests import (
    parse_and_validate_requests,
    find_out_of_range_requests,
)
from cabinpulse.plans import serving, splitting
from cabinpulse.scratch import staged
from cabinpulse.sizing import spread
from cabinpulse.sources.tables import read_table
from cabinpulse.streaming.accuracy import get_completed_pairs
from tests.support import settings


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def hot_rows(spark, as_if_large):
    """Yield a DataFrame where half the rows have request ID 0, with the AQE skew threshold lowered to 4 KB."""
    skew_config = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    }
    with settings(spark, skew_config):
        yield spark.range(20_000, numPartitions=4).selectExpr(
            "id", "if(id % 2 = 0, 0, id) AS request_id"
        )


def test_split_filter_is_pushed_down_to_scan(spark, small_data, plan_of):
    plan = plan_of(serving.metrics_by_segment(spark, small_data), "formatted")
    assert "EqualTo(split_name,val)" in plan and "row_id" not in plan


def test_scan_is_repartitioned_only_when_it_leaves_cores_idle(spark, plan_of):
    n_cores = spark.sparkContext.defaultParallelism
    single_file_df, multi_file_df = (
        staged(spark.range(1000, numPartitions=n_files)) for n_files in (1, n_cores)
    )
    assert ("Exchange" in plan_of(spread(single_file_df))) == (n_cores > 1)
    assert "Exchange" not in plan_of(spread(multi_file_df)) + plan_of(
        spread(spark.range(10**12))
    )


def test_encoding_and_scoring_do_not_shuffle(spark, small_data, plan_of):
    scored_df = (
        ModelRegistry(spark, small_data)
        .load_newest()
        .score(read_table(spark, small_data, "model_inputs"))
    )
    assert "Exchange" not in plan_of(scored_df) + plan_of(
        splitting.encode_features(spark, small_data)
    )


def test_filters_do_not_reparse_request_body(spark, small_data, plan_of):
    validated_df = parse_and_validate_requests(
        read_table(spark, small_data, "score_requests")
    )
    assert (
        plan_of(find_out_of_range_requests(validated_df)).count("from_json(ArrayType")
        == 1
    )


def test_upsert_deduplicates_before_shuffling_by_id(
    spark, small_data, plan_of, as_if_large
):
    merged_df = upsert_deliveries(
        read_table(spark, small_data, "surveys"),
        read_table(spark, small_data, "survey_intake"),
    )
    operators_above_scans = re.findall(
        r"(Exchange|HashAggregate).*\n(?:.*- (?:Project|Filter) .*\n)*.*FileScan",
        plan_of(merged_df),
    )
    assert operators_above_scans.count(
        "HashAggregate"
    ) == 2 and "Broadcast" not in plan_of(merged_df)


def test_single_large_group_is_distributed_evenly_across_partitions(
    spark, plan_of, as_if_large
):
    totals_df = with_running_totals(
        spark.range(2000).selectExpr("id", "'hot' AS k", "1 AS n"), ["k"], ["id"], ["n"]
    )
    assert "SinglePartition" not in plan_of(totals_df)
    assert max(totals_df.rdd.glom().map(len).collect()) < 200


def test_hot_key_uses_skew_join_when_lookup_is_too_large_to_broadcast(
    spark, hot_rows, plan_of
):
    lookup_df = spark.range(20_000).selectExpr("'request_id'", "id", "-id")
    translated_df = translate(hot_rows, ["request_id"], lookup_df)
    assert len(translated_df.collect()) == 20_000 and "skew=true" in plan_of(
        translated_df
    )


def test_request_with_many_outcomes_uses_skew_join(hot_rows, plan_of):
    events_df = hot_rows.selectExpr(
        "request_id",
        "TIMESTAMP_NTZ '2025-01-01' + INTERVAL 1 SECOND * id AS happened_at",
        "DATE '2025-01-01' AS day",
        "if(id = request_id, 1, NULL) AS prediction",
        "if(id = request_id, NULL, 1) AS label",
        "0 AS batch_id",
    )
    pairs_df = get_completed_pairs(events_df, 0)
    assert len(pairs_df.collect()) == 9_999 and "skew=true" in plan_of(pairs_df)
