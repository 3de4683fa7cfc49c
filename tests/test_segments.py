"""Tests for atomic batch appends and compaction in segmented tables."""

from datetime import date

import pytest

from cabinpulse.sources import files
from cabinpulse.sources.segments import SegmentedTable


def make_batch(spark, batch_id):
    df = spark.range(2 * batch_id, 2 * batch_id + 2, numPartitions=1)
    return df.selectExpr("id", "DATE'2025-01-01' + int(id % 3) AS day")


def ids(df):
    return sorted(row.id for row in df.collect())


def test_compaction_preserves_active_readers_and_date_partitions(spark, tmp_path):
    table = SegmentedTable(spark, str(tmp_path), "day", fan_in=3)
    assert table.read() is None
    for batch_id in range(8):
        table.append(batch_id, make_batch(spark, batch_id))
    snapshot_df = table.read()
    table.append(8, make_batch(spark, 8))
    assert ids(snapshot_df) == list(range(16)) and ids(table.read()) == list(range(18))
    assert len(table.read().inputFiles()) == 3
    assert len(list(tmp_path.glob("segment-*"))) == 1 + 2 * 3
    assert ids(table.read([date(2025, 1, 2), date(2030, 1, 1)])) == list(
        range(1, 18, 3)
    )
    assert table.read([]).isEmpty() and table.read([]).dtypes == snapshot_df.dtypes


def test_compaction_is_atomic_and_batch_replay_is_idempotent(
    spark, tmp_path, monkeypatch
):
    def fail_write(*_):
        raise OSError("stopped on purpose")

    table = SegmentedTable(spark, str(tmp_path), fan_in=2)
    table.append(0, make_batch(spark, 0))
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped on purpose"
    ):
        patch.setattr(files, "write_json", fail_write)
        table.append(1, make_batch(spark, 1))
    assert ids(table.read()) == [0, 1]

    first_run_segments = list(tmp_path.glob("segment-*"))
    restarted_table = SegmentedTable(spark, str(tmp_path), fan_in=2)
    for batch_id in (1, 1, 2, 3):
        restarted_table.append(batch_id, make_batch(spark, batch_id))
    assert ids(restarted_table.read()) == list(range(8))
    assert all(segment_dir.exists() for segment_dir in first_run_segments)


def test_large_segments_are_not_compacted_and_new_stream_resets_table(spark, tmp_path):
    table = SegmentedTable(spark, str(tmp_path), fan_in=2, settled_bytes=1)
    for batch_id in range(2):
        table.append(batch_id, make_batch(spark, batch_id))
    assert len(table.read().inputFiles()) == len(list(tmp_path.glob("segment-*"))) == 2
    table.append(-1, make_batch(spark, 0).limit(0))
    table.append(0, make_batch(spark, 5))
    assert ids(table.read()) == [10, 11]
