"""Tests for SQLite and CSV I/O, the run log and the persisted tables derived from it."""

import sqlite3
from contextlib import closing
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, raise_error

from cabinpulse.jobs.tracking import log_leaderboards, upsert_runs
from cabinpulse.plans import tracking_sql
from cabinpulse.schema import SURVEYS
from cabinpulse.scratch import new_scratch_path, staging
from cabinpulse.sizing import TooLargeError, collect_at_most
from cabinpulse.sources import files
from cabinpulse.sources.snapshots import BucketedTable, SnapshotTable
from cabinpulse.sources.sqlite import read_declared_schema, read_sqlite
from cabinpulse.sources.surveys import read_surveys
from cabinpulse.sources.tables import read_csv, read_table, write_csv
from tests.support import NAN, assert_same_rows, run_sql

STORED_ROWS = [
    (2**63 - 1, "", 35, 0.1),
    (-5, None, None, None),
    (-5, None, None, None),
    (7, " Économie\n", 1, 2.0),
]


@pytest.fixture
def database(tmp_path):
    path = str(tmp_path / "odd name?.db")
    with closing(sqlite3.connect(path)) as connection, connection:
        connection.execute(
            'CREATE TABLE airline_data (ID BIGINT, Class TEXT, Age INTEGER, "Arrival Delay" REAL)'
        )
        insert_sql = 'INSERT INTO airline_data (rowid, ID, Class, Age, "Arrival Delay") VALUES (?, ?, ?, ?, ?)'
        connection.executemany(
            insert_sql,
            [(rowid, *row) for rowid, row in zip((-9, 1, 2, 2**62), STORED_ROWS)],
        )
    return path


@pytest.mark.parametrize("n_partitions", [1, 3, 50])
def test_sqlite_read_is_independent_of_partition_count(spark, database, n_partitions):
    original_bytes = Path(database).read_bytes()
    df = read_sqlite(
        spark,
        database,
        "airline_data",
        read_declared_schema(database, "airline_data"),
        n_partitions,
    )
    assert df.collect() == STORED_ROWS and Path(database).read_bytes() == original_bytes


def test_export_headers_map_to_schema_names_and_types(spark, database):
    expected = [
        ("survey_id", "bigint"),
        ("travel_class", "string"),
        ("age", "int"),
        ("arrival_delay", "double"),
    ]
    assert read_surveys(spark, database).dtypes == expected
    with pytest.raises(ValueError, match="No table 'other'"):
        read_surveys(spark, database, "other")


def test_read_fails_on_fractional_value_in_integer_column(spark, database):
    with closing(sqlite3.connect(database)) as connection, connection:
        connection.execute("UPDATE airline_data SET Age = 35.5")
    with pytest.raises(PySparkException, match="35.5"):
        read_surveys(spark, database).collect()


def test_missing_database_raises_unless_missing_ok(spark, tmp_path):
    path = str(tmp_path / "absent.db")
    with pytest.raises(FileNotFoundError):
        read_surveys(spark, path)
    empty_df = read_surveys(spark, path, missing_ok=True)
    assert empty_df.schema == SURVEYS and empty_df.isEmpty() and not Path(path).exists()


def test_csv_round_trip_preserves_special_characters_and_float_precision(
    spark, tmp_path
):
    texts = [
        " a ",
        "\t",
        'say "hi"',
        '"',
        '""',
        "a,b",
        "a\nb",
        "a\r\nb",
        "\r",
        "\\",
        '\\"',
        "#x",
        "NaN",
        "null",
        "空港",
    ]
    numbers = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, float("inf"), 1 / 3]
    lossless_rows = [
        (text, numbers[index % 5], index) for index, text in enumerate(texts)
    ]
    df = spark.createDataFrame(
        [*lossless_rows, ("", NAN, 98), (None, None, 99)],
        "text string, number double, id long",
    )
    path = str(tmp_path / "rows.csv")
    write_csv(df.limit(1), path)
    write_csv(df, path)
    assert read_csv(spark, path, df.schema).orderBy("id").collect() == [
        *lossless_rows,
        (None, None, 98),
        (None, None, 99),
    ]
    assert read_csv(spark, path + "x", df.schema, missing_ok=True).isEmpty()


def test_run_is_logged_as_failed_on_exception(workspace):
    with pytest.raises(ZeroDivisionError), workspace.run_log.run(
        "trial", "baseline", ["a"], time_limit=5
    ) as run:
        run.metrics["f1"] = 1 / 0
    entries_df = (
        workspace.read("experiment_runs")
        .orderBy("entry_id")
        .select("status", "tags", "config.time_limit")
    )
    assert entries_df.collect() == [("running", ["a"], 5), ("failed", ["a"], 5)]


def test_failed_write_leaves_snapshot_intact(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    table.replace(table.read().union(spark.range(2)))
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(table.read().filter(raise_error("stopped").isNull()))
    assert table.read().count() == 5


def test_run_upsert_is_independent_of_batch_order(spark, small_data, workspace):
    entries_df = read_table(spark, small_data, "experiment_runs")
    for batch_id in (2, 0, 2, 1, 0):
        runs_df = upsert_runs(
            entries_df.filter(col("entry_id") % 3 == batch_id), workspace
        )
    assert_same_rows(runs_df, run_sql(small_data, tracking_sql.RUN_LOG_UPSERT))


def test_leaderboard_logging_deduplicates_and_skips_missing_columns(
    spark, small_data, workspace
):
    log_models = partial(
        log_leaderboards,
        entries=read_table(spark, small_data, "experiment_runs"),
        workspace=workspace,
    )
    leaderboard_df = read_table(spark, small_data, "leaderboard_rows").drop("fit_time")
    log_models(leaderboard_df.filter("run_id < 20"))
    assert_same_rows(
        log_models(leaderboard_df),
        run_sql(small_data, tracking_sql.LEADERBOARD_LOG).drop_columns("fit_time"),
    )


def test_relogging_run_updates_ranks_and_run_name(spark, workspace):
    def log_models(run_name, *models):
        entries_df = spark.createDataFrame(
            [(1, 0, 0, run_name)], ["run_id", "logged_at", "entry_id", "run_name"]
        )
        leaderboard_df = spark.createDataFrame(
            models, "run_id long, model_name string, score_test double"
        )
        return sorted(log_leaderboards(leaderboard_df, entries_df, workspace).collect())

    log_models("old", (1, "a", 0.7), (1, "b", 0.6), (2, "a", 0.1))
    expected = [
        (1, "a", "new", 2),
        (1, "b", "new", 3),
        (1, "c", "new", 1),
        (2, "a", None, 1),
    ]
    assert log_models("new", (1, "a", 0.7), (1, "b", 0.6), (1, "c", 0.9)) == expected


def test_update_is_atomic_and_rewrites_only_affected_buckets(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), "id", keys_per_range=10)
    table.update(spark.range(30), DataFrame.union)
    files_before = set(tmp_path.rglob("*.parquet"))
    with pytest.raises(PySparkException, match="stopped"):
        table.update(
            spark.range(5),
            lambda existing_df, _: existing_df.filter(raise_error("stopped").isNull()),
        )
    assert table.update(spark.range(12, 14), DataFrame.union).count() == 32
    assert {
        file.parts[-3] for file in files_before ^ set(tmp_path.rglob("*.parquet"))
    } == {"bucket=1"}
    assert table.update(spark.range(0), DataFrame.union).count() == 32


def test_staged_tables_are_deleted_on_context_exit(spark):
    with staging(spark) as stage:
        [file] = stage(spark.range(3, numPartitions=1)).inputFiles()
        assert files.exists(spark, file)
    assert not files.exists(spark, file)


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert collect_at_most(spark.range(5), 5, "rows").num_rows == 5
    with pytest.raises(TooLargeError):
        collect_at_most(spark.range(6), 5, "rows")


def test_scratch_paths_are_under_checkpoint_directory(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "trial")
