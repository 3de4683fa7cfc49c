"""Tests for running named jobs from the command line against a SQLite export."""

import json
import sqlite3
from contextlib import closing
from pathlib import Path

import pytest

from cabinpulse.__main__ import main
from cabinpulse.config import Parameters, with_overrides
from cabinpulse.jobs import profiling
from cabinpulse.jobs.data_processing import SPLITS
from cabinpulse.jobs.stages import Stages
from cabinpulse.models.registry import ModelRegistry
from cabinpulse.plans import profiling_sql, tracking
from cabinpulse.plans.index import QUERIES
from cabinpulse.schema import EXPORT_HEADERS
from tests.support import assert_same_rows, read_pandas, run_sql


def test_jobs_reuse_persisted_outputs_and_can_be_resumed(
    spark, small_data, workspace, tmp_path, capsys
):
    def run_job(*args):
        main(
            ["run", *args, "--workspace", workspace.root, "--set", "forest.n_trees=10"]
        )
        return json.loads(capsys.readouterr().out)

    raw_pdf = read_pandas(small_data, "surveys")
    db_path = str(tmp_path / "export.db")
    with closing(sqlite3.connect(db_path)) as connection:
        headers = {name: header for header, name in EXPORT_HEADERS.items()}
        raw_pdf.rename(columns=headers).to_sql("airline_data", connection, index=False)

    first_run = run_job("--source", db_path)
    original_splits = workspace.read(SPLITS).toArrow()
    assert list(first_run) == ["prepare", "split", "train", "evaluate"]
    assert sum(first_run["split"].values()) == len(raw_pdf.drop_duplicates())
    assert (
        workspace.read_report("metrics")["accuracy"]
        == first_run["train"]["val_accuracy"]
        > 0.7
    )
    assert (
        spark.read.parquet(f"{workspace.table_path(SPLITS)}/split_name=val").count()
        == first_run["split"]["n_val"]
    )

    resumed_run = run_job("baseline", "--start-at", "split")
    assert resumed_run["evaluate"]["f1"] == first_run["evaluate"]["f1"]
    latest_model_id = ModelRegistry(spark, workspace.root).newest_save()["model_id"]
    assert (
        latest_model_id
        == resumed_run["evaluate"]["model_id"]
        != first_run["evaluate"]["model_id"]
    )
    assert_same_rows(workspace.read(SPLITS), original_splits)

    synthetic_run = run_job("synthetic")
    assert synthetic_run["judge"]["n_samples"] == 100
    assert run_job("synthetic", "--start-at", "judge")["judge"] == pytest.approx(
        synthetic_run["judge"]
    )
    runs = (
        tracking.run_log_upsert(spark, workspace.root)
        .orderBy("run_id")
        .select("job_type", "status")
        .collect()
    )
    assert runs == [("baseline", "finished")] * 2 + [("synthetic", "finished")] * 2


def test_score_job_responds_before_any_model_search(small_data, workspace):
    statuses = Stages(workspace, source=f"{small_data}/score_requests.parquet").run(
        "score"
    )["score"]
    assert set(statuses) == {"model_missing", "invalid"} and workspace.read_report(
        "model_info"
    ) == {"loaded": False}


def test_profile_job_persists_dashboard_tables(small_data, workspace):
    Stages(workspace, source=f"{small_data}/surveys.parquet").run("profile")
    assert_same_rows(
        workspace.read(profiling.STATISTICS),
        run_sql(small_data, profiling_sql.PROFILE_JOB),
    )
    assert workspace.read(profiling.SAMPLE_ROWS).count() == 100
    assert (
        Stages(workspace, source=workspace.path("absent.db")).run("profile")["profile"][
            "n_rows"
        ]
        == 0
    )


def test_jobs_raise_on_missing_inputs_and_unknown_names(workspace):
    with pytest.raises(FileNotFoundError, match=SPLITS):
        Stages(workspace).run("automl")
    Path(workspace.table_path(SPLITS), "_temporary").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="unfinished"):
        Stages(workspace).run("model_training")
    for args in (["nightly"], ["automl", "split"], ["baseline"]):
        with pytest.raises(ValueError):
            Stages(workspace).run(*args)
    with pytest.raises(ValueError, match="n_tree"):
        with_overrides(Parameters(), {"forest": {"n_tree": 5}})


def test_queries_are_listed_and_run_by_name(spark, small_data, tmp_path, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    main(
        [
            "query",
            "uniform_sample",
            "--data",
            small_data,
            "--set",
            "size=7",
            "--save",
            str(tmp_path / "sample"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "sample")).count() == 7
