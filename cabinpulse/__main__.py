"""Command-line entry point. See ``python -m cabinpulse --help``."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from cabinpulse.config import Parameters, with_overrides
from cabinpulse.jobs.stages import DEFAULT_JOB, JOBS, Stages
from cabinpulse.plans.index import QUERIES
from cabinpulse.session import build_session
from cabinpulse.sources.surveys import DEFAULT_TABLE
from cabinpulse.workspace import Workspace


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cabinpulse").setLevel(logging.INFO)
    if arguments.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    else:
        arguments.run(build_session(arguments.master), arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cabinpulse", description="Passenger-satisfaction modelling on Spark."
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every query and say what it returns")

    job_parser = subparsers.add_parser("run", help="run a job in a workspace")
    job_parser.add_argument("job", nargs="?", choices=JOBS, default=DEFAULT_JOB)
    job_parser.add_argument(
        "--workspace",
        required=True,
        help="folder for tables, models, reports and the run log",
    )
    job_parser.add_argument(
        "--source",
        help="the raw table as SQLite (.db) or Parquet; for score, the requests",
    )
    job_parser.add_argument(
        "--table", default=DEFAULT_TABLE, help="the table in a SQLite source"
    )
    job_parser.add_argument(
        "--start-at",
        metavar="STAGE",
        help="resume from this stage, using the stored outputs",
    )
    job_parser.add_argument("--parameters", type=Path, help="JSON file of parameters")
    job_parser.set_defaults(run=_run_job)

    query_parser = subparsers.add_parser(
        "query", help="run a named query over a data folder"
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="folder that holds the <table>.parquet inputs"
    )
    query_parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to a new Parquet folder instead of showing it",
    )
    query_parser.set_defaults(run=_run_query)

    for subparser, example in (
        (job_parser, "search.time_limit=120"),
        (query_parser, "output_dir=/data/out"),
    ):
        subparser.add_argument(
            "--set",
            type=_parse_setting,
            action="append",
            default=[],
            help=f"as in {example}",
        )
    return parser


def _parse_setting(text: str) -> tuple[str, Any]:
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    params = with_overrides(
        Parameters(),
        json.loads(arguments.parameters.read_text()) if arguments.parameters else {},
    )
    for name, value in arguments.set:
        section, _, field = name.rpartition(".")
        params = with_overrides(
            params, {section: {field: value}} if section else {field: value}
        )
    stages = Stages(
        Workspace(spark, arguments.workspace), params, arguments.source, arguments.table
    )
    print(json.dumps(stages.run(arguments.job, arguments.start_at), indent=2))


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    result_df = QUERIES[arguments.name](spark, arguments.data, **dict(arguments.set))
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(50, truncate=40)


if __name__ == "__main__":
    main()
