"""Run a report or streaming job by name, or finish publishing the output of an interrupted run."""

import argparse
import inspect
import json
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from tallyhall.catalogue import get_job_arguments, jobs
from tallyhall.session import build_session
from tallyhall.sinks.published import (
    recover_pending_swaps,
    publish_parquet,
    table_folder,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhall", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--local-cores",
        metavar="N",
        type=int,
        help="run on this machine instead of a cluster",
    )
    session_parser.add_argument(
        "--conf",
        metavar="KEY=VALUE",
        action="append",
        default=[],
        help="override a Spark setting",
    )
    recover_parser = subparsers.add_parser(
        "recover",
        parents=[session_parser],
        help="put in place the tables of a killed swap",
    )
    recover_parser.add_argument(
        "output", metavar="DIR", help="folder that the killed run was writing into"
    )
    run_parser = subparsers.add_parser(
        "run",
        parents=[session_parser],
        help="run one job and show the start of its result",
    )
    run_parser.add_argument("job", choices=jobs(), metavar="JOB")
    run_parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="folder that holds the input tables"
    )
    run_parser.add_argument(
        "--output",
        metavar="DIR",
        help="folder to write into; a job replaces only its own tables there",
    )
    run_parser.add_argument(
        "--settings", metavar="FILE", type=Path, help="JSON file of settings"
    )
    return parser


def _create_session(args: argparse.Namespace) -> SparkSession:
    return build_session(
        args.local_cores, dict(setting.split("=", 1) for setting in args.conf)
    )


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in jobs().items():
            print(f"{name:<32}{inspect.getdoc(job).splitlines()[0]}")
        return
    if args.command == "recover":
        print(
            "Put in place:",
            ", ".join(recover_pending_swaps(_create_session(args), args.output))
            or "nothing",
        )
        return
    job = jobs()[args.job]
    job_kwargs = get_job_arguments(
        job, json.loads(args.settings.read_text("utf-8")) if args.settings else {}
    )
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    if args.output and accepts_output_dir:
        job_kwargs["output_dir"] = args.output
    if args.settings and "settings_path" in inspect.signature(job).parameters:
        job_kwargs["settings_path"] = f"file:{args.settings.resolve()}"
    spark = _create_session(args)
    result = job(spark, args.data_dir, **job_kwargs)
    if args.output and not accepts_output_dir:
        result = publish_parquet(result, table_folder(spark, args.output, args.job))
    result.show(truncate=40)


if __name__ == "__main__":
    main()
