"""Command-line interface."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from pathlib import Path

from landfall.deployment import Deployment
from landfall.job import JobArguments, run_job
from landfall.operators.extract import ExtractionError
from landfall.plans import discover_jobs
from landfall.session import build_session
from landfall.sinks.formats import PARQUET

log = logging.getLogger("landfall")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return 0 on success or 1 if a table failed to load. Invalid arguments exit with 2."""
    parser = _build_parser()
    args, extra_args = parser.parse_known_args(argv)
    if extra_args and args.command != "extract":
        parser.error(f"unrecognized arguments: {' '.join(extra_args)}")
    logging.basicConfig(stream=sys.stdout, format="%(message)s")
    log.setLevel(logging.INFO)
    try:
        match args.command:
            case "extract":
                _extract(parser, extra_args)
            case "daily":
                _daily(parser, args.settings)
            case "run":
                _run_job(parser, args)
            case "jobs":
                _list_jobs()
    except ExtractionError as error:
        log.error("ERROR %s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="landfall", description="Land relational databases in a data lake."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser(
        "extract",
        add_help=False,
        help="copy one source, as named job arguments describe it",
    )
    daily = subparsers.add_parser(
        "daily", help="copy and register all sources of a deployment"
    )
    daily.add_argument("settings", type=Path, help="the deployment's JSON file")
    subparsers.add_parser("jobs", help="list the jobs that run over an export folder")
    run = subparsers.add_parser("run", help="run one of those jobs")
    run.add_argument(
        "job",
        choices=discover_jobs(),
        metavar="job",
        help="a name that 'landfall jobs' lists",
    )
    run.add_argument("data_dir", help="the export folder")
    run.add_argument(
        "--lake",
        help="the root under which the job lands tables; by default a scratch folder",
    )
    run.add_argument(
        "--output",
        help="a new Parquet folder for the result; by default its first rows are shown",
    )
    return parser


def _extract(parser: argparse.ArgumentParser, argv: Sequence[str]) -> None:
    try:
        job_args = JobArguments.from_argv(argv)
    except ValueError as error:
        parser.error(str(error))
    run_job(build_session(job_args.job_name), job_args)


def _daily(parser: argparse.ArgumentParser, settings_path: Path) -> None:
    try:
        deployment = Deployment.from_json(settings_path.read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as error:
        parser.error(f"{settings_path}: {error}")
    deployment.run(
        build_session(f"{deployment.project}-{deployment.environment}-daily")
    )


def _run_job(parser: argparse.ArgumentParser, args: argparse.Namespace) -> None:
    job = discover_jobs()[args.job]
    if args.lake and "lake_root" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} lands nothing, so it takes no --lake")
    result_df = job(
        build_session(args.job),
        args.data_dir,
        **({"lake_root": args.lake} if args.lake else {}),
    )
    if args.output:
        PARQUET.write(result_df, args.output)
    else:
        result_df.show(truncate=60)


def _list_jobs() -> None:
    print(
        "\n".join(
            f"{name:30} {inspect.getdoc(job).splitlines()[0]}"
            for name, job in discover_jobs().items()
        )
    )
