"""Command-line interface: ``panelspark <job> --data-dir <folder>``, with each job's parameters exposed as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from panelspark.jobs import JOBS
from panelspark.plans.county.reload import reload_county_download
from panelspark.plans.dashboard.refresh import release_downloads
from panelspark.plans.landing.download import load_download
from panelspark.plans.landing.ingest import ingest_downloads
from panelspark.plans.state.corrections import audit_corrections, corrected_trends
from panelspark.session import build_session
from panelspark.sources.manifest import list_deliveries
from panelspark.sources.releases import list_releases, roll_back
from panelspark.sources.sinks import write_csv

# Commands that take other inputs in addition to, or instead of, the standard input tables.
_FILE_COMMANDS = [
    *(
        release_downloads,
        ingest_downloads,
        reload_county_download,
        load_download,
        list_deliveries,
    ),
    *(corrected_trends, audit_corrections, list_releases, roll_back),
]

# argparse settings keyed by the job parameter's type annotation. Parameters of other types are Python-only.
_ARGPARSE_KWARGS_BY_TYPE = {
    "str": {},
    "str | DataFrame": {},
    "int": {"type": int},
    "bool": {"action": "store_true"},
    "Sequence[str]": {"nargs": "+"},
}


def _add_subcommand(subparsers: argparse._SubParsersAction, job: Callable) -> None:
    description = inspect.getdoc(job)
    subparser = subparsers.add_parser(
        job.__name__, help=description.splitlines()[0], description=description
    )
    subparser.set_defaults(job=job)
    for parameter in inspect.signature(job).parameters.values():
        kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(
            parameter.annotation.removesuffix(" | None")
        )
        if kwargs is not None:
            required = parameter.default is parameter.empty
            help_text = (
                None
                if required or not parameter.default
                else f"default: {parameter.default}"
            )
            option = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                option,
                required=required,
                default=argparse.SUPPRESS,
                help=help_text,
                **kwargs,
            )
    subparser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result as CSV to this new folder",
    )
    subparser.add_argument(
        "--master", help="Spark master, unless spark-submit supplies it"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="panelspark", description="Run a panelspark job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in (*_FILE_COMMANDS, *JOBS.values()):
        _add_subcommand(subparsers, job)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job, logging its reports, and save its result or show the first rows."""
    options = vars(build_parser().parse_args(arguments))
    job = options.pop("job")
    output_dir = options.pop("save")
    master = options.pop("master")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("panelspark").setLevel(logging.INFO)

    result = job(build_session(master), **options)
    if isinstance(result, DataFrame):
        if output_dir:
            write_csv(result, output_dir)
        else:
            result.show(truncate=40)
