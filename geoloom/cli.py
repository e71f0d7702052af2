"""Run any job from the command line: `python -m geoloom JOB DATA_DIR [options]`."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence

from geoloom.plans import JOBS
from geoloom.runtime.session import build_session


def build_parser(
    jobs: Mapping[str, Callable] = JOBS, program: str = "geoloom"
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each of the job's keyword arguments."""
    parser = argparse.ArgumentParser(
        prog=program, description="Run one of these jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables and deliveries"
        )
        subparser.add_argument(
            "--result",
            help="a new folder to save the returned rows in, instead of showing some",
        )
        _add_job_options(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    program: str = "geoloom",
) -> None:
    options = vars(build_parser(jobs, program).parse_args(argv))
    job_name = options.pop("job")
    output_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("geoloom").setLevel(logging.INFO)
    result_df = jobs[job_name](build_session(f"{program} {job_name}"), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    hints = typing.get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.default is not parameter.empty:
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=next(iter(typing.get_args(hints[name])), hints[name]),
                nargs="+" if typing.get_origin(hints[name]) is tuple else None,
                default=parameter.default,
                help="default: %(default)s",
            )
