"""Command-line interface for running jobs."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime

from hireloom.catalog import Job, discover_jobs, writes_output
from hireloom.session import build_session


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


# argparse settings for a job's keyword-only parameter, keyed by the type of its default value.
_OPTION_TYPES = {
    bool: {"action": "store_true"},
    str: {},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat},
    datetime: {"type": _parse_timestamp},
    tuple: {"nargs": "+"},
}


def _add_arguments(subparser: argparse.ArgumentParser, job: Job) -> None:
    subparser.add_argument(
        "source", help="folder of tables, or the target of an earlier job"
    )
    if writes_output(job):
        subparser.add_argument("target", help="folder to publish the written tables in")
    subparser.add_argument(
        "--result", help="write the job's result here instead of showing it"
    )
    for name, default in (job.__kwdefaults__ or {}).items():
        if type(default) in _OPTION_TYPES:
            flag = "--" + name.replace("_", "-")
            option_kwargs = _OPTION_TYPES[type(default)]
            subparser.add_argument(
                flag, default=default, help="default: %(default)s", **option_kwargs
            )
    subparser.set_defaults(job=job)


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword-only parameter."""
    parser = argparse.ArgumentParser(
        prog="hireloom", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or discover_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_arguments(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the job named in ``argv``. ``jobs`` defaults to all jobs in this package."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    result = job(build_session(), **options)
    if result_path is None:
        result.show()
    else:
        result.write.parquet(result_path)
