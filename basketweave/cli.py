"""Command-line interface: `python -m basketweave JOB ...` runs a job and shows or writes its result.

Required job parameters are positional arguments and the rest are options. Nested settings use
dot notation, as in `--limits.per-class 3`.
"""

import argparse
import inspect
from collections.abc import Mapping, Sequence
from dataclasses import is_dataclass, replace
from datetime import date
from typing import Any

from basketweave.plans.registry import Job, discover_jobs
from basketweave.runtime.session import build_session


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(parser: argparse.ArgumentParser, name: str, default: Any) -> None:
    if is_dataclass(default):
        for field, value in vars(default).items():
            _add_option(parser, f"{name}.{field}", value)
        return
    if isinstance(default, bool):
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif isinstance(default, tuple):
        kwargs = {"type": type(default[0]), "nargs": "+", "metavar": "N"}
    elif isinstance(default, date):
        kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    elif default is None:
        kwargs = {"metavar": "PATH"}
    else:
        kwargs = {"type": type(default), "metavar": "N"}
    flag = "--" + name.replace("_", "-")
    parser.add_argument(
        flag, dest=name, default=default, help="default: %(default)s", **kwargs
    )


def _get_option_value(options: dict[str, Any], name: str, default: Any) -> Any:
    if not is_dataclass(default):
        return options[name]
    fields = {
        key: _get_option_value(options, f"{name}.{key}", value)
        for key, value in vars(default).items()
    }
    return replace(default, **fields)


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to all jobs on shop data."""
    parser = argparse.ArgumentParser(prog="basketweave", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or discover_jobs()).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            else:
                _add_option(subparser, parameter.name, parameter.default)
        subparser.add_argument(
            "--output", metavar="PATH", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--format", choices=("parquet", "json", "orc"), default="parquet"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the job specified by `argv`, which defaults to the command-line arguments."""
    options = build_parser(jobs).parse_args(argv)
    job_kwargs = {
        parameter.name: _get_option_value(
            vars(options), parameter.name, parameter.default
        )
        for parameter in _get_job_parameters(options.job)
    }
    result = options.job(build_session(), **job_kwargs)
    if result is None:
        return
    if options.output:
        result.write.format(options.format).save(options.output)
    else:
        result.show(truncate=False)
