"""Command-line interface: ``python -m modelyard <job> --data-dir <folder> [options]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence

from modelyard import catalog
from modelyard.session import build_session


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's signature."""
    parser = argparse.ArgumentParser(prog="modelyard", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in (jobs or catalog.get_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--result-dir",
            help="a new folder for the result as Parquet; else it is shown",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_get_argument_type(parameter),
                default=argparse.SUPPRESS,
                help=f"{parameter.annotation}; default: {json.dumps(parameter.default)}",
            )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run the job named in ``argv``, looking it up in ``jobs`` or, by default, in the catalog."""
    jobs = jobs or catalog.get_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    name = options.pop("job")
    result_dir = options.pop("result_dir")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    result_df = jobs[name](build_session(name), **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=60)


def _get_argument_type(parameter: inspect.Parameter) -> Callable[[str], object]:
    """Return a converter that parses str, int and float directly and other types as JSON.

    For optional parameters, ``null`` is parsed as None.
    """
    type_name = parameter.annotation.removesuffix(" | None")
    parse = {"str": str, "int": int, "float": float}.get(type_name, json.loads)

    def option(text: str) -> object:
        return (
            None
            if text == "null" and type_name != parameter.annotation
            else parse(text)
        )

    return option
