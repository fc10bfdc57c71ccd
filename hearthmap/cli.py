"""Command-line interface: ``python -m hearthmap JOB DATA_DIR [options]``. Options come from the job's parameters."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence

from hearthmap.jobs import discover_jobs
from hearthmap.session import build_session

MAX_DISPLAY_ROWS = 20


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] | None = None,
    settings: Mapping[str, str] | None = None,
) -> None:
    """Run the selected job and save its result or show the first rows.

    ``jobs`` defaults to the site's jobs. ``settings`` apply if a new Spark session has to be created.
    """
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("hearthmap").setLevel(logging.INFO)
    spark = build_session(args.master, settings)
    result_df = args.job(spark, args.data_dir, **_get_option_values(args.job, args))
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(MAX_DISPLAY_ROWS)


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="hearthmap", description="Run one Spark job on a folder of tables."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (jobs or discover_jobs()).items():
        description = inspect.getdoc(job).replace("``", "`")
        subparser = subparsers.add_parser(
            name,
            help=description.partition("\n")[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("data_dir", help="the folder that holds the input")
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to this new folder as Parquet",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        _add_options(job, subparser)
        subparser.set_defaults(job=job)
    return parser


def _get_optional_params(target: Callable) -> dict[str, tuple[type, object]]:
    """Return the type and default of each optional parameter of a job or config class."""
    hints = typing.get_type_hints(target)
    return {
        name: ((typing.get_args(hints[name]) or [hints[name]])[0], parameter.default)
        for name, parameter in inspect.signature(target).parameters.items()
        if parameter.default is not parameter.empty
    }


def _add_options(target: Callable, parser: argparse.ArgumentParser) -> None:
    for name, (param_type, default) in _get_optional_params(target).items():
        flag = f"--{name.replace('_', '-')}"
        if dataclasses.is_dataclass(param_type):
            _add_options(param_type, parser)
        elif param_type is bool:
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        else:
            parser.add_argument(
                flag, type=param_type, default=default, help="default: %(default)s"
            )


def _get_option_values(target: Callable, args: argparse.Namespace) -> dict[str, object]:
    return {
        name: (
            param_type(**_get_option_values(param_type, args))
            if dataclasses.is_dataclass(param_type)
            else getattr(args, name)
        )
        for name, (param_type, _) in _get_optional_params(target).items()
    }
