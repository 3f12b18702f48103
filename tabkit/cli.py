"""Command-line interface: `python -m tabkit JOB --input FOLDER --output FOLDER [settings]`.

Options are generated from each job's keyword-only parameters, so the two stay in sync. A dataclass
parameter, such as a training config, expands to one option per field.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import date
from types import UnionType
from typing import get_args, get_origin

from tabkit import streaming
from tabkit.errors import InputError
from tabkit.plans import images, loans, prices, runs
from tabkit.session import create_session_builder
from tabkit.sources.output import Output

JOBS: dict[str, Callable] = {
    name: getattr(package, name)
    for package in (loans, prices, images, runs, streaming)
    for name in package.__all__
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run one job, write its output to the `result` table and show the first rows."""
    parser = _parser(jobs)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tabkit").setLevel(logging.INFO)
    spark = create_session_builder(f"tabkit {args.job}").getOrCreate()
    job = jobs[args.job]
    try:
        result = job(spark, args.input, **_settings(job, args))
    except InputError as error:
        parser.exit(2, f"tabkit {args.job}: {error}\n")
    Output(spark, args.output_dir).write_table("result", result).show(truncate=60)


def _parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tabkit")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("--input", required=True, help="folder of the input")
        subparser.add_argument(
            "--output",
            required=True,
            dest="output_dir",
            help="folder for all that is written",
        )
        for parameter in inspect.signature(job).parameters.values():
            if is_dataclass(parameter.default):
                _add_dataclass_options(subparser, parameter.default)
            elif parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def _add_dataclass_options(parser: argparse.ArgumentParser, config: object) -> None:
    for field in fields(config):
        if is_dataclass(value := getattr(config, field.name)):
            _add_dataclass_options(parser, value)
        else:
            _add_option(parser, field.name, field.type, value)


def _add_option(
    parser: argparse.ArgumentParser, name: str, arg_type: type, default: object
) -> None:
    if get_origin(arg_type) is UnionType:
        arg_type = get_args(arg_type)[0]
    if arg_type is bool:
        parse_kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(arg_type) in (Sequence, tuple):
        parse_kwargs = {"type": get_args(arg_type)[0], "nargs": "+"}
    else:
        parse_kwargs = {"type": date.fromisoformat if arg_type is date else arg_type}
    required = default is inspect.Parameter.empty
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        required=required,
        help=None if required else "default: %(default)s",
        **parse_kwargs,
    )


def _settings(job: Callable, args: argparse.Namespace) -> dict:
    arg_values = vars(args)
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: _resolve_argument(parameter.name, parameter.default, arg_values)
        for parameter in parameters
        if parameter.name in arg_values or is_dataclass(parameter.default)
    }


def _resolve_argument(name: str, default: object, arg_values: dict) -> object:
    if not is_dataclass(default):
        return (
            tuple(arg_values[name]) if isinstance(default, tuple) else arg_values[name]
        )
    names = (field.name for field in fields(default))
    return replace(
        default,
        **{
            name: _resolve_argument(name, getattr(default, name), arg_values)
            for name in names
        },
    )
