"""Run any job, report, stream or model from the command line.

Commands are the library's public functions that take a Spark session and a location. Their keyword
parameters and campaign fields are exposed as command-line options.
"""

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from termshift import models, plans, reports, streaming
from termshift.errors import TermshiftError
from termshift.session import build_session

Command = Callable[..., DataFrame]


def commands() -> dict[str, Command]:
    """Discover all commands and return them keyed by name."""
    registry = {}
    for package in (plans, reports, streaming, models):
        for info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            module = importlib.import_module(info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_public = function.__module__ == info.name and not name.startswith(
                    "_"
                )
                if is_public and "spark" in inspect.signature(function).parameters:
                    registry[name] = function
    return registry


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    flag = f"--{name.replace('_', '-')}"
    if default is inspect.Parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": default, "help": "default: %(default)s"}
    if annotation is bool:
        parser.add_argument(flag, action=argparse.BooleanOptionalAction, **kwargs)
        return
    if typing.get_origin(annotation) is Sequence:
        kwargs["nargs"] = "+"
    arg_type = next(iter(typing.get_args(annotation)), annotation)
    parser.add_argument(
        flag,
        type=datetime.fromisoformat if arg_type is datetime else arg_type,
        **kwargs,
    )


def _campaign_fields(command: Command) -> list[dataclasses.Field]:
    """Return a command's campaign fields, excluding those it declares as its own parameters."""
    parameters = inspect.signature(command).parameters
    fields = dataclasses.fields(parameters["campaign"].default)
    return [field for field in fields if field.name not in parameters]


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="termshift", description=__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in commands().items():
        doc = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(command=command)
        _, location, *parameters = inspect.signature(command).parameters.values()
        subparser.add_argument(location.name)
        for parameter in parameters:
            if parameter.name == "campaign":
                for field in _campaign_fields(command):
                    default = getattr(parameter.default, field.name)
                    _add_option(subparser, field.name, field.type, default)
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
        subparser.add_argument(
            "--save", help="write the result to this new folder, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print if not saved"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = vars(_parser().parse_args(argv))
    command, save_path, num_rows = (
        args.pop(name) for name in ("command", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("termshift").setLevel(logging.INFO)
    try:
        if campaign_param := inspect.signature(command).parameters.get("campaign"):
            names = [field.name for field in _campaign_fields(command)]
            args["campaign"] = campaign_param.annotation(
                **{name: args.pop(name) for name in names}
            )
        result_df = command(build_session(), **args)
    except TermshiftError as error:
        print(f"termshift: {error}", file=sys.stderr)
        return 1
    if save_path:
        result_df.write.mode("errorifexists").parquet(save_path)
    elif "list_position" in result_df.columns:
        result_df.orderBy("list_position").show(num_rows, truncate=False)
    else:
        result_df.show(num_rows, truncate=False)
    return 0
