"""Command-line interface: ``python -m ratingloop <command> --help``.

Each command prints its job report as JSON, and exits with status 1 if the job failed.
"""

import argparse
import dataclasses
import inspect
import json
import sys
from collections.abc import Sequence
from datetime import datetime
from types import UnionType
from typing import Any, Literal, get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from ratingloop import commands
from ratingloop.errors import JobError
from ratingloop.functions.times import to_naive_utc
from ratingloop.session import build_session
from ratingloop.sources.store import Store


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(build_parser().parse_args(argv))
    command = options["command"]
    spark = build_session()
    try:
        parameters = inspect.signature(command).parameters.values()
        outcome = command(
            *[_resolve_argument(parameter, options, spark) for parameter in parameters]
        )
        output_info = {"folder": outcome.folder} if outcome.folder else {}
        print(json.dumps(outcome.report | output_info, indent=2, default=str))
        outcome.raise_on_failure()
    except (JobError, AnalysisException) as error:
        print(f"failed: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "ratingloop", description="Prepare, ingest, monitor and model ratings."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in vars(commands).items():
        if (
            name.startswith("_")
            or getattr(command, "__module__", None) != commands.__name__
        ):
            continue
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for parameter in inspect.signature(command).parameters.values():
            if parameter.annotation is Store:
                _add_option(subparser, parameter.name, str, parameter.default)
            elif dataclasses.is_dataclass(parameter.annotation):
                for field in dataclasses.fields(parameter.annotation):
                    _add_option(subparser, field.name, field.type, field.default)
            elif parameter.annotation is not SparkSession:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def iso_time(text: str) -> datetime:
    return to_naive_utc(datetime.fromisoformat(text))


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    required = default is inspect.Parameter.empty
    kwargs: dict[str, Any] = (
        {"required": True}
        if required
        else {"default": default, "help": "default: %(default)s"}
    )
    if annotation is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    elif get_origin(annotation) is Literal:
        kwargs["choices"] = get_args(annotation)
    elif get_origin(annotation) is tuple:
        kwargs |= {"nargs": "*", "type": get_args(annotation)[0]}
    elif get_origin(annotation) is UnionType:
        kwargs["type"] = get_args(annotation)[0]
    else:
        kwargs["type"] = iso_time if annotation is datetime else annotation
    parser.add_argument(f"--{name.replace('_', '-')}", **kwargs)


def _resolve_argument(
    parameter: inspect.Parameter, options: dict[str, Any], spark: SparkSession
) -> Any:
    annotation = parameter.annotation
    if annotation is SparkSession:
        return spark
    if annotation is Store:
        return Store(spark, options[parameter.name])
    if dataclasses.is_dataclass(annotation):
        return annotation(
            **{
                field.name: options[field.name]
                for field in dataclasses.fields(annotation)
            }
        )
    return options[parameter.name]
