"""Command-line interface: ``python -m tickflow <command>``.

Each command is a function whose first parameter is the SparkSession. The remaining parameters become options of the
same name, and those without a default are required.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from tickflow.cli import batch, streams
from tickflow.cli.options import OPTIONS
from tickflow.session import build_session


def _add_command(subparsers, command: Callable) -> None:
    description = inspect.getdoc(command)
    name = command.__name__.replace("_", "-")
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(command=command)
    for parameter in list(inspect.signature(command).parameters.values())[1:]:
        option = dict(OPTIONS[parameter.name])
        if parameter.default is parameter.empty:
            option["required"] = True
        else:
            option["default"] = parameter.default
            option["help"] += (
                f" (default: {parameter.default})" if parameter.default else ""
            )
        parser.add_argument(f"--{parameter.name.replace('_', '-')}", **option)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tickflow",
        description="Market trade ingest, bars and price estimates on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in (*streams.COMMANDS, *batch.COMMANDS):
        _add_command(subparsers, command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tickflow").setLevel(logging.INFO)
    command = options.pop("command")
    command(build_session(f"tickflow {command.__name__}"), **options)
