"""Command-line interface with one subcommand per function in ``marketflow.commands`` and one option per parameter."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from marketflow.commands import COMMANDS
from marketflow.session import build_session, temporary_settings
from marketflow.sources.topics import SETTING_PREFIX


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for the marketplace commands."""
    parser = argparse.ArgumentParser(
        prog="marketflow", description="Marketplace analytics on Spark."
    )
    kafka_help = (
        "a Kafka client option, such as security.protocol=SASL_SSL; may be repeated"
    )
    parser.add_argument(
        "--kafka-option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=kafka_help,
    )
    return add_subcommands(parser, COMMANDS)


def add_subcommands(
    parser: argparse.ArgumentParser, commands: Mapping[str, Callable]
) -> argparse.ArgumentParser:
    """Add a subcommand for each function, with an option for each parameter after the Spark session."""
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in commands.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            flag = f"--{parameter.name.replace('_', '-')}"
            default = parameter.default
            if default is parameter.empty:
                subparser.add_argument(flag, required=True)
            elif default is False:
                subparser.add_argument(flag, action="store_true")
            else:
                subparser.add_argument(
                    flag,
                    default=default,
                    type=str if default is None else type(default),
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    arguments = vars(build_parser().parse_args(argv))
    name = arguments.pop("command")
    spark = build_session(f"marketflow {name}")
    options = (option.partition("=") for option in arguments.pop("kafka_option"))
    kafka_settings = {
        f"{SETTING_PREFIX}kafka.{key.removeprefix('kafka.')}": value
        for key, _, value in options
    }
    with temporary_settings(spark, kafka_settings):
        COMMANDS[name](spark, **arguments)
