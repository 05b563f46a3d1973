"""CLI that maps ``commands`` functions to subcommands and keyword-only parameters to options."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Sequence

from specimill.commands import COMMANDS
from specimill.scratch import scratch_scope
from specimill.session import catalog_settings, session_builder


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exit before starting Spark if an option is unknown or missing."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("command")
    catalog_config = catalog_settings(options.pop("metastore"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = (
        session_builder(f"specimill {name}").config(map=catalog_config).getOrCreate()
    )
    with scratch_scope(spark):
        COMMANDS[name](spark, **options)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser(
        prog="specimill",
        description="Spark jobs for a specimen object store and its search index.",
    )
    parser.add_argument(
        "--metastore", help="URIs of a Hive metastore other than the site's own"
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, function in COMMANDS.items():
        description = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            allow_abbrev=False,
        )
        for parameter in inspect.signature(function, eval_str=True).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    "--" + parameter.name.replace("_", "-"), **_option(parameter)
                )
    return parser


def _option(parameter: inspect.Parameter) -> dict[str, typing.Any]:
    """Return the ``add_argument`` keyword arguments for a parameter.

    A ``bool`` becomes a flag and a ``Sequence`` accepts multiple values. Non-flag options without
    a default are required.
    """
    if parameter.annotation is bool:
        return {"action": "store_true"}
    kwargs = {
        "type": next(iter(typing.get_args(parameter.annotation)), parameter.annotation)
    }
    if typing.get_origin(parameter.annotation) is Sequence:
        kwargs["nargs"] = "+"
    if parameter.default is parameter.empty:
        return {**kwargs, "required": True}
    help_text = None if parameter.default is None else "default: %(default)s"
    return {**kwargs, "default": parameter.default, "help": help_text}
