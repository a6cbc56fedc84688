"""Command-line interface. Options and help text are generated from each command's signature and docstring."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from callweave.commands import COMMANDS
from callweave.plans.catalog import REPORTS
from callweave.session import build_session
from callweave.sources import scratch
from callweave.sources.schemas import SchemaError


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.default is parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if parameter.annotation is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    elif parameter.annotation in (int, int | None):
        kwargs["type"] = int
    elif parameter.annotation is float:
        kwargs["type"] = float
    elif isinstance(parameter.default, tuple):
        kwargs["nargs"] = "+"
    elif parameter.name == "report":
        kwargs |= {"choices": list(REPORTS), "metavar": "REPORT"}
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser(
        prog="callweave",
        description="Risk analytics over a phone-contact network. An input table is a Parquet path or table:db.name.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser(
        "list-reports", help="Name the ready-made reports."
    ).set_defaults(function=None)
    for function in COMMANDS:
        name = function.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(function),
            description=inspect.getdoc(function),
        )
        subparser.set_defaults(function=function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then clean up its scratch tables."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    function = options.pop("function")
    if function is None:
        print(
            "\n".join(
                f"{name}: {_get_docstring_summary(report)}"
                for name, report in REPORTS.items()
            )
        )
        return
    spark = build_session(f"callweave {function.__name__}")
    try:
        with scratch.scope(spark):
            function(spark, **options)
    except (FileExistsError, SchemaError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
