"""Command-line interface. Each command is a function whose parameters become CLI arguments.

Every plan is exposed as a subcommand of the same name, ``live`` runs the pipeline as a service, and
``ask`` queries its stores.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from types import ModuleType, NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from quotemill import questions
from quotemill.live import run_live
from quotemill.operators.serving import to_api_documents
from quotemill.plans import (
    analytics,
    candles,
    feeds,
    quality,
    serving,
    signals,
    stores,
    tuning,
)
from quotemill.session import build_session

Command = Callable[..., DataFrame]

PLAN_MODULES = (feeds, quality, signals, stores, candles, serving, analytics, tuning)
DEFAULT_SHOW_ROWS = 20


def get_all_plans() -> dict[str, Command]:
    """Return all plans, keyed by name."""
    return {
        name: plan
        for module in PLAN_MODULES
        for name, plan in discover_commands(module).items()
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all commands, using their docstrings as help text."""
    parser = argparse.ArgumentParser(
        "quotemill", description="Market tick analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    _add_command(subparsers, "live", run_live)
    ask_parser = subparsers.add_parser(
        "ask", help="Ask the stores.", description=questions.__doc__
    )
    ask_subparsers = ask_parser.add_subparsers(required=True, metavar="question")
    for name, question in discover_commands(questions).items():
        _add_command(ask_subparsers, name, question)
    for name, plan in get_all_plans().items():
        _add_command(subparsers, name, plan)
    return parser


def build_module_parser(module: ModuleType) -> argparse.ArgumentParser:
    """Build a parser for the commands defined in a single module."""
    parser = argparse.ArgumentParser(module.__package__, description=module.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in discover_commands(module).items():
        _add_command(subparsers, name, command)
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    parser: argparse.ArgumentParser | None = None,
) -> None:
    """Run a command, then print the first rows or save the full result."""
    args = vars((parser or build_parser()).parse_args(argv))
    command, output_dir, as_json, num_rows = map(
        args.pop, ("command", "save", "json", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    result_df = command(spark or build_session(f"quotemill {command.__name__}"), **args)
    if output_dir and as_json:
        to_api_documents(result_df).write.text(output_dir)
    elif output_dir:
        result_df.write.parquet(output_dir)
    elif as_json:
        for row in to_api_documents(result_df).take(num_rows):
            print(row.document)
    else:
        result_df.show(num_rows, truncate=False)


def discover_commands(module: ModuleType) -> dict[str, Command]:
    """Return the public functions defined in ``module`` that have a ``spark`` parameter."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
        if "spark" in inspect.signature(member).parameters
    }


def _add_command(subparsers, name: str, command: Command) -> None:
    """Register a subcommand. Required parameters are positional; the rest become options."""
    text = inspect.getdoc(command).replace("``", "")
    parser = subparsers.add_parser(name, help=text.splitlines()[0], description=text)
    parser.set_defaults(command=command)
    for param in list(inspect.signature(command).parameters.values())[1:]:
        options = _get_argument_options(param.annotation)
        if param.default is param.empty:
            parser.add_argument(param.name, **options)
        else:
            flag = f"--{param.name.replace('_', '-')}"
            parser.add_argument(
                flag, default=param.default, help="(%(default)s)", **options
            )
    output_group = parser.add_argument_group("result")
    output_group.add_argument(
        "--save", metavar="FOLDER", help="write all rows to this new folder"
    )
    output_group.add_argument(
        "--json", action="store_true", help="give one JSON document per row"
    )
    output_group.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=DEFAULT_SHOW_ROWS,
        help="rows to show",
    )


def _get_argument_options(annotation) -> dict:
    """Map a type annotation to keyword arguments for ``add_argument``."""
    if isinstance(annotation, UnionType):
        (annotation,) = set(get_args(annotation)) - {NoneType}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(annotation):
        return {"nargs": "+", "type": get_args(annotation)[0]}
    return {
        "type": {date: date.fromisoformat, datetime: _instant}.get(
            annotation, annotation
        )
    }


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)
