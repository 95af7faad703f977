"""Command-line interface: one subcommand per job, with options generated from the job's keyword-only arguments."""

import argparse
import inspect
import os
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import NoneType, UnionType
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame

from faultscope.plans import (
    attempts,
    history,
    log_files,
    logs,
    models,
    reports,
    streams,
    trends,
)
from faultscope.session import build_session
from faultscope.sinks.tables import replace_table
from faultscope.sources.database import Database

PASSWORD_ENV_VAR = "FAULTSCOPE_DB_PASSWORD"

Job = Callable[..., DataFrame]

_DESCRIPTION = "Find out which batch jobs fail, where and why."
_OPTION_TYPES: dict[Any, dict[str, Any]] = {
    str: {"type": str},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    tuple[str, ...]: {"nargs": "+"},
}


def connect(
    *,
    url: str,
    user: str | None = None,
    namespace: str | None = None,
    connections: int = Database.connections,
) -> Database:
    """Create a ``Database`` for a JDBC URL. The password is read from the environment, never from a CLI option."""
    return Database(url, user, os.environ.get(PASSWORD_ENV_VAR), namespace, connections)


def discover_jobs() -> dict[str, Job]:
    """Return all jobs (the public functions in ``faultscope.plans``), keyed by name."""
    return {
        name: function
        for module in (
            reports,
            history,
            logs,
            log_files,
            trends,
            attempts,
            streams,
            models,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any] | None:
    """Return the ``add_argument`` kwargs for a type annotation, or ``None`` if the CLI doesn't support the type."""
    if get_origin(annotation) is UnionType:
        (annotation,) = (
            member for member in get_args(annotation) if member is not NoneType
        )
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    return _OPTION_TYPES.get(annotation)


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for param in inspect.signature(function).parameters.values():
        kwargs = param.kind is param.KEYWORD_ONLY and _get_argparse_kwargs(
            param.annotation
        )
        if kwargs:
            # Require an output directory, or the job's output would be lost when the command exits.
            is_required = param.default is param.empty or param.name == "output_dir"
            help_text = (
                None
                if is_required or not param.default
                else f"default: {param.default}"
            )
            flag = f"--{param.name.replace('_', '-')}"
            parser.add_argument(
                flag,
                default=argparse.SUPPRESS,
                required=is_required,
                help=help_text,
                **kwargs,
            )


def build_parser(
    jobs: Mapping[str, Job] | None = None, description: str = _DESCRIPTION
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per entry in ``jobs``, which defaults to ``discover_jobs()``."""
    parser = argparse.ArgumentParser(prog="faultscope", description=description)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or discover_jobs()).items():
        docstring = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(job=job)
        if "database" in inspect.signature(job).parameters:
            subparser.epilog = f"The password is taken from the environment variable {PASSWORD_ENV_VAR}."
            _add_options(subparser, connect)
        else:
            subparser.add_argument(
                "data_dir", help="the folder that holds the tables as TABLE.parquet"
            )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=150,
            metavar="ROWS",
            help="rows to print (default: 150)",
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="also write the result as a Parquet table"
        )
        _add_options(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> int:
    """Run the job selected by ``argv`` and print the first rows of its result."""
    options = vars((parser or build_parser()).parse_args(argv))
    job, master, num_rows, save_path = (
        options.pop(name) for name in ("job", "master", "show", "save")
    )
    db_options = {
        name: options.pop(name)
        for name in inspect.signature(connect).parameters
        if name in options
    }
    source = connect(**db_options) if db_options else options.pop("data_dir")
    result_df = job(build_session(master), source, **options)
    if save_path:
        result_df = replace_table(result_df, save_path)
    if num_rows:
        result_df.show(num_rows, truncate=False)
    return 0
