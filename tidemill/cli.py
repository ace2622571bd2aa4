"""Command-line interface. Each job is a subcommand whose options map to the job's parameters."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import UnionType

from pyspark.sql import DataFrame, SparkSession

from tidemill import catalog
from tidemill.plans.inspection import summarize_plan
from tidemill.session import build_session
from tidemill.sources.jdbc import Database
from tidemill.sources.tables import StoredTable, read_table, write_table
from tidemill.sources.topics import Topic, open_topic

# Parameter types that are parsed directly from the option string.
_VALUE_PARSERS: dict[type, Callable[[str], object]] = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}

# Parameter types that need a SparkSession, mapped to their loader and help text.
_RESOURCE_LOADERS: dict[type, tuple[Callable[[SparkSession, str], object], str]] = {
    DataFrame: (read_table, "path of a stored table or of Parquet files"),
    StoredTable: (StoredTable, "path of a stored table"),
    Topic: (open_topic, "kafka://host:port/name, path or path#name"),
    Database: (Database, "JDBC URL"),
}


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a named query on the raw tables in a folder."""
    queries = catalog.queries()
    if name not in queries:
        raise SystemExit(f"no query {name!r}; choose from {', '.join(sorted(queries))}")
    return queries[name](spark, data_dir)


def list_queries() -> None:
    """Print the name and summary of every named query."""
    for name, query_func in sorted(catalog.queries().items()):
        print(f"{name:34}{_get_doc_summary(query_func)}")


def read(table: DataFrame) -> DataFrame:
    """Show a table or, with --save, copy plain Parquet files into a stored table."""
    return table


def compact(table: StoredTable) -> None:
    """Compact a table written in many small batches. Only use between runs of its job."""
    table.replace(table.read())


def list_superseded(table: StoredTable) -> None:
    """Print the folders that the latest version of a table no longer references."""
    for folder in table.superseded_folders():
        print(folder)


def main(argv: Sequence[str] | None = None, jobs: Sequence[catalog.Job] = ()) -> None:
    """Run one of ``jobs`` (default: the workload jobs). Spark config comes from spark-submit."""
    builtin_jobs = query, list_queries, read, compact, list_superseded
    args = build_parser(jobs or [*builtin_jobs, *catalog.jobs().values()]).parse_args(
        argv
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(
        logging.WARNING if args.quiet else logging.INFO
    )
    parameters = _get_cli_parameters(args.job)
    spark = build_session(f"tidemill {args.command}") if parameters else None
    job_kwargs = {
        name: _resolve_argument(
            spark, _get_parameter_type(parameter), getattr(args, name, None)
        )
        for name, parameter in parameters.items()
    }
    result = args.job(**job_kwargs)
    if not isinstance(result, DataFrame):
        return
    if args.explain:
        plan = summarize_plan(result)
        print(
            f"{plan.text}shuffles: {plan.shuffles}, hazards: {plan.hazards or 'none'}"
        )
    elif args.save:
        write_table(result, args.save)
    else:
        result.show(args.show, truncate=False)


def build_parser(jobs: Sequence[catalog.Job]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tidemill", description="Run a job or a named query."
    )
    parser.add_argument(
        "--quiet", action="store_true", help="do not log what is written"
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for job in jobs:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=_get_doc_summary(job),
            description=inspect.getdoc(job),
        )
        subparser.set_defaults(job=job)
        for parameter in _get_cli_parameters(job).values():
            if parameter.annotation is not SparkSession:
                _add_option(subparser, parameter)
        if inspect.signature(job).return_annotation is DataFrame:
            _add_result_options(subparser)
    return parser


def _get_cli_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    """Return the job parameters the CLI can supply. All others keep their defaults."""
    cli_types = [SparkSession, bool, Sequence[str], *_VALUE_PARSERS, *_RESOURCE_LOADERS]
    parameters = inspect.signature(job).parameters
    return {
        name: p for name, p in parameters.items() if _get_parameter_type(p) in cli_types
    }


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = _get_parameter_type(parameter)
    required = parameter.default is parameter.empty
    kwargs = {"required": True} if required else {"default": parameter.default}
    if not required and parameter.default is not None:
        kwargs["help"] = "default: %(default)s"
    if param_type is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    elif param_type == Sequence[str]:
        kwargs["nargs"] = "+"
    elif param_type in _RESOURCE_LOADERS:
        kwargs["help"] = _RESOURCE_LOADERS[param_type][1]
    else:
        kwargs["type"] = _VALUE_PARSERS[param_type]
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def _add_result_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group()
    group.add_argument(
        "--show", type=int, default=20, metavar="N", help="print N rows (20)"
    )
    group.add_argument("--save", metavar="PATH", help="store the result as a table")
    group.add_argument("--explain", action="store_true", help="print the result's plan")


def _get_parameter_type(parameter: inspect.Parameter) -> type:
    """Return the parameter's annotated type, unwrapping ``T | None`` to ``T``."""
    annotation = parameter.annotation
    return (
        typing.get_args(annotation)[0]
        if isinstance(annotation, UnionType)
        else annotation
    )


def _resolve_argument(spark: SparkSession, param_type: type, value: object) -> object:
    if param_type is SparkSession:
        return spark
    if param_type in _RESOURCE_LOADERS and value is not None:
        return _RESOURCE_LOADERS[param_type][0](spark, value)
    return value
