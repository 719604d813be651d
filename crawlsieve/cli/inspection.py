"""Subcommands that inspect exports and the index."""

import inspect
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from crawlsieve.cli.common import add_command, positive
from crawlsieve.errors import JobError
from crawlsieve.jobs.adhoc import run_sql
from crawlsieve.jobs.report import list_files, locate_export, report_folder
from crawlsieve.models import forecasts
from crawlsieve.plans.registry import discover_queries
from crawlsieve.sources.domain_lists import read_domain_folder
from crawlsieve.sources.index import read_index
from crawlsieve.sources.tables import write_table
from crawlsieve.sources.text_files import read_lines

_FORECAST_CASES = {
    "recapture": forecasts.recapture_cases,
    "change": forecasts.change_cases,
}


def add_commands(subparsers) -> None:
    """Register this module's subcommands."""
    for name, handler in (
        ("report", _report),
        ("files", _list_files),
        ("preview", _preview),
    ):
        parser = add_command(subparsers, name, handler, "results")
        parser.add_argument(
            "--crawl", help="whose export to look at; by default the last one"
        )
        if handler is _preview:
            parser.add_argument("--lines", type=positive, default=5)

    add_command(subparsers, "lists", _count_list_entries, "domains")

    sql_parser = add_command(subparsers, "sql", _run_sql, "index", "domains", "output")
    sql_parser.add_argument(
        "statement", help="a query over ccindex, domains_csv and domains_norm"
    )
    sql_parser.add_argument(
        "--set", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )

    forecast_parser = add_command(
        subparsers, "forecast", _forecast, "index", "crawl", "output"
    )
    forecast_parser.add_argument("event", choices=_FORECAST_CASES)
    forecast_parser.add_argument(
        "--check-against", help="the next crawl, if it is already indexed"
    )

    query_parser = add_command(subparsers, "query", _run_query, "data")
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of: %(choices)s"
    )
    query_parser.add_argument(
        "--crawl", help="the crawl to look at, for the queries that take one"
    )
    query_parser.add_argument(
        "--terms", nargs="+", help="what to look for, for the text search"
    )
    query_parser.add_argument(
        "--output", help="a new folder in which to keep the whole result"
    )


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report an export's file, byte and record counts."""
    return report_folder(spark, locate_export(spark, args.results, args.crawl))


def _list_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """List an export's files."""
    return list_files(spark, locate_export(spark, args.results, args.crawl))


def _preview(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a few lines of an export."""
    export_dir = locate_export(spark, args.results, args.crawl)
    return read_lines(spark, export_dir).select("line").limit(args.lines)


def _count_list_entries(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the entries in each uploaded CSV file."""
    return (
        read_domain_folder(spark, args.domains)
        .groupBy("file_name")
        .count()
        .orderBy("file_name")
    )


def _run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run SQL against the index and domain lists, write the result and show its first rows."""
    captures = read_index(spark, args.index)
    entries = read_domain_folder(spark, args.domains)
    return run_sql(
        captures, entries, args.statement, args.output, dict(args.set), args.max_rows
    )


def _forecast(spark: SparkSession, args: Namespace) -> forecasts.ForecastMetrics:
    """Train a model, save it with per-URL predictions for a crawl, and report its error if known."""
    captures = read_index(spark, args.index)
    dataset = _FORECAST_CASES[args.event](captures, args.crawl, args.check_against)
    return forecasts.train_and_score(dataset, args.output).accuracy


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query against a directory of input tables."""
    query = discover_queries()[args.name]
    options = {
        name: getattr(args, name) for name in ("crawl", "terms") if getattr(args, name)
    }
    if (
        unsupported_options := options.keys()
        - inspect.signature(query).parameters.keys()
    ):
        raise JobError(f"{args.name} does not take --{min(unsupported_options)}")
    result = query(spark, args.data, **options)
    return write_table(result, args.output) if args.output else result
