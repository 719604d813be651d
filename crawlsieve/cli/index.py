"""Subcommands that register, measure and rewrite the crawl index."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crawlsieve.cli.common import add_command
from crawlsieve.errors import MissingInputError
from crawlsieve.jobs.estimate import estimate_scans
from crawlsieve.jobs.export import load_domains
from crawlsieve.jobs.validation import validate_captures
from crawlsieve.operators.index_quality import MAX_LENGTH, MIN_LENGTH
from crawlsieve.operators.selection import PAGE_SUBSET, filter_by_domains, to_records
from crawlsieve.sources.catalog import IndexTable
from crawlsieve.sources.classic_cdx import write_classic_cdx
from crawlsieve.sources.index import (
    list_partitions,
    read_index,
    write_index,
    write_sorted_index,
)


def add_commands(subparsers) -> None:
    """Register this module's subcommands."""
    attach_parser = add_command(subparsers, "attach", _attach, "index", "crawl")
    attach_parser.add_argument("--subset", default=PAGE_SUBSET)
    attach_parser.add_argument(
        "--table", default="ccindex", help="the name of the catalog table"
    )

    add_command(subparsers, "estimate", _estimate, "index")

    copy_parser = add_command(subparsers, "copy-index", _copy, "index", "output")
    copy_parser.add_argument(
        "--domains", help="a folder of domain lists to cut the index down to"
    )
    copy_parser.add_argument(
        "--sorted", action="store_true", help="sort by domain, for short lists"
    )

    validate_parser = add_command(subparsers, "validate", _validate, "index", "output")
    validate_parser.add_argument("--min-length", type=int, default=MIN_LENGTH)
    validate_parser.add_argument("--max-length", type=int, default=MAX_LENGTH)

    convert_parser = add_command(
        subparsers, "to-classic", _convert_to_classic_cdx, "index", "output"
    )
    for parser in (copy_parser, validate_parser, convert_parser):
        parser.add_argument(
            "--crawls", nargs="+", help="the crawls to take; by default all"
        )


def _captures(spark: SparkSession, args: Namespace) -> DataFrame:
    captures = read_index(spark, args.index)
    if not args.crawls:
        return captures
    if missing_crawls := set(args.crawls) - {
        crawl for crawl, _ in list_partitions(spark, args.index)
    }:
        raise MissingInputError(
            f"the index at {args.index} has no crawl={min(missing_crawls)}"
        )
    return captures.filter(col("crawl").isin(args.crawls))


def _attach(spark: SparkSession, args: Namespace) -> dict:
    """Register the index as a catalog table, then add and verify one partition."""
    table = IndexTable(spark, args.table, args.index)
    table.declare()
    table.attach(args.crawl, args.subset)
    table.verify(args.crawl, args.subset)
    return {"table": args.table, "crawl": args.crawl, "subset": args.subset}


def _estimate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Estimate the bytes an export would scan for each partition."""
    return estimate_scans(spark, args.index).orderBy("crawl", "subset", ascending=False)


def _copy(spark: SparkSession, args: Namespace) -> dict:
    """Copy the index, optionally filtered to listed domains, sorted by domain, or both."""
    captures = _captures(spark, args)
    if args.domains:
        captures = filter_by_domains(captures, load_domains(spark, args.domains))
    writer = write_sorted_index if args.sorted else write_index
    writer(captures, args.output)
    return {"captures": read_index(spark, args.output).count()}


def _validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write valid captures, quarantine invalid ones, and count rows by validation result."""
    return validate_captures(
        _captures(spark, args), args.output, args.min_length, args.max_length
    )


def _convert_to_classic_cdx(spark: SparkSession, args: Namespace) -> dict:
    """Convert the index to sorted classic CDX files."""
    write_classic_cdx(to_records(_captures(spark, args)), args.output)
    return {"location": args.output}
