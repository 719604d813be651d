"""Argument parsing and output helpers shared by the subcommands."""

import json
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from dataclasses import asdict, is_dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json

from crawlsieve.operators.selection import HTML_PAGES, CaptureFilter

_OPTION_HELP = {
    "source": "a domain list: CSV files with a header, or a .parquet table with a domain column",
    "domains": "the folder of uploaded domain lists",
    "index": "the root of the crawl index, above its crawl= folders",
    "results": "the folder of exports and their run records",
    "crawl": "the name of a crawl, such as CRAWL-2025-30",
    "calendar": "a Parquet table of crawls and when they were published",
    "work": "a folder in which progress is kept between starts",
    "export": "the folder of one export",
    "split": "the folder of exports that were split by domain",
    "archives": "the folder that the index's archive file names are relative to",
    "lines": "a folder of text files, compressed or not",
    "inbox": "the folder into which files arrive",
    "metadata": "the folder into which Parquet files of page metadata arrive",
    "data": "a folder with the input tables as <name>.parquet",
    "output": "the folder to write to",
}


def add_command(
    subparsers, name: str, handler: Callable, *required_options: str
) -> ArgumentParser:
    """Register a subcommand and its required options, using the handler's docstring as help."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    for option in required_options:
        parser.add_argument(f"--{option}", required=True, help=_OPTION_HELP[option])
    parser.add_argument(
        "--max-rows", type=positive, default=100, help="the most rows to print"
    )
    parser.set_defaults(run=handler)
    return parser


def positive(text: str) -> int:
    """Parse a positive integer, for use as an argparse ``type``."""
    if int(text) < 1:
        raise ArgumentTypeError("must be at least 1")
    return int(text)


def add_filter_options(parser: ArgumentParser) -> ArgumentParser:
    """Add the options used by ``build_capture_filter``."""
    group = parser.add_argument_group("which captures qualify")
    group.add_argument("--subset", default=HTML_PAGES.subset)
    group.add_argument("--status", type=int, nargs="*", default=HTML_PAGES.statuses)
    group.add_argument(
        "--mime", nargs="*", default=HTML_PAGES.mime_types, help="detected types"
    )
    group.add_argument(
        "--min-length", type=int, help="least bytes of the archive record"
    )
    group.add_argument(
        "--max-length", type=int, help="most bytes of the archive record"
    )
    group.add_argument("--where", help="a further SQL condition on the index columns")
    return parser


def build_capture_filter(args: Namespace) -> CaptureFilter:
    """Build a ``CaptureFilter`` from the parsed arguments."""
    statuses = tuple(args.status)
    mime_types = tuple(args.mime)
    return CaptureFilter(
        args.subset, statuses, mime_types, args.min_length, args.max_length, args.where
    )


def print_result(result: DataFrame | object, max_rows: int) -> None:
    """Print a job summary as one JSON line, or up to ``max_rows`` DataFrame rows, one per line."""
    if not isinstance(result, DataFrame):
        print(json.dumps(asdict(result) if is_dataclass(result) else result))
        return
    json_col = to_json(struct("*"), {"ignoreNullFields": "false"})
    lines = result.select(json_col).take(max_rows + 1)
    for (line,) in lines[:max_rows]:
        print(line)
    if len(lines) > max_rows:
        print(f"crawlsieve: only the first {max_rows} rows are shown", file=sys.stderr)
