"""Command-line interface with one subcommand per job. Results are printed as JSON lines."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from crawlsieve.cli import archives, exports, index, inspection, streams
from crawlsieve.cli.common import print_result
from crawlsieve.errors import JobError
from crawlsieve.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands registered."""
    parser = argparse.ArgumentParser(
        prog="crawlsieve",
        description="Select, export, fetch and analyse web-archive captures for a domain list.",
        epilog="Arguments can be kept in a file, one per line, and passed as @file.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for module in (exports, inspection, index, archives, streams):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return 0 on success or 1 if the job failed."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("crawlsieve").setLevel(logging.INFO)
    try:
        print_result(args.run(build_session(), args), args.max_rows)
    except (JobError, AnalysisException) as error:
        print(f"crawlsieve: {error}", file=sys.stderr)
        return 1
    return 0
