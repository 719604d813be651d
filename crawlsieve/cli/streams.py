"""Subcommands that run streaming jobs on incoming files."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from crawlsieve.cli.common import (
    add_command,
    add_filter_options,
    build_capture_filter,
    positive,
)
from crawlsieve.jobs.export import load_domains
from crawlsieve.schemas import CAPTURES, WAT_RECORDS
from crawlsieve.streaming.base import StreamJob
from crawlsieve.streaming.captures import DomainCoverage, HourlyFetches, LatestPerDigest
from crawlsieve.streaming.download_queue import DownloadQueue
from crawlsieve.streaming.inbox import (
    FILES_PER_BATCH,
    read_text_stream,
    read_parquet_stream,
)
from crawlsieve.streaming.metadata_pairs import MetadataPairs


def add_commands(subparsers) -> None:
    """Register this module's subcommands."""
    latest_parser = add_command(
        subparsers,
        "watch-winners",
        _stream_latest_captures,
        "inbox",
        "domains",
        "output",
    )
    for parser in (
        add_filter_options(latest_parser),
        add_command(
            subparsers, "watch-domains", _domains, "inbox", "domains", "output"
        ),
        add_command(
            subparsers, "watch-hours", _stream_hourly_counts, "inbox", "output"
        ),
        add_command(subparsers, "watch-exports", _stream_exports, "inbox", "output"),
        add_command(
            subparsers,
            "watch-metadata",
            _metadata,
            "inbox",
            "metadata",
            "crawl",
            "output",
        ),
    ):
        parser.add_argument(
            "--every", help="an interval such as '5 minutes'; else stop when done"
        )
        parser.add_argument("--files-per-batch", type=positive, default=FILES_PER_BATCH)


def _captures(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_parquet_stream(spark, args.inbox, CAPTURES, args.files_per_batch)


def _run_stream(job: StreamJob, args: Namespace) -> DataFrame:
    job.start(args.every).awaitTermination()
    return job.read()


def _stream_latest_captures(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain each crawl's latest capture per digest from a stream of index files."""
    domains = load_domains(spark, args.domains)
    job = LatestPerDigest(
        _captures(spark, args), domains, args.output, build_capture_filter(args)
    )
    return _run_stream(job, args)


def _domains(spark: SparkSession, args: Namespace) -> DataFrame:
    """Track capture times for each listed domain from a stream of index files."""
    domains = load_domains(spark, args.domains)
    return _run_stream(
        DomainCoverage(_captures(spark, args), domains, args.output), args
    )


def _stream_hourly_counts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count fetches and failures per hour from a stream of index files."""
    return _run_stream(HourlyFetches(_captures(spark, args), args.output), args)


def _stream_exports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Queue archive locations for download from a stream of export files."""
    lines = read_text_stream(spark, args.inbox, args.files_per_batch)
    return _run_stream(DownloadQueue(lines, args.output), args)


def _metadata(spark: SparkSession, args: Namespace) -> DataFrame:
    """Join a stream of index rows with a stream of page metadata."""
    metadata = read_parquet_stream(
        spark, args.metadata, WAT_RECORDS, args.files_per_batch
    )
    return _run_stream(
        MetadataPairs(_captures(spark, args), metadata, args.crawl, args.output), args
    )
