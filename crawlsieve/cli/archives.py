"""Subcommands that read archive files and other published formats."""

from argparse import Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crawlsieve.cli.common import add_command, positive
from crawlsieve.jobs.derive_metadata import derive_metadata
from crawlsieve.jobs.download import PageDownload
from crawlsieve.jobs.index_download import download_index
from crawlsieve.jobs.repack import MAX_FILE_BYTES, repack
from crawlsieve.operators.selection import (
    filter_fetched_pages,
    newest_per_digest,
    to_records,
)
from crawlsieve.operators.transfers import plan_ranges
from crawlsieve.schemas import WAT_RECORDS
from crawlsieve.sources.archive_files import list_archives
from crawlsieve.sources.cdx_json import COLUMNS, load_cdx_json
from crawlsieve.sources.classic_cdx import load_classic_cdx
from crawlsieve.sources.index import read_index
from crawlsieve.sources.index_files import PARSERS
from crawlsieve.sources.tables import write_table
from crawlsieve.sources.text_files import read_lines, read_numbered_lines
from crawlsieve.sources.warc import load_responses
from crawlsieve.sources.wat import load_metadata
from crawlsieve.sources.wet import load_texts


def _read_wat_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_lines(spark, folder).toDF(*WAT_RECORDS.names)


_ARCHIVE_LOADERS = {
    "warc": load_responses,
    "wet": load_texts,
    "wet-gz": partial(load_texts, gzipped=True),
}
# Maps each line-delimited format to its (reader, loader) pair.
_LINE_LOADERS = {
    "cdx-json": (read_lines, load_cdx_json),
    "classic-cdx": (read_numbered_lines, load_classic_cdx),
    "wat": (_read_wat_records, load_metadata),
}


def add_commands(subparsers) -> None:
    """Register this module's subcommands."""
    plan_parser = add_command(
        subparsers, "plan-download", _plan_byte_ranges, "export", "output"
    )
    plan_parser.add_argument(
        "--max-gap", type=int, default=0, help="bytes between records of one range"
    )

    download_parser = add_command(
        subparsers, "download", _download_pages, "export", "archives", "output"
    )
    download_parser.add_argument(
        "--installments", type=positive, default=1, help="shares stored apart"
    )
    download_parser.add_argument(
        "--fallback-index", help="an index with other copies of failed pages"
    )

    repack_parser = add_command(
        subparsers, "repack", _repack, "export", "archives", "output"
    )
    repack_parser.add_argument(
        "--max-file-bytes", type=positive, default=MAX_FILE_BYTES
    )

    for parser in (plan_parser, download_parser, repack_parser):
        parser.add_argument("--export-format", choices=PARSERS, default="cdx-json")

    index_parser = add_command(
        subparsers, "download-index", _download_index, "lines", "archives", "output"
    )
    index_parser.add_argument("format", choices=PARSERS)

    add_command(subparsers, "derive-metadata", _derive_metadata, "archives", "output")

    archives_parser = add_command(
        subparsers, "load-archives", _load_archives, "archives", "output"
    )
    archives_parser.add_argument("format", choices=_ARCHIVE_LOADERS)

    lines_parser = add_command(subparsers, "load-lines", _load_lines, "lines", "output")
    lines_parser.add_argument("format", choices=_LINE_LOADERS)


def _records(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the latest record per digest, even if the directory holds files from several runs."""
    records = PARSERS[args.export_format](read_lines(spark, args.export)).select(
        *COLUMNS
    )
    return newest_per_digest(records.dropna(subset="digest"))


def _plan_byte_ranges(spark: SparkSession, args: Namespace) -> dict:
    """Compute and write the byte ranges of an export's pages in each archive file."""
    ranges = plan_ranges(_records(spark, args), args.max_gap)
    return {"ranges": write_table(ranges, args.output).count()}


def _download_pages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Download an export's pages, skipping those already stored, and count them by outcome."""
    download = PageDownload(spark, args.output)
    download.fetch(_records(spark, args), args.archives, args.installments)
    if args.fallback_index:
        fallback_records = to_records(
            filter_fetched_pages(read_index(spark, args.fallback_index))
        )
        download.retry_from_copies(fallback_records, args.archives)
    return download.outcomes().groupBy("outcome").count()


def _download_index(spark: SparkSession, args: Namespace) -> dict:
    """Download every successful capture in the index files, including duplicate content."""
    tables = download_index(spark, args.lines, args.format, args.archives, args.output)
    return {name: df.count() for name, df in tables._asdict().items()}


def _derive_metadata(spark: SparkSession, args: Namespace) -> dict:
    """Build the wat_records table from WARC files for the link, header and SEO queries."""
    pages, corrupt_files = derive_metadata(
        list_archives(spark, args.archives), args.output
    )
    return {"records": pages.count(), "damaged_files": corrupt_files.count()}


def _repack(spark: SparkSession, args: Namespace) -> dict:
    """Copy an export's pages into compact archive files with their own index."""
    records = _records(spark, args)
    copied_df, failed_df = repack(
        records, args.archives, args.output, args.max_file_bytes
    )
    return {"copied": copied_df.count(), "failed": failed_df.count()}


def _load_archives(spark: SparkSession, args: Namespace) -> dict:
    """Load a directory of WARC or WET files into a table."""
    loader = _ARCHIVE_LOADERS[args.format]
    records, corrupt_files = loader(list_archives(spark, args.archives), args.output)
    return {"records": records.count(), "damaged_files": corrupt_files.count()}


def _load_lines(spark: SparkSession, args: Namespace) -> dict:
    """Load a directory of CDX files or JSON Lines page metadata into a table."""
    reader, loader = _LINE_LOADERS[args.format]
    records, malformed_df = loader(reader(spark, args.lines), args.output)
    return {"records": records.count(), "quarantined": malformed_df.count()}
