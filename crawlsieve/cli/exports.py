"""Subcommands that create and maintain exports."""

from argparse import ArgumentParser, Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc

from crawlsieve.cli.common import (
    add_command,
    add_filter_options,
    build_capture_filter,
    positive,
)
from crawlsieve.functions.sizes import sum_or_zero
from crawlsieve.jobs.backfill import BackfillResult, backfill
from crawlsieve.jobs.batched import BatchedExport
from crawlsieve.jobs.compaction import compact_exports
from crawlsieve.jobs.domain_split import FILE_BYTES, DomainSplit
from crawlsieve.jobs.export import (
    ExportOptions,
    ExportLocations,
    export_crawl,
    load_crawl,
    load_domains,
    publish_export,
)
from crawlsieve.jobs.incremental import IncrementalExport, LatestCaptures
from crawlsieve.jobs.upload import DEFAULT_LIST, Upload, upload_list
from crawlsieve.jobs.workflow import STAGES, ExportWorkflow
from crawlsieve.operators.domains import get_listed_domains
from crawlsieve.operators.run_costs import PRICE_PER_TB, with_costs
from crawlsieve.scaling.scratch import write_measured
from crawlsieve.schemas import CRAWLS, DOMAIN_LIST
from crawlsieve.sources.cdx_json import read_cdx_json
from crawlsieve.sources.index import list_partitions
from crawlsieve.sources.run_log import ExportRun, RunLog
from crawlsieve.sources.text_files import (
    RECORDS_PER_FILE,
    read_numbered_lines,
    write_gzip_lines,
)

_LOCATION_OPTIONS = ("domains", "index", "results")
# Placeholder crawl name used in the directory name and run record of a multi-crawl export.
_ALL_CRAWLS = "all-crawls"


def add_commands(subparsers) -> None:
    """Register this module's subcommands."""
    upload_parser = add_command(subparsers, "upload", _upload, "source", "domains")
    upload_parser.add_argument(
        "--name", default=DEFAULT_LIST, help="which of the lists this is"
    )
    upload_parser.add_argument(
        "--trim", action="store_true", help="strip blanks around each entry"
    )

    export_parser = _add_export_options(
        add_command(subparsers, "export", _export, *_LOCATION_OPTIONS, "crawl")
    )
    export_parser.add_argument(
        "--unseen-in", nargs="+", metavar="EXPORT", help="skip their digests"
    )

    workflow_parser = add_command(
        subparsers, "workflow", _workflow, "source", *_LOCATION_OPTIONS, "crawl"
    )
    _add_export_options(workflow_parser)
    workflow_parser.add_argument(
        "--until", choices=STAGES, default=STAGES[-1], help="where to stop"
    )

    batched_parser = add_command(
        subparsers,
        "export-batched",
        _export_in_batches,
        *_LOCATION_OPTIONS,
        "crawl",
        "work"
    )
    _add_export_options(batched_parser)
    batched_parser.add_argument(
        "--batch-size", type=positive, default=BatchedExport.batch_size
    )
    batched_parser.add_argument(
        "--batches-per-pass",
        type=positive,
        help="the most batches to share a scan of the index",
    )

    for parser in (
        export_parser,
        batched_parser,
        add_command(subparsers, "runs", _list_runs, "results"),
    ):
        parser.add_argument(
            "--price-per-tb",
            type=float,
            default=PRICE_PER_TB,
            help="what scanning the index costs",
        )

    backfill_parser = add_command(
        subparsers, "backfill", _backfill, *_LOCATION_OPTIONS, "calendar"
    )
    _add_export_options(backfill_parser, overwrite=False)

    merge_parser = add_command(
        subparsers, "merge-crawls", _merge, "domains", "index", "output"
    )
    merge_parser.add_argument(
        "--compact", action="store_true", help="rewrite the table in one piece"
    )
    extend_parser = add_command(
        subparsers, "extend", _extend_export, "domains", "index", "crawl", "output"
    )
    for incremental_parser in (merge_parser, extend_parser):
        incremental_parser.add_argument(
            "--results", help="a results folder to export the updated table to"
        )
        _add_export_options(incremental_parser)

    compact_parser = add_command(subparsers, "compact", _compact, "output")
    compact_parser.add_argument(
        "exports", nargs="+", help="the export folders to merge"
    )
    compact_parser.add_argument(
        "--records-per-file", type=positive, default=RECORDS_PER_FILE
    )

    split_parser = add_command(
        subparsers, "split-by-domain", _split, "domains", "output"
    )
    split_parser.add_argument(
        "exports", nargs="+", help="the export folders to regroup"
    )
    split_parser.add_argument("--max-file-bytes", type=positive, default=FILE_BYTES)

    lookup_parser = add_command(
        subparsers, "domain-records", _read_domain_records, "split"
    )
    lookup_parser.add_argument(
        "names", nargs="+", help="the listed domains whose records to read"
    )
    lookup_parser.add_argument(
        "--output", help="a new folder that gets all of them, as an export"
    )


def _add_export_options(
    parser: ArgumentParser, overwrite: bool = True
) -> ArgumentParser:
    parser.set_defaults(overwrite=False)
    if overwrite:
        parser.add_argument(
            "--overwrite", action="store_true", help="replace an existing export"
        )
    parser.add_argument("--records-per-file", type=positive, default=RECORDS_PER_FILE)
    return add_filter_options(parser)


def _options(args: Namespace) -> ExportOptions:
    return ExportOptions(
        build_capture_filter(args), args.overwrite, args.records_per_file
    )


def _build_locations(args: Namespace) -> ExportLocations:
    return ExportLocations(args.domains, args.index, args.results)


def _upload(spark: SparkSession, args: Namespace) -> Upload:
    """Upload a domain list for use by export jobs."""
    return upload_list(spark, args.source, args.domains, args.name, args.trim)


def _list_runs(spark: SparkSession, args: Namespace) -> DataFrame:
    """List completed export runs, newest first, with timing, bytes read and estimated cost."""
    runs = RunLog(spark, args.results).read().orderBy(desc("finished_at"))
    return with_costs(runs, args.price_per_tb)


def _get_run_with_cost(
    spark: SparkSession, args: Namespace, run: ExportRun
) -> DataFrame:
    return (
        _list_runs(spark, args).filter(col("execution_id") == run.execution_id).limit(1)
    )


def _export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the latest capture per content digest for the listed domains."""
    exported_df = read_cdx_json(spark, *args.unseen_in) if args.unseen_in else None
    run = export_crawl(
        spark, _build_locations(args), args.crawl, _options(args), exported_df
    )
    return _get_run_with_cost(spark, args, run)


def _workflow(spark: SparkSession, args: Namespace) -> dict:
    """Upload, export and validate, skipping stages completed by a previous run."""
    workflow = ExportWorkflow(
        spark, args.source, _build_locations(args), args.crawl, _options(args)
    )
    return workflow.run(args.until)


def _export_in_batches(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export captures for a very large domain list in resumable batches."""
    batch_options = {
        "batch_size": args.batch_size,
        "batches_per_pass": args.batches_per_pass,
    }
    export = BatchedExport(
        spark,
        _build_locations(args),
        args.crawl,
        args.work,
        _options(args),
        **batch_options
    )
    return _get_run_with_cost(spark, args, export.run())


def _backfill(spark: SparkSession, args: Namespace) -> BackfillResult:
    """Export every published crawl that has no completed run."""
    crawls = spark.read.schema(CRAWLS).parquet(args.calendar)
    return backfill(crawls, _build_locations(args), _options(args))


def _merge(spark: SparkSession, args: Namespace) -> dict:
    """Merge new crawls into a table of the latest capture per digest."""
    capture_filter = build_capture_filter(args)
    domains = load_domains(spark, args.domains)
    latest_captures = LatestCaptures(spark, args.output, capture_filter)
    partitions = list_partitions(spark, args.index)
    indexed_crawls = {
        crawl for crawl, subset in partitions if subset == capture_filter.subset
    }
    pending_crawls = sorted(indexed_crawls - set(latest_captures.merged_crawls()))
    for crawl in pending_crawls:
        latest_captures.merge(
            load_crawl(spark, args.index, crawl, capture_filter).captures,
            domains,
            crawl,
        )
    if args.compact:
        latest_captures.compact()
    if args.results:
        publish_export(
            latest_captures.read(), args.results, _ALL_CRAWLS, _options(args)
        )
    return {"merged": pending_crawls}


def _extend_export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add newly listed domains to a crawl's deduplicated captures and count changes by type."""
    capture_filter = build_capture_filter(args)
    captures = load_crawl(spark, args.index, args.crawl, capture_filter).captures
    export = IncrementalExport(spark, args.output, args.crawl, capture_filter)
    changes = export.extend(captures, load_domains(spark, args.domains))
    if args.results:
        publish_export(export.read(), args.results, args.crawl, _options(args))
    return changes.groupBy("change").count()


def _compact(spark: SparkSession, args: Namespace) -> dict:
    """Compact multiple exports into one, keeping the latest record per digest."""
    lines = read_numbered_lines(spark, *args.exports)
    compacted_df, quarantined_df = compact_exports(
        lines, args.output, args.records_per_file
    )
    return {"records": compacted_df.count(), "quarantined": quarantined_df.count()}


def _split(spark: SparkSession, args: Namespace) -> dict:
    """Split exports by listed domain and write a lookup table of each domain's byte ranges."""
    domains = load_domains(spark, args.domains)
    split = DomainSplit(spark, args.output)
    lines = read_numbered_lines(spark, *args.exports)
    split.write(lines, domains, max_file_bytes=args.max_file_bytes)
    range_count, record_count = (
        split.directory().agg(count("*"), sum_or_zero("records")).first()
    )
    return {
        "records": record_count,
        "ranges": range_count,
        "quarantined": split.quarantine().count(),
    }


def _read_domain_records(spark: SparkSession, args: Namespace) -> DataFrame | dict:
    """Read the given domains' records from a split export, scanning only their byte ranges."""
    entries = spark.createDataFrame([(name,) for name in args.names], DOMAIN_LIST)
    records = DomainSplit(spark, args.split).read(get_listed_domains(entries))
    if not args.output:
        return records.select("domain", "position", "cdx_record").orderBy(
            "domain", "position"
        )
    writer = partial(write_gzip_lines, folder=args.output)
    return write_measured(records.select("cdx_record"), writer, records=count("*"))
