"""Export one crawl's records for a domain list as gzipped CDX JSON lines."""

import logging
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from crawlsieve.errors import EmptyListError
from crawlsieve.operators.domains import get_listed_domains
from crawlsieve.operators.selection import (
    HTML_PAGES,
    INDEX_COLUMN_MAP,
    CaptureFilter,
    select_latest_records,
    exclude_known_digests,
)
from crawlsieve.scaling.key_sets import KeySet
from crawlsieve.sources import storage
from crawlsieve.sources.cdx_json import FOLDER_SUFFIX, write_cdx_json
from crawlsieve.sources.domain_lists import read_domain_folder
from crawlsieve.sources.index import Partition, read_partition
from crawlsieve.sources.run_log import ExportRun, RunLog
from crawlsieve.sources.text_files import RECORDS_PER_FILE

_log = logging.getLogger(__name__)

DEFAULT_CRAWL = "CRAWL-2025-30"
# Export type in the run log for exports that exclude previously exported digests.
UNSEEN_EXPORT = "cdx_unique_latest_unseen"


def export_folder(results_folder: str, crawl: str) -> str:
    """Return the output folder for a crawl's export."""
    return storage.join(results_folder, crawl + FOLDER_SUFFIX)


@dataclass(frozen=True)
class ExportLocations:
    """Folder paths for the domain lists, the crawl index and the results."""

    domains: str
    index: str
    results: str


@dataclass(frozen=True)
class ExportOptions:
    """Capture filter and write options for an export.

    Pass the same ``execution_id`` on every attempt to make retries idempotent: if that run is
    already logged, nothing is rewritten. A folder with no logged run is treated as partial output
    and replaced. Replacing the output of another completed run requires ``overwrite``.
    """

    wanted: CaptureFilter = HTML_PAGES
    overwrite: bool = False
    records_per_file: int = RECORDS_PER_FILE
    execution_id: str | None = None


DEFAULT_OPTIONS = ExportOptions()


def load_domains(spark: SparkSession, folder: str) -> KeySet:
    """Load the domains from all lists in a folder. Raise ``EmptyListError`` if there are none."""
    domains = KeySet.stored(get_listed_domains(read_domain_folder(spark, folder)).keys)
    if domains.is_empty:
        raise EmptyListError(f"no usable domain in {folder}; upload a list first")
    return domains


def load_crawl(
    spark: SparkSession, index: str, crawl: str, capture_filter: CaptureFilter
) -> Partition:
    """Load the single index partition needed to export this crawl."""
    return read_partition(
        spark, index, crawl, capture_filter.subset, required=INDEX_COLUMN_MAP.values()
    )


def export_crawl(
    spark: SparkSession,
    locations: ExportLocations,
    crawl: str,
    options: ExportOptions = DEFAULT_OPTIONS,
    exported_df: DataFrame | None = None,
) -> ExportRun:
    """Export the latest capture per content digest for the listed domains in one crawl.

    Nothing is written if the domain list, the partition or a required column is missing. Digests
    in ``exported_df`` are excluded to avoid downloading the same content twice.
    """
    started = time.monotonic()
    domains = load_domains(spark, locations.domains)
    captures, input_bytes = load_crawl(spark, locations.index, crawl, options.wanted)
    latest_df = select_latest_records(captures, domains, options.wanted)
    export_type = None
    if exported_df is not None:
        latest_df = exclude_known_digests(latest_df, exported_df)
        export_type = UNSEEN_EXPORT
    return publish_export(
        latest_df, locations.results, crawl, options, export_type, started, input_bytes
    )


def export_crawls(
    spark: SparkSession,
    locations: ExportLocations,
    crawls: Sequence[str],
    options: ExportOptions = DEFAULT_OPTIONS,
) -> list[ExportRun]:
    """Export each crawl as a separate run. Domains are loaded once, outside the run timings."""
    if not crawls:
        return []
    domains = load_domains(spark, locations.domains)
    runs = []
    for crawl in crawls:
        started = time.monotonic()
        captures, size = load_crawl(spark, locations.index, crawl, options.wanted)
        latest_df = select_latest_records(captures, domains, options.wanted)
        runs.append(
            publish_export(
                latest_df,
                locations.results,
                crawl,
                options,
                started=started,
                input_bytes=size,
            )
        )
    return runs


def publish_export(
    records: DataFrame,
    results_folder: str,
    crawl: str,
    options: ExportOptions = DEFAULT_OPTIONS,
    export_type: str | None = None,
    started: float | None = None,
    input_bytes: int | None = None,
) -> ExportRun:
    """Write the records as a crawl's export and log the run once the write succeeds.

    ``export_type`` defaults to the capture filter's export type. The duration is measured from
    ``started``, a monotonic clock reading that defaults to now.
    """
    spark = records.sparkSession
    started = started or time.monotonic()
    run_log = RunLog(spark, results_folder)
    overwrite = options.overwrite
    if options.execution_id:
        last_run = run_log.last_of(crawl)
        if last_run and last_run.execution_id == options.execution_id:
            return last_run
        overwrite = overwrite or last_run is None

    location = export_folder(storage.qualify_path(spark, results_folder), crawl)
    with storage.output_folder(spark, location, overwrite) as folder:
        counts = write_cdx_json(records, folder, options.records_per_file)
    run = ExportRun(
        options.execution_id or str(uuid.uuid4()),
        crawl,
        location,
        export_type or options.wanted.export_type,
        **counts,
        seconds=round(time.monotonic() - started, 3),
        input_bytes=input_bytes,
    )
    run_log.record(run)
    _log.info(
        "wrote %d records to %s and left out %d", run.records, location, run.left_out
    )
    return run
