"""Backfill crawls that were published but never exported."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from crawlsieve.jobs.export import (
    DEFAULT_OPTIONS,
    ExportOptions,
    ExportLocations,
    export_crawls,
)
from crawlsieve.operators.calendar import get_pending_crawls
from crawlsieve.sources.index import find_partition
from crawlsieve.sources.run_log import ExportRun, RunLog


@dataclass(frozen=True)
class BackfillResult:
    """Completed export runs, and pending crawls skipped because they are not indexed yet."""

    runs: list[ExportRun]
    not_indexed: list[str]


def backfill(
    crawls: DataFrame,
    locations: ExportLocations,
    options: ExportOptions = DEFAULT_OPTIONS,
) -> BackfillResult:
    """Export each published crawl in the calendar that has no run log entry.

    Each crawl is logged as soon as it completes, so a restart loses at most one crawl's work. A
    folder without a log entry is treated as partial output of an interrupted run and overwritten.
    """
    spark = crawls.sparkSession
    capture_filter = options.wanted
    options = replace(options, overwrite=True)
    pending = get_pending_crawls(crawls, RunLog(spark, locations.results).read())
    indexed = [
        crawl
        for crawl in pending
        if find_partition(spark, locations.index, crawl, capture_filter.subset)
    ]
    runs = export_crawls(spark, locations, indexed, options)
    return BackfillResult(
        runs, not_indexed=[crawl for crawl in pending if crawl not in indexed]
    )
