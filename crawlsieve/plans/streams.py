"""Queries that replay input tables through a streaming job, in micro-batches with a restart."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crawlsieve.plans import inputs
from crawlsieve.plans.inputs import CURRENT_CRAWL, LATEST_RECORD_COLUMNS
from crawlsieve.sources.tables import INPUT_SCHEMAS, table_path
from crawlsieve.streaming.captures import DomainCoverage, HourlyFetches, LatestPerDigest
from crawlsieve.streaming.download_queue import DownloadQueue
from crawlsieve.streaming.metadata_pairs import MetadataPairs
from crawlsieve.streaming.replay import StoredFiles, replay


def _get_table_files(spark: SparkSession, data_dir: str, table: str) -> StoredFiles:
    return StoredFiles(spark, table_path(data_dir, table), INPUT_SCHEMAS[table])


def stream_latest_per_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest record per crawl and digest as index files arrive."""
    job_factory = partial(LatestPerDigest, domains=inputs.domains(spark, data_dir))
    return replay(job_factory, _get_table_files(spark, data_dir, "captures")).select(
        "crawl", *LATEST_RECORD_COLUMNS
    )


def stream_domain_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each listed domain's first and last capture and latest status as index files arrive."""
    job_factory = partial(DomainCoverage, domains=inputs.domains(spark, data_dir))
    return replay(job_factory, _get_table_files(spark, data_dir, "captures"))


def stream_fetch_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetches and failures in hourly windows, updating them when late data arrives."""
    return replay(HourlyFetches, _get_table_files(spark, data_dir, "captures"))


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and enqueue the archive locations referenced by incoming export files."""
    return replay(DownloadQueue, _get_table_files(spark, data_dir, "export_lines"))


def stream_capture_metadata_join(
    spark: SparkSession, data_dir: str, crawl: str = CURRENT_CRAWL
) -> DataFrame:
    """Join a crawl's index rows with their page metadata, regardless of arrival order."""
    sources = (
        _get_table_files(spark, data_dir, name) for name in ("captures", "wat_records")
    )
    return replay(partial(MetadataPairs, crawl=crawl), *sources)
