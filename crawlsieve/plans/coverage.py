"""Queries on crawl coverage and recrawl frequency for domains and URLs."""

from pyspark.sql import DataFrame, SparkSession

from crawlsieve.operators import coverage, history, link_rot
from crawlsieve.plans import inputs
from crawlsieve.scaling.scratch import materialize, create_scratch_path
from crawlsieve.sources.cdx_json import write_cdx_json
from crawlsieve.sources.classic_cdx import parse_classic_cdx
from crawlsieve.sources.tables import read_table, write_table


def url_crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crawls per URL on the listed domains and flag URLs that appear in every crawl."""
    captures = read_table(spark, data_dir, "captures")
    return coverage.compute_url_coverage(captures, inputs.domains(spark, data_dir))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published crawls missing a listed domain, and the last earlier crawl that had it."""
    captures, crawls = (
        read_table(spark, data_dir, name) for name in ("captures", "crawls")
    )
    return coverage.find_coverage_gaps(
        captures, inputs.domains(spark, data_dir), crawls
    )


def domain_coverage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute URL churn between consecutive crawls for each listed domain."""
    captures = read_table(spark, data_dir, "captures")
    return coverage.compute_coverage_trend(captures, inputs.domains(spark, data_dir))


def crawl_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise crawl overlap, to assess what exporting another crawl would add."""
    return coverage.compute_crawl_overlap(read_table(spark, data_dir, "captures"))


def site_directory_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each host's directory tree with direct and recursive page counts."""
    return coverage.build_directory_tree(read_table(spark, data_dir, "captures"))


def recrawl_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each URL is recrawled and how often its content changes."""
    return history.compute_recrawl_frequency(read_table(spark, data_dir, "captures"))


def url_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each URL's content versions with their validity intervals (SCD Type 2)."""
    versions = history.build_version_history(read_table(spark, data_dir, "captures"))
    return write_table(versions, create_scratch_path(spark, "versions"))


def host_visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each host's fetches by gaps in crawler activity."""
    return history.sessionize_visits(read_table(spark, data_dir, "captures"))


def robots_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report robots.txt status and page count per listed host and crawl, to explain gaps."""
    captures, crawls = (
        read_table(spark, data_dir, name) for name in ("captures", "crawls")
    )
    return coverage.build_robots_history(
        captures, inputs.domains(spark, data_dir), crawls
    )


def lost_page_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the last good capture of each listed page now returning 404 or 410, for recovery."""
    captures = read_table(spark, data_dir, "captures")
    last_good = materialize(
        link_rot.find_last_good_captures(captures, inputs.domains(spark, data_dir))
    )
    write_cdx_json(last_good, create_scratch_path(spark, "lost-pages"))
    return last_good.select(*inputs.LATEST_RECORD_COLUMNS, "crawl", "gone_at")


def classic_index_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match classic CDX pages against the crawls to find content only the old archive has."""
    classic_records = parse_classic_cdx(read_table(spark, data_dir, "classic_lines"))
    return link_rot.classify_recaptures(
        classic_records, read_table(spark, data_dir, "captures")
    )
