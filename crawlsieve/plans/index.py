"""Queries that set up, validate, convert and search the crawl index."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crawlsieve.jobs.adhoc import run_sql
from crawlsieve.jobs.estimate import estimate_scans
from crawlsieve.jobs.validation import validate_captures
from crawlsieve.operators import index_quality, lookups
from crawlsieve.operators.selection import filter_by_domains, to_records
from crawlsieve.plans import inputs
from crawlsieve.scaling.scratch import materialize, create_scratch_path
from crawlsieve.sources.catalog import IndexTable
from crawlsieve.sources.classic_cdx import (
    load_classic_cdx,
    read_classic_lines,
    write_classic_cdx,
)
from crawlsieve.sources.index import list_partitions, read_index, write_index
from crawlsieve.sources.tables import read_table, table_path

LISTED_CAPTURES_BY_PARTITION = """
    SELECT crawl, subset, count(*) AS captures,
           count(DISTINCT url_host_registered_domain) AS domains,
           count(CASE WHEN fetch_status = 200 THEN 1 END) AS fetched
    FROM ccindex
    WHERE url_host_registered_domain IN (SELECT domain_norm FROM domains_norm)
    GROUP BY crawl, subset
    ORDER BY crawl DESC, subset
"""


def index_partition_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the captures as a partitioned catalog table and summarize its partitions.

    The latest partition is reattached and verified, as it would be on every export. The table is
    dropped from the catalog afterwards because its data may be in a scratch folder.
    """
    index_root = inputs.prepare_index_root(spark, data_dir)
    table = IndexTable(spark, f"crawl_index_{uuid.uuid4().hex}", index_root)
    table.declare()
    try:
        if partitions := list_partitions(spark, index_root):
            table.attach_all()
            table.attach(*partitions[-1])
            table.verify(*partitions[-1])
        return materialize(index_quality.summarize_partitions(table.read()))
    finally:
        table.drop()


def export_scan_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the bytes an export would scan in each partition, using file footers."""
    return estimate_scans(spark, table_path(data_dir, "captures"))


def listed_domain_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an index filtered to the listed domains to reduce the cost of downstream queries."""
    captures = read_table(spark, data_dir, "captures")
    index_root = create_scratch_path(spark, "index")
    write_index(
        filter_by_domains(captures, inputs.domains(spark, data_dir)), index_root
    )
    return read_index(spark, index_root).select(
        "crawl",
        "subset",
        col("url_host_registered_domain").alias("domain"),
        col("url_host_name").alias("host"),
        "url",
        "fetch_time",
        col("fetch_status").cast("int").alias("status"),
        col("content_digest").alias("digest"),
    )


def adhoc_index_sql(
    spark: SparkSession, data_dir: str, statement: str = LISTED_CAPTURES_BY_PARTITION
) -> DataFrame:
    """Run SQL on the index and domain list, write the full result and return the first rows."""
    captures, entries = (
        read_table(spark, data_dir, name) for name in ("captures", "domain_list")
    )
    return run_sql(captures, entries, statement, create_scratch_path(spark, "result"))


def capture_validation(
    spark: SparkSession,
    data_dir: str,
    min_length: int = index_quality.MIN_LENGTH,
    max_length: int = index_quality.MAX_LENGTH,
) -> DataFrame:
    """Write valid captures, quarantine invalid ones with a reason, and count both by crawl."""
    captures = read_table(spark, data_dir, "captures")
    return validate_captures(
        captures, create_scratch_path(spark, "captures"), min_length, max_length
    )


def crawl_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the index by crawl, subset and status class, with rollup subtotals."""
    return index_quality.profile_captures(read_table(spark, data_dir, "captures"))


def mime_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare declared and detected MIME types to show the effect of filtering on the latter."""
    return index_quality.count_mime_mismatches(read_table(spark, data_dir, "captures"))


def classic_cdx_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the whole index to sorted classic CDX files, and read their lines back."""
    output_dir = create_scratch_path(spark, "cdx")
    write_classic_cdx(to_records(read_table(spark, data_dir, "captures")), output_dir)
    return read_classic_lines(spark, output_dir)


def classic_cdx_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a legacy index from classic CDX lines into a table with the record schema."""
    lines = read_table(spark, data_dir, "classic_lines")
    return load_classic_cdx(lines, create_scratch_path(spark, "records")).accepted


def closest_capture_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the capture closest to the requested time for each exact lookup, in one batch."""
    requests = read_table(spark, data_dir, "url_lookups")
    return lookups.find_closest_captures(
        requests, read_table(spark, data_dir, "captures")
    )


def urlkey_prefix_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the captures matching each URL key prefix lookup, in one batch."""
    requests = read_table(spark, data_dir, "url_lookups")
    return lookups.count_prefix_matches(
        requests, read_table(spark, data_dir, "captures")
    )
