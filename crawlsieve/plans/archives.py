"""Queries that plan, execute and validate reads from the archive files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, length

from crawlsieve.jobs.derive_metadata import derive_metadata
from crawlsieve.jobs.download import PageDownload
from crawlsieve.jobs.repack import MAX_FILE_BYTES, with_member_checksums, repack
from crawlsieve.operators import responses, transfers
from crawlsieve.operators.selection import filter_fetched_pages, to_records
from crawlsieve.plans import inputs
from crawlsieve.plans.inputs import CURRENT_CRAWL
from crawlsieve.scaling.key_sets import KeySet
from crawlsieve.scaling.scratch import create_scratch_path
from crawlsieve.sources.ranges import LOCATION_COLUMNS, fetch_records
from crawlsieve.sources.tables import read_table, write_screened, write_table
from crawlsieve.sources.warc import load_responses, read_responses


def _load_warc_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.archives(spark, data_dir, "warc_files")


def _load_warc_filenames(spark: SparkSession, data_dir: str) -> KeySet:
    return KeySet(_load_warc_files(spark, data_dir).select("filename"))


def warc_fetch_plan(
    spark: SparkSession, data_dir: str, crawl: str = CURRENT_CRAWL
) -> DataFrame:
    """Write the byte ranges of an export's pages in each file, merging adjacent ranges."""
    plan = transfers.plan_ranges(inputs.load_latest_records(spark, data_dir, crawl))
    return write_table(plan, create_scratch_path(spark, "plan"))


def transfer_savings(
    spark: SparkSession, data_dir: str, crawl: str = CURRENT_CRAWL
) -> DataFrame:
    """Compute the savings from downloading byte ranges instead of whole files."""
    captures = read_table(spark, data_dir, "captures")
    return transfers.compute_transfer_savings(
        inputs.load_latest_records(spark, data_dir, crawl), captures
    )


def warc_range_fetch(
    spark: SparkSession, data_dir: str, archives: str | None = None
) -> DataFrame:
    """Fetch and store every indexed byte range of the available files, and report failures."""
    indexed = (
        to_records(read_table(spark, data_dir, "captures"))
        .select(*LOCATION_COLUMNS)
        .dropna()
    )
    requests = _load_warc_filenames(spark, data_dir).keep(indexed).distinct()
    fetched = fetch_records(
        requests, archives or inputs.prepare_archive_folder(spark, data_dir)
    ).select(
        *LOCATION_COLUMNS,
        "record",
        length("record").cast("long").alias("record_bytes"),
        "error"
    )
    output_dir = create_scratch_path(spark, "records")
    records, failures = write_screened(fetched, isnotnull("error"), output_dir)
    return records.union(failures)


def targeted_page_download(
    spark: SparkSession,
    data_dir: str,
    crawl: str = CURRENT_CRAWL,
    archives: str | None = None,
) -> DataFrame:
    """Download page bodies for the listed domains, reading only the required byte ranges."""
    archive_dir = archives or inputs.prepare_archive_folder(spark, data_dir)
    download = PageDownload(spark, create_scratch_path(spark, "pages"))
    download.fetch(inputs.load_latest_records(spark, data_dir, crawl), archive_dir)
    return download.outcomes().select("digest", "url", "outcome", "body", "body_bytes")


def page_download_fallbacks(
    spark: SparkSession,
    data_dir: str,
    crawl: str = CURRENT_CRAWL,
    archives: str | None = None,
) -> DataFrame:
    """Download an export's pages, retrying failures from other captures with the same digest."""
    archive_dir = archives or inputs.prepare_archive_folder(spark, data_dir)
    download = PageDownload(spark, create_scratch_path(spark, "pages"))
    download.fetch(inputs.load_latest_records(spark, data_dir, crawl), archive_dir)
    pages = to_records(filter_fetched_pages(read_table(spark, data_dir, "captures")))
    download.retry_from_copies(
        _load_warc_filenames(spark, data_dir).keep(pages), archive_dir
    )
    return download.outcomes().select(
        "digest",
        "url",
        *LOCATION_COLUMNS,
        "outcome",
        "body_bytes",
        "source_url",
        "from_copy"
    )


def warc_repack(
    spark: SparkSession,
    data_dir: str,
    crawl: str = CURRENT_CRAWL,
    max_file_bytes: int = MAX_FILE_BYTES,
    archives: str | None = None,
) -> DataFrame:
    """Repack an export's pages into compact archives, then read back and checksum each record."""
    records = inputs.load_latest_records(spark, data_dir, crawl)
    output_dir = create_scratch_path(spark, "repacked")
    archive_dir = archives or inputs.prepare_archive_folder(spark, data_dir)
    repacked = repack(records, archive_dir, output_dir, max_file_bytes).accepted
    return with_member_checksums(repacked, output_dir).select(
        "digest", "url", "record_length", "member_sha1", "new_filename", "new_offset"
    )


def warc_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse whole archive files and write their HTTP responses to a table."""
    return load_responses(
        _load_warc_files(spark, data_dir), create_scratch_path(spark, "responses")
    ).accepted


def warc_index_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild index entries from the archive files and reconcile them with the published index."""
    files = _load_warc_files(spark, data_dir)
    captures = read_table(spark, data_dir, "captures")
    entries = responses.build_index_entries(read_responses(files))
    stored_entries = write_table(entries, create_scratch_path(spark, "entries"))
    return responses.check_index(
        stored_entries, captures, _load_warc_filenames(spark, data_dir)
    )


def warc_page_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the archived HTML pages and extract their titles."""
    return responses.extract_page_titles(
        read_responses(_load_warc_files(spark, data_dir))
    )


def warc_to_wat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive page metadata from archive files and return each response's meta tags and links."""
    pages = derive_metadata(
        _load_warc_files(spark, data_dir), create_scratch_path(spark, "metadata")
    ).accepted
    return pages.select("filename", "record_offset", "url", "status", "meta", "links")
