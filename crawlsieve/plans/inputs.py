"""Shared inputs and default crawl IDs for the named queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crawlsieve.jobs.export import DEFAULT_CRAWL, ExportLocations
from crawlsieve.jobs.upload import upload_list
from crawlsieve.operators.domains import get_listed_domains
from crawlsieve.operators.selection import newest_per_digest, select_records
from crawlsieve.scaling.key_sets import KeySet
from crawlsieve.scaling.scratch import create_scratch_folder, create_scratch_path
from crawlsieve.sources import storage
from crawlsieve.sources.archive_files import write_archives
from crawlsieve.sources.index import is_index, write_index
from crawlsieve.sources.tables import read_table, table_path
from crawlsieve.sources.wat import read_metadata

CURRENT_CRAWL = DEFAULT_CRAWL
PREVIOUS_CRAWL = "CRAWL-2025-26"

# Output columns for queries that return the latest record per digest.
LATEST_RECORD_COLUMNS = (
    "digest",
    "domain",
    "url",
    "fetch_time",
    "filename",
    "record_offset",
    "record_length",
)


def domains(spark: SparkSession, data_dir: str) -> KeySet:
    """Load the listed domains as a key set."""
    return get_listed_domains(read_table(spark, data_dir, "domain_list"))


def load_crawl_captures(spark: SparkSession, data_dir: str, crawl: str) -> DataFrame:
    """Load all captures for a crawl."""
    return read_table(spark, data_dir, "captures").filter(col("crawl") == crawl)


def load_qualifying_records(
    spark: SparkSession, data_dir: str, crawl: str
) -> DataFrame:
    """Load a crawl's successful HTML captures on listed domains as records."""
    return select_records(
        load_crawl_captures(spark, data_dir, crawl), domains(spark, data_dir)
    )


def load_latest_records(spark: SparkSession, data_dir: str, crawl: str) -> DataFrame:
    """Load the latest qualifying record for each digest in a crawl."""
    return newest_per_digest(load_qualifying_records(spark, data_dir, crawl))


def archives(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a table of archive files as ``filename`` and ``content`` columns."""
    return read_table(spark, data_dir, table_name).toDF("filename", "content")


def prepare_archive_folder(spark: SparkSession, data_dir: str) -> str:
    """Write the WARC files table to a scratch folder for byte-range reads and return its path.

    Queries skip this copy when an existing folder of WARC files is passed as ``archives``.
    """
    archive_dir = create_scratch_path(spark, "archives")
    write_archives(archives(spark, data_dir, "warc_files"), archive_dir)
    return archive_dir


def metadata(spark: SparkSession, data_dir: str, *array_columns: str) -> DataFrame:
    """Load flattened page metadata with the requested arrays (``headers``, ``meta``, ``links``)."""
    return read_metadata(read_table(spark, data_dir, "wat_records"), array_columns)


def prepare_index_root(
    spark: SparkSession, data_dir: str, crawls: Sequence[str] | None = None
) -> str:
    """Prepare an index containing the given crawls (all by default) and return its root path.

    A ``captures`` table that is already partitioned by crawl and subset is used in place.
    """
    root = table_path(data_dir, "captures")
    if is_index(spark, root):
        return root
    captures = read_table(spark, data_dir, "captures")
    root = create_scratch_path(spark, "index")
    write_index(
        captures if crawls is None else captures.filter(col("crawl").isin(*crawls)),
        root,
    )
    return root


def create_job_locations(
    spark: SparkSession, data_dir: str, crawls: Sequence[str]
) -> ExportLocations:
    """Create empty domain list and results locations, and an index containing the given crawls."""
    scratch_dir = create_scratch_folder(spark)
    index_root = prepare_index_root(spark, data_dir, crawls)
    return ExportLocations(
        storage.join(scratch_dir, "domains"),
        index_root,
        storage.join(scratch_dir, "results"),
    )


def create_locations_with_domain_list(
    spark: SparkSession, data_dir: str, crawls: Sequence[str]
) -> ExportLocations:
    """Create locations with ``create_job_locations`` and upload the domain list."""
    locations = create_job_locations(spark, data_dir, crawls)
    upload_list(
        spark, table_path(data_dir, "domain_list"), locations.domains, trim=True
    )
    return locations
