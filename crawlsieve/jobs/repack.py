"""Repack an export's pages into compact, standalone archive files."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, sha1
from pyspark.sql.types import StructType

from crawlsieve.schemas import LONG, STRING, struct
from crawlsieve.sources import storage
from crawlsieve.sources.archive_files import map_partitions, write_gzip_members
from crawlsieve.sources.cdx_json import format_cdx_line
from crawlsieve.sources.ranges import fetch_members, read_members, partition_requests
from crawlsieve.sources.tables import LoadResult, write_screened
from crawlsieve.sources.text_files import write_gzip_lines

MAX_FILE_BYTES = 2**30


def repack(
    records: DataFrame,
    archive_folder: str,
    folder: str,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> LoadResult:
    """Copy each record's gzip member, unchanged, into new files under ``<folder>/archives``.

    ``<folder>/cdx`` has one line per copied record, with empty strings for a missing key or
    timestamp. ``<folder>/ledger`` stores the returned result: copied records with ``new_filename``
    and ``new_offset``, and failed records with their ``error``.

    Each task writes the members it reads, so page content is never shuffled and task retries are
    idempotent. A file exceeds the size limit only if a single member does.
    """
    spark = records.sparkSession
    storage.require_not_exists(spark, folder)
    source = storage.qualify_path(spark, archive_folder)
    target = storage.qualify_path(spark, get_archive_folder(folder))

    def copy_members(requests: Iterator[dict]) -> Iterator[dict]:
        compressed_rows = (
            row | {"record": None} for row in read_members(source, requests)
        )
        return write_gzip_members(compressed_rows, target, "warc", max_file_bytes)

    result_df = map_partitions(
        partition_requests(records, task_bytes=max(max_file_bytes, MAX_FILE_BYTES)),
        copy_members,
        StructType(
            [
                *records.schema,
                *struct(new_filename=STRING, new_offset=LONG, error=STRING),
            ]
        ),
    )
    copied_df, failed_df = write_screened(
        result_df, isnotnull("error"), storage.join(folder, "ledger")
    )
    write_gzip_lines(
        _with_new_locations(copied_df).select(format_cdx_line()),
        storage.join(folder, "cdx"),
    )
    return LoadResult(
        copied_df.drop("error"), failed_df.drop("new_filename", "new_offset")
    )


def get_archive_folder(folder: str) -> str:
    """Return the folder containing the repacked archive files."""
    return storage.join(folder, "archives")


def with_member_checksums(copied_df: DataFrame, folder: str) -> DataFrame:
    """Add ``member_sha1``, the SHA-1 of each member read from its new file; null if unreadable."""
    members = fetch_members(_with_new_locations(copied_df), get_archive_folder(folder))
    return members.select(*copied_df.columns, sha1("member").alias("member_sha1"))


def _with_new_locations(copied_df: DataFrame) -> DataFrame:
    location_columns = {
        "filename": col("new_filename"),
        "record_offset": col("new_offset"),
    }
    return copied_df.withColumns(location_columns)
