"""Derive page metadata from archive files when the publisher does not provide it."""

from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from crawlsieve.functions.http import merged_headers, status_code
from crawlsieve.functions.text import collapse_whitespace
from crawlsieve.schemas import LONG, STRING, struct
from crawlsieve.sources import framing, storage, wat
from crawlsieve.sources.archive_files import scan_archives
from crawlsieve.sources.html_metadata import extract_html_metadata
from crawlsieve.sources.tables import LoadResult, table_path, write_screened

_METADATA_SCHEMA = struct(
    filename=STRING,
    record_offset=LONG,
    url=STRING,
    warc_date=STRING,
    record_id=STRING,
    http_head=STRING,
    title=STRING,
    meta=wat.META,
    links=wat.LINKS,
    damage=STRING,
)


def derive_metadata(files: DataFrame, folder: str) -> LoadResult:
    """Write a metadata record per HTTP response, stopping at each file's first corrupt record.

    Records are written to the folder's ``wat_records`` table, so the link, header and SEO queries
    can use the folder as input. In that table, a missing URL is written as an empty string.

    Returns the responses as flat rows (``meta`` and ``links`` are null for non-HTML responses), and
    the offset and error for each corrupt file. Both are stored in ``<folder>/ledger``.

    Pages are parsed in the task that decompresses them, so bodies never reach the JVM and there is
    no shuffle.
    """
    storage.require_not_exists(files.sparkSession, folder)
    http_head = col("http_head")
    parsed_columns = {
        "status": status_code(http_head),
        "headers": merged_headers(http_head),
        "title": collapse_whitespace(col("title")),
    }
    metadata = (
        scan_archives(files, _extract_metadata, _METADATA_SCHEMA)
        .withColumns(parsed_columns)
        .drop("http_head")
    )
    pages, corrupt = write_screened(
        metadata, isnotnull("damage"), storage.join(folder, "ledger")
    )
    records = pages.select(col("filename").alias("wat_filename"), wat.record_json())
    records.write.parquet(table_path(folder, "wat_records"))
    return LoadResult(
        pages.drop("damage"), corrupt.select("filename", "record_offset", "damage")
    )


def _extract_metadata(stream: BinaryIO) -> Iterator[dict]:
    for record in framing.gzipped_records(stream):
        body = record.pop("body", None)
        if "damage" in record:
            yield record
        elif body is not None and record["warc_type"] == "response":
            yield record | extract_html_metadata(record["http_head"], body)
