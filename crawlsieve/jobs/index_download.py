"""Download all records referenced by a folder of index files, including third-party indexes."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, when

from crawlsieve.jobs.download import OK, fetch_and_verify
from crawlsieve.sources import storage
from crawlsieve.sources.index_files import PARSERS
from crawlsieve.sources.ranges import LOCATION_COLUMNS
from crawlsieve.sources.tables import LoadResult, write_screened
from crawlsieve.sources.text_files import read_lines


class IndexDownloadResult(NamedTuple):
    """Fetched pages, failed requests and quarantined index lines."""

    pages: DataFrame
    failures: DataFrame
    quarantine: DataFrame


def download_index(
    spark: SparkSession,
    index_folder: str,
    index_format: str,
    archive_folder: str,
    folder: str,
) -> IndexDownloadResult:
    """Fetch each distinct (location, digest) pair with status 200 using byte-range reads.

    Unlike an export, the index may contain duplicate content or omit digests. A body is verified
    only if it has a digest, and a missing digest is stored as an empty string.

    Bodies are written to ``<folder>/pages``, where failures are quarantined with their ``outcome``.
    Parsed requests are written to ``<folder>/requests``, where invalid lines are quarantined with
    a ``problem`` of ``malformed`` or ``no_location``.
    """
    storage.require_not_exists(spark, folder)
    lines = read_lines(spark, index_folder)
    requests, quarantine = _store_requests(
        lines, index_format, storage.join(folder, "requests")
    )
    fetched_df = fetch_and_verify(
        requests.distinct(), archive_folder, trust_empty_digest=True
    )
    load_result = write_screened(
        fetched_df, col("outcome") != OK, storage.join(folder, "pages")
    )
    return IndexDownloadResult(*load_result, quarantine)


def _store_requests(lines: DataFrame, index_format: str, folder: str) -> LoadResult:
    has_location = expr("filename != '' AND record_offset >= 0 AND record_length >= 1")
    rejection_reason = when(~col("well_formed"), "malformed").when(
        ~has_location.eqNullSafe(True), "no_location"
    )
    is_rejected = isnotnull("problem")
    parsed_df = (
        PARSERS[index_format](lines)
        .withColumn("problem", rejection_reason)
        .filter(is_rejected | (col("status") == 200))
        .select(
            *LOCATION_COLUMNS,
            coalesce("digest", lit("")).alias("digest"),
            *(when(is_rejected, col(name)).alias(name) for name in lines.columns),
            "problem",
        )
    )
    requests, rejected_df = write_screened(parsed_df, is_rejected, folder)
    return LoadResult(
        requests.select(*LOCATION_COLUMNS, "digest"),
        rejected_df.select(*lines.columns, "problem"),
    )
