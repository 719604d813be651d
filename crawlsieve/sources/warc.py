"""Read crawled HTTP responses from WARC files, which store one record per gzip member."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from crawlsieve.functions.http import merged_headers, status_code
from crawlsieve.functions.times import parse_warc_date
from crawlsieve.schemas import BINARY, LONG, STRING, struct
from crawlsieve.sources import framing
from crawlsieve.sources.archive_files import scan_archives
from crawlsieve.sources.tables import LoadResult, write_screened

_SCAN_SCHEMA = struct(
    filename=STRING,
    record_offset=LONG,
    record_length=LONG,
    warc_type=STRING,
    url=STRING,
    warc_date=STRING,
    record_id=STRING,
    http_head=STRING,
    body=BINARY,
    damage=STRING,
)


def scan_responses(files: DataFrame) -> DataFrame:
    """Return one row per response, plus a row with ``damage`` set wherever corruption stopped a scan."""
    return (
        scan_archives(files, framing.gzipped_records, _SCAN_SCHEMA)
        .filter((col("warc_type") == "response") | col("damage").isNotNull())
        .withColumns(
            {
                "fetch_time": parse_warc_date(col("warc_date")),
                "status": status_code(col("http_head")),
            }
        )
        .drop("warc_type", "warc_date")
    )


def read_responses(files: DataFrame) -> DataFrame:
    """Read the responses in each file, stopping at its first corrupt record."""
    return scan_responses(files).filter(col("damage").isNull()).drop("damage")


def load_responses(files: DataFrame, folder: str) -> LoadResult:
    """Load responses into a table. The quarantine records each corrupt file's failure offset and reason."""
    columns = ["filename", "record_offset", "url", "fetch_time", "record_id", "status"]
    headers = merged_headers(col("http_head")).alias("headers")
    scanned_df = scan_responses(files).select(*columns, headers, "body", "damage")
    accepted_df, quarantine_df = write_screened(
        scanned_df, col("damage").isNotNull(), folder
    )
    return LoadResult(
        accepted_df.drop("damage"),
        quarantine_df.select("filename", "record_offset", "damage"),
    )
