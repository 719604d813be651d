"""Compact multiple exports into one deduplicated export."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from crawlsieve.operators.export_lines import get_latest_lines
from crawlsieve.sources import storage
from crawlsieve.sources.tables import LoadResult, write_screened
from crawlsieve.sources.text_files import RECORDS_PER_FILE, write_gzip_lines


def compact_exports(
    lines: DataFrame, folder: str, records_per_file: int = RECORDS_PER_FILE
) -> LoadResult:
    """Write the latest line for each digest, unchanged, to ``<folder>/records``.

    Returns the deduplicated lines with their copy counts, and a quarantine of lines that lack a
    digest or a valid timestamp. Both are stored in ``<folder>/ledger``. Sources are not modified.
    """
    valid, invalid = write_screened(
        get_latest_lines(lines), ~col("usable"), storage.join(folder, "ledger")
    )
    write_gzip_lines(
        valid.select("line"), storage.join(folder, "records"), records_per_file
    )
    return LoadResult(
        valid.select("digest", col("line").alias("cdx_record"), "copies"),
        invalid.select("object_key", "line_no", "line"),
    )
