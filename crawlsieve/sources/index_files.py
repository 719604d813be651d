"""Parse CDX JSON and classic CDX lines into a common schema, stripping the digest prefix."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, rtrim

from crawlsieve.functions.text import remove_prefix
from crawlsieve.sources import cdx_json, classic_cdx


def _parse_json(lines: DataFrame) -> DataFrame:
    parsed_df = cdx_json.parse_cdx_json(
        lines.filter(col("line").rlike(r"\S")), signed=True
    )
    return parsed_df.withColumn("digest", remove_prefix(col("digest"), "sha1:"))


def _parse_classic(lines: DataFrame) -> DataFrame:
    missing_columns = (
        name for name in cdx_json.COLUMNS if name not in classic_cdx.COLUMNS
    )
    # Strip the CR from CRLF line endings so it does not end up in the last field, the filename.
    trimmed_lines = lines.withColumn("line", rtrim("line", lit("\r")))
    null_columns = dict.fromkeys(missing_columns, lit(None).cast("string"))
    return classic_cdx.parse_classic_cdx(trimmed_lines).withColumns(null_columns)


# Parsers by format. Each adds ``well_formed`` and the record columns to rows with a ``line``.
# Empty lines and headers are dropped.
PARSERS = {"cdx-json": _parse_json, "classic-cdx": _parse_classic}
