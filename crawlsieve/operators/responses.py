"""Title extraction and index reconciliation for archived HTTP responses."""

import html

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    decode,
    get,
    lit,
    lower,
    pandas_udf,
    regexp_extract_all,
    struct,
    try_validate_utf8,
    when,
)

from crawlsieve.functions.digests import content_digest
from crawlsieve.functions.http import first_header
from crawlsieve.functions.text import collapse_whitespace
from crawlsieve.operators.selection import to_records
from crawlsieve.scaling.joins import salted_join
from crawlsieve.scaling.key_sets import KeySet
from crawlsieve.schemas import STRING

# The atomic group commits to the first opening tag, avoiding a rescan for every unclosed tag.
_TITLE_PATTERN = r"(?is)\A(?>.*?<title(?:\s[^>]*)?>)(.*?)</title>"


@pandas_udf(STRING)
def _unescape_html(texts: pd.Series) -> pd.Series:
    return texts.map(html.unescape, na_action="ignore")


def extract_page_titles(responses: DataFrame) -> DataFrame:
    """Extract the title of each successful HTML response, decoded with its declared charset.

    If the body is invalid in that charset, ``decoded`` is false and the title is null.
    """
    content_type_header = first_header(col("http_head"), "Content-Type")
    content_type = col("content_type")
    is_latin1 = content_type.contains("charset=iso-8859-1")
    decoded_body = when(is_latin1, decode("body", "ISO-8859-1")).otherwise(
        try_validate_utf8(col("body").cast("string"))
    )
    return (
        responses.withColumn("content_type", lower(content_type_header))
        .where((col("status") == 200) & content_type.startswith("text/html"))
        .withColumn("page", decoded_body)
        .select(
            "filename",
            "record_offset",
            "url",
            when(is_latin1, "iso-8859-1").otherwise("utf-8").alias("charset"),
            col("page").isNotNull().alias("decoded"),
            get(regexp_extract_all("page", lit(_TITLE_PATTERN), 1), 0).alias("title"),
        )
        .withColumn("title", collapse_whitespace(_unescape_html("title")))
    )


def build_index_entries(responses: DataFrame) -> DataFrame:
    """Build the expected index entry for each response: its archive location and body digest."""
    digest = content_digest(col("body")).alias("digest")
    return responses.select("filename", "record_offset", "record_length", digest)


def check_index(
    archive_entries: DataFrame, captures: DataFrame, filenames: KeySet
) -> DataFrame:
    """Reconcile archive files with the index, returning a ``verdict`` for each offset in either."""
    location_cols = ["filename", "record_offset"]
    index_records = filenames.keep(
        to_records(captures)
        .where(col("record_offset").isNotNull())
        .select(*location_cols, struct("record_length", "digest").alias("claimed"))
    )
    length_matches = col("claimed.record_length") == col("record_length")
    digest_matches = col("claimed.digest") == col("digest")
    match_flags = (
        salted_join(index_records, archive_entries, location_cols, "left")
        .groupBy(*location_cols)
        .agg(
            lit(True).alias("indexed"),
            bool_or(length_matches).alias("length_agrees"),
            bool_or(length_matches & digest_matches).alias("all_agrees"),
        )
    )
    verdict = (
        when(col("record_length").isNull(), "not_in_archive")
        .when(col("indexed").isNull(), "not_indexed")
        .when(col("all_agrees"), "ok")
        .when(col("length_agrees"), "wrong_digest")
        .otherwise("wrong_length")
    )
    joined = archive_entries.join(match_flags, location_cols, "full")
    return joined.select(*archive_entries.columns, verdict.alias("verdict"))
