"""Filter captures for export and deduplicate them by content digest.

A *record* is a capture projected to the short column names that CDX files use. Deduplication
keeps the latest record for each digest.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc_nulls_last,
    expr,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from crawlsieve.scaling.key_sets import KeySet
from crawlsieve.scaling.windows import OrderedGroups, get_first_per_key

# Maps each record column to its source column in the index.
INDEX_COLUMN_MAP = {
    "crawl": "crawl",
    "domain": "url_host_registered_domain",
    "urlkey": "url_surtkey",
    "fetch_time": "fetch_time",
    "url": "url",
    "mime": "content_mime_type",
    "mime_detected": "content_mime_detected",
    "status": "fetch_status",
    "digest": "content_digest",
    "record_length": "warc_record_length",
    "record_offset": "warc_record_offset",
    "filename": "warc_filename",
    "languages": "content_languages",
    "encoding": "content_charset",
}
# Upcast because offset + length can overflow a 32-bit integer.
_WIDER_TYPES = {"status": "int", "record_length": "long", "record_offset": "long"}

PAGE_SUBSET = "warc"


@dataclass(frozen=True)
class CaptureFilter:
    """Filter criteria for exported captures. Defaults to successfully fetched HTML.

    Empty ``statuses`` or ``mime_types`` match any value. MIME types are detected from the content,
    not declared by the server. Length bounds are inclusive and apply to the compressed record.
    ``where`` is an optional extra SQL predicate on the index columns.
    """

    subset: str = PAGE_SUBSET
    statuses: tuple[int, ...] = (200,)
    mime_types: tuple[str, ...] = ("text/html",)
    min_length: int | None = None
    max_length: int | None = None
    where: str | None = None

    @property
    def export_type(self) -> str:
        """The export type stored in run records for this filter."""
        return (
            "cdx_unique_200_latest_html"
            if self == HTML_PAGES
            else "cdx_unique_latest_custom"
        )

    def steps(self) -> dict[str, Column]:
        """Return the predicates by name. All use raw columns to allow Parquet filter pushdown."""
        predicates = {"in_subset": col("subset") == self.subset}
        if self.statuses:
            predicates["status_ok"] = col("fetch_status").isin(*self.statuses)
        if self.mime_types:
            predicates["type_ok"] = col("content_mime_detected").isin(*self.mime_types)
        predicates["with_digest"] = col("content_digest").isNotNull()
        predicates["with_url"] = col("url").isNotNull()
        if self.min_length is not None:
            predicates["long_enough"] = col("warc_record_length") >= self.min_length
        if self.max_length is not None:
            predicates["short_enough"] = col("warc_record_length") <= self.max_length
        if self.where:
            predicates["condition_met"] = expr(self.where)
        return predicates

    def condition(self) -> Column:
        """Combine all predicates with AND."""
        return reduce(operator.and_, self.steps().values())


HTML_PAGES = CaptureFilter()


def filter_fetched_pages(captures: DataFrame) -> DataFrame:
    """Return page captures with HTTP status 200, regardless of MIME type or domain."""
    return captures.filter(
        (col("subset") == PAGE_SUBSET) & (col("fetch_status") == 200)
    )


def filter_fetched_html(captures: DataFrame) -> DataFrame:
    """Return successfully fetched pages whose detected MIME type is HTML."""
    return filter_fetched_pages(captures).filter(
        col("content_mime_detected") == "text/html"
    )


def filter_by_domains(captures: DataFrame, domains: KeySet) -> DataFrame:
    """Return captures whose registered domain is in ``domains``, preserving all columns."""
    return domains.keep(captures, INDEX_COLUMN_MAP["domain"])


def to_records(captures: DataFrame) -> DataFrame:
    """Select, rename and cast index columns to match the record schema."""
    return captures.selectExpr(
        *(
            (
                f"CAST({source} AS {_WIDER_TYPES[name]}) AS {name}"
                if name in _WIDER_TYPES
                else f"{source} AS {name}"
            )
            for name, source in INDEX_COLUMN_MAP.items()
        )
    )


def select_records(
    captures: DataFrame, domains: KeySet, capture_filter: CaptureFilter = HTML_PAGES
) -> DataFrame:
    """Return records matching the filter and domain list. Duplicate list entries add no rows."""
    return domains.keep(to_records(captures.filter(capture_filter.condition())))


def get_dedup_order() -> list[Column]:
    """Return the dedup sort order: latest first, then by URL, filename and offset, nulls last."""
    tiebreakers = [
        asc_nulls_last(name) for name in ("url", "filename", "record_offset")
    ]
    return [desc_nulls_last("fetch_time"), *tiebreakers]


def build_dedup_sort_key() -> Column:
    """Encode ``get_dedup_order`` as a struct for aggregates and comparisons; lowest ranks first."""
    return struct(
        isnull("fetch_time").alias("no_time"),
        (-unix_micros("fetch_time")).alias("age"),
        "url",
        isnull("filename").alias("no_filename"),
        "filename",
        isnull("record_offset").alias("no_offset"),
        "record_offset",
    )


def newest_per_digest(records: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the latest record per digest across domains. ``within`` adds dedup key columns."""
    return get_first_per_key(records, ["digest", *within], get_dedup_order())


def select_latest_records(
    captures: DataFrame, domains: KeySet, capture_filter: CaptureFilter = HTML_PAGES
) -> DataFrame:
    """Return the latest record per digest for export. Filters apply before deduplication."""
    return newest_per_digest(select_records(captures, domains, capture_filter))


def rank_by_digest(records: DataFrame) -> DataFrame:
    """Add each record's rank ``rn`` within its digest, and the top-ranked URL as ``kept_url``."""
    by_digest = OrderedGroups(["digest"], get_dedup_order())

    def add_rank(df: DataFrame) -> DataFrame:
        return by_digest.before(
            df, ahead=(F.sum, lit(1)), best=(F.min, build_dedup_sort_key())
        ).select(
            *records.columns,
            (coalesce("ahead", lit(0)) + 1).alias("rn"),
            coalesce("best.url", "url").alias("kept_url"),
        )

    return by_digest.apply(records, add_rank)


def exclude_known_digests(records: DataFrame, known: DataFrame) -> DataFrame:
    """Return the records whose digest does not appear in ``known``."""
    return records.join(known.select("digest").distinct(), "digest", "left_anti")


def find_upserts(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming records to upsert. Both inputs must already be deduplicated by digest.

    Adds ``change`` (``insert`` or ``update``) and ``previous_url``, the replaced record's URL.
    """
    existing_keys = existing.select("digest", build_dedup_sort_key().alias("held"))
    is_new = col("held").isNull()
    return (
        incoming.join(existing_keys, "digest", "left")
        .filter(is_new | (build_dedup_sort_key() < col("held")))
        .select(
            *incoming.columns,
            when(is_new, "insert").otherwise("update").alias("change"),
            col("held.url").alias("previous_url"),
        )
    )
