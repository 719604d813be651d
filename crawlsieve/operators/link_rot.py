"""Link rot detection for pages that are no longer served or no longer crawled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, isnull, when

from crawlsieve.operators.selection import (
    HTML_PAGES,
    CaptureFilter,
    filter_fetched_pages,
    get_dedup_order,
    filter_by_domains,
    to_records,
)
from crawlsieve.scaling.key_sets import KeySet
from crawlsieve.scaling.scratch import materialize
from crawlsieve.scaling.windows import get_first_per_key
from crawlsieve.sources.cdx_json import has_required_fields

GONE_STATUSES = (404, 410)


def find_last_good_captures(
    captures: DataFrame, domains: KeySet, capture_filter: CaptureFilter = HTML_PAGES
) -> DataFrame:
    """Return the latest usable capture record for each dead URL in the listed domains.

    A URL is dead if it returned 404 or 410, most recently at ``gone_at``, and has no status below
    400 at or after that time. Server errors are inconclusive and are ignored.
    """
    domain_captures = filter_by_domains(captures, domains)
    gone_urls = materialize(
        domain_captures.filter(col("fetch_status").isin(*GONE_STATUSES))
        .groupBy("url")
        .agg(F.max("fetch_time").alias("gone_at"))
    )
    candidates = KeySet(gone_urls.select("url")).prune(domain_captures)
    last_successes = (
        candidates.filter(col("fetch_status") < 400)
        .groupBy("url")
        .agg(F.max("fetch_time").alias("alive_at"))
    )
    valid_records = to_records(candidates.filter(capture_filter.condition())).filter(
        has_required_fields()
    )
    return (
        get_first_per_key(valid_records, ["url"], [*get_dedup_order(), "digest"])
        .join(
            gone_urls.join(last_successes, "url").filter(
                col("gone_at") > col("alive_at")
            ),
            "url",
        )
        .drop("alive_at")
    )


def classify_recaptures(old_records: DataFrame, captures: DataFrame) -> DataFrame:
    """Classify each page in an older index as ``unchanged``, ``changed`` or ``not_recaptured``.

    Pages are joined on URL key, using each side's latest successful capture that has a digest.
    """

    def get_latest_per_urlkey(records: DataFrame, col_prefix: str) -> DataFrame:
        valid_records = records.select("urlkey", "fetch_time", "digest").dropna(
            subset=["urlkey", "digest"]
        )
        latest = get_first_per_key(
            valid_records, ["urlkey"], [desc_nulls_last("fetch_time"), "digest"]
        )
        return latest.toDF("urlkey", f"{col_prefix}_fetch_time", f"{col_prefix}_digest")

    baseline = materialize(
        get_latest_per_urlkey(old_records.filter(col("status") == 200), "old")
    )
    recaptures = KeySet(baseline.select("urlkey")).prune(
        to_records(filter_fetched_pages(captures))
    )
    recapture_status = (
        when(isnull("new_digest"), "not_recaptured")
        .when(col("new_digest") == col("old_digest"), "unchanged")
        .otherwise("changed")
    )
    return baseline.join(
        get_latest_per_urlkey(recaptures, "new"), "urlkey", "left"
    ).select(
        "urlkey", recapture_status.alias("fate"), "old_fetch_time", "new_fetch_time"
    )
