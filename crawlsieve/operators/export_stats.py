"""Per-domain and per-crawl statistics on the records an export includes and excludes."""

import operator
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    isnull,
    lit,
    lower,
    min_by,
    posexplode_outer,
    size,
    split,
    transform,
    trim,
    when,
)

from crawlsieve.functions.sizes import sum_or_zero, total_bytes
from crawlsieve.operators.selection import (
    HTML_PAGES,
    CaptureFilter,
    newest_per_digest,
    build_dedup_sort_key,
    select_records,
    select_latest_records,
)
from crawlsieve.scaling.joins import with_key_total
from crawlsieve.scaling.key_sets import KeySet
from crawlsieve.sources.cdx_json import has_required_fields

PERCENTILES = (50, 90, 99)


def compute_filter_funnel(
    captures: DataFrame, domains: KeySet, capture_filter: CaptureFilter = HTML_PAGES
) -> DataFrame:
    """Count the captures remaining per crawl after each filter step, down to written records."""
    filter_counts = captures.groupBy("crawl").agg(
        count("*").alias("captures"),
        *(
            count_if(condition).alias(name)
            for name, condition in _build_cumulative_filters(capture_filter).items()
        ),
    )
    export_counts = (
        select_records(captures, domains, capture_filter)
        .groupBy("digest", "crawl")
        .agg(
            count("*").alias("rows"),
            min_by(has_required_fields(), build_dedup_sort_key()).alias("writable"),
        )
        .groupBy("crawl")
        .agg(
            F.sum("rows").alias("listed"),
            count("*").alias("winners"),
            count_if("writable").alias("written"),
        )
    )
    return filter_counts.join(export_counts, "crawl", "left").fillna(0)


def compute_domain_outcomes(
    captures: DataFrame, domains: KeySet, capture_filter: CaptureFilter = HTML_PAGES
) -> DataFrame:
    """Count ``captures`` and exported ``records`` for each listed domain.

    For domains with no records, ``lost_at`` is the first step with no rows left: ``captured``, a
    filter step, ``winners`` (other domains had newer copies of every digest) or ``written``.
    """
    cumulative_filters = _build_cumulative_filters(capture_filter)
    steps_passed = 1 + sum(
        condition.eqNullSafe(True).cast("int")
        for condition in cumulative_filters.values()
    )
    capture_progress = captures.select("url_host_registered_domain", steps_passed).toDF(
        "domain", "progress"
    )
    domain_progress = (
        domains.keep(capture_progress)
        .groupBy("domain")
        .agg(count("*").alias("captures"), F.max("progress").alias("progress"))
    )
    export_counts = (
        select_latest_records(captures, domains, capture_filter)
        .groupBy("domain")
        .agg(
            count("*").alias("winners"),
            count_if(has_required_fields()).alias("records"),
        )
    )
    next_step = get(lit(["captured", *cumulative_filters, "winners"]), "progress")
    failed_step = when(col("winners") == 0, next_step).when(
        col("records") == 0, "written"
    )
    return (
        domains.keys.distinct()
        .join(domain_progress, "domain", "left")
        .join(export_counts, "domain", "left")
        .fillna(0)
        .select("domain", "captures", "records", failed_step.alias("lost_at"))
    )


def _build_cumulative_filters(capture_filter: CaptureFilter) -> dict[str, Column]:
    """Map each filter step to a predicate combining that step with all preceding steps."""
    steps = capture_filter.steps()
    return dict(zip(steps, accumulate(steps.values(), operator.and_)))


def compute_export_gains(records: DataFrame, delivered: DataFrame) -> DataFrame:
    """Count the total ``digests`` and the ``undelivered`` digests per crawl.

    ``only_here`` counts the undelivered digests that appear in no other crawl.
    """
    delivered_digests = delivered.select(
        "digest", lit(True).alias("is_delivered")
    ).distinct()
    is_undelivered = isnull("is_delivered")
    return (
        records.groupBy("digest")
        .agg(collect_set("crawl").alias("crawls"))
        .join(delivered_digests, "digest", "left")
        .withColumn("crawl", explode("crawls"))
        .groupBy("crawl")
        .agg(
            count("*").alias("digests"),
            count_if(is_undelivered).alias("undelivered"),
            count_if(is_undelivered & (size("crawls") == 1)).alias("only_here"),
        )
    )


def count_pages_per_domain(latest_records: DataFrame) -> DataFrame:
    """Aggregate exported ``pages``, distinct ``urls`` and total ``record_bytes`` per domain."""
    return latest_records.groupBy("domain").agg(
        count("*").alias("pages"),
        count_distinct("url").alias("urls"),
        total_bytes(col("record_length")).alias("record_bytes"),
    )


def compute_page_distribution(
    latest_records: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return one row with exact, uninterpolated percentiles of the page count per domain.

    Only the histogram of page counts is sorted. For n pages there are at most sqrt(2n) distinct
    counts, so the histogram stays small for any export.
    """
    histogram = (
        latest_records.groupBy("domain")
        .agg(count("*").alias("size"))
        .groupBy("size")
        .agg(count("*").alias("of_size"))
    )
    cumulative_histogram = histogram.withColumns(
        {
            "up_to_size": F.sum("of_size").over(Window.orderBy("size")),
            "of_any_size": F.sum("of_size").over(Window.partitionBy()),
        }
    )
    return cumulative_histogram.agg(
        sum_or_zero("of_size").alias("domains"),
        sum_or_zero(col("of_size") * col("size")).alias("pages"),
        *(
            F.min(
                when(
                    col("up_to_size") * 100 >= col("of_any_size") * percentile,
                    col("size"),
                )
            ).alias(f"p{percentile}")
            for percentile in percentiles
        ),
        F.max("size").alias("max_pages"),
    )


def compute_language_mix(latest_records: DataFrame) -> DataFrame:
    """Compute the page count, primary-language page count and share per domain and language.

    A page can have several languages, so a domain's shares can add up to more than 1.
    """
    language_codes = transform(split("languages", ","), lambda code: lower(trim(code)))
    language_codes = array_distinct(array_remove(language_codes, ""))
    language_counts = (
        latest_records.select(
            "domain", posexplode_outer(language_codes).alias("place", "language")
        )
        .fillna({"place": 0, "language": "unknown"})
        .groupBy("domain", "language")
        .agg(
            count("*").alias("pages"),
            count_if(col("place") == 0).alias("primary_pages"),
        )
    )
    # Each page has exactly one primary language, so primary_pages sums to the domain's page count.
    with_totals = with_key_total(
        language_counts, "domain", "primary_pages", "all_pages"
    )
    return with_totals.select(
        *language_counts.columns, (col("pages") / col("all_pages")).alias("share")
    )


def compute_dedup_loss(records: DataFrame) -> DataFrame:
    """Count the digests each domain retains (``won``) or loses to others (``lost``) in dedup."""
    input_counts = records.groupBy("domain").agg(
        count("*").alias("captures"), count_distinct("digest").alias("digests")
    )
    retained_counts = (
        newest_per_digest(records).groupBy("domain").agg(count("*").alias("won"))
    )
    return (
        input_counts.join(retained_counts, "domain", "left")
        .fillna({"won": 0})
        .withColumns({"lost": col("digests") - col("won"), "vanished": col("won") == 0})
    )


def diff_exports(old_export: DataFrame, new_export: DataFrame) -> DataFrame:
    """Classify each digest as ``added``, ``dropped``, ``moved`` (URL changed) or ``kept``."""
    old_urls = old_export.select("digest", col("url").alias("old_url"))
    new_urls = new_export.select("digest", col("url").alias("new_url"))
    change_type = (
        when(col("old_url").isNull(), "added")
        .when(col("new_url").isNull(), "dropped")
        .when(col("old_url") != col("new_url"), "moved")
        .otherwise("kept")
    )
    return old_urls.join(new_urls, "digest", "full").select(
        "digest", change_type.alias("change"), "old_url", "new_url"
    )
