"""Crawl coverage of domains, URLs and content, and how it changes between crawls.

Most of these operators collect the set of crawls that a value occurs in. The set is bounded by the
number of crawls, however often the value was captured, and is aggregated map-side.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_max,
    array_min,
    array_position,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    expr,
    isnotnull,
    last,
    lit,
    map_from_entries,
    posexplode,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from crawlsieve.operators.calendar import (
    get_crawl_names,
    to_array_literal,
    filter_published_crawls,
)
from crawlsieve.operators.selection import (
    PAGE_SUBSET,
    filter_fetched_pages,
    filter_by_domains,
    to_records,
)
from crawlsieve.scaling.key_sets import KeySet


def compute_url_coverage(captures: DataFrame, domains: KeySet) -> DataFrame:
    """Count the crawls that attempted each URL of the listed domains, and flag whether all did."""
    pages = domains.keep(to_records(captures.filter(col("subset") == PAGE_SUBSET)))
    crawl_count = captures.agg(count_distinct("crawl")).scalar()
    return (
        pages.filter(col("url").isNotNull())
        .groupBy("url")
        .agg(collect_set("crawl").alias("seen"))
        .select(
            "url",
            size("seen").cast("long").alias("crawls_seen"),
            array_min("seen").alias("first_crawl"),
            array_max("seen").alias("last_crawl"),
            (size("seen") == crawl_count).alias("in_all"),
        )
    )


def find_coverage_gaps(
    captures: DataFrame, domains: KeySet, crawls: DataFrame
) -> DataFrame:
    """Return each pair of listed domain and published crawl that has no captures."""
    domain_crawls = (
        domains.keep(to_records(captures).select("domain", "crawl").distinct())
        .groupBy("domain")
        .agg(collect_set("crawl").alias("seen"))
    )
    missing_crawls = array_except(
        to_array_literal(get_crawl_names(filter_published_crawls(crawls))), "seen"
    )
    earlier_crawls = F.filter("seen", lambda name: name < col("crawl"))
    return (
        domains.keys.distinct()
        .join(domain_crawls, "domain", "left")
        .withColumn("seen", coalesce("seen", to_array_literal([])))
        .withColumn("crawl", explode(missing_crawls))
        .select(
            "domain",
            "crawl",
            array_max(earlier_crawls).alias("last_seen_crawl"),
            (size("seen") > 0).alias("ever_captured"),
        )
    )


def compute_coverage_trend(captures: DataFrame, domains: KeySet) -> DataFrame:
    """Count URLs kept, gained and lost since the previous crawl, per listed domain and crawl."""
    calendar = to_array_literal(get_crawl_names(captures))
    histories = (
        domains.keep(to_records(filter_fetched_pages(captures)))
        .filter(col("url").isNotNull())
        .groupBy("domain", "url")
        .agg(collect_set(array_position(calendar, col("crawl"))).alias("seen"))
    )
    # A URL counts toward each crawl that contains it, and toward the next, where it may be lost.
    affected_crawls = array_union("seen", transform("seen", lambda pos: pos + 1))
    pos = col("number")
    in_current = array_contains("seen", pos)
    in_previous = array_contains("seen", pos - 1)
    return (
        histories.withColumn("number", explode(affected_crawls))
        .filter(pos <= size(calendar))
        .groupBy("domain", element_at(calendar, pos.cast("int")).alias("crawl"))
        .agg(
            count_if(in_current).alias("urls"),
            count_if(in_current & in_previous).alias("kept"),
            count_if(in_current & ~in_previous).alias("gained"),
            count_if(~in_current).alias("lost"),
            count_if(pos == array_min("seen")).alias("first_seen"),
        )
    )


def build_robots_history(
    captures: DataFrame, domains: KeySet, crawls: DataFrame
) -> DataFrame:
    """Return a row for each host of the listed domains in every crawl since it first appeared.

    Crawls that missed the host are included. Crawlers skip a host whose robots.txt fails, so in
    addition to the crawl's ``captures``, fetched ``pages`` and ``robots_status``, each row has the
    forward-filled ``last_robots_status``.
    """
    status = col("fetch_status").cast("int")
    is_robots_response = (col("url_path") == "/robots.txt") & status.isNotNull()
    latest_response = F.max(
        when(is_robots_response, struct("fetch_time", status.alias("status")))
    )
    visit_stats = struct(
        count("*").alias("captures"),
        count_if((col("subset") == PAGE_SUBSET) & (status == 200)).alias("pages"),
        latest_response["status"].alias("robots_status"),
    )
    calendar = get_crawl_names(
        captures.select("crawl").union(filter_published_crawls(crawls).select("crawl"))
    )
    crawls_since_first = F.filter(
        to_array_literal(calendar), lambda name: name >= col("first_crawl")
    )
    host_window = Window.partitionBy("domain", "host").orderBy("crawl")
    return (
        filter_by_domains(captures.filter(isnotnull("url_host_name")), domains)
        .withColumnsRenamed(
            {"url_host_registered_domain": "domain", "url_host_name": "host"}
        )
        .groupBy("domain", "host", "crawl")
        .agg(visit_stats.alias("visit"))
        .groupBy("domain", "host")
        .agg(
            map_from_entries(collect_list(struct("crawl", "visit"))).alias("visits"),
            F.min("crawl").alias("first_crawl"),
        )
        .withColumn("crawl", explode(crawls_since_first))
        .withColumn("visit", try_element_at("visits", "crawl"))
        .select(
            *("domain", "host", "crawl", "visit.*"),
            last("visit.robots_status", True)
            .over(host_window)
            .alias("last_robots_status"),
        )
        .fillna(0, ["captures", "pages"])
    )


def compute_crawl_overlap(captures: DataFrame) -> DataFrame:
    """Compute shared URL and digest counts, and their Jaccard indexes, for each pair of crawls.

    Values are first counted by the set of crawls that they occur in, which avoids a self-join on
    the values. Union sizes are derived from the per-crawl sizes by inclusion-exclusion.
    """
    kinds = ("url", "digest")
    crawl_set_counts = (
        to_records(filter_fetched_pages(captures))
        .select("crawl", posexplode(array(*kinds)).alias("kind", "value"))
        .filter(col("value").isNotNull())
        .groupBy("value", "kind")
        .agg(sort_array(collect_set("crawl")).alias("seen"))
        .groupBy("seen")
        .agg(*(count_if(col("kind") == i).alias(kind) for i, kind in enumerate(kinds)))
    )
    # Add a zero-count row covering all crawls so that pairs with no overlap still appear.
    zero_counts = captures.sparkSession.range(1).select(
        to_array_literal(get_crawl_names(captures)), *(lit(0) for _ in kinds)
    )
    overlaps = (
        crawl_set_counts.union(zero_counts)
        .withColumn("crawl_a", explode("seen"))
        .withColumn(
            "crawl_b", explode(F.filter("seen", lambda name: name >= col("crawl_a")))
        )
        .groupBy("crawl_a", "crawl_b")
        .agg(struct(*(F.sum(kind).alias(kind) for kind in kinds)).alias("both"))
    )
    crawl_sizes = overlaps.filter(col("crawl_a") == col("crawl_b"))

    def jaccard(kind: str) -> Column:
        intersection = col("both")[kind]
        return try_divide(
            intersection, col("in_a")[kind] + col("in_b")[kind] - intersection
        )

    return (
        overlaps.filter(col("crawl_a") < col("crawl_b"))
        .join(crawl_sizes.select("crawl_a", col("both").alias("in_a")), "crawl_a")
        .join(crawl_sizes.select("crawl_b", col("both").alias("in_b")), "crawl_b")
        .select(
            "crawl_a",
            "crawl_b",
            *(col("both")[kind].alias(f"shared_{kind}s") for kind in kinds),
            *(jaccard(kind).alias(f"{kind}_jaccard") for kind in kinds),
        )
    )


def build_directory_tree(captures: DataFrame) -> DataFrame:
    """Count distinct pages per host and directory, with and without subdirectories.

    Pages are pre-aggregated by their immediate directory, so only directory rows are rolled up.
    """

    def get_path_prefix(path: str, num_slashes: str) -> Column:
        return expr(f"concat(substring_index({path}, '/', {num_slashes}), '/')")

    direct_counts = (
        filter_fetched_pages(captures)
        .filter(col("url_host_name").isNotNull() & col("url_path").startswith("/"))
        .select(col("url_host_name").alias("host"), "url_path")
        .distinct()
        .withColumn("slashes", regexp_count("url_path", lit("/")))
        .groupBy(
            "host",
            "slashes",
            get_path_prefix("url_path", "slashes").alias("own_directory"),
        )
        .agg(count("*").alias("own_pages"))
    )
    is_direct = col("depth") == col("slashes") - 1
    return (
        direct_counts.withColumn("depth", explode(sequence(lit(0), col("slashes") - 1)))
        .groupBy(
            "host",
            get_path_prefix("own_directory", "depth + 1").alias("directory"),
            "depth",
        )
        .agg(
            F.sum("own_pages").alias("pages"),
            F.sum(when(is_direct, col("own_pages")).otherwise(0)).alias("direct_pages"),
        )
    )
