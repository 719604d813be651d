"""Link extraction, redirect resolution and link graph analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    explode_outer,
    isnull,
    lit,
    lower,
    posexplode_outer,
    when,
    zeroifnull,
)

from crawlsieve.functions.evaluation import with_column_evaluated_once
from crawlsieve.functions.text import null_if_empty, collapse_whitespace
from crawlsieve.functions.urls import (
    is_home_page,
    is_web_url,
    link_host,
    resolve_link,
    url_host,
)
from crawlsieve.graphs.chains import follow_chains
from crawlsieve.graphs.distances import compute_hop_distances
from crawlsieve.operators.pages import newest_per_url, with_host
from crawlsieve.operators.selection import to_records
from crawlsieve.scaling.joins import salted_join
from crawlsieve.scaling.key_sets import KeySet
from crawlsieve.scaling.scratch import materialize
from crawlsieve.scaling.windows import get_first_per_key, get_top_n_per_key

REDIRECT_STATUSES = (301, 302)


def _extract_host_links(metadata: DataFrame) -> DataFrame:
    """Return one row per link to a web host, with page ``url``, both hosts and anchor ``text``."""
    links = with_host(metadata).select(
        "url", "host", explode_outer("links").alias("link")
    )
    return (
        with_column_evaluated_once(
            links, "dst_host", link_host(col("link.url"), col("host"))
        )
        .filter(col("dst_host").isNotNull())
        .select("url", col("host").alias("src_host"), "dst_host", "link.text")
    )


def _deduplicate_pages(metadata: DataFrame) -> DataFrame:
    return metadata.select("fingerprint", "url", "links").dropDuplicates(
        ["fingerprint"]
    )


def _explode_link_targets(pages: DataFrame) -> DataFrame:
    """Explode distinct ``hrefs`` into resolved ``target`` URLs, keeping pages without links."""
    hrefs = posexplode_outer(array_distinct("hrefs")).alias("link_number", "href")
    links = pages.select("*", hrefs).drop("hrefs")
    target = resolve_link(col("url"), col("href"))
    return with_column_evaluated_once(links, "target", target).drop("href")


def aggregate_host_edges(metadata: DataFrame) -> DataFrame:
    """Count ``links`` and distinct linking ``pages`` per host pair, including self-loops."""
    return (
        _extract_host_links(_deduplicate_pages(metadata))
        .groupBy("src_host", "dst_host")
        .agg(count("*").alias("links"), count_distinct("url").alias("pages"))
    )


def build_host_graph(metadata: DataFrame) -> DataFrame:
    """Return the distinct ``src`` to ``dst`` edges between hosts, excluding self-loops."""
    external_links = _extract_host_links(metadata).filter(
        col("src_host") != col("dst_host")
    )
    return external_links.select("src_host", "dst_host").toDF("src", "dst").distinct()


def get_top_anchor_texts(metadata: DataFrame, limit: int = 3) -> DataFrame:
    """Return the top ``limit`` anchor texts of external links to each host.

    Texts are ranked by distinct source hosts, so a single site cannot inflate the ranking.
    """
    anchor = null_if_empty(collapse_whitespace(lower("text")))
    anchor_counts = (
        _extract_host_links(_deduplicate_pages(metadata))
        .filter(col("src_host") != col("dst_host"))
        .groupBy("dst_host", anchor.alias("anchor"))
        .agg(
            count_distinct("src_host").alias("source_hosts"), count("*").alias("links")
        )
        .filter(col("anchor").isNotNull())
    )
    sort_order = [desc("source_hosts"), desc("links"), "anchor"]
    return get_top_n_per_key(anchor_counts, ["dst_host"], sort_order, limit).select(
        "dst_host", "position", "anchor", "source_hosts", "links"
    )


def find_link_problems(metadata: DataFrame, captures: DataFrame) -> DataFrame:
    """Find link targets that are ``uncaptured``, or ``broken`` as of their latest capture."""
    targets = materialize(
        _explode_link_targets(newest_per_url(metadata, col("links.url").alias("hrefs")))
        .filter(is_web_url(col("target")) & (col("target") != col("url")))
        .groupBy(col("target").alias("target_url"))
        .agg(count_distinct("url").alias("linking_pages"))
    )
    records_with_status = to_records(captures).filter(col("status").isNotNull())
    target_keys = KeySet(targets.select("target_url"))
    latest_statuses = get_first_per_key(
        target_keys.prune(
            records_with_status.select(
                col("url").alias("target_url"), "fetch_time", "status"
            )
        ),
        ["target_url"],
        [desc_nulls_last("fetch_time"), "status"],
    )
    problem = when(isnull("status"), "uncaptured").when(col("status") >= 400, "broken")
    return (
        targets.join(latest_statuses, "target_url", "left")
        .select("target_url", problem.alias("problem"), "status", "linking_pages")
        .filter(col("problem").isNotNull())
    )


def resolve_redirects(metadata: DataFrame) -> DataFrame:
    """Follow each redirect chain and classify it as ``resolved``, ``uncaptured`` or ``loop``."""
    location_headers = F.filter(
        "headers",
        lambda header: (lower(header["name"]) == "location") & (header["value"] != ""),
    )
    location = when(
        col("status").isin(*REDIRECT_STATUSES), array_min(location_headers["value"])
    )
    pages = materialize(
        newest_per_url(metadata, "status", location.alias("location")).select(
            "url", "status", resolve_link(col("url"), col("location")).alias("target")
        )
    )
    redirects = (
        pages.filter(col("target").isNotNull())
        .select("url", "target")
        .toDF("src", "dst")
    )
    destinations = pages.select(
        col("url").alias("end"), "status", lit(True).alias("is_page")
    )
    outcome = (
        when(isnull("end"), "loop")
        .when(col("is_page"), "resolved")
        .otherwise("uncaptured")
    )
    return salted_join(follow_chains(redirects), destinations, ["end"], "left").select(
        col("src").alias("url"),
        outcome.alias("outcome"),
        col("end").alias("final_url"),
        col("status").alias("final_status"),
        col("hops").cast("int"),
    )


def compute_click_depths(metadata: DataFrame) -> DataFrame:
    """Compute each fetched page's minimum click depth from a home page on the same host.

    The depth is null for unreachable pages.
    """
    pages = newest_per_url(metadata, "status", col("links.url").alias("hrefs"))
    target = col("target")
    is_internal_link = url_host(target) == col("host")
    links = _explode_link_targets(with_host(pages.filter(col("status") == 200)))
    # Keep each page's first row even if its link is external, so that every page is a node.
    edges = links.filter((zeroifnull("link_number") == 0) | is_internal_link).select(
        col("host").alias("group"),
        col("url").alias("src"),
        is_home_page(col("url")).alias("is_start"),
        when(is_internal_link, target).alias("dst"),
    )
    return (
        compute_hop_distances(edges)
        .select("node", "group", "hops")
        .toDF("url", "host", "depth")
    )
