"""Find duplicate content across domains, and cluster the domains that share it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    struct,
)

from crawlsieve.graphs.components import connected_components
from crawlsieve.operators.selection import filter_fetched_html, to_records
from crawlsieve.scaling.joins import salted_join, with_key_total
from crawlsieve.scaling.key_sets import KeySet
from crawlsieve.scaling.scratch import materialize


def select_html_records(captures: DataFrame) -> DataFrame:
    """Return the fetched HTML records that have both a domain and a digest."""
    pages = to_records(filter_fetched_html(captures))
    return pages.filter(col("domain").isNotNull() & (col("digest") != ""))


def materialize_domain_digests(captures: DataFrame) -> DataFrame:
    """Materialize the distinct (domain, digest) pairs."""
    return materialize(
        select_html_records(captures).select("domain", "digest").distinct()
    )


def find_shared_digests(captures: DataFrame) -> DataFrame:
    """Return each digest found on two or more domains, with where and when it was first seen.

    Most digests occur on a single domain, so URLs are counted only after pruning to shared digests.
    """
    pages = select_html_records(captures)
    earliest = F.min(struct(isnull("fetch_time"), "fetch_time", "domain"))
    shared_digests = materialize(
        pages.groupBy("digest", "domain")
        .agg(F.min("fetch_time").alias("fetch_time"))
        .groupBy("digest")
        .agg(
            count("*").alias("domains"),
            earliest["domain"].alias("first_domain"),
            earliest["fetch_time"].alias("first_seen"),
        )
        .filter(col("domains") > 1)
    )
    url_counts = (
        KeySet(shared_digests.select("digest"))
        .prune(pages)
        .groupBy("digest")
        .agg(count_distinct("url").alias("urls"))
    )
    return shared_digests.join(url_counts, "digest").select(
        "digest", "domains", "urls", "first_domain", "first_seen"
    )


def cluster_domains_by_content(captures: DataFrame) -> DataFrame:
    """Cluster domains connected by shared digests, labeling each cluster with its minimum domain.

    Each domain serving a digest is linked only to that digest's minimum domain. This gives the same
    connected components as linking every pair, with only one edge per domain and digest.
    """
    domain_digests = materialize_domain_digests(captures)
    hubs = (
        domain_digests.groupBy("digest")
        .agg(F.min("domain").alias("hub"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges = (
        salted_join(domain_digests, hubs, ["digest"])
        .select("domain", "hub")
        .toDF("src", "dst")
    )
    components = connected_components(edges).toDF("domain", "cluster")
    return (
        domain_digests.select("domain")
        .distinct()
        .join(
            with_key_total(components, "cluster", lit(1), "cluster_size"),
            "domain",
            "left",
        )
        .select(
            "domain",
            coalesce("cluster", "domain").alias("cluster"),
            coalesce("cluster_size", lit(1)).alias("cluster_size"),
        )
    )
