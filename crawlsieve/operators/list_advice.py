"""Recommendations for domains to add to or remove from a domain list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, lower, when

from crawlsieve.operators.duplicates import select_html_records
from crawlsieve.operators.selection import filter_fetched_html, to_records
from crawlsieve.scaling.hot_keys import find_hot_keys
from crawlsieve.scaling.joins import salted_join
from crawlsieve.scaling.key_sets import KeySet
from crawlsieve.scaling.scratch import materialize, materialize_with_count


def suggest_domains(
    host_edges: DataFrame, captures: DataFrame, domains: KeySet
) -> DataFrame:
    """Return the unlisted domains that listed domains link to.

    ``linking_domains`` counts the listed domains linking to each one, and ``html_captures`` counts
    its HTML captures in the index. Hosts are mapped to registered domains through the index, so
    uncaptured hosts, which would contribute no records, are never suggested.
    """
    host_domains = materialize(
        captures.groupBy(lower("url_host_name").alias("host"))
        .agg(F.min(lower("url_host_registered_domain")).alias("domain"))
        .dropna()
    )
    edges, edge_count = materialize_with_count(host_edges)
    source_hosts = domains.keep(host_domains).toDF("src", "source")
    outgoing_edges = salted_join(edges, source_hosts, ["src"], at_most=edge_count)
    target_hosts = host_domains.toDF("dst", "domain")
    linked_domains = (
        salted_join(
            outgoing_edges,
            target_hosts,
            ["dst"],
            hot=find_hot_keys(edges, ["dst"], edge_count),
        )
        .groupBy("domain")
        .agg(count_distinct("source").alias("linking_domains"))
    )
    html_counts = to_records(filter_fetched_html(captures)).groupBy("domain").count()
    return (
        linked_domains.join(domains.keys.distinct(), "domain", "left_anti")
        .join(html_counts.toDF("domain", "html_captures"), "domain", "left")
        .fillna(0)
    )


def find_parked_domains(
    captures: DataFrame, domains: KeySet, min_domains: int = 10, min_share: float = 0.5
) -> DataFrame:
    """Find listed domains where at least ``min_share`` of the HTML captures are boilerplate pages.

    A boilerplate page, such as a parking or "coming soon" page, is content served by at least
    ``min_domains`` domains, listed or not.
    """
    domain_digests, row_count = materialize_with_count(
        select_html_records(captures)
        .groupBy("digest", "domain")
        .agg(count("*").alias("captures"))
    )
    domains_per_digest = domain_digests.groupBy("digest").agg(
        count("*").alias("holders")
    )
    boilerplate_digests = domains_per_digest.filter(col("holders") >= min_domains)
    boilerplate_count = when(isnotnull("holders"), col("captures")).otherwise(0)
    return (
        salted_join(
            domains.keep(domain_digests),
            boilerplate_digests,
            ["digest"],
            "left",
            at_most=row_count,
        )
        .groupBy("domain")
        .agg(
            F.sum("captures").alias("captures"),
            F.sum(boilerplate_count).alias("stock_captures"),
        )
        .withColumn("share", col("stock_captures") / col("captures"))
        .filter(col("share") >= min_share)
    )
