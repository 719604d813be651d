"""Detect query parameters that produce multiple URLs for the same content."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    explode,
    lit,
    size,
    split,
    substring_index,
    xxhash64,
)

from crawlsieve.operators.selection import filter_fetched_pages
from crawlsieve.scaling.joins import salted_join
from crawlsieve.scaling.key_sets import KeySet
from crawlsieve.scaling.scratch import materialize_with_count
from crawlsieve.scaling.windows import get_first_per_key


def compute_parameter_effects(captures: DataFrame) -> DataFrame:
    """Measure how often removing each query parameter leaves the content unchanged, per host.

    A URL counts as ``compared`` if the same crawl also fetched it with only that ``name=value``
    pair removed, ignoring parameter order. A ``share`` near 1 indicates a session ID or tracking
    parameter, which changes the URL but not the content.

    A query string is identified by the XOR of its pairs' 64-bit hashes, so removing one pair is a
    single operation, even for a URL with hundreds of parameters.
    """
    path_keys = ["crawl", "host", "path"]
    url_keys = [*path_keys, "query_hash"]
    fetched = filter_fetched_pages(captures.filter("content_digest != ''")).select(
        "crawl",
        col("url_host_name").alias("host"),
        col("url_path").alias("path"),
        array_distinct(array_remove(split("url_query", "&"), "")).alias("pairs"),
        "fetch_time",
        col("content_digest").alias("digest"),
    )
    query_hash = aggregate("pairs", lit(0).cast("long"), _xor_parameter_hash)
    candidates = (
        KeySet(fetched.filter(size("pairs") > 0).select(*path_keys))
        .prune(fetched)
        .withColumn("query_hash", coalesce(query_hash, lit(0)))
    )
    latest = get_first_per_key(
        candidates, url_keys, [desc_nulls_last("fetch_time"), "digest"]
    )
    pages, row_count = materialize_with_count(latest.drop("fetch_time"))

    stripped_urls = pages.select(
        *url_keys, "digest", explode("pairs").alias("pair")
    ).withColumn("query_hash", _xor_parameter_hash(col("query_hash"), col("pair")))
    digest_lookup = pages.select(*url_keys, col("digest").alias("digest_without"))
    return (
        salted_join(stripped_urls, digest_lookup, url_keys, at_most=row_count)
        .groupBy("host", substring_index("pair", "=", 1).alias("parameter"))
        .agg(
            count("*").alias("compared"),
            count_if(col("digest") == col("digest_without")).alias("unchanged"),
        )
        .withColumn("share", col("unchanged") / col("compared"))
    )


def _xor_parameter_hash(query_hash: Column, pair: Column) -> Column:
    return query_hash.bitwiseXOR(xxhash64(pair))
