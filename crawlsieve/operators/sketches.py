"""Approximate index statistics computed from compact sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode_outer,
    spark_partition_id,
    when,
)

from crawlsieve.functions.text import null_if_empty
from crawlsieve.operators.export_stats import PERCENTILES
from crawlsieve.operators.selection import filter_fetched_html, to_records

_DISTINCT_MEASURES = {"urls": "url", "digests": "digest", "domains": "domain"}
# Number of buckets for merging per-partition sketches, so no single task receives them all.
_LANES = 64


def estimate_page_percentiles(
    captures: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles of HTML pages per domain by crawl, with rank error <= 1/``accuracy``."""
    page_counts = (
        to_records(filter_fetched_html(captures))
        .filter(col("domain").isNotNull())
        .groupBy("crawl", "domain")
        .agg(count("*").alias("pages"))
    )
    estimates = percentile_approx(
        "pages", [percent / 100 for percent in percentiles], accuracy
    )
    return page_counts.groupBy("crawl").agg(
        count("*").alias("domains"),
        *(estimates[i].alias(f"p{percent}") for i, percent in enumerate(percentiles)),
        F.max("pages").alias("max_pages"),
    )


def build_hll_sketches(captures: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Build a HyperLogLog ``sketch`` per crawl and ``measure`` (8 KB, 0.8% error by default)."""
    sketch_aggs = (
        hll_sketch_agg(null_if_empty(col(column)), lg_config_k).alias(measure)
        for measure, column in _DISTINCT_MEASURES.items()
    )
    by_crawl = to_records(captures).groupBy("crawl").agg(*sketch_aggs)
    return by_crawl.unpivot("crawl", list(_DISTINCT_MEASURES), "measure", "sketch")


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate per-crawl and cumulative distinct counts using only the sketches."""
    running_union = hll_union_agg("sketch").over(
        Window.partitionBy("measure").orderBy("crawl")
    )
    return sketches.select(
        "crawl",
        "measure",
        hll_sketch_estimate("sketch").alias("in_crawl"),
        hll_sketch_estimate(running_union).alias("cumulative"),
    )


def find_heavy_hitters(captures: DataFrame, share: float = 0.002) -> DataFrame:
    """Find all domains and digests with relative frequency above ``share``, none below half of it.

    The index is scanned once and only frequent-item sketches are shuffled. They are sized for an
    error well below ``share / 4``, and the cutoff is the midpoint of the two bounds.
    """
    top_k = math.ceil(20 / share)
    values = (
        to_records(captures).unpivot([], ["domain", "digest"], "kind", "value").dropna()
    )
    by_bucket = values.withColumn("lane", spark_partition_id() % _LANES).groupBy(
        "kind", "lane"
    )
    top_items = by_bucket.agg(
        count("*").alias("lane_rows"),
        expr(f"approx_top_k(value, {top_k}, {2 * top_k})").alias("items"),
    ).select("kind", "lane_rows", posexplode_outer("items").alias("place", "found"))
    # Each window partition has at most _LANES * top_k rows.
    total_rows = F.sum(when(coalesce("place", lit(0)) == 0, col("lane_rows")))
    return (
        top_items.withColumn("total", total_rows.over(Window.partitionBy("kind")))
        .groupBy("kind", col("found.item").alias("value"))
        .agg(
            F.sum("found.count").alias("estimated_captures"),
            F.max("total").alias("total_captures"),
        )
        .filter(col("estimated_captures") >= col("total_captures") * (0.75 * share))
    )
