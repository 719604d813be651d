"""Helpers for crawl names, which are few enough to inline as literals in a query plan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit, sort_array


def get_crawl_names(df: DataFrame) -> list[str]:
    """Collect the distinct ``crawl`` values, oldest first. There is only about one per month."""
    return df.agg(sort_array(collect_set("crawl"))).first()[0]


def to_array_literal(names: list[str]) -> Column:
    """Return the names as an ``array<string>`` literal, typed even when empty."""
    return lit(names).cast("array<string>")


def filter_published_crawls(crawls: DataFrame) -> DataFrame:
    """Filter the crawl calendar to published crawls."""
    return crawls.filter(col("published_at").isNotNull())


def get_pending_crawls(crawls: DataFrame, runs: DataFrame) -> list[str]:
    """Return the published crawls that no completed run has exported."""
    exported = runs.select(col("crawl_id").alias("crawl")).distinct()
    return get_crawl_names(
        filter_published_crawls(crawls).join(exported, "crawl", "left_anti")
    )
