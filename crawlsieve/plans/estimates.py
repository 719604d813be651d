"""Queries for approximate statistics and model predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crawlsieve.jobs.digest_filter import DigestBloomFilter
from crawlsieve.models import forecasts
from crawlsieve.operators import sketches
from crawlsieve.operators.selection import filter_fetched_pages, to_records
from crawlsieve.plans.inputs import CURRENT_CRAWL, PREVIOUS_CRAWL
from crawlsieve.scaling.scratch import create_scratch_folder, create_scratch_path
from crawlsieve.sources.tables import read_table, write_table


def approx_domain_page_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each crawl's page count distribution across all domains, for sizing an export."""
    return sketches.estimate_page_percentiles(read_table(spark, data_dir, "captures"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-crawl and cumulative distinct URLs, digests and domains from stored sketches."""
    hll_sketches = sketches.build_hll_sketches(read_table(spark, data_dir, "captures"))
    return sketches.estimate_distinct_counts(
        write_table(hll_sketches, create_scratch_path(spark, "sketches"))
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent domains and digests (heavy hitters) in the index."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "captures"))


def approx_unseen_digests(
    spark: SparkSession, data_dir: str, crawl: str = CURRENT_CRAWL
) -> DataFrame:
    """Identify definitely new digests in a crawl using a stored Bloom filter of earlier crawls."""
    pages = to_records(filter_fetched_pages(read_table(spark, data_dir, "captures")))
    bloom_filter = DigestBloomFilter(spark, create_scratch_folder(spark))
    bloom_filter.build(pages.filter(col("crawl") < crawl))
    return bloom_filter.probe(pages.filter(col("crawl") == crawl))


def recapture_prediction(
    spark: SparkSession,
    data_dir: str,
    crawl: str = PREVIOUS_CRAWL,
    next_crawl: str = CURRENT_CRAWL,
) -> DataFrame:
    """Predict which of a crawl's URLs the next crawl recaptures, and include actual outcomes."""
    examples = forecasts.recapture_cases(
        read_table(spark, data_dir, "captures"), crawl, next_crawl
    )
    scores = forecasts.train_and_score(examples, create_scratch_folder(spark)).scores
    return scores.withColumnRenamed("outcome", "recaptured")


def content_change_prediction(
    spark: SparkSession,
    data_dir: str,
    crawl: str = PREVIOUS_CRAWL,
    next_crawl: str = CURRENT_CRAWL,
) -> DataFrame:
    """Predict which of a crawl's pages change in the next crawl, and include actual outcomes."""
    examples = forecasts.change_cases(
        read_table(spark, data_dir, "captures"), crawl, next_crawl
    )
    scores = forecasts.train_and_score(examples, create_scratch_folder(spark)).scores
    return scores.withColumnRenamed("outcome", "changed")
