"""Queries on duplicate content across URLs and domains."""

from pyspark.sql import DataFrame, SparkSession

from crawlsieve.operators import duplicates, mirrors, url_parameters
from crawlsieve.sources.tables import read_table


def cross_domain_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find content shared across domains (parked pages, copies) and where it was first seen."""
    return duplicates.find_shared_digests(read_table(spark, data_dir, "captures"))


def mirror_domain_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find domain pairs with high content overlap, so one can be dropped from a domain list."""
    return mirrors.find_mirror_pairs(read_table(spark, data_dir, "captures"))


def duplicate_domain_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster domains into connected components linked by shared digests."""
    return duplicates.cluster_domains_by_content(
        read_table(spark, data_dir, "captures")
    )


def redundant_url_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find query parameters that create URL variants on a host without changing the content."""
    return url_parameters.compute_parameter_effects(
        read_table(spark, data_dir, "captures")
    )
