"""Queries on the links and redirects between pages and hosts."""

from pyspark.sql import DataFrame, SparkSession

from crawlsieve.graphs.communities import find_communities
from crawlsieve.graphs.pagerank import pagerank
from crawlsieve.operators import links
from crawlsieve.plans import inputs
from crawlsieve.scaling.scratch import create_scratch_path
from crawlsieve.sources.tables import read_table, write_table


def wat_link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the host-level link graph as an edge table."""
    edges = links.aggregate_host_edges(inputs.metadata(spark, data_dir, "links"))
    return write_table(edges, create_scratch_path(spark, "edges"))


def top_anchor_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each host's top three anchor texts in inbound links from other hosts."""
    return links.get_top_anchor_texts(inputs.metadata(spark, data_dir, "links"))


def link_target_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find broken or uncaptured link targets and count their referring pages."""
    captures = read_table(spark, data_dir, "captures")
    return links.find_link_problems(inputs.metadata(spark, data_dir, "links"), captures)


def redirect_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve redirect chains, detecting loops and targets outside the crawl."""
    return links.resolve_redirects(inputs.metadata(spark, data_dir, "headers"))


def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's click depth from its host's home page and identify unreachable pages."""
    return links.compute_click_depths(inputs.metadata(spark, data_dir, "links"))


def host_pagerank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute PageRank for each host to prioritize sites for listing or fetching."""
    graph = links.build_host_graph(inputs.metadata(spark, data_dir, "links"))
    return pagerank(graph, iterations).withColumnRenamed("node", "host")


def host_link_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of densely linked hosts to find sites related to the listed domains."""
    graph = links.build_host_graph(inputs.metadata(spark, data_dir, "links"))
    return find_communities(graph).withColumnRenamed("node", "host")
