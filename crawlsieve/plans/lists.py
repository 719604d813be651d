"""Queries on domain lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from crawlsieve.jobs.upload import upload_list
from crawlsieve.operators import list_advice
from crawlsieve.operators.domains import audit_entries, normalize_entries
from crawlsieve.operators.links import build_host_graph
from crawlsieve.plans import inputs
from crawlsieve.plans.inputs import CURRENT_CRAWL
from crawlsieve.scaling.scratch import create_scratch_folder
from crawlsieve.sources.domain_lists import parse_domain_files, read_domain_folder
from crawlsieve.sources.tables import read_table, table_path


def domain_list_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload the list as CSV, read it back as an export would, and count entries per domain."""
    upload_dir = create_scratch_folder(spark)
    upload_list(spark, table_path(data_dir, "domain_list"), upload_dir)
    return (
        read_domain_folder(spark, upload_dir)
        .groupBy("domain")
        .agg(count("*").alias("entries"))
    )


def domain_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse additional CSV lists with varying line endings and quoting, and count their entries."""
    entries = parse_domain_files(read_table(spark, data_dir, "domain_files"))
    return entries.groupBy("file_name", "domain").agg(count("*").alias("entries"))


def domains_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each list entry with the normalized domain used as its join key to the index."""
    return normalize_entries(read_table(spark, data_dir, "domain_list"))


def domain_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the domain list for duplicate or unmatchable entries so they can be fixed."""
    entries = read_table(spark, data_dir, "domain_list")
    return audit_entries(entries, read_table(spark, data_dir, "captures"))


def domain_list_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest unlisted domains in the index that have inbound links from listed domains."""
    edges = build_host_graph(inputs.metadata(spark, data_dir, "links"))
    captures = read_table(spark, data_dir, "captures")
    return list_advice.suggest_domains(edges, captures, inputs.domains(spark, data_dir))


def parked_domains(
    spark: SparkSession, data_dir: str, crawl: str = CURRENT_CRAWL
) -> DataFrame:
    """Find listed domains that mostly serve boilerplate pages shared with many other domains."""
    captures = inputs.load_crawl_captures(spark, data_dir, crawl)
    return list_advice.find_parked_domains(captures, inputs.domains(spark, data_dir))
