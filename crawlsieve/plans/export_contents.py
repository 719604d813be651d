"""Queries that analyze which records an export would include and exclude."""

from pyspark.sql import DataFrame, SparkSession

from crawlsieve.operators import export_stats
from crawlsieve.operators.selection import rank_by_digest, select_records
from crawlsieve.plans import inputs
from crawlsieve.plans.inputs import CURRENT_CRAWL, PREVIOUS_CRAWL
from crawlsieve.scaling.scratch import materialize
from crawlsieve.sources.cdx_json import parse_cdx_json
from crawlsieve.sources.tables import read_table


def export_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count captures per crawl after each export filter to show where rows are dropped."""
    captures = read_table(spark, data_dir, "captures")
    funnel = export_stats.compute_filter_funnel(
        captures, inputs.domains(spark, data_dir)
    )
    return funnel.withColumnRenamed("type_ok", "html")


def domain_export_outcomes(
    spark: SparkSession, data_dir: str, crawl: str = CURRENT_CRAWL
) -> DataFrame:
    """Report each listed domain's record count, or the export step that reduced it to zero."""
    captures = inputs.load_crawl_captures(spark, data_dir, crawl)
    return export_stats.compute_domain_outcomes(
        captures, inputs.domains(spark, data_dir)
    )


def crawl_export_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the digests not yet exported in each crawl, to help choose which to export next."""
    records = select_records(
        read_table(spark, data_dir, "captures"), inputs.domains(spark, data_dir)
    )
    exported_records = parse_cdx_json(read_table(spark, data_dir, "export_lines"))
    return export_stats.compute_export_gains(records, exported_records)


def digest_capture_ranks(
    spark: SparkSession, data_dir: str, crawl: str = CURRENT_CRAWL
) -> DataFrame:
    """Rank captures per digest so that dropped duplicates can be traced to the retained record."""
    records = materialize(
        inputs.load_qualifying_records(spark, data_dir, crawl).select(
            *inputs.LATEST_RECORD_COLUMNS
        )
    )
    return rank_by_digest(records).select(
        "digest", "rn", "url", "fetch_time", "filename", "record_offset", "kept_url"
    )


def pages_per_domain(
    spark: SparkSession, data_dir: str, crawl: str = CURRENT_CRAWL
) -> DataFrame:
    """Count exported pages and sum their archive bytes per domain."""
    return export_stats.count_pages_per_domain(
        inputs.load_latest_records(spark, data_dir, crawl)
    )


def domain_page_distribution(
    spark: SparkSession, data_dir: str, crawl: str = CURRENT_CRAWL
) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum of exported pages per domain."""
    return export_stats.compute_page_distribution(
        inputs.load_latest_records(spark, data_dir, crawl)
    )


def domain_language_mix(
    spark: SparkSession, data_dir: str, crawl: str = CURRENT_CRAWL
) -> DataFrame:
    """Compute the language distribution of each domain's exported pages."""
    return export_stats.compute_language_mix(
        inputs.load_latest_records(spark, data_dir, crawl)
    )


def domain_dedup_loss(
    spark: SparkSession, data_dir: str, crawl: str = CURRENT_CRAWL
) -> DataFrame:
    """Count each domain's digests lost to cross-domain deduplication, flagging total losses."""
    return export_stats.compute_dedup_loss(
        inputs.load_qualifying_records(spark, data_dir, crawl)
    )


def export_crawl_diff(
    spark: SparkSession,
    data_dir: str,
    old: str = PREVIOUS_CRAWL,
    new: str = CURRENT_CRAWL,
) -> DataFrame:
    """Compare the exports of two crawls by content digest."""
    return export_stats.diff_exports(
        inputs.load_latest_records(spark, data_dir, old),
        inputs.load_latest_records(spark, data_dir, new),
    )
