"""Queries over existing exports in the results store."""

from pyspark.sql import DataFrame, SparkSession

from crawlsieve.jobs.compaction import compact_exports
from crawlsieve.jobs.domain_split import DomainSplit
from crawlsieve.jobs.export import export_folder
from crawlsieve.operators import export_lines, store_audit
from crawlsieve.plans import inputs
from crawlsieve.plans.inputs import CURRENT_CRAWL
from crawlsieve.scaling.scratch import create_scratch_folder, create_scratch_path
from crawlsieve.sources.cdx_json import load_cdx_json
from crawlsieve.sources.run_log import last_run
from crawlsieve.sources.tables import read_table
from crawlsieve.sources.text_files import read_lines, write_gzip_lines

RESULTS_PREFIX = "results/"


def _get_last_export_location(spark: SparkSession, data_dir: str) -> str:
    """Return the last run's output location, falling back to the current crawl's export folder."""
    run = last_run(read_table(spark, data_dir, "export_runs"))
    return run.output_location if run else export_folder(RESULTS_PREFIX, CURRENT_CRAWL)


def export_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each crawl's export preconditions: domain list, index partition and output folder."""
    table_names = ("crawls", "domain_list", "captures", "store_objects")
    crawls, domain_list, captures, objects = (
        read_table(spark, data_dir, name) for name in table_names
    )
    return store_audit.run_preflight_checks(
        crawls, domain_list, captures, objects, RESULTS_PREFIX
    )


def export_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the file, byte and record totals of the last export."""
    objects = read_table(spark, data_dir, "store_objects")
    lines = read_table(spark, data_dir, "export_lines")
    return store_audit.summarize_export(
        objects, lines, _get_last_export_location(spark, data_dir)
    )


def export_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files of the last export by name, with human-readable sizes and timestamps."""
    objects = read_table(spark, data_dir, "store_objects")
    return store_audit.list_export_files(
        objects, _get_last_export_location(spark, data_dir)
    )


def export_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join run records with stored files to find empty, rerun and orphaned exports."""
    runs = read_table(spark, data_dir, "export_runs")
    return store_audit.build_run_history(
        runs, read_table(spark, data_dir, "store_objects")
    )


def export_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and duplicate digests in each export. Digests should be unique."""
    return export_lines.count_records(read_table(spark, data_dir, "export_lines"))


def cdx_preview(spark: SparkSession, data_dir: str, lines: int = 5) -> DataFrame:
    """Return the first lines of each export."""
    return export_lines.preview_lines(
        read_table(spark, data_dir, "export_lines"), lines
    )


def cdx_jsonl_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load gzipped export lines into a typed table, with malformed lines in ``bad_line``."""
    folder = create_scratch_path(spark, "lines")
    write_gzip_lines(read_table(spark, data_dir, "export_lines").select("line"), folder)
    valid_df, malformed_df = load_cdx_json(
        read_lines(spark, folder), create_scratch_path(spark, "records")
    )
    return valid_df.unionByName(
        malformed_df.selectExpr("line AS bad_line"), allowMissingColumns=True
    )


def export_index_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each exported line still references an indexed capture before downloading it."""
    lines = read_table(spark, data_dir, "export_lines")
    return export_lines.reconcile_with_index(
        lines, read_table(spark, data_dir, "captures")
    )


def export_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all exports, reruns and small files into one export of each digest's latest line."""
    lines = read_table(spark, data_dir, "export_lines")
    return compact_exports(lines, create_scratch_folder(spark)).accepted


def export_split_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all exports by listed domain, then read every record back through the directory."""
    split = DomainSplit(spark, create_scratch_path(spark, "split"))
    split.write(
        read_table(spark, data_dir, "export_lines"), inputs.domains(spark, data_dir)
    )
    return split.read()
