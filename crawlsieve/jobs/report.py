"""Audit an export against the files in storage."""

from pyspark.sql import DataFrame, SparkSession

from crawlsieve.jobs.export import DEFAULT_CRAWL, export_folder
from crawlsieve.operators.store_audit import list_export_files, summarize_export
from crawlsieve.sources import storage
from crawlsieve.sources.run_log import RunLog, last_run
from crawlsieve.sources.text_files import list_folder, list_objects, read_lines


def locate_export(
    spark: SparkSession, results_folder: str, crawl: str | None = None
) -> str:
    """Return the export folder for ``crawl`` if given, else for the last run or default crawl."""
    run = None if crawl else last_run(RunLog(spark, results_folder).read())
    return (
        run.output_location
        if run
        else export_folder(results_folder, crawl or DEFAULT_CRAWL)
    )


def report_folder(
    spark: SparkSession, folder: str, data_only: bool = False
) -> DataFrame:
    """Return one row with a folder's file, byte and line counts, or zeros if it is missing.

    Empty files, marker files and partial output count as files unless ``data_only`` is set.
    """
    files = (list_folder if data_only else list_objects)(spark, folder)
    lines = read_lines(spark, folder) if storage.exists(spark, folder) else files
    return summarize_export(files, lines, _folder_prefix(spark, folder))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List all files in a folder, sorted by name, with human-readable sizes and timestamps."""
    files = list_objects(spark, folder)
    return list_export_files(files, _folder_prefix(spark, folder)).orderBy("position")


def _folder_prefix(spark: SparkSession, folder: str) -> str:
    return storage.qualify_path(spark, folder) + "/"
