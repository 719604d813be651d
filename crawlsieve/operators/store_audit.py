"""Audit the results store using only its object listing and the run records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    format_number,
    lit,
    struct,
    substring_index,
    try_divide,
    when,
)

from crawlsieve.functions.sizes import readable_size, sum_or_zero
from crawlsieve.functions.times import format_utc
from crawlsieve.operators.domains import is_valid_entry
from crawlsieve.operators.selection import PAGE_SUBSET
from crawlsieve.scaling.windows import OrderedGroups
from crawlsieve.sources.cdx_json import FOLDER_SUFFIX


def filter_by_location(df: DataFrame, location: str) -> DataFrame:
    """Return rows whose ``object_key`` starts with ``location``."""
    return df.filter(col("object_key").startswith(location))


def filter_export_objects(df: DataFrame) -> DataFrame:
    """Return rows whose ``object_key`` is in an export folder, adding its path as ``folder``."""
    folder = concat(substring_index("object_key", FOLDER_SUFFIX, 1), lit(FOLDER_SUFFIX))
    return df.filter(col("object_key").contains(FOLDER_SUFFIX)).withColumn(
        "folder", folder
    )


def summarize_export(objects: DataFrame, lines: DataFrame, location: str) -> DataFrame:
    """Return one row of file, byte and line totals for a location, with zeros if it is empty."""
    totals = filter_by_location(objects, location).agg(
        count("*").alias("total_files"),
        sum_or_zero("size").alias("total_bytes"),
        F.min("object_key").alias("first_key"),
    )
    avg_bytes = coalesce(try_divide("total_bytes", "total_files"), lit(0.0))
    return totals.select(
        lit(location).alias("output_location"),
        "total_files",
        "total_bytes",
        avg_bytes.alias("avg_bytes"),
        readable_size(col("total_bytes")).alias("total_size"),
        readable_size(avg_bytes).alias("avg_size"),
        coalesce(col("first_key").endswith(".gz"), lit(False)).alias("compressed"),
        filter_by_location(lines, location).agg(count("*")).scalar().alias("records"),
    )


def list_export_files(objects: DataFrame, location: str) -> DataFrame:
    """List files under a location, numbered in name order, with human-readable sizes and times."""
    files = filter_by_location(objects, location).withColumns(
        {"location": lit(location), "name": substring_index("object_key", "/", -1)}
    )
    by_name = OrderedGroups(["location"], ["name", "object_key"])
    return by_name.apply(files, lambda df: by_name.numbered(df, "position")).select(
        "object_key",
        "position",
        "name",
        col("size").alias("size_bytes"),
        format_number("size", 0).alias("size_commas"),
        readable_size(col("size")).alias("size_text"),
        format_utc(col("modified")).alias("modified_text"),
    )


def build_run_history(runs: DataFrame, objects: DataFrame) -> DataFrame:
    """Reconcile run records with stored files for each export folder.

    ``orphaned`` files come from a run that never finished, an ``empty`` folder has a run but no
    files, and a ``rerun`` folder may contain files from several runs.
    """
    run_stats = runs.groupBy(col("output_location").alias("folder")).agg(
        count("*").alias("runs"),
        F.max(struct("finished_at", "execution_id"))["execution_id"].alias(
            "last_execution_id"
        ),
    )
    file_stats = (
        filter_export_objects(objects)
        .groupBy("folder")
        .agg(count("*").alias("files"), F.sum("size").alias("total_bytes"))
    )
    state = (
        when(col("runs") == 0, "orphaned")
        .when(col("files") == 0, "empty")
        .when(col("runs") > 1, "rerun")
        .otherwise("ok")
    )
    return (
        run_stats.join(file_stats, "folder", "full")
        .fillna(0)
        .withColumn("state", state)
    )


def run_preflight_checks(
    crawls: DataFrame,
    domain_entries: DataFrame,
    captures: DataFrame,
    objects: DataFrame,
    results_prefix: str,
    subset: str = PAGE_SUBSET,
) -> DataFrame:
    """Report whether each crawl is ready to export, or the first check that it fails."""

    def aggregate_entries(agg_expr: Column) -> Column:
        return domain_entries.agg(agg_expr).scalar()

    indexed_crawls = captures.filter(col("subset") == subset).select("crawl").distinct()
    object_counts = (
        filter_export_objects(objects)
        .groupBy("folder")
        .agg(count("*").alias("output_objects"))
    )
    check_result = (
        when(col("usable_rows") == 0, "empty_list")
        .when(~col("partition_present"), "no_partition")
        .when(col("output_objects") > 0, "output_exists")
        .otherwise("ready")
    )
    return (
        crawls.withColumn(
            "folder", concat(lit(results_prefix), "crawl", lit(FOLDER_SUFFIX))
        )
        .join(
            indexed_crawls.withColumn("partition_present", lit(True)), "crawl", "left"
        )
        .join(object_counts, "folder", "left")
        .fillna({"partition_present": False, "output_objects": 0})
        .select(
            "crawl",
            aggregate_entries(count("*")).alias("list_rows"),
            aggregate_entries(count_if(is_valid_entry())).alias("usable_rows"),
            "partition_present",
            "output_objects",
        )
        .withColumn("verdict", check_result)
    )
