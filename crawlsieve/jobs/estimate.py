"""Estimate how much data an export would scan before running it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, regexp_extract

from crawlsieve.functions.sizes import readable_size, sum_or_zero
from crawlsieve.functions.text import percent_decode
from crawlsieve.operators.selection import INDEX_COLUMN_MAP
from crawlsieve.sources.index import (
    PARTITION_COLUMNS,
    is_index,
    read_footers,
    read_index,
)

_SIZE_COLUMNS = ("stored_bytes", "scanned_bytes")


def estimate_scans(spark: SparkSession, index_path: str) -> DataFrame:
    """Return the stored size and the exported columns' ``scanned_bytes`` per crawl and subset.

    For a partitioned index, only the Parquet footers are read. For an unpartitioned table, bytes
    are prorated by row count, which also requires reading the two partition columns. An export with
    a short domain list may skip row groups and scan less than this estimate.
    """
    footers = read_footers(spark, index_path, INDEX_COLUMN_MAP.values())
    agg_exprs = [
        sum_or_zero("rows").alias("captures"),
        *(sum_or_zero(n).alias(n) for n in _SIZE_COLUMNS),
    ]
    if is_index(spark, index_path):
        sizes = (
            footers.filter(col("filename").rlike("^crawl=[^/]+/subset=.+/"))
            .groupBy(*map(_partition_value, PARTITION_COLUMNS))
            .agg(count("*").alias("files"), *agg_exprs)
        )
    else:
        totals = footers.agg(*agg_exprs).first()
        row_fraction = col("captures") / max(totals.captures, 1)
        sizes = (
            read_index(spark, index_path)
            .groupBy(*PARTITION_COLUMNS)
            .agg(count_distinct("_metadata.file_path"), count("*"))
            .toDF(*PARTITION_COLUMNS, "files", "captures")
            .withColumns(
                {
                    name: F.round(row_fraction * totals[name]).cast("long")
                    for name in _SIZE_COLUMNS
                }
            )
        )
    return sizes.withColumn("scanned_size", readable_size(col("scanned_bytes")))


def _partition_value(name: str) -> Column:
    return percent_decode(
        regexp_extract("filename", f"(?:^|/){name}=([^/]+)", 1)
    ).alias(name)
