"""Tests for the on-disk index layout and the amount of data an export scans."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from crawlsieve.plans.index import export_scan_estimate
from crawlsieve.schemas import CAPTURES
from crawlsieve.sources.tables import read_table, table_path
from tests.support.compare import assert_same_rows
from tests.support.spark import list_scratch_folders

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def count_scanned_rows(df: DataFrame) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_scan_estimate_does_not_copy_unpartitioned_table(spark, sample_dir):
    scratch_before = list_scratch_folders(spark)
    estimate = export_scan_estimate(spark, sample_dir).toArrow()
    assert list_scratch_folders(spark) == scratch_before
    counts_df = (
        read_table(spark, sample_dir, "captures").groupBy("crawl", "subset").count()
    )
    assert_same_rows(
        estimate.select(["crawl", "subset", "captures"]), counts_df.collect()
    )
    scanned, stored = (
        sum(estimate[f"{n}_bytes"].to_pylist()) for n in ("scanned", "stored")
    )
    file_size = Path(table_path(sample_dir, "captures")).stat().st_size
    assert 0 < scanned < stored and 0.9 * file_size < stored < file_size
