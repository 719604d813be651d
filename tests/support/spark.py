"""Helpers for inspecting Spark sessions and query plans."""

import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from crawlsieve.scaling.scratch import get_checkpoint_folder
from crawlsieve.session import temporary_settings
from crawlsieve.sources import storage


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan without truncation."""
    explain_settings = {
        "spark.sql.maxMetadataStringLength": "5000",
        "spark.sql.debug.maxToStringFields": "200",
    }
    with temporary_settings(df.sparkSession, explain_settings), redirect_stdout(
        io.StringIO()
    ) as output:
        df.explain("formatted")
    return output.getvalue()


def get_max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest partition."""
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def count_shuffled_rows(df: DataFrame) -> int:
    """Run the query and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        metrics = node.metrics()
        children = node.children()
        metric_name = "shuffleRecordsWritten"
        records_written = (
            metrics.apply(metric_name).value() if metrics.contains(metric_name) else 0
        )
        return records_written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    with temporary_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
    return sum_shuffle_records(replanned_df._jdf.queryExecution().executedPlan())


def list_scratch_folders(spark: SparkSession) -> set[str]:
    """Return the names of the scratch folders that currently exist."""
    return set(storage.list_child_names(spark, get_checkpoint_folder(spark)))


@contextmanager
def counted_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs run in the block."""
    sc = spark.sparkContext
    group_id = str(uuid.uuid4())
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


def simulate_executor_loss(spark: SparkSession) -> None:
    """Simulate executor loss by dropping a local session's shuffle output and cached blocks."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
