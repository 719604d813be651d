"""Size thresholds for choosing between equivalent query plans.

Each can be overridden with the corresponding session config key below.
"""

import math

from pyspark.sql import SparkSession

LITERAL_KEYS_CONF = "spark.crawlsieve.literalKeys"
BROADCAST_BYTES_CONF = "spark.crawlsieve.broadcastBytes"
GROUP_ROWS_CONF = "spark.crawlsieve.groupRows"


def get_max_literal_keys(spark: SparkSession) -> int:
    """Return the maximum number of keys to inline in a filter for Parquet row group skipping."""
    return int(spark.conf.get(LITERAL_KEYS_CONF, "1000"))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum in-memory size of a broadcast key set, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(128 * 1024**2)))


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the approximate row count above which a key is split across tasks."""
    return int(spark.conf.get(GROUP_ROWS_CONF, "250000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def tasks_for(spark: SparkSession, total_work: int, max_per_task: int) -> int:
    """Return a task count that uses every core and keeps each task within ``max_per_task``."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_work / max_per_task)
    )
