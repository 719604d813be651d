"""Tests that skewed keys are distributed across tasks, even below the group size limit."""

from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, spark_partition_id

from crawlsieve.llm.common.joins import (
    skew_aware_join,
    find_skewed_array_keys,
    with_key_aggregates,
)
from crawlsieve.session import temporary_settings

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "100",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_splits_skewed_join_key_and_joins_each_row_once(spark):
    num_rows = 9_000
    df = spark.range(num_rows).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(num_rows).selectExpr("id AS key", "-id AS value")
    with temporary_settings(spark, MANY_PARTITIONS_CONF):
        joined_df = skew_aware_join(df, lookup_df, "key", num_rows)
        actual = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert sorted(actual["id"]) == list(range(num_rows))
    assert (actual["value"] == -actual["key"]).all()
    assert actual["task"].value_counts().max() < num_rows / 10


def test_splits_skewed_array_key_and_aggregates_all_its_rows(spark):
    num_rows = 9_000
    df = spark.range(num_rows)
    keys = expr("array(if(id % 3 = 0, 0, id), -1 - id DIV 2)")
    exploded_df = df.select("id", explode(keys).alias("key"))
    with temporary_settings(spark, MANY_PARTITIONS_CONF):
        skewed_keys = find_skewed_array_keys(df, keys, num_rows, per_row=2)
        aggregated_df = with_key_aggregates(
            exploded_df, "key", skewed_keys, rows=count("*"), last=F.max("id")
        )
        actual = aggregated_df.withColumn("task", spark_partition_id()).toPandas()
    assert sorted(actual["id"]) == sorted(2 * list(range(num_rows)))
    assert (actual["rows"] == actual.groupby("key")["id"].transform("size")).all()
    assert (actual["last"] == actual.groupby("key")["id"].transform("max")).all()
    assert actual["task"].value_counts().max() < num_rows / 10
