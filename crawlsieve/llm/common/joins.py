"""Skew-aware joins for stages with a high per-row cost, where one straggler delays the stage."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import explode

from crawlsieve.scaling import limits
from crawlsieve.scaling.hot_keys import HotKeys, find_hot_keys
from crawlsieve.scaling.joins import salted_join
from crawlsieve.scaling.scratch import materialize

_SKEW_FACTOR = 8
# Expected occurrences, in a sample of key arrays, of a key exactly at the skew threshold.
_SAMPLE_HITS = 100


def find_skewed_keys(
    rows: DataFrame, key: str, row_count: int, max_per_key: int | None = None
) -> HotKeys:
    """Find the join keys to salt, given ``row_count`` rows and at most ``max_per_key`` per key.

    The skew threshold is the group size limit or several times the average partition size,
    whichever is lower. Keys with fewer rows than the square root of the limit aren't worth salting.
    """
    threshold = _skew_threshold(rows.sparkSession, row_count)
    return find_hot_keys(
        rows, [key], row_count if max_per_key is None else max_per_key, threshold
    )


def find_skewed_array_keys(
    rows: DataFrame, keys: Column, row_count: int, per_row: int
) -> HotKeys:
    """Find skewed keys when each of ``row_count`` rows explodes into ``per_row`` distinct ``keys``.

    Rows are sampled first, so the expensive array expression is evaluated for only a few of them.
    """
    threshold = _skew_threshold(rows.sparkSession, row_count * per_row)
    if row_count <= threshold:
        return HotKeys()
    sample_hits = min(threshold, _SAMPLE_HITS)
    sample = rows.sample(fraction=sample_hits / threshold, seed=0)
    return find_hot_keys(
        sample.select(explode(keys).alias("key")), ["key"], limit=sample_hits
    )


def skew_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    row_count: int,
    max_per_key: int | None = None,
) -> DataFrame:
    """Inner join ``rows`` with ``lookup``, salting the keys that are skewed in ``rows``."""
    return salted_join(
        rows, lookup, [key], hot=find_skewed_keys(rows, key, row_count, max_per_key)
    )


def with_key_aggregates(
    rows: DataFrame, key: str, hot_keys: HotKeys, /, **aggregates: Column
) -> DataFrame:
    """Add per-key aggregates to every row. The key must not be null.

    When most keys are rare, grouping barely reduces the row count, so joining the aggregates back
    would shuffle the data twice. A window shuffles once, and only ``hot_keys`` use a salted join.
    """
    regular_df, skewed_df = hot_keys.split(rows, [key])
    window = Window.partitionBy(key)
    result_df = regular_df.withColumns(
        {name: agg.over(window) for name, agg in aggregates.items()}
    )
    if not hot_keys:
        return result_df
    materialized_df = materialize(skewed_df)
    agg_df = materialized_df.groupBy(key).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return result_df.unionByName(
        salted_join(materialized_df, agg_df, [key], hot=hot_keys)
    )


def _skew_threshold(spark: SparkSession, row_count: int) -> int:
    max_group_rows = limits.get_max_group_rows(spark)
    partition_threshold = (
        _SKEW_FACTOR * row_count // limits.get_shuffle_partitions(spark)
    )
    return min(max_group_rows, max(partition_threshold, math.isqrt(max_group_rows)))
