"""Skew-aware joins that spread hot keys across multiple tasks."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from crawlsieve.scaling import limits
from crawlsieve.scaling.hot_keys import NUM_SPLITS_COL, HotKeys, find_hot_keys
from crawlsieve.scaling.scratch import materialize_with_count

_SALT_COL = "_salt"
# Different salts can hash to the same partition, so a hot key gets more salts than splits.
_SALTS_PER_SPLIT = 4


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    at_most: int | None = None,
    hot: HotKeys | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, with ``lookup_df`` (inner, left, semi or anti).

    Hot keys are salted across tasks, and only their lookup rows are replicated for each salt.
    Adaptive query execution (AQE) cannot handle the skew when ``lookup_df`` was just aggregated
    by the same keys, which is the usual case here.

    Detecting hot keys requires a scan of ``rows``. The scan is skipped if they are passed as
    ``hot``, or if ``at_most``, an upper bound on the rows per key, is within the group row limit.

    Iterative callers disable ``may_broadcast``. Spark estimates a materialized table's size from
    its compressed files, and would rebroadcast one that looks small through the driver on every
    iteration.
    """
    if hot is None:
        hot = find_hot_keys(rows, keys, at_most)
    return _add_salt(rows, keys, hot).join(lookup_df, how, may_broadcast=may_broadcast)


def with_key_total(
    rows: DataFrame,
    key_col: str,
    value_col: Column | str,
    output_col: str,
    *,
    may_broadcast: bool = True,
) -> DataFrame:
    """Add the per-key sum of ``value_col`` as ``output_col``. Keys must not be null.

    A window function would give the same result, but would shuffle all rows of a key to one task.
    """
    materialized_df, row_count = materialize_with_count(rows)
    totals_df = materialized_df.groupBy(key_col).agg(F.sum(value_col).alias(output_col))
    joined_df = salted_join(
        materialized_df,
        totals_df,
        [key_col],
        at_most=row_count,
        may_broadcast=may_broadcast,
    )
    return joined_df.select(*rows.columns, output_col)


def expanding_join(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a skew-aware many-to-many inner join.

    A key's output is the product of its row counts on both sides, so the hot key threshold is the
    square root of the group row limit. The partition count is fixed because AQE would otherwise
    coalesce the partitions based on their small input size.
    """
    spark = rows.sparkSession
    hot = find_hot_keys(rows, keys, limit=math.isqrt(limits.get_max_group_rows(spark)))
    salted = _add_salt(rows, keys, hot)
    if hot:
        salted = replace(
            salted,
            rows=salted.rows.repartition(
                limits.get_shuffle_partitions(spark), *salted.on
            ),
        )
    return salted.join(others)


@contextmanager
def repeated_join(
    stored: DataFrame, keys: Sequence[str], count: int
) -> Iterator[Callable[..., DataFrame]]:
    """Yield ``join(lookup_df, how)`` for repeated salted joins against a table of ``count`` rows.

    A large table is partitioned by key once and cached, so each iteration shuffles only the lookup
    side. Cached blocks lost with an executor are recomputed from ``stored``. Neither side is ever
    broadcast, since that would send it through the driver on every iteration.
    """
    spark = stored.sparkSession
    salted = _add_salt(stored, keys, find_hot_keys(stored, keys, count))
    if count <= limits.get_max_group_rows(spark):
        yield partial(salted.join, may_broadcast=False)
        return
    num_tasks = limits.tasks_for(spark, count, limits.get_max_group_rows(spark))
    partitioned_df = salted.rows.repartition(
        min(num_tasks, limits.get_shuffle_partitions(spark)), *salted.on
    )
    cached_df = partitioned_df.sortWithinPartitions(*salted.on).persist()
    try:
        yield partial(replace(salted, rows=cached_df).join, may_broadcast=False)
    finally:
        cached_df.unpersist()


@dataclass(frozen=True)
class _SaltedSide:
    """The left side of a join on ``keys``. ``rows`` has a salt column if there are hot keys."""

    rows: DataFrame
    keys: Sequence[str]
    hot: HotKeys

    @property
    def on(self) -> list[str]:
        return [*self.keys, _SALT_COL] if self.hot else list(self.keys)

    def join(
        self, lookup_df: DataFrame, how: str = "inner", *, may_broadcast: bool = True
    ) -> DataFrame:
        if self.hot:
            exploded_salts = explode(sequence(lit(0), _get_num_salts(lookup_df) - 1))
            with_splits_df = self.hot.with_pieces(lookup_df, self.keys)
            lookup_df = with_splits_df.withColumn(_SALT_COL, exploded_salts).drop(
                NUM_SPLITS_COL
            )
        if not may_broadcast:
            lookup_df = lookup_df.hint("merge")
        return self.rows.join(lookup_df, self.on, how).drop(_SALT_COL)


def _get_num_salts(rows: DataFrame) -> Column:
    """Return the number of salts for each row's key, based on that key's split count."""
    num_splits = least(
        NUM_SPLITS_COL, lit(limits.get_shuffle_partitions(rows.sparkSession))
    )
    return when(isnull(NUM_SPLITS_COL), 1).otherwise(_SALTS_PER_SPLIT * num_splits)


def _add_salt(rows: DataFrame, keys: Sequence[str], hot: HotKeys) -> _SaltedSide:
    if hot:
        # Unlike a random salt, a hash is deterministic across task retries. Including the
        # partition ID spreads exact duplicate rows across salts.
        salt = pmod(xxhash64(*rows.columns, spark_partition_id()), _get_num_salts(rows))
        rows = (
            hot.with_pieces(rows, keys).withColumn(_SALT_COL, salt).drop(NUM_SPLITS_COL)
        )
    return _SaltedSide(rows, keys, hot)
