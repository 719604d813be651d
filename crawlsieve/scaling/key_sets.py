"""Filter a very large table by a set of keys, avoiding a shuffle where possible."""

from collections.abc import Sequence
from contextvars import copy_context
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import broadcast, col, concat_ws, count, octet_length

from crawlsieve.functions.sizes import sum_or_zero
from crawlsieve.scaling import limits
from crawlsieve.scaling.bloom import BloomFilter, compute_num_blocks
from crawlsieve.scaling.joins import salted_join
from crawlsieve.scaling.scratch import materialize, materialize_with_metrics

# Per-entry overhead of a broadcast hash table, on top of storing each key twice (as key and row).
_ENTRY_OVERHEAD_BYTES = 96
# A Bloom filter block takes 64 bytes, plus under 64 more for its index and hash table slot.
_BLOOM_BLOCK_BYTES = 128


class KeySet:
    """Keys used to filter a much larger table. Duplicates are allowed.

    The size of the key set is computed once and determines the filter strategy:

    1. A few string keys become an ``IN`` predicate, which lets the scan skip whole row groups.
    2. Keys within the broadcast limit use a broadcast semi join.
    3. Larger sets use a Bloom filter that fits that limit. A scan of the key columns finds its
       false positives, which are sized and then removed with a broadcast anti join.
    4. If the false positives also exceed the limit, rows passing the filter use a salted join.
    """

    def __init__(self, keys: DataFrame):
        self.keys = keys
        self._spark = keys.sparkSession
        # Capture the scratch scope: lazily materialized tables must last as long as the key set.
        self._home = copy_context()

    @classmethod
    def stored(cls, keys: DataFrame) -> "KeySet":
        """Deduplicate, materialize and size expensive-to-compute keys in a single pass."""
        distinct_df, size_metrics = materialize_with_metrics(
            keys.distinct(), **_build_size_aggregates(keys)
        )
        key_set = cls(distinct_df)
        key_set._size, key_set._distinct = Row(**size_metrics), distinct_df
        return key_set

    @property
    def memory(self) -> int:
        """The estimated broadcast size of the keys, in bytes."""
        return self._size.memory

    @property
    def is_empty(self) -> bool:
        """Whether the set contains no keys."""
        return self._size.entries == 0

    @property
    def fits_broadcast(self) -> bool:
        """Whether the keys are within the broadcast limit."""
        return self.memory <= limits.get_max_broadcast_bytes(self._spark)

    def keep(self, df: DataFrame, *key_cols: str) -> DataFrame:
        """Return the rows whose ``key_cols`` (default: the set's column names) match a key."""
        keys = self.keys.toDF(*key_cols) if key_cols else self.keys
        if not self.fits_broadcast:
            matched_df = self._keep_by_many_keys(df, self._distinct.toDF(*keys.columns))
        elif self._fits_literals():
            matched_df = df.filter(col(keys.columns[0]).isin(self._literals))
        else:
            matched_df = df.join(broadcast(keys), keys.columns, "left_semi")
        return matched_df.select(*df.columns)

    def prune(self, df: DataFrame) -> DataFrame:
        """Prefilter in one pass with no shuffle. Unlike ``keep``, may return false positives."""
        return (
            self.keep(df)
            if self.fits_broadcast
            else self._likely(df, self.keys.columns)
        )

    @cached_property
    def _size(self) -> Row:
        aggregates = (
            expr.alias(name) for name, expr in _build_size_aggregates(self.keys).items()
        )
        return self.keys.agg(*aggregates).first()

    @cached_property
    def _distinct(self) -> DataFrame:
        return self._store(self.keys.distinct())

    def _store(self, df: DataFrame) -> DataFrame:
        return self._home.copy().run(materialize, df)

    def _fits_literals(self) -> bool:
        is_string_key = [dtype for _, dtype in self.keys.dtypes] == ["string"]
        return is_string_key and self._size.entries <= limits.get_max_literal_keys(
            self._spark
        )

    @cached_property
    def _literals(self) -> list[str]:
        return sorted(
            {key for (key,) in self.keys.take(self._size.entries) if key is not None}
        )

    @cached_property
    def _bloom_filter(self) -> BloomFilter | None:
        max_blocks = limits.get_max_broadcast_bytes(self._spark) // _BLOOM_BLOCK_BYTES
        if max_blocks < 1:
            return None
        bloom = BloomFilter.of(
            self._distinct, min(compute_num_blocks(self._size.entries), max_blocks)
        )
        return BloomFilter(broadcast(self._store(bloom.table)), bloom.blocks)

    def _likely(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        if self._bloom_filter is None:
            return df
        probed_df = self._bloom_filter.probe(df.dropna(subset=key_cols), key_cols)
        return probed_df.filter("maybe_seen").drop("maybe_seen")

    def _keep_by_many_keys(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        key_cols = keys.columns
        candidates_df = self._likely(df, key_cols)
        if self._bloom_filter is not None:
            false_positives_df = materialize(
                candidates_df.select(*key_cols)
                .distinct()
                .join(keys, key_cols, "left_anti")
            )
            if KeySet(false_positives_df).fits_broadcast:
                return candidates_df.join(
                    broadcast(false_positives_df), key_cols, "left_anti"
                )
        return salted_join(candidates_df, keys, key_cols, "left_semi")


def _build_size_aggregates(keys: DataFrame) -> dict[str, Column]:
    key_string = concat_ws("", *(col(name).cast("string") for name in keys.columns))
    estimated_bytes = sum_or_zero(2 * octet_length(key_string) + _ENTRY_OVERHEAD_BYTES)
    return {"entries": count("*"), "memory": estimated_bytes}
