"""Detection of hot keys, which have too many rows for a single task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, xxhash64

from crawlsieve.scaling import limits
from crawlsieve.scaling.scratch import materialize_with_metrics, release

NUM_SPLITS_COL = "_pieces"

_HASH_COL = "_hot_hash"
# Expected number of sampled rows for a key that is exactly at the limit.
_SAMPLES_PER_HOT_KEY = 100
# Broadcast memory per hot key, and a total size that is safe to broadcast regardless of the limit.
_ENTRY_BYTES = 64
_NEGLIGIBLE_BYTES = 1024**2


@dataclass(frozen=True)
class HotKeys:
    """Hot keys with their split counts (``table``), and the total split count (``pieces``).

    Keys are stored as hashes. A collision only causes a small key to be split unnecessarily.
    """

    table: DataFrame | None = None
    pieces: int = 0

    def __bool__(self) -> bool:
        return self.table is not None

    def with_pieces(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Add ``NUM_SPLITS_COL``, which is null for non-hot keys. Requires at least one hot key."""
        return self._join(df, key_cols, "left").drop(_HASH_COL)

    def split(
        self, df: DataFrame, key_cols: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with non-hot keys and rows with hot keys."""
        if not self:
            return df, df.limit(0)
        return self._join(df, key_cols, "left_anti"), self._join(
            df, key_cols, "left_semi"
        )

    def _join(self, df: DataFrame, key_cols: Sequence[str], how: str) -> DataFrame:
        return df.join(self.table, hash_keys(key_cols) == col(_HASH_COL), how)


def hash_keys(key_cols: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns that does not depend on the width of their types."""
    return xxhash64(*(col(name).cast("string") for name in key_cols))


def find_hot_keys(
    df: DataFrame,
    key_cols: Sequence[str],
    at_most: int | None = None,
    limit: int | None = None,
) -> HotKeys:
    """Sample ``df`` to estimate which keys exceed ``limit`` rows (default: the group row limit).

    The result only affects how work is distributed; every row is processed either way. ``at_most``
    is a known upper bound on the rows per key. If it is within the limit, the scan is skipped.

    If the hot key table is too large to broadcast, it stays a materialized table, whose skewed
    joins adaptive query execution (AQE) can split.
    """
    spark = df.sparkSession
    limit = limit or limits.get_max_group_rows(spark)
    if at_most is not None and at_most <= limit:
        return HotKeys()
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / limit)
    hot_keys_df, metrics = materialize_with_metrics(
        df.select(*key_cols)
        .sample(fraction=fraction, seed=0)
        .groupBy(hash_keys(key_cols).alias(_HASH_COL))
        .agg(ceil(count("*") / (fraction * limit)).alias(NUM_SPLITS_COL))
        .filter(col(NUM_SPLITS_COL) > 1),
        keys=count("*"),
        pieces=F.sum(NUM_SPLITS_COL),
    )
    if not metrics["keys"]:
        release(hot_keys_df)
        return HotKeys()
    if metrics["keys"] * _ENTRY_BYTES <= max(
        limits.get_max_broadcast_bytes(spark), _NEGLIGIBLE_BYTES
    ):
        hot_keys_df = broadcast(hot_keys_df)
    return HotKeys(hot_keys_df, metrics["pieces"])
