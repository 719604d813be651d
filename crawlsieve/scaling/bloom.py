"""A DataFrame-backed Bloom filter that is built and probed in parallel at any size.

It is a split-block filter (Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters", 2007):
a key sets one bit in each word of a single block, so a probe is one equi-join.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from crawlsieve.scaling.hot_keys import hash_keys
from crawlsieve.schemas import LONG, struct

# Gives a false positive rate of about 0.1%.
BITS_PER_KEY = 16

# Maps each word of a block to the single-bit mask selected by the key's hash.
_WORD_MASK_EXPRS = {
    f"word_{i}": f"shiftleft(1L, int(shiftright(_hash, {6 * i}) & 63))"
    for i in range(8)
}
SCHEMA = struct(block=LONG, **dict.fromkeys(_WORD_MASK_EXPRS, LONG))


def compute_num_blocks(num_keys: int, bits_per_key: int = BITS_PER_KEY) -> int:
    """Return the number of blocks needed for ``num_keys`` keys."""
    return max(1, math.ceil(num_keys * bits_per_key / (64 * len(_WORD_MASK_EXPRS))))


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of ``blocks`` blocks, with one row in ``table`` per non-empty block."""

    table: DataFrame
    blocks: int

    @classmethod
    def of(cls, keys_df: DataFrame, num_blocks: int) -> "BloomFilter":
        """Build a filter from the rows of ``keys_df``, which may contain duplicates."""
        blocks_df = (
            keys_df.select(hash_keys(keys_df.columns).alias("_hash"))
            .groupBy(_get_block_index(num_blocks).alias("block"))
            .agg(
                *(
                    expr(f"bit_or({mask}) AS {word}")
                    for word, mask in _WORD_MASK_EXPRS.items()
                )
            )
        )
        return cls(blocks_df, num_blocks)

    def probe(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Add ``maybe_seen``, which is false only if the row's key is definitely absent."""
        all_bits_set = " AND ".join(
            f"({word} & {mask}) != 0" for word, mask in _WORD_MASK_EXPRS.items()
        )
        return (
            df.withColumn("_hash", hash_keys(key_cols))
            .join(self.table, _get_block_index(self.blocks) == col("block"), "left")
            .select(
                *df.columns, expr(all_bits_set).eqNullSafe(True).alias("maybe_seen")
            )
        )


def _get_block_index(num_blocks: int) -> Column:
    return pmod(xxhash64("_hash"), lit(num_blocks))
