"""Compute cumulative offsets per key in random row order, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, shiftright, zeroifnull

from crawlsieve.scaling import limits
from crawlsieve.scaling.joins import salted_join
from crawlsieve.scaling.scratch import materialize_with_metrics
from crawlsieve.scaling.windows import OrderedGroups

_MIN_STRATA = 256


def with_shuffled_offset(
    df: DataFrame,
    key: str,
    size: Column,
    tiebreakers: Sequence[str] = (),
    max_per_key: int | None = None,
) -> DataFrame:
    """Add ``start``, the total size of the rows with the same key and a smaller ``draw``.

    The key must not be null, and ``draw`` must be a 64-bit hash. Hashes are uniformly distributed,
    so equal hash ranges split each key into evenly sized strata without sampling. Stratum totals
    are computed first, then the rows are shuffled once, by stratum.

    Pass ``max_per_key``, the approximate row count of the largest key, to skip a pass over the
    keys. It only sets the number of strata and never changes the result.
    """
    spark = df.sparkSession
    if max_per_key is None:
        max_per_key = df.groupBy(key).count().agg(F.max("count")).first()[0] or 0
    num_strata = max(_MIN_STRATA, 2 * max_per_key // limits.get_max_group_rows(spark))
    df = df.withColumn(
        "stratum", shiftright("draw", 64 - (num_strata - 1).bit_length())
    )

    window = (
        Window.partitionBy(key)
        .orderBy("stratum")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df, metrics = materialize_with_metrics(
        df.groupBy(key, "stratum")
        .agg(F.sum(size).alias("base"), count("*").alias("rows"))
        .withColumn("base", F.sum("base").over(window)),
        most=F.max("rows"),
    )
    groups = OrderedGroups([key, "stratum"], ["draw", *tiebreakers])
    cumsum_df = groups.apply(
        df, lambda part: groups.before(part, start=(F.sum, size)), count=metrics["most"]
    )
    joined_df = salted_join(
        cumsum_df, offsets_df.drop("rows"), groups.keys, at_most=metrics["most"]
    )
    start = zeroifnull("base") + zeroifnull("start")
    return joined_df.withColumn("start", start).drop("stratum", "base")
