"""Skew-aware window operations that never send all rows of a hot key to a single task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from crawlsieve.scaling import limits
from crawlsieve.scaling.hot_keys import find_hot_keys
from crawlsieve.scaling.scratch import materialize

# An aggregate function (``F.sum``, ``F.min`` or ``F.max``) and the column to aggregate.
Measure = tuple[Callable[[Column | str], Column], Column]
Transform = Callable[[DataFrame], DataFrame]

_SLICE_COL = "_slice"


def get_top_n_per_key(
    rows: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
) -> DataFrame:
    """Return the first ``count`` rows per key, with a 1-based ``position`` column.

    Spark also applies a rank limit of up to 1,000 before the shuffle, so a hot key shuffles at
    most ``count`` rows from each input partition.
    """
    position = row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return rows.withColumn("position", position).filter(col("position") <= count)


def get_first_per_key(
    rows: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key."""
    return get_top_n_per_key(rows, key_cols, order_by, 1).drop("position")


def _build_preceding_window(
    key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*key_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Exact running sums, minima and maxima per key, for groups of any size.

    Non-hot keys use a regular window after a single shuffle. Hot keys are range-partitioned into
    slices; the window runs within each slice and is combined with the partial aggregates of the
    key's other slices. ``apply`` performs the split; call the other methods from its ``transform``.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]

    def apply(
        self,
        rows: DataFrame,
        transform: Transform,
        collapse: Transform = lambda rows: rows,
        count: int | None = None,
    ) -> DataFrame:
        """Apply ``transform`` to the non-hot keys and the sliced hot keys, and union the results.

        ``collapse`` first deduplicates rows within a key, e.g. ``DataFrame.distinct``. The input is
        scanned several times if there are hot keys; a small row ``count`` rules them out.
        """
        hot = find_hot_keys(rows, self.keys, count)
        if not hot:
            return transform(collapse(rows.repartition(*self.keys)))
        non_hot_df, hot_df = hot.split(rows, self.keys)
        unsliced_df = collapse(non_hot_df.repartition(*self.keys))
        sliced_df = self._sliced(collapse(hot_df), hot.pieces)
        return transform(unsliced_df).unionByName(transform(sliced_df).drop(_SLICE_COL))

    def before(self, rows: DataFrame, **measures: Measure) -> DataFrame:
        """Add each measure aggregated over the key's preceding rows (null for its first row)."""
        return self._running(rows, self.order, asc(_SLICE_COL), measures)

    def after(self, rows: DataFrame, **measures: Measure) -> DataFrame:
        """Add each measure aggregated over the key's following rows.

        ``self.order`` must contain only plain column names.
        """
        return self._running(
            rows, [desc(name) for name in self.order], desc(_SLICE_COL), measures
        )

    def numbered(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number within each key."""
        counted_df = self.before(rows, **{output_col: (F.sum, lit(1))})
        return counted_df.withColumn(output_col, coalesce(output_col, lit(0)) + 1)

    def with_span_start(
        self, rows: DataFrame, start: Column, end: Column, max_gap: int
    ) -> DataFrame:
        """Group intervals, ordered by ``start``, into spans if they are at most ``max_gap`` apart.

        Adds ``span_start``, which is the same on all rows of a span.
        """
        max_end_df = self.before(rows, _reach=(F.max, end))
        new_span_start = when(
            col("_reach").isNull() | (start - col("_reach") > max_gap), start
        )
        spans_df = self.before(max_end_df, span_start=(F.max, new_span_start))
        return spans_df.withColumn(
            "span_start", coalesce(new_span_start, "span_start")
        ).drop("_reach")

    def _sliced(self, rows: DataFrame, num_splits: int) -> DataFrame:
        spark = rows.sparkSession
        num_slices = min(
            limits.tasks_for(spark, num_splits, 1), limits.get_shuffle_partitions(spark)
        )
        # Including a row ID in the range key lets a large run of equal rows span several slices.
        # Sorting first makes the IDs deterministic across task retries.
        with_id_df = rows.sortWithinPartitions(xxhash64(*rows.columns)).withColumn(
            _SLICE_COL, monotonically_increasing_id()
        )
        # Range boundaries are resampled on every execution, so materialize the slice assignments.
        partitioned_df = with_id_df.repartitionByRange(
            num_slices, *self.keys, *self.order, _SLICE_COL
        )
        materialized_df = materialize(
            partitioned_df.withColumn(_SLICE_COL, spark_partition_id())
        )
        return materialized_df.repartitionById(num_slices, _SLICE_COL)

    def _running(
        self,
        rows: DataFrame,
        order_by: Sequence[Column | str],
        slice_order: Column,
        measures: dict[str, Measure],
    ) -> DataFrame:
        is_sliced = _SLICE_COL in rows.columns
        partition_cols = [*self.keys, _SLICE_COL] if is_sliced else self.keys
        window = _build_preceding_window(partition_cols, order_by)
        windowed_df = rows.withColumns(
            {
                name: agg_fn(value).over(window)
                for name, (agg_fn, value) in measures.items()
            }
        )
        if not is_sliced:
            return windowed_df
        prefix_aggs_df = broadcast(self._carried(rows, slice_order, measures))
        merged_cols = {
            name: _aggregate_pair(agg_fn, col(name), col("_carried")[name])
            for name, (agg_fn, _) in measures.items()
        }
        # Struct equality is null-safe for fields, so null keys also match their slices.
        joined_df = windowed_df.join(
            prefix_aggs_df, struct(*partition_cols) == col("_piece"), "left"
        )
        return joined_df.withColumns(merged_cols).drop("_piece", "_carried")

    def _carried(
        self, rows: DataFrame, slice_order: Column, measures: dict[str, Measure]
    ) -> DataFrame:
        """Return, for each key and slice, the aggregates over that key's preceding slices.

        Only one key can cross each slice boundary, so the result has fewer rows than there are
        shuffle partitions, regardless of input size.
        """
        window = _build_preceding_window(self.keys, [slice_order])
        slice_aggs = [
            agg_fn(value).alias(name) for name, (agg_fn, value) in measures.items()
        ]
        prefix_aggs = [
            agg_fn(name).over(window).alias(name)
            for name, (agg_fn, _) in measures.items()
        ]
        return (
            rows.groupBy(*self.keys, _SLICE_COL)
            .agg(*slice_aggs)
            .withColumn(
                "_carried", when(F.count("*").over(window) > 0, struct(*prefix_aggs))
            )
            .filter(col("_carried").isNotNull())
            .select(struct(*self.keys, _SLICE_COL).alias("_piece"), "_carried")
        )


def _aggregate_pair(agg_fn: Callable, left: Column, right: Column) -> Column:
    """Merge two partial results of ``agg_fn``, either of which may be null."""
    if agg_fn is F.sum:
        return coalesce(left + right, left, right)
    return {F.min: least, F.max: greatest}[agg_fn](left, right)
