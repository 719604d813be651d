"""Streaming deduplication."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Streaming ``dropDuplicates`` has no map-side aggregation, so all copies of a frequent row would
    go to one state partition. Deduplicating each Arrow batch before the shuffle reduces this skew.
    """
    return stream_df.mapInArrow(
        _distinct_within_batches, stream_df.schema
    ).dropDuplicates()


def _distinct_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.Table.from_batches([batch]).group_by(
            batch.schema.names, use_threads=False
        )
        yield from groups.aggregate([]).to_batches()
