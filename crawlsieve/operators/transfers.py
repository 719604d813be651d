"""Plan the byte ranges to read from archive files for an export."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from crawlsieve.functions.sizes import sum_or_zero
from crawlsieve.operators.selection import to_records
from crawlsieve.scaling.scratch import materialize_with_count
from crawlsieve.scaling.windows import OrderedGroups


def _to_byte_ranges(records: DataFrame) -> DataFrame:
    start = col("record_offset")
    length = col("record_length")
    return records.select(
        "filename", start.alias("start"), (start + length).alias("end")
    )


def _get_valid_byte_ranges(records: DataFrame) -> DataFrame:
    return _to_byte_ranges(records).filter(
        "filename IS NOT NULL AND start >= 0 AND end > start"
    )


def plan_ranges(records: DataFrame, max_gap: int = 0) -> DataFrame:
    """Merge each file's records into the fewest byte ranges that cover them. Ends are exclusive.

    Records up to ``max_gap`` bytes apart share a range, reading extra bytes to make fewer requests.
    """
    by_file = OrderedGroups(["filename"], ["start", "end"])

    def count_records_per_range(ranges: DataFrame) -> DataFrame:
        return ranges.groupBy("filename", "start", "end").agg(
            count("*").alias("records")
        )

    def merge_ranges(ranges: DataFrame) -> DataFrame:
        return (
            by_file.with_span_start(ranges, col("start"), col("end"), max_gap)
            .groupBy("filename", col("span_start").alias("range_start"))
            .agg(F.max("end").alias("range_end"), F.sum("records").alias("records"))
        )

    valid_ranges, row_count = materialize_with_count(_get_valid_byte_ranges(records))
    return by_file.apply(valid_ranges, merge_ranges, count_records_per_range, row_count)


def compute_transfer_savings(records: DataFrame, captures: DataFrame) -> DataFrame:
    """Compare the required bytes with the full file size, per archive file and in total.

    File size is estimated from the end of the last indexed record, so the ratio is a lower bound.
    """
    range_totals = (
        _get_valid_byte_ranges(records)
        .groupBy("filename")
        .agg(
            count("*").alias("records"),
            F.sum(col("end") - col("start")).alias("needed_bytes"),
        )
    )
    file_sizes = (
        _to_byte_ranges(to_records(captures))
        .groupBy("filename")
        .agg(F.max("end").alias("file_bytes"))
    )
    metric_cols = ("records", "needed_bytes", "file_bytes")
    per_file = range_totals.join(file_sizes, "filename").select(
        lit(False).alias("is_total"), "filename", *metric_cols
    )
    total = per_file.agg(
        lit(True), lit("(all)"), *(sum_or_zero(name) for name in metric_cols)
    )
    return per_file.union(total).withColumn(
        "ratio", try_divide("file_bytes", "needed_bytes")
    )
