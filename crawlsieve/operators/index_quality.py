"""Data quality checks and profiling for the capture index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    floor,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from crawlsieve.functions.sizes import sum_or_zero, total_bytes
from crawlsieve.functions.text import bare_media_type, null_if_empty
from crawlsieve.scaling.joins import with_key_total

VALID = "valid"
# Default bounds on the archive record length of a page worth fetching.
MIN_LENGTH = 500
MAX_LENGTH = 50_000

_ALL = "(all)"
_DIMENSIONS = ("crawl", "subset", "status_class")
_DISTINCT_COUNT_COLUMNS = {
    "urls": "url",
    "domains": "url_host_registered_domain",
    "digests": "content_digest",
}


def with_verdict(
    captures: DataFrame, min_length: int = MIN_LENGTH, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Add a ``verdict`` column: ``valid``, or the first validation rule the capture fails."""
    length = col("warc_record_length")
    offset = col("warc_record_offset")
    validation_rules = {
        "missing_field": col("url").isNotNull()
        & col("url_surtkey").isNotNull()
        & col("fetch_time").isNotNull()
        & null_if_empty(col("content_digest")).isNotNull(),
        "bad_location": col("warc_filename").isNotNull()
        & (offset >= 0)
        & (length >= 1),
        "bad_status": col("fetch_status") == 200,
        "not_html": col("content_mime_detected") == "text/html",
        "too_short": length >= min_length,
        "too_long": length <= max_length,
    }
    failure_reasons = [
        when(~condition.eqNullSafe(True), reason)
        for reason, condition in validation_rules.items()
    ]
    return captures.withColumn("verdict", coalesce(*failure_reasons, lit(VALID)))


def count_verdicts(validated_captures: DataFrame) -> DataFrame:
    """Count captures and sum record bytes per crawl and verdict."""
    return validated_captures.groupBy("crawl", "verdict").agg(
        count("*").alias("captures"),
        total_bytes(col("warc_record_length")).alias("record_bytes"),
    )


def summarize_partitions(captures: DataFrame) -> DataFrame:
    """Return the capture count, domain count and fetch time range per crawl and subset."""
    return captures.groupBy("crawl", "subset").agg(
        count("*").alias("captures"),
        count_distinct("url_host_registered_domain").alias("domains"),
        F.min("fetch_time").alias("first_fetch"),
        F.max("fetch_time").alias("last_fetch"),
    )


def count_mime_mismatches(captures: DataFrame) -> DataFrame:
    """Count successful fetches for each pair of declared and detected MIME types."""

    def normalize_mime_type(col_name: str) -> Column:
        return coalesce(bare_media_type(col(col_name)), lit("(none)"))

    pair_counts = (
        captures.filter(col("fetch_status") == 200)
        .groupBy(
            normalize_mime_type("content_mime_type").alias("declared"),
            normalize_mime_type("content_mime_detected").alias("detected"),
        )
        .agg(
            count("*").alias("captures"),
            count_distinct("url_host_registered_domain").alias("domains"),
        )
    )
    return with_key_total(pair_counts, "detected", "captures", "all_detected").select(
        *pair_counts.columns,
        (col("declared") == col("detected")).alias("agree"),
        (col("captures") / col("all_detected")).alias("share"),
    )


def profile_captures(captures: DataFrame) -> DataFrame:
    """Compute exact counts by crawl, subset and status class, with subtotals at ``level`` 2 to 0.

    A rollup with three distinct counts would shuffle 16 rows per capture. Instead, each URL, domain
    and digest is shuffled once to collect its cells (dimension combinations), then counted towards
    those cells and their subtotals. A value occurs in at most crawls x subsets x 5 cells.
    """
    status = col("fetch_status")
    status_class = when(
        status.between(200, 599), concat(floor(status / 100), lit("xx"))
    )
    cell = struct(
        "crawl", "subset", status_class.otherwise("other").alias("status_class")
    )
    keyed_captures = captures.withColumn("cell", cell)

    additive_measures = (
        keyed_captures.groupBy("cell")
        .agg(
            count("*").alias("captures"),
            count_if(isnull("content_digest")).alias("missing_digests"),
            total_bytes(col("warc_record_length")).alias("record_bytes"),
        )
        .withColumn("cell", explode(_build_rollup_keys(col("cell"))))
    )
    rollup_keys = array_distinct(flatten(transform("cells", _build_rollup_keys)))
    distinct_counts = (
        keyed_captures.select(
            "cell",
            posexplode(array(*_DISTINCT_COUNT_COLUMNS.values())).alias("kind", "value"),
        )
        .filter(col("value").isNotNull())
        .groupBy("value", "kind")
        .agg(sort_array(collect_set("cell")).alias("cells"))
        .groupBy("cells")
        .agg(
            *(
                count_if(col("kind") == index).alias(name)
                for index, name in enumerate(_DISTINCT_COUNT_COLUMNS)
            )
        )
        .select(explode(rollup_keys).alias("cell"), *_DISTINCT_COUNT_COLUMNS)
    )
    grand_total = captures.sparkSession.range(1).select(
        _build_rollup_key(lit(None), 0).alias("cell")
    )
    measure_cols = (
        "captures",
        *_DISTINCT_COUNT_COLUMNS,
        "missing_digests",
        "record_bytes",
    )
    return (
        additive_measures.unionByName(distinct_counts, allowMissingColumns=True)
        .unionByName(grand_total, allowMissingColumns=True)
        .groupBy("cell")
        .agg(*(sum_or_zero(name).alias(name) for name in measure_cols))
        .select("cell.*", *measure_cols)
    )


def _build_rollup_key(cell: Column, level: int) -> Column:
    """Build a grouping key that keeps the first ``level`` dimensions and rolls up the rest."""
    dimension_cols = [
        (cell[name] if index < level else lit(_ALL)).alias(name)
        for index, name in enumerate(_DIMENSIONS)
    ]
    return struct(lit(level).alias("level"), *dimension_cols)


def _build_rollup_keys(cell: Column) -> Column:
    return array(
        *(_build_rollup_key(cell, level) for level in range(len(_DIMENSIONS) + 1))
    )
