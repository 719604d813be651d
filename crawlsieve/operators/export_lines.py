"""Validation and repair of stored export lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    struct,
    unix_seconds,
    when,
)

from crawlsieve.operators.selection import to_records
from crawlsieve.operators.store_audit import filter_export_objects
from crawlsieve.scaling.joins import salted_join
from crawlsieve.scaling.key_sets import KeySet
from crawlsieve.scaling.scratch import materialize
from crawlsieve.scaling.windows import get_top_n_per_key
from crawlsieve.sources.cdx_json import parse_cdx_json


def preview_lines(lines: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` lines of each export folder, ordered by file and line number."""
    first_lines = get_top_n_per_key(
        filter_export_objects(lines), ["folder"], ["object_key", "line_no"], limit
    )
    return first_lines.select("folder", "position", "object_key", "line")


def count_records(lines: DataFrame) -> DataFrame:
    """Count files, lines, records, distinct digests and duplicated digests per export folder."""
    lines = filter_export_objects(lines)
    file_counts = lines.groupBy("folder").agg(
        count_distinct("object_key").alias("files"), count("*").alias("lines")
    )
    digest_counts = (
        parse_cdx_json(lines)
        .filter(col("digest").isNotNull())
        .groupBy("folder", "digest")
        .agg(count("*").alias("copies"))
        .groupBy("folder")
        .agg(
            F.sum("copies").alias("records"),
            count("*").alias("digests"),
            count_if(col("copies") > 1).alias("repeated_digests"),
        )
    )
    return file_counts.join(digest_counts, "folder", "left").fillna(0)


def get_latest_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines by digest, returning the latest ``line`` and the number of ``copies``.

    Lines without a digest or a valid timestamp have ``usable`` set to false. Each is returned as a
    separate row with its ``object_key`` and ``line_no``, so one pass yields valid and invalid rows.
    """
    is_usable = col("digest").isNotNull() & col("fetch_time").isNotNull()
    latest_line = F.min(struct(-unix_seconds("fetch_time"), "line"))["line"]
    return (
        parse_cdx_json(lines)
        .groupBy(
            "digest",
            is_usable.alias("usable"),
            *(
                when(~is_usable, col(name)).alias(name)
                for name in ("object_key", "line_no")
            ),
        )
        .agg(latest_line.alias("line"), count("*").alias("copies"))
    )


def reconcile_with_index(lines: DataFrame, captures: DataFrame) -> DataFrame:
    """Return a ``verdict`` per line indicating whether the referenced capture is in the index.

    The index is scanned once and filtered to the exported locations before any other comparison.
    """
    location_cols = ["filename", "record_offset"]
    match_cols = [*location_cols, "record_length", "url", "digest"]
    parsed_lines = materialize(
        parse_cdx_json(lines).select("object_key", "line_no", *match_cols)
    )
    is_valid = expr(" AND ".join(f"{name} IS NOT NULL" for name in match_cols))
    valid_lines = parsed_lines.filter(is_valid)

    location_matches = KeySet(valid_lines.select(*location_cols)).keep(
        to_records(captures).select(*match_cols)
    )
    index_records = materialize(location_matches.distinct())
    known_captures = index_records.withColumn("same_capture", lit(True))
    known_locations = (
        index_records.select(*location_cols)
        .distinct()
        .withColumn("known_location", lit(True))
    )
    joined = salted_join(
        salted_join(valid_lines, known_captures, match_cols, "left"),
        known_locations,
        location_cols,
        "left",
    )

    verdict = (
        when(col("same_capture"), "confirmed")
        .when(col("known_location"), "differs")
        .otherwise("unknown_location")
    )
    invalid_lines = parsed_lines.filter(~is_valid).select(
        "object_key", "line_no", lit("unreadable")
    )
    return joined.select("object_key", "line_no", verdict.alias("verdict")).union(
        invalid_lines
    )
