"""Batch index lookups that replace per-URL calls to a lookup service."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    left,
    length,
    lit,
    struct,
    unix_micros,
    when,
)

from crawlsieve.operators.selection import (
    filter_fetched_pages,
    get_dedup_order,
    to_records,
)
from crawlsieve.scaling.joins import salted_join
from crawlsieve.scaling.key_sets import KeySet
from crawlsieve.scaling.scratch import materialize_with_count, materialize_with_metrics
from crawlsieve.scaling.windows import OrderedGroups, get_first_per_key

_RESULT_COLUMNS = (
    "crawl",
    "url",
    "fetch_time",
    "filename",
    "record_offset",
    "record_length",
)
# Sentinel in microseconds: later than any fetch, but small enough not to overflow in subtraction.
_MAX_TIMESTAMP = 2**62
_EVENTS_BY_URLKEY = OrderedGroups(["urlkey"], ["at", "lookup_id"])


def find_closest_captures(lookups: DataFrame, captures: DataFrame) -> DataFrame:
    """Match each exact lookup to the fetched page nearest ``wanted_at``, or the latest if null.

    Lookups and captures are unioned and ordered by time per key, so each lookup checks only the
    previous and next capture. A join would pair every lookup of a hot key with all its captures.
    """
    exact_lookups = lookups.filter(col("match_type") == "exact").select(
        "urlkey",
        coalesce(unix_micros("wanted_at"), lit(_MAX_TIMESTAMP)).alias("at"),
        "lookup_id",
    )
    pages = to_records(filter_fetched_pages(captures)).dropna(
        subset=["urlkey", "fetch_time"]
    )
    pruned_pages = KeySet(exact_lookups.select("urlkey")).prune(
        pages.select("urlkey", *_RESULT_COLUMNS)
    )
    fetch_micros = unix_micros("fetch_time").alias("at")
    sort_order = [*get_dedup_order(), "crawl", asc_nulls_last("record_length")]
    candidates = get_first_per_key(
        pruned_pages, ["urlkey", "fetch_time"], sort_order
    ).select(
        "urlkey", fetch_micros, struct(fetch_micros, *_RESULT_COLUMNS).alias("capture")
    )
    events, event_count = materialize_with_count(
        exact_lookups.unionByName(candidates, allowMissingColumns=True)
    )
    return _EVENTS_BY_URLKEY.apply(events, _select_nearest_captures, count=event_count)


def _select_nearest_captures(events: DataFrame) -> DataFrame:
    events = _EVENTS_BY_URLKEY.before(events, earlier=(F.max, col("capture")))
    events = _EVENTS_BY_URLKEY.after(events, later=(F.min, col("capture")))
    earlier_is_nearer = col("at") - col("earlier.at") < col("later.at") - col("at")
    nearest = when(earlier_is_nearer, col("earlier")).otherwise(
        coalesce("later", "earlier")
    )
    return (
        events.filter(col("lookup_id").isNotNull())
        .select("lookup_id", nearest.alias("nearest"))
        .select("lookup_id", *(f"nearest.{name}" for name in _RESULT_COLUMNS))
    )


def count_prefix_matches(lookups: DataFrame, captures: DataFrame) -> DataFrame:
    """For each prefix lookup, count the fetched pages whose URL key starts with the prefix.

    Truncating keys to the requested prefix lengths turns the match into an equi-join. To avoid
    testing every length on every key, prefixes are bucketed by *stem*: their longest leading
    substring of power-of-two length. A key has few stems and tests only those buckets' lengths.
    """
    prefix_lookups = lookups.filter(col("match_type") == "prefix").select(
        "lookup_id", col("urlkey").alias("prefix")
    )
    prefixes = prefix_lookups.select("prefix").filter(col("prefix") != "")
    stem = expr("left(prefix, shiftleft(1, length(bin(length(prefix))) - 1))").alias(
        "stem"
    )
    lengths_by_stem, metrics = materialize_with_metrics(
        prefixes.groupBy(stem).agg(collect_set(length("prefix")).alias("lengths")),
        stem_sizes=bit_or(length("stem")),
    )
    stem_lengths = [1 << bit for bit in range(31) if metrics["stem_sizes"] >> bit & 1]
    capture_stems = (
        to_records(filter_fetched_pages(captures))
        .select(
            "urlkey",
            "fetch_time",
            lit(stem_lengths).cast("array<int>").alias("lengths"),
        )
        .transform(_explode_prefixes, "stem")
    )
    key_stats, row_count = materialize_with_count(
        KeySet(lengths_by_stem.select("stem"))
        .prune(capture_stems)
        .groupBy("urlkey", "stem")
        .agg(count("*").alias("captures"), F.max("fetch_time").alias("last_fetch"))
    )
    prefix_stats = (
        salted_join(key_stats, lengths_by_stem, ["stem"], at_most=row_count)
        .transform(_explode_prefixes, "prefix")
        .groupBy("prefix")
        .agg(
            F.sum("captures").alias("captures"),
            count("*").alias("urlkeys"),
            F.max("last_fetch").alias("last_fetch"),
        )
    )
    results = salted_join(prefix_lookups, prefix_stats, ["prefix"], "left")
    return results.select("lookup_id", "captures", "urlkeys", "last_fetch").fillna(0)


def _explode_prefixes(keys: DataFrame, name: str) -> DataFrame:
    """Explode ``lengths`` into key prefixes in column ``name``, skipping lengths beyond the key."""
    return (
        keys.withColumn("length", explode("lengths"))
        .filter(col("length") <= length("urlkey"))
        .withColumn(name, left("urlkey", "length"))
    )
