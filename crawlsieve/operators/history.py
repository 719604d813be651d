"""Recrawl frequency and version history for URLs, and fetch sessionization for hosts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from crawlsieve.functions.times import MICROS_PER_SECOND
from crawlsieve.operators.selection import to_records
from crawlsieve.scaling.windows import OrderedGroups, Transform

_VISITS_BY_URL = OrderedGroups(["url"], ["fetch_time", "digest"])


def compute_recrawl_frequency(captures: DataFrame) -> DataFrame:
    """Compute visit, distinct digest and change counts and the mean gap in seconds per URL."""

    def summarize_visits(visits: DataFrame) -> DataFrame:
        fetch_micros = unix_micros("fetch_time")
        span_seconds = (F.max(fetch_micros) - F.min(fetch_micros)) / MICROS_PER_SECOND
        return visits.groupBy("url").agg(
            count("*").alias("captures"),
            count_distinct("digest").alias("versions"),
            (count_if("is_new") - 1).alias("changes"),
            try_divide(span_seconds, count("*") - 1).alias("mean_gap_s"),
        )

    return _transform_visits(captures, summarize_visits)


def build_version_history(captures: DataFrame) -> DataFrame:
    """Collapse a URL's consecutive same-digest visits into versions with validity intervals."""

    def aggregate_versions(visits: DataFrame) -> DataFrame:
        change_flag = col("is_new").cast("long")
        changed_at = when(col("is_new"), col("fetch_time"))
        visits = _VISITS_BY_URL.before(visits, earlier_versions=(F.sum, change_flag))
        visits = _VISITS_BY_URL.after(visits, next_change=(F.min, changed_at))
        version = coalesce("earlier_versions", lit(0)) + change_flag
        return visits.groupBy("url", version.alias("version"), "digest").agg(
            count("*").alias("visits"),
            F.min("fetch_time").alias("valid_from"),
            F.max("fetch_time").alias("last_seen"),
            F.min("next_change").alias("valid_to"),
        )

    return _transform_visits(captures, aggregate_versions)


def sessionize_visits(captures: DataFrame, max_gap_seconds: int = 1_800) -> DataFrame:
    """Group each host's distinct fetches into sessions, split at gaps over ``max_gap_seconds``."""
    fetches_by_host = OrderedGroups(["host"], ["fetch_time"])

    def aggregate_sessions(fetches: DataFrame) -> DataFrame:
        fetch_micros = unix_micros("fetch_time")
        sessionized = fetches_by_host.with_span_start(
            fetches, fetch_micros, fetch_micros, max_gap_seconds * MICROS_PER_SECOND
        )
        return sessionized.groupBy(
            "host", timestamp_micros("span_start").alias("session_start")
        ).agg(
            F.max("fetch_time").alias("session_end"),
            count("*").alias("fetches"),
            count_distinct("url").alias("urls"),
        )

    fetches = captures.select(
        col("url_host_name").alias("host"), "url", "fetch_time"
    ).dropna()
    return fetches_by_host.apply(
        fetches, aggregate_sessions, collapse=DataFrame.distinct
    )


def _transform_visits(captures: DataFrame, transform: Transform) -> DataFrame:
    """Apply ``transform`` to distinct successful visits, where ``is_new`` flags content changes."""

    def flag_changes_and_transform(visits: DataFrame) -> DataFrame:
        visits = _VISITS_BY_URL.before(
            visits, previous=(F.max, struct("fetch_time", "digest"))
        )
        is_unchanged = col("previous.digest").eqNullSafe(col("digest"))
        return transform(visits.withColumn("is_new", ~is_unchanged))

    successful_fetches = to_records(captures.filter(col("fetch_status") == 200))
    visits = successful_fetches.select("url", "fetch_time", "digest").dropna()
    return _VISITS_BY_URL.apply(
        visits, flag_changes_and_transform, collapse=DataFrame.distinct
    )
