"""Parse and format archive timestamps in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    day,
    floor,
    lit,
    lpad,
    month,
    pmod,
    timestamp_add,
    timestamp_seconds,
    try_to_timestamp,
    unix_seconds,
    when,
    year,
)

MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 86_400


def format_utc(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, truncating fractional seconds.

    ``date_format`` would apply the session time zone, so the value is rebuilt as ``timestamp_ntz``.
    """
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(time), epoch).cast("string")


def cdx_timestamp(time: Column) -> Column:
    """Return the 14-digit CDX timestamp ``yyyyMMddHHmmss``, truncating fractional seconds.

    This runs for every exported record, and arithmetic costs less than half as much as a formatter.
    """
    epoch_seconds = unix_seconds(time)
    utc_date = date_from_unix_date(floor(epoch_seconds / _SECONDS_PER_DAY).cast("int"))
    second_of_day = pmod(epoch_seconds, lit(_SECONDS_PER_DAY))
    yyyymmdd = (
        year(utc_date).cast("long") * 10_000 + month(utc_date) * 100 + day(utc_date)
    )
    hhmmss = (
        floor(second_of_day / 3600) * 10_000
        + floor(second_of_day / 60) % 60 * 100
        + second_of_day % 60
    )
    return lpad((yyyymmdd * 1_000_000 + hhmmss).cast("string"), 14, "0")


def parse_cdx_timestamp(text: Column) -> Column:
    """Parse a CDX timestamp of exactly 14 digits, returning null if it is invalid."""
    parsed = try_to_timestamp(concat(text, lit("Z")), lit("yyyyMMddHHmmssX"))
    return when(text.rlike(r"^(?!0000)[0-9]{14}\z"), parsed)


def parse_warc_date(text: Column) -> Column:
    """Parse a WARC date such as ``2025-07-14T08:30:00Z``, returning null if it is invalid."""
    parsed = try_to_timestamp(text, lit("yyyy-MM-dd'T'HH:mm:ssX"))
    return when(text.rlike(r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"), parsed)


def truncate_to_seconds(time: Column) -> Column:
    """Truncate a timestamp to whole seconds to match the precision of archive dates."""
    return timestamp_seconds(unix_seconds(time))
