"""Streaming jobs that incrementally update tables from incoming index files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    count_if,
    flatten,
    isnotnull,
    lit,
    max_by,
    pmod,
    size,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from crawlsieve.functions.sizes import total_bytes
from crawlsieve.operators.links import REDIRECT_STATUSES
from crawlsieve.operators.selection import (
    HTML_PAGES,
    CaptureFilter,
    newest_per_digest,
    select_records,
    to_records,
)
from crawlsieve.scaling.key_sets import KeySet
from crawlsieve.streaming.base import UpsertingJob
from crawlsieve.streaming.inbox import with_origin, deduplicate_by_origin

_HOUR_MICROS = 3_600 * 10**6


class LatestPerDigest(UpsertingJob):
    """Maintain the latest capture per digest within each crawl.

    The table is the only state. The merge is idempotent and independent of arrival order, so
    replaying a micro-batch after a restart has no effect.
    """

    def __init__(
        self,
        captures: DataFrame,
        domains: KeySet,
        folder: str,
        capture_filter: CaptureFilter = HTML_PAGES,
    ):
        super().__init__(captures.sparkSession, folder)
        self._captures = captures
        self._domains = domains
        self._wanted = capture_filter

    def read(self) -> DataFrame:
        return self._table.read()

    def _writer(self) -> DataStreamWriter:
        return self._captures.writeStream.foreachBatch(self._store)

    def _changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return select_records(batch_df, self._domains, self._wanted)

    @staticmethod
    def _merge(records: DataFrame) -> DataFrame:
        return newest_per_digest(records, within=["crawl"])


class DomainCoverage(UpsertingJob):
    """Track the first and last fetch time and the latest HTTP status of each listed domain.

    Every stored column is a minimum, a maximum or a set, so duplicates and replays have no effect.
    """

    def __init__(self, captures: DataFrame, domains: KeySet, folder: str):
        super().__init__(captures.sparkSession, folder)
        self._captures = captures
        self._domains = domains

    def read(self) -> DataFrame:
        return self._table.read().select(
            "domain",
            size("crawls").cast("long").alias("crawls_seen"),
            "first_fetch",
            "last_fetch",
            "last_status",
            "last_ok_fetch",
        )

    def _writer(self) -> DataStreamWriter:
        fetch_time = col("fetch_time")
        coverage = to_records(self._captures.filter(fetch_time.isNotNull())).select(
            "domain",
            array("crawl").alias("crawls"),
            fetch_time.alias("first_fetch"),
            fetch_time.alias("last_fetch"),
            col("status").alias("last_status"),
            when(col("status") == 200, fetch_time).alias("last_ok_fetch"),
        )
        return coverage.writeStream.foreachBatch(self._store)

    def _changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return self._domains.keep(batch_df)

    @staticmethod
    def _merge(coverage: DataFrame) -> DataFrame:
        # Break ties on fetch time by the lowest status, preferring non-null statuses.
        ordering_key = struct("last_fetch", -col("last_status"))
        return coverage.groupBy("domain").agg(
            sort_array(array_distinct(flatten(collect_set("crawls")))).alias("crawls"),
            F.min("first_fetch").alias("first_fetch"),
            F.max("last_fetch").alias("last_fetch"),
            max_by("last_status", ordering_key).alias("last_status"),
            F.max("last_ok_fetch").alias("last_ok_fetch"),
        )


class HourlyFetches(UpsertingJob):
    """Aggregate fetch volume and failures per crawl and UTC hour.

    To avoid double counting, counts are stored per batch ID and summed on read, and rows that
    Spark rereads within a micro-batch are deduplicated. The captures must come from a file
    source.
    """

    def __init__(self, captures: DataFrame, folder: str):
        super().__init__(captures.sparkSession, folder)
        self._captures = captures

    def read(self) -> DataFrame:
        counts = self._table.read().drop("batch_id")
        group_keys = ("crawl", "window_start")
        totals = (
            F.sum(name).alias(name) for name in counts.columns if name not in group_keys
        )
        return counts.groupBy(*group_keys).agg(*totals)

    def _writer(self) -> DataStreamWriter:
        columns = (
            "origin",
            "crawl",
            "fetch_time",
            "fetch_status",
            "warc_record_length",
        )
        fetches = (
            with_origin(self._captures).filter(isnotnull("fetch_time")).select(*columns)
        )
        return fetches.writeStream.foreachBatch(self._store)

    def _changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        status = col("fetch_status")
        micros = unix_micros("fetch_time")
        window_start = timestamp_micros(micros - pmod(micros, lit(_HOUR_MICROS)))
        return (
            deduplicate_by_origin(batch_df)
            .groupBy("crawl", window_start.alias("window_start"))
            .agg(
                count("*").alias("captures"),
                count_if(status == 200).alias("ok"),
                count_if(status.isin(*REDIRECT_STATUSES)).alias("redirects"),
                count_if(status >= 400).alias("failures"),
                total_bytes(col("warc_record_length")).alias("record_bytes"),
            )
            .withColumn("batch_id", lit(batch_id).cast("long"))
        )

    @staticmethod
    def _merge(counts: DataFrame) -> DataFrame:
        return counts.dropDuplicates(["crawl", "window_start", "batch_id"])
