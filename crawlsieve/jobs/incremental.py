"""Tables of the latest record per digest, updated incrementally for new crawls or domains."""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct

from crawlsieve.operators.selection import (
    HTML_PAGES,
    INDEX_COLUMN_MAP,
    CaptureFilter,
    find_upserts,
    newest_per_digest,
    build_dedup_sort_key,
    select_records,
    select_latest_records,
)
from crawlsieve.scaling.key_sets import KeySet
from crawlsieve.scaling.scratch import materialize
from crawlsieve.schemas import DOMAIN_LIST
from crawlsieve.sources import storage
from crawlsieve.sources.tables import write_table
from crawlsieve.sources.upsert_table import UpsertTable

_log = logging.getLogger(__name__)


def _merge_crawls(records: DataFrame) -> DataFrame:
    return (
        records.groupBy("digest")
        .agg(
            min_by(struct(*INDEX_COLUMN_MAP), build_dedup_sort_key()).alias("winner"),
            F.min("first_crawl").alias("first_crawl"),
        )
        .select("winner.*", "first_crawl")
    )


class LatestCaptures:
    """The latest record and the ``first_crawl`` for each digest across all merged crawls.

    Each crawl is merged only once, using the domains listed at that time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        capture_filter: CaptureFilter = HTML_PAGES,
    ):
        storage.pin_settings(spark, folder, asdict(capture_filter))
        self._table = UpsertTable(spark, folder, _merge_crawls)
        self._wanted = capture_filter

    def merge(self, captures: DataFrame, domains: KeySet, crawl: str) -> bool:
        """Upsert one crawl, or return False if it is already merged. Merge order doesn't matter."""
        if crawl in self.merged_crawls():
            return False
        records = select_records(
            captures.filter(col("crawl") == crawl), domains, self._wanted
        )
        self._table.upsert(records.withColumn("first_crawl", col("crawl")), label=crawl)
        _log.info("merged %s", crawl)
        return True

    def compact(self) -> None:
        """Compact the table. Worth running before repeated reads."""
        self._table.compact()

    def merged_crawls(self) -> list[str]:
        """Return the crawls already merged into the table."""
        return self._table.labels()

    def read(self) -> DataFrame:
        """Read the table as of the last completed merge."""
        return self._table.read()


class IncrementalExport:
    """The latest record per digest in one crawl, updated as domains are added to the list."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        crawl: str,
        capture_filter: CaptureFilter = HTML_PAGES,
    ):
        storage.pin_settings(spark, folder, {"crawl": crawl} | asdict(capture_filter))
        self._spark = spark
        self._folder = folder
        self._crawl = crawl
        self._wanted = capture_filter
        self._table = UpsertTable(spark, folder, newest_per_digest)

    def extend(self, captures: DataFrame, domains: KeySet) -> DataFrame:
        """Upsert records for unprocessed domains and return the inserted or updated records.

        The changes are also saved under ``changes``. Domains are marked as processed only after
        the upsert, so a failure between the two steps just causes an idempotent retry.
        """
        covered_folder = storage.join(self._folder, "covered-domains")
        new_domains = domains.keys.distinct()
        if storage.exists(self._spark, covered_folder):
            covered_domains = self._spark.read.schema(DOMAIN_LIST).parquet(
                covered_folder
            )
            new_domains = new_domains.join(covered_domains, "domain", "left_anti")
        new_domains = materialize(new_domains)

        crawl_df = captures.filter(col("crawl") == self._crawl)
        incoming_df = select_latest_records(crawl_df, KeySet(new_domains), self._wanted)
        existing_df = (
            self.read() if self._table.exists() else incoming_df.filter(lit(False))
        )
        changes_folder = storage.join(
            self._folder, "changes", storage.generate_unique_name()
        )
        changes = write_table(find_upserts(incoming_df, existing_df), changes_folder)
        if not self._table.exists() or not changes.isEmpty():
            self._table.upsert(changes.select(*INDEX_COLUMN_MAP))
        new_domains.write.mode("append").parquet(covered_folder)
        return changes

    def read(self) -> DataFrame:
        """Read the latest records, equivalent to a full run over all processed domains."""
        return self._table.read()
