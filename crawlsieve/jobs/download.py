"""Download only the pages referenced by an export."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, length, lit, pmod, when, xxhash64
from pyspark.sql.types import BooleanType

from crawlsieve.functions.digests import content_digest
from crawlsieve.operators.selection import get_dedup_order, rank_by_digest
from crawlsieve.scaling.joins import salted_join
from crawlsieve.scaling.key_sets import KeySet
from crawlsieve.scaling.scratch import materialize, materialize_with_count
from crawlsieve.scaling.windows import get_first_per_key
from crawlsieve.schemas import BINARY, LONG, STRING, struct
from crawlsieve.sources import storage
from crawlsieve.sources.ranges import LOCATION_COLUMNS, fetch_bodies
from crawlsieve.sources.tables import (
    SECTION,
    LoadResult,
    split_sections,
    write_screened,
)

_log = logging.getLogger(__name__)

OK = "ok"

_REQUEST_COLUMNS = ("digest", "url", *LOCATION_COLUMNS)
_SCHEMA = struct(
    digest=STRING,
    url=STRING,
    filename=STRING,
    record_offset=LONG,
    record_length=LONG,
    outcome=STRING,
    body=BINARY,
    body_bytes=LONG,
    source_url=STRING,
    from_copy=BooleanType(),
    attempt=STRING,
    **{SECTION: STRING},
)
# Multiplier applied to the number of copies tried after each pass of the search for a valid one.
_BATCH_GROWTH_FACTOR = 8


class PageDownload:
    """A table of page bodies in ``folder``, loaded incrementally over any number of attempts."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def fetch(
        self, records: DataFrame, archive_folder: str, installments: int = 1
    ) -> None:
        """Fetch records whose digest is not stored yet, verifying each body against its digest.

        The archive files are split into ``installments`` batches. Each batch is written separately,
        so an interruption loses at most one batch of work.
        """
        pending = records.select(*_REQUEST_COLUMNS)
        if self._attempts():
            pending = pending.join(self.pages().select("digest"), "digest", "left_anti")
        for batch_number, batch in enumerate(_split_by_file(pending, installments), 1):
            fetched = fetch_and_verify(batch, archive_folder).withColumn(
                "source_url", col("url")
            )
            self._store(fetched, from_copy=False)
            _log.info(
                "stored installment %d of %d in %s",
                batch_number,
                installments,
                self._folder,
            )

    def retry_from_copies(self, records: DataFrame, archive_folder: str) -> None:
        """Retry each failed digest using its latest valid copy in ``records``.

        A recovered page keeps its original ``url``. It is flagged ``from_copy``, and its
        ``source_url`` and location refer to the copy.
        """
        failed = materialize(self.failures().select("digest", "url"))
        copies = get_latest_valid_records(
            KeySet(failed.select("digest")).keep(records), archive_folder
        )
        recovered = copies.withColumnRenamed("url", "source_url").join(failed, "digest")
        self._store(recovered, from_copy=True)

    def pages(self) -> DataFrame:
        """Return the successfully downloaded pages from all attempts."""
        return self._stored().accepted.drop("attempt")

    def failures(self) -> DataFrame:
        """Return records that failed in every attempt, with the latest reason in ``outcome``."""
        failed = self._stored().quarantine
        if self._attempts() > 1:
            latest = get_first_per_key(failed, ["digest"], [desc("attempt")])
            failed = latest.join(self.pages().select("digest"), "digest", "left_anti")
        return failed.drop("attempt")

    def outcomes(self) -> DataFrame:
        """Return the union of downloaded pages and failures."""
        return self.pages().unionByName(self.failures())

    def _store(self, fetched: DataFrame, from_copy: bool) -> None:
        attempt_path = storage.join(
            self._folder, f"attempt={storage.generate_unique_name()}"
        )
        flagged = fetched.withColumn("from_copy", lit(from_copy))
        write_screened(flagged, col("outcome") != OK, attempt_path)

    def _attempts(self) -> int:
        return len(storage.list_child_names(self._spark, self._folder))

    def _stored(self) -> LoadResult:
        storage.require_exists(self._spark, self._folder, "download")
        return split_sections(self._spark.read.schema(_SCHEMA).parquet(self._folder))


def get_latest_valid_records(records: DataFrame, archive_folder: str) -> DataFrame:
    """Return the latest record per digest whose archived ``body`` matches that digest.

    Copies are fetched in exponentially growing batches, each at most once. A digest with a million
    copies therefore costs one read if the latest is valid, and only a few passes if none is.
    """
    with_location = records.select(*_REQUEST_COLUMNS, "fetch_time").dropna(
        subset=LOCATION_COLUMNS
    )
    candidates = materialize(
        get_first_per_key(
            with_location, ["digest", *LOCATION_COLUMNS], get_dedup_order()
        )
    )
    pending, pending_count = materialize_with_count(
        rank_by_digest(candidates).select(*_REQUEST_COLUMNS, "rn")
    )
    results, max_rank = [], 1
    while pending_count or not results:
        fetched = fetch_and_verify(
            pending.filter(col("rn") <= max_rank), archive_folder
        )
        valid = fetched.filter(col("outcome") == OK)
        latest = materialize(get_first_per_key(valid, ["digest"], ["rn"]))
        remaining = pending.filter(col("rn") > max_rank)
        pending, pending_count = materialize_with_count(
            salted_join(
                remaining,
                latest.select("digest"),
                ["digest"],
                "left_anti",
                at_most=pending_count,
            )
        )
        results.append(latest)
        max_rank *= _BATCH_GROWTH_FACTOR
    return reduce(DataFrame.unionByName, results).drop("rn")


def _split_by_file(requests: DataFrame, num_batches: int) -> list[DataFrame]:
    if num_batches <= 1:
        return [requests]
    materialized = materialize(requests)
    batch_id = pmod(xxhash64("filename"), lit(num_batches))
    return [materialized.filter(batch_id == i) for i in range(num_batches)]


def fetch_and_verify(
    requests: DataFrame, archive_folder: str, trust_empty_digest: bool = False
) -> DataFrame:
    """Fetch records and add ``outcome``, plus ``body`` and ``body_bytes`` if the digest matches."""
    is_valid = content_digest(col("body")) == col("digest")
    if trust_empty_digest:
        is_valid = (col("digest") == "") | is_valid
    outcome = coalesce("error", when(is_valid, OK).otherwise("digest_mismatch"))
    body = when(col("outcome") == OK, col("body"))
    return (
        fetch_bodies(requests, archive_folder)
        .withColumn("outcome", outcome)
        .withColumns({"body": body, "body_bytes": length(body).cast("long")})
        .drop("error")
    )
